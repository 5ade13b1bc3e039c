"""Categorical values written by the referral programme's source systems, normalized to title case."""

from datetime import datetime

# Referral source channels.
SIGN_UP_SOURCE = "User Sign Up"
DESK_SOURCE = "Draft Transaction"
LEAD_SOURCE = "Lead"
KNOWN_SOURCES = (SIGN_UP_SOURCE, DESK_SOURCE, LEAD_SOURCE)

# Static source-to-category mapping. Lead referrals take their category from the lead record.
SOURCE_CATEGORIES = {SIGN_UP_SOURCE: "Online", DESK_SOURCE: "Offline"}

# Referral statuses, which are in Indonesian.
PENDING = "Menunggu"
SUCCESSFUL = "Berhasil"
FAILED = "Tidak Berhasil"

# Payment statuses, and the payment type that qualifies for a reward.
PAID = "Paid"
REFUNDED = "Refunded"
NEW_MEMBERSHIP = "New"

# Status of a lead that converted to a member.
WON = "Won"

# Default as-of date for queries. Verdicts depend on the date because memberships expire.
DEFAULT_AS_OF = datetime(2024, 7, 15)
