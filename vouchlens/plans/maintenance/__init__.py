"""Maintenance jobs for the stored tables and report. Every job is safe to interrupt and rerun."""

from vouchlens.plans.maintenance.backfill import report_month_backfill
from vouchlens.plans.maintenance.erasure import member_erasure
from vouchlens.plans.maintenance.memberships import membership_versions
from vouchlens.plans.maintenance.payments import payment_merge
from vouchlens.plans.maintenance.referrals import referral_upsert
from vouchlens.plans.maintenance.refresh import (
    report_incremental_refresh,
    report_lookup_refresh,
)

__all__ = [
    "member_erasure",
    "membership_versions",
    "payment_merge",
    "referral_upsert",
    "report_incremental_refresh",
    "report_lookup_refresh",
    "report_month_backfill",
]
