"""The validation report pipeline: load, clean, deduplicate history tables, enrich, validate and write."""

from vouchlens.plans.report.batch import profile_then_report
from vouchlens.plans.report.cleaning import (
    conform_payments,
    conform_tables,
    load_catalog,
)
from vouchlens.plans.report.enrich import enrich_referrals, source_category
from vouchlens.plans.report.history import (
    latest_lead,
    latest_membership,
    latest_referral_log,
)
from vouchlens.plans.report.job import referral_report, referral_report_corrected
from vouchlens.plans.report.validation import referral_rule_flags

__all__ = [
    "conform_payments",
    "conform_tables",
    "enrich_referrals",
    "latest_lead",
    "latest_membership",
    "latest_referral_log",
    "load_catalog",
    "profile_then_report",
    "referral_report",
    "referral_report_corrected",
    "referral_rule_flags",
    "source_category",
]
