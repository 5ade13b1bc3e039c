"""Data quality checks for the report's assumptions about its input files, keys, values and timestamps."""

from vouchlens.plans.quality.clocks import (
    clock_order_reversals,
    club_zone_conflicts,
    log_arrival_lateness,
)
from vouchlens.plans.quality.files import csv_file_audit, csv_scan_by_header
from vouchlens.plans.quality.keys import (
    join_coverage,
    key_uniqueness_audit,
    latest_row_ties,
)
from vouchlens.plans.quality.referrals import referral_quarantine, reward_value_readings

__all__ = [
    "clock_order_reversals",
    "club_zone_conflicts",
    "csv_file_audit",
    "csv_scan_by_header",
    "join_coverage",
    "key_uniqueness_audit",
    "latest_row_ties",
    "log_arrival_lateness",
    "referral_quarantine",
    "reward_value_readings",
]
