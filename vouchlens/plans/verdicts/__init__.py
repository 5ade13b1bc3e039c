"""Report analyses covering the causes, distribution and cost of invalid referrals."""

from vouchlens.plans.verdicts.corrections import correction_impact, preset_verdict_diff
from vouchlens.plans.verdicts.explanations import (
    invalid_patterns,
    report_dictionary_check,
    rewarded_condition_failures,
    rule_combinations,
    verdict_expiry_outlook,
)
from vouchlens.plans.verdicts.summaries import (
    audit_sample,
    reward_delay_percentiles,
    reward_liability,
    top_invalid_referrers,
    validity_rollup,
)

__all__ = [
    "audit_sample",
    "correction_impact",
    "invalid_patterns",
    "preset_verdict_diff",
    "report_dictionary_check",
    "reward_delay_percentiles",
    "reward_liability",
    "rewarded_condition_failures",
    "rule_combinations",
    "top_invalid_referrers",
    "validity_rollup",
    "verdict_expiry_outlook",
]
