"""Referral programme performance metrics for members, sources, leads and payments."""

from vouchlens.plans.programme.conversion import (
    cohort_conversion,
    payment_delay_quantiles,
    referee_reach,
    source_funnel,
)
from vouchlens.plans.programme.leads import lead_as_of_referral, lead_status_transitions
from vouchlens.plans.programme.members import (
    first_referrer_attribution,
    payment_match_candidates,
    referrer_scorecard,
)
from vouchlens.plans.programme.settlement import owed_rewards, refunded_rewards

__all__ = [
    "cohort_conversion",
    "first_referrer_attribution",
    "lead_as_of_referral",
    "lead_status_transitions",
    "owed_rewards",
    "payment_delay_quantiles",
    "payment_match_candidates",
    "referee_reach",
    "referrer_scorecard",
    "refunded_rewards",
    "source_funnel",
]
