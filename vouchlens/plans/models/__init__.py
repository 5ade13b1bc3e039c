"""Models that rank new referrals and leads for follow-up, and segment members for planning."""

from vouchlens.plans.models.predictions import (
    invalid_referral_model,
    lead_conversion_model,
    referral_success_model,
)
from vouchlens.plans.models.segments import referrer_segments

__all__ = [
    "invalid_referral_model",
    "lead_conversion_model",
    "referral_success_model",
    "referrer_segments",
]
