"""Graph analysis of the referral network linking members, referees, phones and payments."""

from vouchlens.plans.network.rings import referral_communities, referrer_rings

__all__ = [
    "referral_communities",
    "referrer_rings",
]
