"""Structured Streaming jobs that incrementally update stored tables.

Data can arrive weeks late and must not be dropped, so no job uses a watermark. Late data updates earlier
results, and the final output is independent of batch boundaries and arrival order. The queries in `__all__`
replay stored tables through these jobs.
"""

from vouchlens.streaming.logs import (
    stream_log_ingest,
    stream_log_sessions,
    stream_reward_state,
)
from vouchlens.streaming.payments import (
    stream_club_daily_payments,
    stream_referral_payment_match,
)
from vouchlens.streaming.profile import stream_profile
from vouchlens.streaming.referrals import (
    stream_overdue_rewards,
    stream_referral_validation,
    stream_referrer_velocity,
)

__all__ = [
    "stream_club_daily_payments",
    "stream_log_ingest",
    "stream_log_sessions",
    "stream_overdue_rewards",
    "stream_profile",
    "stream_referral_payment_match",
    "stream_referral_validation",
    "stream_referrer_velocity",
    "stream_reward_state",
]
