"""Detection of fraud patterns that span multiple rows, which the report's row-level rules can't catch."""

from vouchlens.plans.fraud.anomalies import referrer_anomaly_scores
from vouchlens.plans.fraud.respelling import respelled_referees

__all__ = [
    "referrer_anomaly_scores",
    "respelled_referees",
]
