"""Anomaly scoring of members based on their referrals.

Each referral is checked for eight fraud signals. A member's count of each signal is compared with the count expected
from the rate among all other members, and the score sums the log-likelihood ratios of any excess. A one-off anomaly
therefore scores low and a repeated pattern scores high. Volume only counts when far above the member's own baseline.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import DAY, micros_between, to_local_ntz
from vouchlens.functions.logic import holds, coalesce_zero
from vouchlens.operators.frames import alias_columns
from vouchlens.operators.lookup import flag_match, lookup, matched
from vouchlens.plans.fraud.grants import reconcile_grants
from vouchlens.plans.fraud.identities import flag_self_referrals
from vouchlens.plans.fraud.volume import BURST_SIZE, recent_activity
from vouchlens.plans.outcomes import summarize_payments
from vouchlens.plans.referrals import load_referrals
from vouchlens.plans.report.history import get_current_rows
from vouchlens.sources.catalog import read_typed_table
from vouchlens.sources.schema import MEMBER_LOGS, PAYMENTS, REWARD_LOGS
from vouchlens.sources.scratch import materialize

FRAUD_SIGNALS = (
    "burst",
    "night",
    "backdated_payment",
    "shared_phone",
    "shared_payment",
    "self_referral",
    "repeated_grant",
    "unbacked_grant",
)

# Referrals entered before this hour, in the local time of the member's club, count as night referrals.
NIGHT_END_HOUR = 5

# A member's daily rate is averaged over their active period, but at least this many days, so one burst can't dominate it.
MIN_BASELINE_DAYS = 7

# A burst must exceed the member's expected daily count by this many Poisson standard deviations.
BURST_DEVIATIONS = 4


def flag_fraud_signals(
    referrals: DataFrame,
    reward_logs: DataFrame,
    member_snapshots: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Return each referral made by a member, with a flag for each of `FRAUD_SIGNALS`. The inputs are typed tables."""
    bursts = _detect_bursts(referrals)
    grants_by_referral = reconcile_grants(reward_logs, referrals, payments).groupBy(
        "user_referral_id"
    )
    grant_signals = grants_by_referral.agg(
        *alias_columns(
            repeated_grant=F.count("*") > 1,
            unbacked_grant=F.bool_or(F.col("finding") != "ok"),
        )
    )
    time_zones = get_current_rows(member_snapshots, MEMBER_LOGS).select(
        "user_id", "zone"
    )
    shared_phones = referrals.groupBy("referee_phone").count().filter("count > 1")
    shared_payment_flags = referrals.groupBy("transaction_id").agg(
        (F.count("*") > 1).alias("shared_payment")
    )
    transactions = shared_payment_flags.join(
        summarize_payments(payments), "transaction_id", "left"
    )

    flagged = flag_self_referrals(
        referrals.filter("referrer_id IS NOT NULL"), member_snapshots
    )
    flagged = flag_match(flagged, shared_phones, "referee_phone", "shared_phone")
    flagged = lookup(flagged, transactions, "transaction_id", spread_by="referral_id")
    flagged = flag_match(flagged, bursts, "referral_id", "burst")
    flagged = lookup(flagged, grant_signals, {"referral_id": "user_referral_id"})
    flagged = lookup(flagged, time_zones, {"referrer_id": "user_id"}).withColumns(
        {
            "night": F.hour(to_local_ntz("referral_at", F.col("zone")))
            < NIGHT_END_HOUR,
            "backdated_payment": F.col("paid_at") < F.col("referral_at"),
            "self_referral": F.expr("same_id OR same_phone OR same_name"),
        }
    )
    return flagged.select(
        "referral_id",
        "referrer_id",
        *[holds(signal).alias(signal) for signal in FRAUD_SIGNALS],
    )


def score_members(
    flagged: DataFrame, signals: Sequence[str] = FRAUD_SIGNALS
) -> DataFrame:
    """Return each member's referral count, count per signal, `anomaly_score` and top signal (`main_sign`)."""
    counts = {f"{signal}_count": F.count_if(signal) for signal in signals}
    totals = {
        f"{name}_{term}": coalesce_zero(F.sum(value))
        for name in counts
        for term, value in _baseline_terms(F.col(name)).items()
    }
    members = materialize(
        flagged.groupBy("referrer_id").agg(
            *alias_columns(referral_count=F.count("*"), **counts)
        ),
        **totals,
    )

    def get_leave_one_out_totals(name: str) -> dict[str, Column]:
        return {
            term: members.metrics[f"{name}_{term}"] - member_value
            for term, member_value in _baseline_terms(F.col(name)).items()
        }

    signal_scores = [
        _excess_log_likelihood_ratio(F.col(name), get_leave_one_out_totals(name))
        for name in counts
    ]
    max_score = F.array_max("evidence")
    top_signal = F.element_at(
        F.lit(list(signals)), F.array_position("evidence", max_score).cast("int")
    )
    scored = members.frame.withColumn("evidence", F.array(*signal_scores)).withColumns(
        {
            "anomaly_score": F.round(
                F.aggregate("evidence", F.lit(0.0), lambda acc, x: acc + x), 6
            ),
            "main_sign": F.when(max_score > 0, top_signal),
        }
    )
    return scored.drop("evidence")


def referrer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every referrer on unusual timing, shared details and rewards. Typical members score near 0."""
    reward_logs, member_snapshots, payments = (
        read_typed_table(spark, data_dir, t)
        for t in (REWARD_LOGS, MEMBER_LOGS, PAYMENTS)
    )
    return score_members(
        flag_fraud_signals(
            load_referrals(spark, data_dir), reward_logs, member_snapshots, payments
        )
    )


def _detect_bursts(referrals: DataFrame) -> DataFrame:
    baseline_days = F.greatest(
        micros_between(F.min("referral_at"), F.max("referral_at")) / DAY,
        F.lit(MIN_BASELINE_DAYS),
    )
    daily_rates = referrals.groupBy("referrer_id").agg(
        (F.count("referral_at") / baseline_days).alias("pace")
    )
    candidates = matched(
        recent_activity(referrals).filter(F.col("recent_count") >= BURST_SIZE),
        daily_rates,
        "referrer_id",
    )
    return candidates.filter(
        F.col("recent_count") > F.col("pace") + BURST_DEVIATIONS * F.sqrt("pace")
    )


def _baseline_terms(signal_count: Column) -> dict[str, Column]:
    """Return a member's contribution to the sums used to estimate a signal's baseline rate and between-member variance.

    Proportions are summed as integer millionths (fixed point), so scores don't depend on summation order.
    """
    referral_count = F.col("referral_count")

    def scale_if_repeat_referrer(proportion: Column) -> Column:
        return F.when(
            referral_count > 1, F.round(proportion * 1e6).cast("long")
        ).otherwise(0)

    return {
        "referrals": referral_count,
        "hits": signal_count,
        "members": scale_if_repeat_referrer(F.lit(1)),
        "one_hit": scale_if_repeat_referrer(signal_count / referral_count),
        "two_hits": scale_if_repeat_referrer(
            signal_count / referral_count * (signal_count - 1) / (referral_count - 1)
        ),
    }


def _excess_log_likelihood_ratio(
    signal_count: Column, baseline_totals: Mapping[str, Column]
) -> Column:
    """Return the binomial log-likelihood ratio of a member's rate against all other members', or 0 if it isn't higher.

    When rates vary between members (overdispersion), a member's referrals are correlated, which reduces the effective
    sample size. The correction uses the signal's intraclass correlation, estimated from the other members.
    """
    referral_count = F.col("referral_count")
    member_rate = signal_count / referral_count
    baseline_rate = (baseline_totals["hits"] + 0.5) / (baseline_totals["referrals"] + 1)
    kl_divergence = member_rate * F.log(member_rate / baseline_rate) + coalesce_zero(
        (1 - member_rate) * F.log((1 - member_rate) / (1 - baseline_rate))
    )
    p_single, p_pair = (
        F.try_divide(baseline_totals[term], baseline_totals["members"])
        for term in ("one_hit", "two_hits")
    )
    correlation = F.greatest(
        F.try_divide(p_pair - p_single * p_single, p_single * (1 - p_single)),
        F.lit(0.0),
    )
    return F.when(
        member_rate > baseline_rate,
        referral_count / (1 + (referral_count - 1) * correlation) * kl_divergence,
    ).otherwise(0.0)
