"""Per-member referral metrics and referral attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import (
    MILLISECOND,
    SECOND,
    micros_between,
    utc_date,
    floor_to_units,
)
from vouchlens.functions.text import normalize_club, is_missing, present
from vouchlens.operators.as_of import join_as_of
from vouchlens.operators.frames import alias_columns
from vouchlens.operators.lookup import flag_match, lacking_match, matched
from vouchlens.operators.ranking import earliest
from vouchlens.plans.outcomes import flag_paid, flag_successful
from vouchlens.plans.referrals import load_referrals
from vouchlens.plans.report.history import load_current_rows
from vouchlens.plans.vocabulary import DESK_SOURCE
from vouchlens.sources.catalog import read_typed_table
from vouchlens.sources.schema import (
    MEMBER_LOGS,
    PAYMENTS,
    REFERRALS,
    REWARD_LOGS,
    STATUSES,
)


def referrer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per referrer with referral, success, payment and grant counts and their activity period."""
    grants = read_typed_table(spark, data_dir, REWARD_LOGS).filter("is_reward_granted")
    referrals = load_referrals(spark, data_dir).filter("referrer_id IS NOT NULL")
    referrals = flag_successful(referrals, read_typed_table(spark, data_dir, STATUSES))
    referrals = flag_paid(referrals, read_typed_table(spark, data_dir, PAYMENTS))
    referrals = flag_match(
        referrals, grants, {"referral_id": "user_referral_id"}, "is_granted"
    )
    return referrals.groupBy("referrer_id").agg(
        *alias_columns(
            referral_count=F.count("*"),
            referee_count=F.count_distinct("referee_id"),
            success_count=F.count_if("is_successful"),
            paid_count=F.count_if("is_paid"),
            granted_count=F.count_if("is_granted"),
            first_at=F.min("referral_at"),
            last_at=F.max("referral_at"),
            active_days=F.count_distinct(utc_date("referral_at")),
        )
    )


def first_referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute referees with multiple referrers to their earliest referral, and count other referrers' rewards."""
    pair_stats = (
        load_referrals(spark, data_dir)
        .filter("referee_id != referrer_id")
        .groupBy("referee_id", "referrer_id")
        .agg(
            *alias_columns(
                first=earliest("referral_at", "referral_id"),
                referrals=F.count("*"),
                rewards=F.count_if("is_rewarded"),
            )
        )
    )
    first_touch = F.min(F.struct("first", "referrer_id", "rewards"))
    referees = pair_stats.groupBy("referee_id").agg(
        *alias_columns(
            credited_referral_id=first_touch["first"]["referral_id"],
            credited_referrer_id=first_touch["referrer_id"],
            referrer_count=F.count("*"),
            referral_count=F.sum("referrals"),
            rewards_to_others=F.sum("rewards") - first_touch["rewards"],
        )
    )
    return referees.filter("referrer_count > 1")


def payment_match_candidates(
    spark: SparkSession, data_dir: str, within_seconds: int = 120
) -> DataFrame:
    """Match desk referrals without a transaction ID to the nearest-in-time unclaimed payment at the referrer's club.

    Ties are resolved by the earlier timestamp, then by the smaller transaction ID.
    """
    referrals = read_typed_table(spark, data_dir, REFERRALS, keep_null_text=True)
    members = load_current_rows(spark, data_dir, MEMBER_LOGS)
    clubs = members.select("user_id", normalize_club(present("homeclub")).alias("club"))
    unlinked = referrals.filter(
        (F.col("referral_source") == DESK_SOURCE) & is_missing("transaction_id")
    )
    probes = matched(unlinked, clubs, {"referrer_id": "user_id"}).selectExpr(
        "referral_id", "club", "referral_at AS at"
    )

    payments = read_typed_table(spark, data_dir, PAYMENTS).select(
        "transaction_id",
        *alias_columns(
            club=normalize_club("transaction_location"), at=F.col("transaction_at")
        ),
    )
    unclaimed = lacking_match(payments.dropna(), referrals, "transaction_id")
    candidates = unclaimed.groupBy("club", "at").agg(
        F.min("transaction_id").alias("transaction_id")
    )

    def score_match(side: str) -> Column:
        gap = micros_between("at", f"{side}.at")
        candidate = F.struct(
            F.abs(gap).alias("distance"), gap.alias("gap"), f"{side}.transaction_id"
        )
        return F.when(F.abs(gap) <= within_seconds * SECOND, candidate)

    neighbours = join_as_of(probes.dropna(), candidates, "club", "at", "referral_id")
    nearest = neighbours.select(
        "referral_id",
        F.least(score_match("previous"), score_match("following")).alias("best"),
    )
    return nearest.filter("best IS NOT NULL").select(
        "referral_id",
        "best.transaction_id",
        floor_to_units(F.col("best.gap"), MILLISECOND).alias("gap_ms"),
    )
