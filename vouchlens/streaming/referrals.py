"""Streaming jobs that raise alerts about referrals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import WEEK, timestamp_literal
from vouchlens.functions.logic import first_true_name
from vouchlens.operators.conform import conform
from vouchlens.operators.frames import alias_columns, union_all
from vouchlens.plans.outcomes import flag_successful
from vouchlens.plans.referrals import clean_referrals
from vouchlens.plans.report.enrich import enrich, prefilter_lookups, prepare_lookups
from vouchlens.plans.report.validation import VALIDITY_COLUMN, RulePredicates
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.session import run_concurrently
from vouchlens.sources.catalog import Catalog, read_raw_catalog
from vouchlens.sources.schema import LEAD_LOGS, REFERRALS, REWARD_LOGS, STATUSES
from vouchlens.sources.scratch import materialize, scratch_folder
from vouchlens.streaming.job import StreamJob
from vouchlens.streaming.replay import replay

# Number of referrals by one member within an hour that triggers an alert.
VELOCITY_LIMIT = 5


class ReferralValidation(StreamJob):
    """Validates incoming referrals against an export's other tables, and appends one alert per invalid referral.

    Lookup tables are prepared and materialized once at initialization, rather than in every micro-batch. Leads
    don't affect validation, so they aren't read.
    """

    inputs = (REFERRALS,)
    schema = (
        "referral_id string, referrer_id string, reason string, invalid_rows bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, catalog: Catalog, as_of: datetime
    ) -> None:
        super().__init__(spark, folder)
        self._rules = RulePredicates.of(as_of).rules()
        lookups = prepare_lookups(
            {table: raw for table, raw in catalog.items() if table is not LEAD_LOGS}
        )
        materialized_lookups = run_concurrently(spark, materialize, lookups.values())
        self._lookups = {
            table: lookup.frame for table, lookup in zip(lookups, materialized_lookups)
        }

    def plan(self, referrals: DataFrame) -> DataFrame:
        return referrals

    def write(self, batch: DataFrame, batch_id: int) -> None:
        evaluated = self._rules.evaluate(
            enrich(batch, prefilter_lookups(batch, self._lookups)), VALIDITY_COLUMN
        )
        reason = first_true_name(
            {name: F.bool_or(name) for name in self._rules.reject}, "no_valid_rule"
        )
        invalid_by_referral = evaluated.filter(~F.col(VALIDITY_COLUMN)).groupBy(
            "referral_id", "referrer_id"
        )
        self.table.append(
            invalid_by_referral.agg(
                *alias_columns(reason=reason, invalid_rows=F.count("*"))
            ),
            batch_id,
        )


class ReferrerVelocity(StreamJob):
    """Alerts when a member reaches `VELOCITY_LIMIT` referrals in a one-hour window that slides every 15 minutes."""

    inputs = (REFERRALS,)
    schema = """
        referrer_id string, window_start timestamp_ltz, window_end timestamp_ltz, referral_count bigint,
        rewarded_count bigint
    """
    keys = ("referrer_id", "window_start")

    def plan(self, referrals: DataFrame) -> DataFrame:
        return (
            clean_referrals(referrals)
            .filter("referrer_id IS NOT NULL")
            .groupBy("referrer_id", F.window("referral_at", "1 hour", "15 minutes"))
            .agg(
                *alias_columns(
                    referral_count=F.count("*"),
                    rewarded_count=F.count_if("is_rewarded"),
                )
            )
            .filter(F.col("referral_count") >= VELOCITY_LIMIT)
            .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
        )


class OverdueRewards(StreamJob):
    """Alerts on successful referrals whose reward was due before `as_of` and wasn't granted in time.

    A reward is due a week after the referral's last update. Both streams are unioned and aggregated by referral,
    so a late-arriving log of an on-time grant updates the aggregate and retracts the alert.
    """

    inputs = (REFERRALS, REWARD_LOGS)
    schema = "referral_id string, due_at timestamp_ltz, granted_at timestamp_ltz"
    keys = ("referral_id",)

    def __init__(
        self, spark: SparkSession, folder: str, catalog: Catalog, as_of: datetime
    ) -> None:
        super().__init__(spark, folder)
        self._statuses = conform(catalog[STATUSES], STATUSES)
        self._as_of = as_of

    def plan(self, referrals: DataFrame, logs: DataFrame) -> DataFrame:
        reward_deadlines = (
            flag_successful(clean_referrals(referrals), self._statuses)
            .filter("is_successful")
            .select(
                "referral_id",
                F.timestamp_micros(F.unix_micros("updated_at") + WEEK).alias("due_at"),
            )
        )
        grants = (
            conform(logs, REWARD_LOGS, keep_null_text=True)
            .filter("is_reward_granted")
            .selectExpr("user_referral_id AS referral_id", "created_at AS granted_at")
        )
        rewards = union_all([reward_deadlines, grants]).groupBy("referral_id")
        return rewards.agg(
            *alias_columns(due_at=F.max("due_at"), granted_at=F.min("granted_at"))
        ).filter("due_at IS NOT NULL")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.replace(
            batch, batch_id, remove=F.col("granted_at") <= F.col("due_at")
        )

    def result(self) -> DataFrame:
        """Return overdue rewards. Those not yet due are also stored, so they can become overdue without a new micro-batch."""
        return self.table.read().filter(
            F.col("due_at") < timestamp_literal(self._as_of)
        )


def stream_referral_validation(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Replay the referrals and return one alert per invalid referral, with the first rule that rejects it."""
    folder = scratch_folder(spark, "referral-validation")
    return replay(
        ReferralValidation(spark, folder, read_raw_catalog(spark, data_dir), as_of),
        data_dir,
    )


def stream_referrer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the referrals and return the one-hour sliding windows in which a member made five or more referrals."""
    return replay(
        ReferrerVelocity(spark, scratch_folder(spark, "referrer-velocity")), data_dir
    )


def stream_overdue_rewards(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Replay the referrals and reward logs, and return successful referrals with no grant within seven days."""
    folder = scratch_folder(spark, "overdue-rewards")
    return replay(
        OverdueRewards(
            spark, folder, read_raw_catalog(spark, data_dir, [STATUSES]), as_of
        ),
        data_dir,
    )
