"""Streaming jobs over the reward log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import MINUTE
from vouchlens.functions.logic import first_true_name
from vouchlens.functions.parsing import read_flag, read_time
from vouchlens.functions.text import is_missing
from vouchlens.operators.conform import conform
from vouchlens.operators.frames import alias_columns, union_all
from vouchlens.operators.sessions import (
    aggregate_event_spans,
    merge_spans,
    find_affected_sessions,
)
from vouchlens.sources.filesystem import join
from vouchlens.sources.schema import REWARD_LOGS
from vouchlens.sources.scratch import Workspace, scratch_folder
from vouchlens.sources.stored_table import StoredTable
from vouchlens.streaming.job import StreamJob
from vouchlens.streaming.replay import replay

# A gap longer than this between consecutive logs starts a new session.
SESSION_GAP = 30 * MINUTE


class LogIngest(StreamJob):
    """Deduplicates logs, appending valid rows (typed) to `table` and invalid rows (raw, with a reason) to `quarantine`."""

    inputs = (REWARD_LOGS,)
    schema = """
        id bigint, user_referral_id string, source_transaction_id string, created_at timestamp_ltz,
        is_reward_granted boolean
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quarantine = StoredTable(
            spark,
            join(folder, "quarantine"),
            f"{REWARD_LOGS.raw_schema}, outcome string",
        )

    def plan(self, logs: DataFrame) -> DataFrame:
        quarantine_conditions = {
            "no_referral": is_missing("user_referral_id"),
            "bad_time": F.isnull(read_time("created_at")),
            "bad_flag": F.isnull(read_flag("is_reward_granted")),
        }
        return logs.dropDuplicates(["id"]).withColumn(
            "outcome", first_true_name(quarantine_conditions, otherwise="stored")
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self.table.append(
                conform(batch.filter("outcome = 'stored'"), REWARD_LOGS), batch_id
            )
            self.quarantine.append(batch.filter("outcome != 'stored'"), batch_id)
        finally:
            batch.unpersist()

    def result(self) -> DataFrame:
        valid_logs = self.table.read().withColumn("outcome", F.lit("stored"))
        return union_all(
            [
                valid_logs,
                conform(
                    self.quarantine.read(), REWARD_LOGS, readers={"outcome": F.col}
                ),
            ]
        )


class RewardState(StreamJob):
    """Tracks each referral's latest log and first grant. A late-arriving older log never overwrites a newer one."""

    inputs = (REWARD_LOGS,)
    schema = """
        user_referral_id string, referral_log_id bigint, logged_at timestamp_ltz, is_reward_granted boolean,
        first_granted_at timestamp_ltz
    """
    keys = ("user_referral_id",)

    def plan(self, logs: DataFrame) -> DataFrame:
        latest_log = F.max(F.struct("created_at", "id", "is_reward_granted"))
        return (
            conform(logs, REWARD_LOGS)
            .filter("user_referral_id IS NOT NULL")
            .groupBy("user_referral_id")
            .agg(
                *alias_columns(
                    referral_log_id=latest_log["id"],
                    logged_at=latest_log["created_at"],
                    is_reward_granted=latest_log["is_reward_granted"],
                    first_granted_at=F.min(
                        F.when(F.col("is_reward_granted"), F.col("created_at"))
                    ),
                )
            )
        )


class LogSessions(StreamJob):
    """Sessionizes each referral's logs to expose retry storms.

    Spark's session windows emit nothing without a watermark, and shuffle all of a key's rows to one task. Instead,
    each micro-batch is aggregated into spans, which are merged with only the stored sessions they can extend or bridge.
    """

    inputs = (REWARD_LOGS,)
    schema = """
        user_referral_id string, first_at timestamp_ltz, last_at timestamp_ltz, log_count bigint,
        grant_count bigint
    """
    keys = ("user_referral_id", "first_at")

    def plan(self, logs: DataFrame) -> DataFrame:
        typed_logs = conform(logs, REWARD_LOGS).drop("source_transaction_id")
        return typed_logs.dropna(
            subset=["user_referral_id", "created_at"]
        ).dropDuplicates(["id"])

    def write(self, batch: DataFrame, batch_id: int) -> None:
        aggregations = {
            "log_count": F.count("*"),
            "grant_count": F.count_if("is_reward_granted"),
        }
        with Workspace(self.spark) as workspace:
            spans = workspace.store(
                aggregate_event_spans(
                    batch, "user_referral_id", "created_at", SESSION_GAP, aggregations
                )
            ).frame
            affected_sessions = self.table.read_where(
                lambda sessions: find_affected_sessions(
                    sessions, spans, "user_referral_id", SESSION_GAP
                )
            )
            affected_sessions = workspace.store(affected_sessions).frame
            merged_sessions = merge_spans(
                union_all([affected_sessions, spans]), "user_referral_id", SESSION_GAP
            )
            self.table.replace_keys(affected_sessions, merged_sessions, batch_id)


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reward logs and return them deduplicated and typed, each marked "stored" or with its quarantine reason."""
    return replay(LogIngest(spark, scratch_folder(spark, "log-ingest")), data_dir)


def stream_reward_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reward logs and return each referral's current reward state."""
    return replay(RewardState(spark, scratch_folder(spark, "reward-state")), data_dir)


def stream_log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reward logs and return the reward check sessions."""
    return replay(LogSessions(spark, scratch_folder(spark, "log-sessions")), data_dir)
