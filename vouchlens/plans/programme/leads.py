"""Sales lead history analysis. The main report uses only each lead's latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import HOUR, micros_between
from vouchlens.functions.logic import coalesce_zero
from vouchlens.functions.text import normalize_label, non_empty
from vouchlens.operators.as_of import join_as_of
from vouchlens.operators.conform import conform
from vouchlens.operators.frames import alias_columns, union_all
from vouchlens.operators.running import last_before, running
from vouchlens.plans.referrals import load_referrals
from vouchlens.plans.vocabulary import LEAD_SOURCE
from vouchlens.sources.catalog import read_raw_table, read_typed_table
from vouchlens.sources.schema import LEAD_LOGS


def lead_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between lead statuses, with the mean time spent in the preceding status."""
    logs = read_typed_table(spark, data_dir, LEAD_LOGS).select(
        "lead_id", "id", "created_at", normalize_label("current_status").alias("status")
    )
    keys, order_by = ["lead_id"], ["created_at", "id"]
    with_previous = running(
        logs.dropna(), keys, order_by, {"before": last_before("status")}
    )
    status_changes = with_previous.filter("NOT status <=> before").drop("before")
    transitions = running(
        status_changes,
        keys,
        order_by,
        {"earlier": last_before(F.struct("status", "created_at"))},
    )
    return (
        transitions.filter("earlier IS NOT NULL")
        .groupBy(
            *alias_columns(
                from_status=F.col("earlier.status"), to_status=F.col("status")
            )
        )
        .agg(
            *alias_columns(
                transition_count=F.count("*"),
                lead_count=F.count_distinct("lead_id"),
                mean_hours=F.avg(micros_between("earlier.created_at", "created_at"))
                / HOUR,
            )
        )
    )


def lead_as_of_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lead referral to the lead's log row as of the referral time, and count the lead's later rows."""
    text_parsers = dict.fromkeys(["source_category", "current_status"], non_empty)
    history = conform(
        read_raw_table(spark, data_dir, LEAD_LOGS), LEAD_LOGS, readers=text_parsers
    ).selectExpr("lead_id", "created_at AS at", "id", *text_parsers)
    referrals = (
        load_referrals(spark, data_dir)
        .filter(F.col("referral_source") == LEAD_SOURCE)
        .selectExpr("referral_id", "referee_id AS lead_id", "referral_at AS at")
    )
    has_join_keys = F.expr("lead_id IS NOT NULL AND at IS NOT NULL")
    joined = join_as_of(
        referrals.filter(has_join_keys),
        history.filter(has_join_keys),
        "lead_id",
        "at",
        "referral_id",
        fact_order=["id"],
    )
    return union_all([joined, referrals.filter(~has_join_keys)]).select(
        "referral_id",
        F.col("previous.id").alias("lead_log_id"),
        "previous.source_category",
        "previous.current_status",
        coalesce_zero("later_count").alias("later_logs"),
    )
