"""Test that query plans scale under data skew, where a third of all rows share one key."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, plan_of
from vouchlens.operators.lookup import (
    ROWS_PER_SALT_SETTING,
    having_match,
    lacking_match,
    lookup,
    salted_lookup,
    matched,
)
from vouchlens.plans import report, steps, verdicts


@pytest.fixture(scope="module")
def shuffling(session_with):
    """Return a session with broadcasts disabled and low AQE skew thresholds to mimic cluster-scale data."""
    return session_with(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        }
    )


def create_skewed_df(spark, hot_key_expr: str, rows: int = 90_000):
    return spark.range(0, rows, 1, 12).selectExpr(
        "id",
        f"IF(id % 3 = 0, {hot_key_expr}, string(id % 997)) AS key",
        "sha1(string(id)) AS payload",
    )


def largest_task_share(df, required_col: str) -> tuple[float, str]:
    per_task_df = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max(required_col))
    )
    row_counts = [row[1] for row in per_task_df.collect()]
    return max(row_counts) / sum(row_counts), plan_of(per_task_df)


@pytest.mark.parametrize("join", [lookup, matched, having_match, lacking_match])
def test_skew_join_splits_hot_key_when_right_side_is_grouped_by_join_key(
    shuffling, join
):
    right_df = create_skewed_df(shuffling, "'hot'").groupBy("key").count()
    if join is lacking_match:
        right_df = right_df.filter("key = '1'")
    max_share, plan = largest_task_share(
        join(create_skewed_df(shuffling, "'hot'"), right_df, "key"), "payload"
    )
    assert "skew=true" in plan and max_share < 0.1


@pytest.mark.parametrize("missing", ["NULL", "'null'"])
def test_missing_keys_are_distributed_without_aqe_skew_join(shuffling, missing):
    left_df = create_skewed_df(shuffling, missing, rows=3000)
    joined_df = lookup(left_df, left_df.groupBy("key").count(), "key", spread_by="id")
    max_share, plan = largest_task_share(joined_df, "count")
    assert "skew=true" not in plan and max_share < 0.1
    assert (joined_df.count(), joined_df.filter("count = 1000").count()) == (
        3000,
        0 if missing == "NULL" else 1000,
    )


@pytest.mark.parametrize(
    "query",
    [
        report.latest_referral_log,
        report.latest_lead,
        report.latest_membership,
        verdicts.audit_sample,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(shuffling, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(query(shuffling, small_dir))
    )


def test_report_does_not_force_broadcast_joins(shuffling, small_dir):
    plan = plan_of(report.enrich_referrals(shuffling, small_dir))
    assert "Broadcast" not in plan
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 3


def test_validation_prunes_name_phone_and_lead_columns(session_with, small_dir):
    plan = plan_of(
        report.referral_rule_flags(
            session_with({"spark.sql.maxMetadataStringLength": 2000}), small_dir
        )
    )
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert "referral_at" in read_schemas and not re.search(
        "name|phone|lead_id", read_schemas
    )


def test_salted_lookup_splits_right_side_hot_key_and_preserves_duplicates(shuffling):
    shuffling.conf.set(ROWS_PER_SALT_SETTING, 300)
    left_df = shuffling.range(1100).selectExpr(
        "id AS own", "CASE WHEN id < 2 THEN 'hot' WHEN id > 5 THEN string(id) END key"
    )
    right_df = create_skewed_df(shuffling, "'hot'", rows=30_000)
    joined_df = salted_lookup(left_df, right_df, "key", spread_by="own")
    assert largest_task_share(joined_df, "payload")[0] < 0.15
    assert_same_rows(joined_df, lookup(left_df, right_df, "key"))


def scanned_tables(df) -> list[str]:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sorted(
        leaves.apply(index).relation().location().rootPaths().head().getName()
        for index in range(leaves.size())
    )


def test_steps_scan_only_required_tables(shuffling, small_dir):
    step_names = """
        derive_columns compare_predicates null_predicates in_list same_month membership_active valid_unrewarded
        reward_without_success reward_without_transaction paid_without_reward success_without_reward
        transaction_before_referral
    """
    scans_by_step = {
        name: scanned_tables(getattr(steps, name)(shuffling, small_dir))
        for name in step_names.split()
    }
    assert scans_by_step["in_list"] == [
        "user_referral_statuses.parquet",
        "user_referrals.parquet",
    ]
    assert not [
        name
        for name, scanned in scans_by_step.items()
        if "user_referral_logs.parquet" in scanned
    ]


@pytest.mark.parametrize(
    "query",
    [steps.report_projection, verdicts.preset_verdict_diff, verdicts.correction_impact],
)
def test_each_large_table_is_joined_once(shuffling, small_dir, query):
    scanned = [
        name
        for name in scanned_tables(query(shuffling, small_dir))
        if name != "referral_rewards.parquet"
    ]
    assert len(scanned) == len(set(scanned)) == 6


def test_latest_log_join_reuses_deduplication_shuffle(shuffling, small_dir):
    assert plan_of(steps.join_latest_log(shuffling, small_dir)).count("Exchange") == 2
