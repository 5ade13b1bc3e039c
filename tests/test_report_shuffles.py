"""Test how often the report's joins shuffle referrals when lookup tables are too large to broadcast."""

from __future__ import annotations

import re

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from vouchlens.operators.lookup import (
    ROWS_PER_SALT_SETTING,
    lookup,
    lookup_unique_and_salted,
)
from vouchlens.plans import steps, verdicts


@pytest.fixture(scope="module")
def shuffling(session_with):
    """Return a session that can broadcast only the status and reward tables."""
    return session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": "10k",
            "spark.sql.debug.maxToStringFields": 100,
        }
    )


@pytest.fixture(scope="module")
def never_broadcasting(session_with):
    return session_with(
        {"spark.sql.autoBroadcastJoinThreshold": -1, ROWS_PER_SALT_SETTING: 5}
    )


def count_referral_shuffles(df) -> int:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return len(re.findall(r"\) Exchange\nInput .*\breferral_id#", plan))


def test_combined_lookup_matches_sequential_lookups(never_broadcasting):
    def build_key_expr(alias: str, num_keys: int) -> str:
        return f"CASE id % {num_keys} WHEN 0 THEN NULL WHEN 1 THEN 'null' ELSE string(id % {num_keys}) END AS {alias}"

    spark_range = never_broadcasting.range
    left_df = spark_range(500).selectExpr(
        build_key_expr("own", 5), build_key_expr("paid", 7), build_key_expr("lead", 11)
    )
    right_df = (
        spark_range(12)
        .union(spark_range(2, 80, 4))
        .selectExpr(build_key_expr("key", 4), "id AS amount")
    )
    unique_df = spark_range(9).selectExpr(
        build_key_expr("key", 9), "nullif(id, 3) AS number", "string(-id) AS label"
    )
    assert_same_rows(
        lookup_unique_and_salted(
            left_df,
            right_df,
            {"paid": "key"},
            unique_df,
            {"lead": "key"},
            gather_by="own",
        ),
        lookup(lookup(left_df, unique_df, {"lead": "key"}), right_df, {"paid": "key"}),
    )


def test_preset_verdict_diff_shuffles_referrals_three_times(
    shuffling, never_broadcasting, medium_dir, odd_dir
):
    assert (
        count_referral_shuffles(verdicts.preset_verdict_diff(shuffling, medium_dir))
        == 3
    )
    assert_matches_sql(
        verdicts.preset_verdict_diff(never_broadcasting, odd_dir),
        "preset_verdict_diff",
        odd_dir,
    )


def test_report_sink_shuffles_referrals_three_times(shuffling, medium_dir, monkeypatch):
    original_write = steps.files.write_report
    shuffle_counts = []

    def count_shuffles_and_write(report_df, output_dir):
        shuffle_counts.append(count_referral_shuffles(report_df))
        original_write(report_df, output_dir)

    monkeypatch.setattr(steps.files, "write_report", count_shuffles_and_write)
    steps.report_csv_sink(shuffling, medium_dir)
    assert shuffle_counts == [3]


def test_report_sink_packs_descriptive_columns_before_shuffle(
    shuffling, medium_dir, monkeypatch
):
    report_dfs = []
    monkeypatch.setattr(
        steps.files, "write_report", lambda report_df, _: report_dfs.append(report_df)
    )
    monkeypatch.setattr(steps.files, "read_report", lambda *_: report_dfs[0])
    query_execution = steps.report_csv_sink(shuffling, medium_dir)._jdf.queryExecution()
    plan = shuffling._jvm.PythonSQLUtils.explainString(query_execution, "formatted")
    shuffled_columns = " ".join(
        re.findall(r"\) Exchange\nInput (.*\breferral_id#.*)", plan)
    )
    assert "referee_phone#" in shuffled_columns
    assert not re.search(
        "referee_name#|referral_source#|transaction_location#|updated_at#",
        shuffled_columns,
    )
