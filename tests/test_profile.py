"""Tests for profiling typed DataFrames and inferring column types."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests import tables
from tests.comparison import assert_same_rows, rows_by_key
from vouchlens.functions.numbers import (
    SORTABLE_FIELD,
    format_exact_number,
    read_exact_number,
)
from vouchlens.operators.frames import literal_rows
from vouchlens.operators.inference import infer_types
from vouchlens.operators.profile import profile_tables
from vouchlens.plans.profiling import profile_approx, profile_catalog
from vouchlens.plans.steps import csv_scan_inferred, profile_min_max, profile_union
from vouchlens.sources.catalog import read_typed_table
from vouchlens.sources.schema import MEMBER_LOGS, REWARDS

PROFILE_METRICS = (
    "data_type",
    "null_count",
    "distinct_count",
    "min_value",
    "max_value",
)


def test_profile_computes_type_aware_counts_and_min_max(spark):
    df = spark.sql("""
        SELECT * FROM VALUES
            (9007199254740992L, 0.0D, 9.50BD, true, '', TIMESTAMP_NTZ '2024-03-10 02:30:00', array(1), NULL),
            (9007199254740993L, -0.0D, 10.00BD, NULL, 'null', NULL, array(1), NULL),
            (NULL, double('NaN'), -0.25BD, false, NULL, TIMESTAMP_NTZ '1999-01-01 00:00:00.25', NULL, NULL)
        AS t(long, float, decimal, flag, `odd.name`, clock, list, nothing)
        """)
    profile = rows_by_key(profile_tables({"t": df}), "column_name")
    assert {
        name: tuple(row[metric] for metric in PROFILE_METRICS)
        for name, row in profile.items()
    } == {
        "long": ("numeric", 1, 2, "9007199254740992", "9007199254740993"),
        "float": ("numeric", 1, 1, "0.0", "0.0"),
        "decimal": ("numeric", 0, 3, "-0.25", "10"),
        "flag": ("boolean", 1, 2, "false", "true"),
        "odd.name": ("string", 1, 2, None, None),
        "clock": (
            "timestamp",
            1,
            2,
            "1999-01-01 00:00:00.250000",
            "2024-03-10 02:30:00.000000",
        ),
        "list": ("string", 1, 1, None, None),
        "nothing": ("string", 3, 0, None, None),
    }
    assert (profile["decimal"]["max_number"], profile["flag"]["max_number"]) == (
        10.0,
        None,
    )
    assert profile["clock"]["max_time"] == datetime(2024, 3, 10, 2, 30)


def test_exact_numbers_sort_numerically_and_format_canonically(spark):
    sorted_values = [
        "-" + "9" * 40,
        "-10",
        "-9.5",
        "-9",
        "-0.11",
        "-0.1",
        "0",
        "0.0000000000000000001",
        "0.1",
        "9",
        "10",
    ]
    df = literal_rows(
        spark,
        [(text,) for text in [*sorted_values, " -0.0 ", "+010.00", "7 days", None]],
        "text string",
    )
    sort_keys_df = (
        df.select(read_exact_number("text")[SORTABLE_FIELD].alias("key"))
        .distinct()
        .orderBy("key")
    )
    assert [
        row[0]
        for row in sort_keys_df.select(format_exact_number(sort_keys_df.key)).collect()
    ] == [None, *sorted_values]


@pytest.mark.parametrize(
    "query", [profile_catalog, profile_union, profile_min_max, profile_approx]
)
def test_profile_metrics_are_exact_for_arbitrary_precision_numbers(
    spark, tmp_path, query
):
    fraction_prefix = "0." + "0" * 18
    large_integer = "1234567890" * 4
    values = [
        "5",
        "5.0",
        "123456789012345678901",
        large_integer,
        f"{large_integer}.5",
        f"{fraction_prefix}1",
        f"{fraction_prefix}2",
        f"-{fraction_prefix}1",
        "-0.0",
        "0",
        "x",
    ]
    data_dir = tables.write_tables(
        tmp_path, {REWARDS: [{"reward_value": value} for value in values]}
    )
    metrics = (
        query(spark, data_dir).filter("column_name = 'reward_value'").first().asDict()
    )
    expected = {
        "null_count": 1,
        "distinct_count": 8,
        "min_value": f"-{fraction_prefix}1",
        "max_value": f"{large_integer}.5",
    }
    assert all(
        metrics[name] == expected[name] for name in metrics.keys() & expected.keys()
    )


def test_profile_of_empty_table_has_one_row_per_column(spark):
    profile = rows_by_key(
        profile_tables({"t": literal_rows(spark, [], "a int, b string")}), "column_no"
    )
    assert [
        (row["column_name"], row["total_rows"], row["max_value"])
        for row in profile.values()
    ] == [
        ("a", 0, None),
        ("b", 0, None),
    ]


def test_likely_type_tolerates_up_to_five_percent_invalid_values(spark):
    rows = [
        (str(n), "x" if n == 0 else "1.5", "x" if n < 2 else "true", "null")
        for n in range(20)
    ]
    df = literal_rows(
        spark, rows, "clean string, one_bad string, two_bad string, missing string"
    )
    inferred_types = rows_by_key(infer_types({"t": df}), "column_name")
    assert {
        name: (row["strict_type"], row["likely_type"])
        for name, row in inferred_types.items()
    } == {
        "clean": ("bigint", "bigint"),
        "one_bad": ("string", "double"),
        "two_bad": ("string", "string"),
        "missing": ("string", "string"),
    }


def test_inferred_schema_matches_declared_schema_for_member_snapshots(spark, small_dir):
    inferred_df = csv_scan_inferred(spark, small_dir)
    declared_df = read_typed_table(spark, small_dir, MEMBER_LOGS)
    assert inferred_df.dtypes == declared_df.dtypes
    assert_same_rows(inferred_df, declared_df)
