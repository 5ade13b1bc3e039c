"""Tests that join optimizations (column packing and key prefiltering) leave results unchanged."""

from __future__ import annotations

from tests.comparison import assert_same_rows
from vouchlens.functions.bundles import (
    ColumnBundle,
    pack_timestamp_pair,
    unpack_timestamp_pair,
)
from vouchlens.functions.tokens import pack_tokens, unpack_tokens
from vouchlens.operators.frames import literal_rows
from vouchlens.operators.lookup import (
    transform_matching_rows,
    having_match,
    apply_bloom_filter,
    lacking_match,
    prefilter_by_keys,
)


def test_token_packing_round_trips_without_collisions(spark):
    token = "61" * 16
    values = [
        None,
        "",
        "null",
        token,
        "ab" * 16,
        "AB" * 16,
        f"{token}\n",
        f"{token[1:]}\n",
        "é" * 8,
        "é" * 16,
    ]
    values += [
        char * length + suffix
        for char in "ag"
        for length in (14, 15, 16, 17, 31, 33)
        for suffix in ("", " ", "\0")
    ]
    df = literal_rows(
        spark, [(value, value) for value in values], "id string, text string"
    )
    packed_df = pack_tokens(df, ["id"])
    packed_sizes = {row.text: len(row.id or b"") for row in packed_df.collect()}
    assert packed_sizes[token] == 16 and packed_df.select(
        "id"
    ).distinct().count() == len(values)
    assert_same_rows(unpack_tokens(packed_df, ["id"]), df)


def test_column_bundle_round_trips(spark):
    strings = [None, "", "null", "|", "||", "~", "~0", "~1", "~01", "a|~b|", " é\n"]
    number_flag_pairs = [(None, None), (-(2**31), True), (7, False)]
    rows = [
        (label, name, *pair)
        for label in strings
        for name in strings
        for pair in number_flag_pairs
    ]
    df = literal_rows(
        spark, rows, "label string, name string, number int, flag boolean"
    )
    inner = ColumnBundle("inner", {"number": "int", "name": "string"})
    outer = ColumnBundle(
        "outer", {"label": "string", "flag": "boolean"}, including=(inner,)
    )
    packed_df = outer.tie(inner.tie(df))
    assert packed_df.columns == ["outer"]
    assert_same_rows(outer.untie(packed_df).select(*df.columns), df)
    unmatched_df = outer.untie(
        outer.tie(df.selectExpr("label", "flag", "string(NULL) AS inner"))
    )
    expected_df = df.selectExpr(
        "label", "string(NULL) AS name", "int(NULL) AS number", "flag"
    )
    assert_same_rows(unmatched_df.select(*df.columns), expected_df)


def test_timestamp_pair_packing_round_trips(spark):
    micros = [
        None,
        0,
        -1,
        1,
        *(
            seconds * 10**6
            for seconds in (-6 * 10**10, 2**31, 2**32 - 1, 2**32, 25 * 10**10)
        ),
    ]
    df = literal_rows(
        spark,
        [(first, second) for first in micros for second in micros],
        "a long, b long",
    )
    packed_df = pack_timestamp_pair(
        df.selectExpr("timestamp_micros(a) AS a", "timestamp_micros(b) AS b"), "a", "b"
    )
    assert_same_rows(
        unpack_timestamp_pair(packed_df, "a", "b").selectExpr(
            "unix_micros(a) AS a", "unix_micros(b) AS b"
        ),
        df,
    )


def test_key_filters_lose_no_rows_even_when_saturated(session_with):
    session = session_with({"spark.sql.autoBroadcastJoinThreshold": -1})
    left_df = session.range(3000).selectExpr(
        "id", "IF(id % 7 = 0, NULL, string(id % 1000)) AS key"
    )
    right_df = session.range(100).selectExpr("IF(id = 0, NULL, string(id % 50)) AS key")
    assert_same_rows(
        prefilter_by_keys(left_df, right_df, "key").dropna(),
        having_match(left_df, right_df, "key"),
    )
    candidates_df, excluded_df = (
        apply_bloom_filter(left_df, right_df, "key", how, words=1)
        for how in ("left_semi", "left_anti")
    )
    assert_same_rows(candidates_df.union(excluded_df), left_df)
    assert having_match(excluded_df, right_df, "key").isEmpty()
    result_df = transform_matching_rows(
        left_df, right_df, "key", lambda df: lacking_match(df, right_df, "key")
    )
    assert_same_rows(result_df, lacking_match(left_df, right_df, "key"))
