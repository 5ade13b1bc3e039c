"""Tests for parsing, text normalization and time zone functions. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.comparison import rows_by_key
from vouchlens.functions import clock, parsing, text
from vouchlens.functions.logic import first_true_name, concat_true_names
from vouchlens.operators.frames import literal_rows

PARSING_CASES = {
    parsing.read_time: {
        "2024-05-01": datetime(2024, 5, 1),
        " 2024-05-01 09:30:00 ": datetime(2024, 5, 1, 9, 30),
        "2024-05-01T09:30:00.25Z": datetime(2024, 5, 1, 9, 30, 0, 250_000),
        "2024-05-01T02:00:00+07:00": datetime(2024, 4, 30, 19),
        "2024-05-01 02:00:00.000001-03:30": datetime(2024, 5, 1, 5, 30, 0, 1),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            [
                "2024",
                "2024-5-1",
                "2024-02-30",
                "0000-00-00",
                "2024-05-01Z",
                "2024-05-01T09:30",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-05-01T24:00:00",
                "2024-05-01T09:30:00.1234567",
                "\t2024-05-01",
                "2024-05-01\n",
            ]
        ),
    },
    parsing.read_integer: {
        " 7 ": 7,
        "+007": 7,
        "3.9": 3,
        "-3.9": -3,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "7 days", "#2", "1e3", ".5", "٣", "7\n"]),
    },
    parsing.read_leading_integer: {
        "7 days": 7,
        "  -2x": -2,
        "3.5": 3,
        "free 7": None,
        "99999999999 days": None,
    },
    parsing.read_number: {"3.50": 3.5, " -2 ": -2, "NaN": None, "1e3": None},
    parsing.read_serial: {
        " 2.0 ": 2,
        "7.9": 7,
        "9007199254740993.0": 2**53 + 1,
        str(2**63): None,
        "1e3": None,
    },
    parsing.read_flag: {
        "TRUE": True,
        " y ": True,
        "1": True,
        "No": False,
        "f": False,
        "2": None,
        "\ty": None,
    },
    text.present: {" ": " ", "NULL": "NULL", "null ": "null "},
}


def evaluate(spark, values, build_expr):
    df = literal_rows(spark, [(value,) for value in values], "`odd.name` string")
    result_df = df.select(
        F.col("`odd.name`").alias("input"), build_expr("odd.name").alias("output")
    )
    return {key: row["output"] for key, row in rows_by_key(result_df, "input").items()}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("reader", PARSING_CASES, ids=lambda reader: reader.__name__)
def test_readers_parse_valid_input_and_return_null_otherwise(
    session_with, reader, ansi
):
    expected = {**PARSING_CASES[reader], None: None, "": None, "null": None}
    assert (
        evaluate(session_with({"spark.sql.ansi.enabled": ansi}), expected, reader)
        == expected
    )


def test_title_case_splits_words_only_on_spaces(spark):
    expected = {
        "DORU-MEL PARK": "Doru-mel Park",
        " éLO  жИЛ ": " Élo  Жил ",
        "8EF o'NEIL": "8ef O'neil",
    }
    assert (
        evaluate(spark, expected, lambda name: text.title_case(text.column(name)))
        == expected
    )


def test_normalize_name_lowercases_and_collapses_spaces_but_not_tabs(spark):
    expected = {"  ÅSA   Lee ": "åsa lee", "a\t\tb": "a\t\tb"}
    assert (
        evaluate(spark, expected, lambda name: text.normalize_name(text.column(name)))
        == expected
    )


def test_local_time_conversion_requires_exact_timezone_name(spark):
    timestamp = clock.timestamp_literal(datetime(2024, 1, 1, 12))
    expected = {
        "Asia/Jakarta": datetime(2024, 1, 1, 19),
        "Australia/Adelaide": datetime(2024, 1, 1, 22, 30),
        "UTC": datetime(2024, 1, 1, 12),
        **dict.fromkeys(
            [None, "null", "Asia/Jakrta", "asia/jakarta", " UTC", "+07:00", "PST"]
        ),
    }
    assert (
        evaluate(
            spark,
            expected,
            lambda name: clock.to_local_ntz(
                timestamp, clock.valid_timezone_or_null(name)
            ),
        )
        == expected
    )


def test_to_local_ntz_supports_every_valid_timezone(spark):
    timestamp = clock.timestamp_literal(datetime(2024, 1, 1))
    local_times = evaluate(
        spark,
        clock.zone_names(),
        lambda name: clock.to_local_ntz(timestamp, clock.valid_timezone_or_null(name)),
    )
    assert None not in local_times.values()


def test_to_utc_ntz_handles_dst_overlap_in_session_timezone(spark):
    expected = {
        f"2024-11-03T0{hour}:00:00Z": datetime(2024, 11, 3, hour)
        for hour in range(3, 7)
    }
    assert (
        evaluate(
            spark, expected, lambda name: clock.to_utc_ntz(parsing.read_time(name))
        )
        == expected
    )


def test_utc_date_ignores_session_timezone(spark):
    expected = {
        "2024-05-01T00:10:00Z": date(2024, 5, 1),
        "2024-05-01T06:59:00+07:00": date(2024, 4, 30),
    }
    assert (
        evaluate(spark, expected, lambda name: clock.utc_date(parsing.read_time(name)))
        == expected
    )


def test_floor_to_units_rounds_toward_negative_infinity(spark):
    expected = {"1999": 1, "0": 0, "-1": -1, "-1000": -1, "-1001": -2}
    assert (
        evaluate(
            spark,
            expected,
            lambda name: clock.floor_to_units(parsing.read_integer(name), 1000),
        )
        == expected
    )


def test_to_naive_utc_converts_timezone_aware_datetime():
    aware_datetime = datetime(2024, 7, 15, 7, tzinfo=timezone(timedelta(hours=7)))
    assert (
        clock.to_naive_utc(aware_datetime)
        == clock.to_naive_utc(datetime(2024, 7, 15))
        == datetime(2024, 7, 15)
    )


def test_true_name_helpers_treat_null_conditions_as_false(spark):
    unmet_conditions = {"a": F.lit(None).cast("boolean"), "b": F.lit(False)}
    mixed_conditions = {**unmet_conditions, "d": F.lit(True), "c": F.lit(True)}
    name_exprs = [
        first_true_name(mixed_conditions),
        concat_true_names(mixed_conditions),
    ]
    name_exprs += [
        first_true_name(unmet_conditions, "x"),
        concat_true_names(unmet_conditions),
    ]
    assert tuple(spark.range(1).select(*name_exprs).first()) == ("d", "d,c", "x", None)
