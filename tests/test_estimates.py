"""Tests that approximate aggregations stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.comparison import sorted_rows, sql_records
from vouchlens.plans import profiling, programme
from vouchlens.plans.profiling.values import JOIN_KEYS


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def normalized_source(referral: dict) -> str | None:
    return (
        referral["referral_source"] and referral["referral_source"].strip(" ").lower()
    )


def test_approximate_profile(spark, data_dir):
    assert sorted_rows(profiling.profile_approx(spark, data_dir)) == sorted(
        (
            row["table_name"],
            row["column_name"],
            row["total_rows"],
            row["null_count"],
            approx_count(row["distinct_count"]),
        )
        for row in sql_records("profile_catalog", data_dir)
    )


def test_hot_keys(spark, data_dir):
    hot_keys = {
        row[:3]: row[3:]
        for row in sorted_rows(profiling.hot_join_keys(spark, data_dir))
    }
    for table, key_columns in JOIN_KEYS.items():
        for column in key_columns:
            values = pq.read_table(f"{data_dir}/{table.name}.parquet")[
                column
            ].to_pylist()
            for value, count in Counter(value or "null" for value in values).items():
                key_stats = hot_keys.pop((table.name, column, value), None)
                if key_stats:
                    assert count >= 0.005 * len(values)
                    assert key_stats == (
                        len(values),
                        pytest.approx(count, abs=0.005 * len(values)),
                    )
                else:
                    assert count < 0.01 * len(values)
    assert not hot_keys


def test_payment_delay_quantiles(spark, data_dir):
    payment_times = defaultdict(list)
    delays = defaultdict(list)
    for row in sql_records("typed_payments", data_dir):
        if row["is_paid"] and row["transaction_id"] and row["transaction_at"]:
            payment_times[row["transaction_id"]].append(row["transaction_at"])
    for row in sql_records("typed_referrals", data_dir):
        if row["referral_at"] and row["transaction_id"] in payment_times:
            delay = min(payment_times[row["transaction_id"]]) - row["referral_at"]
            delays[normalized_source(row)].append(delay // timedelta(seconds=1))

    result = sorted_rows(programme.payment_delay_quantiles(spark, data_dir))
    assert {row[:2] for row in result} == {
        (source, p) for source in delays for p in (5, 25, 50, 75, 95, 99)
    }
    for source, percentile, count, delay in result:
        sorted_delays = sorted(delays[source])
        rank_tolerance = 1 + count / 100
        assert count == len(sorted_delays) and delay in sorted_delays
        assert (
            bisect_left(sorted_delays, delay) + 1 - rank_tolerance
            <= percentile * count / 100
            <= bisect_right(sorted_delays, delay) + rank_tolerance
        )


def test_referee_reach(spark, data_dir):
    phones = defaultdict(list)
    for row in sql_records("typed_referrals", data_dir):
        if row["referee_phone"] and row["referral_at"]:
            phones[
                normalized_source(row),
                row["referral_at"].year * 12 + row["referral_at"].month,
            ].append(row["referee_phone"])

    result = sorted_rows(programme.referee_reach(spark, data_dir))
    assert len(result) == len(phones)
    for source, month_start, count, *estimates in result:
        month = month_start.year * 12 + month_start.month
        assert count == len(phones[source, month])
        assert estimates == [
            approx_count(
                len(
                    {
                        phone
                        for lag in range(window_months)
                        for phone in phones.get((source, month - lag), [])
                    }
                )
            )
            for window_months in (1, 3, 120)
        ]
