"""Tests comparing as-of joins and sessionization with brute-force or hand-computed results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from vouchlens.operators.as_of import join_as_of
from vouchlens.operators.frames import literal_rows, union_all
from vouchlens.operators.lookup import ROWS_PER_SALT_SETTING
from vouchlens.operators.sessions import aggregate_event_spans, merge_spans


@pytest.fixture(
    params=[1, 7, 10_000], ids=["every row a slice", "small slices", "no slices"]
)
def session(request, session_with):
    return session_with({ROWS_PER_SALT_SETTING: request.param})


def test_as_of_join_finds_previous_and_following_records(session):
    rng = random.Random(4)
    probes = [(f"p{n:03}", rng.choice("aabc"), rng.randrange(30)) for n in range(120)]
    facts = [(rng.choice("aabd"), rng.randrange(5, 25), n) for n in range(120)]
    result_df = join_as_of(
        literal_rows(session, probes, "probe string, key string, at int"),
        literal_rows(session, facts, "key string, at int, id int"),
        "key",
        "at",
        "probe",
        fact_order=["id"],
    )

    expected = []
    for probe_id, join_key, probe_time in probes:
        previous_ids = [
            fact[2]
            for fact in sorted(facts)
            if fact[0] == join_key and fact[1] <= probe_time
        ]
        following_ids = [
            fact[2]
            for fact in sorted(facts)
            if fact[0] == join_key and fact[1] > probe_time
        ]
        expected.append(
            (
                probe_id,
                [None, *previous_ids][-1],
                [*following_ids, None][0],
                len(following_ids),
            )
        )
    assert (
        sorted_rows(
            result_df.select(
                "probe", "previous.id", "following.id", "later_count"
            ).toDF(*"abcd")
        )
        == expected
    )


def test_late_event_merges_sessions_only_when_within_max_gap_of_both(spark):
    def create_spans_df(*seconds):
        events_df = literal_rows(
            spark, [("k", second) for second in seconds], "key string, second int"
        )
        timestamped_df = events_df.withColumn("at", F.timestamp_seconds("second"))
        return aggregate_event_spans(
            timestamped_df, "key", "at", 10_000_000, {"events": F.count("*")}
        )

    def collect_sessions(sessions_df):
        return sorted_rows(
            sessions_df.select(
                F.unix_seconds("first_at"), F.unix_seconds("last_at"), "events"
            )
        )

    existing_df = merge_spans(create_spans_df(-5, 5, 25, 46), "key", 10_000_000)
    assert collect_sessions(existing_df) == [(-5, 5, 2), (25, 25, 1), (46, 46, 1)]
    assert collect_sessions(
        merge_spans(
            union_all([existing_df, create_spans_df(0, 15, 35)]), "key", 10_000_000
        )
    ) == [(-5, 35, 6), (46, 46, 1)]
