"""Incremental sessionization, where new events can extend or merge existing sessions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchlens.functions.clock import DAY, micros_between, floor_to_units
from vouchlens.operators.frames import alias_columns


def aggregate_event_spans(
    events: DataFrame,
    key: str,
    time_col: str,
    gap_micros: int,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events into spans (`first_at`, `last_at` and the counts), one per key and `gap_micros` time bucket.

    Events in one bucket always belong to the same session, so this is lossless. Regardless of its event count,
    a key's number of spans is bounded by the length of its history divided by the gap.
    """
    time_bucket = floor_to_units(F.unix_micros(time_col), gap_micros).alias("_period")
    spans = events.groupBy(key, time_bucket).agg(
        *alias_columns(first_at=F.min(time_col), last_at=F.max(time_col), **counts)
    )
    return spans.drop("_period")


def find_affected_sessions(
    sessions: DataFrame, spans: DataFrame, key: str, gap_micros: int
) -> DataFrame:
    """Return the distinct `sessions` that overlap or are within `gap_micros` of a span with the same key.

    The join is on key and day, which avoids sorting a key's long history or pairing it with every span.
    """

    def explode_by_day(df: DataFrame, margin_micros: int) -> DataFrame:
        padded = df.withColumns(
            {
                "_from": F.unix_micros("first_at") - margin_micros,
                "_to": F.unix_micros("last_at") + margin_micros,
            }
        )
        days = F.sequence(
            floor_to_units(F.col("_from"), DAY), floor_to_units(F.col("_to"), DAY)
        )
        return padded.withColumn("_day", F.explode(days))

    overlaps = F.expr(
        f"old.{key} = new.{key} AND old._day = new._day AND old._from <= new._to AND new._from <= old._to"
    )
    affected = (
        explode_by_day(sessions, 0)
        .alias("old")
        .join(explode_by_day(spans, gap_micros).alias("new"), overlaps, "left_semi")
    )
    return affected.select(sessions.columns).distinct()


def merge_spans(spans: DataFrame, key: str, gap_micros: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap_micros` apart, and sum their counts.

    A session is also a span, so stored sessions can be merged with the spans of new events.
    """
    count_cols = [
        name for name in spans.columns if name not in (key, "first_at", "last_at")
    ]
    window = Window.partitionBy(key).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = spans.withColumn(
        "_opens", micros_between(max_previous_end, "first_at") > gap_micros
    )
    with_session_ids = with_start_flags.withColumn(
        "_session", F.count_if("_opens").over(window)
    )
    totals = {name: F.sum(name) for name in count_cols}
    sessions = with_session_ids.groupBy(key, "_session").agg(
        *alias_columns(first_at=F.min("first_at"), last_at=F.max("last_at"), **totals)
    )
    return sessions.drop("_session")
