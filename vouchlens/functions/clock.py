"""Timestamp arithmetic and time zone conversion.

Absolute times are TIMESTAMP and local times are TIMESTAMP_NTZ. Casting between the two depends on the
session time zone, so these helpers use epoch offsets instead and return the same result on any host.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.text import quoted

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# IANA names that Spark resolves although the JVM doesn't list them.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


@cache
def zone_names() -> tuple[str, ...]:
    """Return the IANA time zones supported by the JVM. Python's tz database may be a different version."""
    java = SparkSession.active()._jvm.java
    jvm_zones = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    return tuple(
        sorted(
            {
                *_UNLISTED_ZONES,
                *(name for name in jvm_zones if not name.startswith("SystemV/")),
            }
        )
    )


def valid_timezone_or_null(column_name: str) -> Column:
    """Return the column value if it exactly matches an IANA time zone name, otherwise null."""
    # Written as SQL because Column.isin would make a JVM call for each of roughly 600 names.
    zone_literals = ", ".join(f"'{name}'" for name in zone_names())
    return F.expr(
        f"CASE WHEN {quoted(column_name)} IN ({zone_literals}) THEN {quoted(column_name)} END"
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def to_local_ntz(timestamp: Column | str, zone: Column) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in `zone`. The zone must be valid or null; a null zone returns null."""
    return to_utc_ntz(F.from_utc_timestamp(timestamp, zone))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.to_date(to_utc_ntz(timestamp))


def month_start(local_time: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ or date to the first day of its month."""
    return F.trunc(F.to_date(local_time), "month")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days between two local timestamps; negative if `end` is on an earlier date."""
    return F.datediff(F.to_date(end), F.to_date(start))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_to_units(micros: Column, unit: int) -> Column:
    """Convert a duration to whole units using integer floor division, so negative values also round down."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return the datetime as a TIMESTAMP_NTZ literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat()}'")


def timestamp_literal(dt: datetime) -> Column:
    """Return the datetime as a TIMESTAMP_LTZ literal."""
    return F.expr(f"TIMESTAMP_LTZ '{to_naive_utc(dt).isoformat()}Z'")
