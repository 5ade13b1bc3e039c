"""Checks for late-arriving data and for time zone issues that change validation results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    WEEK,
    micros_between,
    floor_to_units,
)
from vouchlens.functions.logic import first_true_name
from vouchlens.functions.text import normalize_club
from vouchlens.operators.frames import alias_columns, union_all
from vouchlens.operators.lookup import matched
from vouchlens.operators.running import greatest_before, running
from vouchlens.plans.report.enrich import load_referrals_with_lookups
from vouchlens.sources.catalog import read_typed_table
from vouchlens.sources.schema import LEAD_LOGS, MEMBER_LOGS, PAYMENTS, REWARD_LOGS

# The club name column of each table that also records the club's time zone.
CLUB_COLUMNS = {
    MEMBER_LOGS: "homeclub",
    LEAD_LOGS: "preferred_location",
    PAYMENTS: "transaction_location",
}

# Lateness bands and their inclusive upper bounds.
LATENESS_BANDS = {
    "on_time": 0,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": WEEK,
}


def club_zone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time zones recorded for a club that differ from its most frequent time zone."""
    club_zones = union_all(
        read_typed_table(spark, data_dir, table).select(
            *alias_columns(
                club=normalize_club(club_column), zone_name=F.col(table.zone)
            )
        )
        for table, club_column in CLUB_COLUMNS.items()
    )
    zone_counts = (
        club_zones.dropna()
        .groupBy("club", "zone_name")
        .agg(F.count("*").alias("row_count"))
    )
    club_stats = zone_counts.groupBy("club").agg(
        F.min_by("zone_name", F.struct(-F.col("row_count"), "zone_name")).alias(
            "usual_zone"
        ),
        F.sum("row_count").alias("club_rows"),
    )
    conflicts = matched(zone_counts, club_stats, "club").filter(
        "zone_name != usual_zone"
    )
    return conflicts.select("club", "zone_name", "usual_zone", "row_count", "club_rows")


def clock_order_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose order relative to their referral differs between UTC and local time.

    This can happen across two time zones, or within one when daylight saving time ends.
    """
    local_gap = micros_between(
        F.from_utc_timestamp("referral_at", F.col("referrer_zone")),
        F.from_utc_timestamp("transaction_instant", F.col("transaction_zone")),
    )
    gaps = load_referrals_with_lookups(spark, data_dir, PAYMENTS, MEMBER_LOGS).select(
        "referral_id",
        "transaction_id",
        "referrer_zone",
        "transaction_zone",
        *alias_columns(
            true_gap_ms=floor_to_units(
                micros_between("referral_at", "transaction_instant"), MILLISECOND
            ),
            local_gap_ms=floor_to_units(local_gap, MILLISECOND),
        ),
    )
    return gaps.filter("sign(true_gap_ms) != sign(local_gap_ms)")


def log_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late log rows arrive, which determines the watermark delay for incremental and streaming runs.

    A row's lateness is how far its event time lags the maximum event time of the rows that arrived before it.
    """
    logs = {
        REWARD_LOGS.name: read_typed_table(spark, data_dir, REWARD_LOGS)
        .select("id", "created_at")
        .distinct(),
        LEAD_LOGS.name: read_typed_table(spark, data_dir, LEAD_LOGS).select(
            "id", "created_at"
        ),
    }
    events = union_all(
        log.dropna().withColumn("table_name", F.lit(name)) for name, log in logs.items()
    )
    with_max = running(
        events, ["table_name"], ["id"], {"latest_seen": greatest_before("created_at")}
    )
    with_lateness = with_max.withColumn(
        "lateness", F.greatest(micros_between("created_at", "latest_seen"), F.lit(0))
    )
    bands = {name: F.col("lateness") <= limit for name, limit in LATENESS_BANDS.items()}
    return with_lateness.groupBy(
        "table_name", first_true_name(bands, otherwise="longer").alias("band")
    ).agg(
        *alias_columns(
            row_count=F.count("*"),
            max_late_seconds=floor_to_units(F.max("lateness"), SECOND),
        )
    )
