"""Data quality checks on join keys: uniqueness, join coverage and ties for the latest row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import valid_timezone_or_null, to_local_ntz
from vouchlens.functions.logic import coalesce_zero
from vouchlens.functions.parsing import read_time
from vouchlens.functions.text import present
from vouchlens.operators.conform import COLUMN_PARSERS
from vouchlens.operators.frames import (
    explode_rows,
    literal_rows,
    alias_columns,
    union_all,
)
from vouchlens.operators.ranking import latest_per_key
from vouchlens.plans.report.enrich import LOOKUP_SPECS
from vouchlens.plans.report.history import ORDERING_TIME_COLUMNS
from vouchlens.sources.catalog import read_raw_catalog
from vouchlens.sources.schema import REFERRALS, REWARD_LOGS, Table


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate keys in each table, and how many of them have conflicting rows."""
    return union_all(
        _compute_key_uniqueness(raw_df, table)
        for table, raw_df in read_raw_catalog(spark, data_dir).items()
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched referrals and unreferenced lookup keys for each of the report's six joins.

    Keys from both sides are unioned and counted in one aggregation, which avoids joining the tables.
    """
    catalog = read_raw_catalog(spark, data_dir)
    referral_keys = catalog[REFERRALS].select(
        explode_rows(
            {
                "link": F.lit(spec.name),
                # Fall back to the raw value so that an unparseable key counts as unmatched rather than missing.
                "key": F.coalesce(
                    _normalised_key(REFERRALS, spec.via), present(spec.via)
                ),
                "is_referral": spec.applies(),
            }
            for spec in LOOKUP_SPECS
        )
    )
    lookup_keys = union_all(
        catalog[spec.table].select(
            *alias_columns(
                link=F.lit(spec.name),
                key=_normalised_key(spec.table, spec.table.key),
                is_referral=F.lit(False),
            )
        )
        for spec in LOOKUP_SPECS
    )
    key_stats = (
        union_all(
            [referral_keys.filter("is_referral"), lookup_keys.filter("key IS NOT NULL")]
        )
        .groupBy("link", "key")
        .agg(
            *alias_columns(
                referrals=F.count_if("is_referral"),
                is_offered=~F.bool_and("is_referral"),
            )
        )
    )
    coverage = key_stats.groupBy("link").agg(
        *alias_columns(
            referral_count=F.sum("referrals"),
            missing_count=F.expr("sum(referrals) FILTER (WHERE key IS NULL)"),
            matched_count=F.expr("sum(referrals) FILTER (WHERE is_offered)"),
            unmatched_count=F.expr(
                "sum(referrals) FILTER (WHERE key IS NOT NULL AND NOT is_offered)"
            ),
            orphan_keys=F.expr("count_if(referrals = 0)"),
        )
    )
    lookup_names = literal_rows(
        spark, [(spec.name,) for spec in LOOKUP_SPECS], "link string"
    )
    return lookup_names.join(coverage, "link", "left").fillna(0)


def latest_row_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose latest history row depends on the tie-breaker, and flag those whose tied rows conflict."""
    return union_all(
        _find_latest_row_ties(raw_df, table)
        for table, raw_df in read_raw_catalog(
            spark, data_dir, ORDERING_TIME_COLUMNS
        ).items()
    )


def _compute_key_uniqueness(raw_df: DataFrame, table: Table) -> DataFrame:
    hashed_rows = raw_df.select(
        *alias_columns(
            key=present(table.key), content=_row_hash(table, ignored=["id", table.key])
        )
    )
    key_stats = hashed_rows.groupBy("key").agg(
        *alias_columns(rows=F.count("*"), conflicting=_has_multiple_values("content"))
    )
    return key_stats.agg(
        *alias_columns(
            table_name=F.lit(table.name),
            key_column=F.lit(table.key),
            row_count=coalesce_zero(F.sum("rows")),
            missing_rows=coalesce_zero(F.expr("sum(rows) FILTER (WHERE key IS NULL)")),
            distinct_keys=F.count("key"),
            repeated_keys=F.expr("count(key) FILTER (WHERE rows > 1)"),
            conflicting_keys=F.expr("count(key) FILTER (WHERE conflicting)"),
            max_rows_per_key=coalesce_zero(
                F.expr("max(rows) FILTER (WHERE key IS NOT NULL)")
            ),
        )
    )


def _find_latest_row_ties(raw_df: DataFrame, table: Table) -> DataFrame:
    ordering_time = read_time(ORDERING_TIME_COLUMNS[table])
    hashed_rows = raw_df.filter(F.col(table.key) != "").select(
        "id",
        F.col(table.key).alias("key_value"),
        (
            to_local_ntz(ordering_time, valid_timezone_or_null(table.zone))
            if table.zone
            else ordering_time
        ).alias("time"),
        _row_hash(table, ignored=["id", table.key, ORDERING_TIME_COLUMNS[table]]).alias(
            "content"
        ),
    )
    # Only the reward log contains duplicate ids, so only it needs deduplicating.
    distinct_rows = hashed_rows.distinct() if table is REWARD_LOGS else hashed_rows
    timestamp_stats = distinct_rows.groupBy("key_value", "time").agg(
        *alias_columns(
            tied_rows=F.count("*"),
            chosen_id=F.max("id"),
            conflicting=_has_multiple_values("content"),
        )
    )
    return (
        latest_per_key(timestamp_stats, ["key_value"], ["time"])
        .filter("tied_rows > 1")
        .select(
            F.lit(table.name).alias("table_name"),
            "key_value",
            "tied_rows",
            "chosen_id",
            "conflicting",
        )
    )


def _normalised_key(table: Table, column_name: str) -> Column:
    """Parse a key by its column kind so that `2.0` matches `2`. Missing or unparseable keys become null."""
    return COLUMN_PARSERS[table.columns[column_name]](column_name).cast("string")


def _row_hash(table: Table, ignored: Iterable[str]) -> Column:
    """Return a 64-bit hash of the raw columns not in `ignored`, treating nulls as empty strings.

    Rows are only compared within a key, so it is safe to shuffle the hash instead of the full row.
    """
    return F.xxhash64(
        *[F.coalesce(name, F.lit("")) for name in table.columns if name not in ignored]
    )


def _has_multiple_values(column_name: str) -> Column:
    """Return an aggregate that is true if a group has multiple distinct values. Cheaper than a distinct count."""
    return F.min(column_name) != F.max(column_name)
