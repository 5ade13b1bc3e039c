"""Individual profiling metrics, each computed without unnecessary work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.operators.frames import alias_columns, union_all
from vouchlens.operators.profile import summarize_tables
from vouchlens.plans.profiling.job import (
    PROFILE_COLUMNS,
    build_profile,
    cast_for_profiling,
)
from vouchlens.sources.catalog import read_raw_catalog
from vouchlens.sources.schema import EXPORT_TABLES, REFERRALS, ColumnKind, Table


def profile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table, including duplicates."""
    return union_all(
        raw_df.agg(
            *alias_columns(table_name=F.lit(table.name), total_rows=F.count("*"))
        )
        for table, raw_df in read_raw_catalog(spark, data_dir).items()
    )


def profile_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing or unparseable values in each column."""
    summary_df = summarize_tables(cast_for_profiling(read_raw_catalog(spark, data_dir)))
    return summary_df.select("table_name", "column_name", "null_count")


def profile_data_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and the number of values successfully cast to it."""
    summary_df = summarize_tables(cast_for_profiling(read_raw_catalog(spark, data_dir)))
    return summary_df.selectExpr(
        "table_name",
        "column_name",
        "data_type",
        "total_rows - null_count AS typed_count",
    )


def profile_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each column after casting."""
    return build_profile(read_raw_catalog(spark, data_dir)).select(
        "table_name", "column_name", "distinct_count"
    )


def profile_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of each numeric, timestamp and boolean column."""
    typed_dfs = cast_for_profiling(read_raw_catalog(spark, data_dir))
    non_text_dfs = {
        table.name: typed_dfs[table.name].drop(*table.columns_of(ColumnKind.TEXT))
        for table in EXPORT_TABLES
    }
    return summarize_tables(non_text_dfs).select(
        "table_name", "column_name", "min_value", "max_value"
    )


def profile_table(
    spark: SparkSession, data_dir: str, table: Table = REFERRALS
) -> DataFrame:
    """Return the full profile of one table, in column order."""
    return (
        build_profile(read_raw_catalog(spark, data_dir, [table]))
        .orderBy("column_no")
        .select(*PROFILE_COLUMNS)
    )


def profile_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of all seven stored tables, ordered by table and then column position."""
    profile_df = build_profile(read_raw_catalog(spark, data_dir))
    return profile_df.orderBy("table_no", "column_no").select(*PROFILE_COLUMNS)
