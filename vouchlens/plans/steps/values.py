"""Steps that cast, rename and localize raw string columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions import text
from vouchlens.functions.parsing import read_flag, read_integer, read_number, read_time
from vouchlens.operators.conform import (
    ColumnParser,
    convert_to_local_time,
    conform_table,
)
from vouchlens.operators.frames import unpivot_tables, union_all
from vouchlens.plans.report.enrich import PAYMENT_LABELS
from vouchlens.sources.catalog import read_raw_table, read_typed_table
from vouchlens.sources.schema import (
    EXPORT_TABLES,
    LEAD_LOGS,
    PAYMENTS,
    REFERRALS,
    STATUSES,
    ColumnKind,
    Table,
)

# Raw columns that are converted to title case in the report.
TITLE_CASE_COLUMNS = {
    REFERRALS: ("referee_name", "referral_source"),
    LEAD_LOGS: ("source_category",),
    PAYMENTS: PAYMENT_LABELS,
    STATUSES: ("description",),
}


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw value in the integer columns with the integer the report parses from it."""
    return _count_value_variants(
        spark, data_dir, _columns_of(ColumnKind.INTEGER), read_integer
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw value in the integer columns with the double the profiling job parses from it."""
    return _count_value_variants(
        spark,
        data_dir,
        _columns_of(ColumnKind.INTEGER),
        lambda name: read_number(name, "double"),
    )


def cast_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw value in the boolean columns with its parsed boolean."""
    return _count_value_variants(
        spark, data_dir, _columns_of(ColumnKind.FLAG), read_flag
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw value in the timestamp columns with its parsed timestamp."""
    return _count_value_variants(
        spark, data_dir, _columns_of(ColumnKind.TIME), read_time
    )


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw label or name in `TITLE_CASE_COLUMNS` with its title-cased form."""
    return _count_value_variants(spark, data_dir, TITLE_CASE_COLUMNS, text.title_case)


def default_to_string(
    spark: SparkSession, data_dir: str, table: Table = REFERRALS
) -> DataFrame:
    """Return a table's string columns, with missing values as null."""
    return read_typed_table(spark, data_dir, table).select(
        *table.columns_of(ColumnKind.TEXT)
    )


def project_rename(
    spark: SparkSession, data_dir: str, table: Table = LEAD_LOGS
) -> DataFrame:
    """Cast a table's columns and rename them to avoid name collisions in joins."""
    return conform_table(read_raw_table(spark, data_dir, table), table)


def localize_own_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead, expiry and payment timestamp with its row's time zone and the local time in that zone."""
    return union_all(
        convert_to_local_time(
            read_typed_table(spark, data_dir, table), table
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS key_value",
            "instant",
            "zone AS zone_name",
            f"{table.local_time} AS local_time",
        )
        for table in EXPORT_TABLES
        if table.local_time
    )


def _columns_of(kind: ColumnKind) -> dict[Table, list[str]]:
    return {
        table: table.columns_of(kind)
        for table in EXPORT_TABLES
        if table.columns_of(kind)
    }


def _count_value_variants(
    spark: SparkSession,
    data_dir: str,
    columns_by_table: Mapping[Table, Sequence[str]],
    parser: ColumnParser,
) -> DataFrame:
    raw_dfs = {
        table.name: read_raw_table(spark, data_dir, table).select(*names)
        for table, names in columns_by_table.items()
    }
    return (
        unpivot_tables(raw_dfs)
        .groupBy("table_name", "column_name", text.non_empty("value").alias("written"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("read_as", parser("written"))
    )
