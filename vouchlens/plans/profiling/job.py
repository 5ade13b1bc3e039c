"""Profile every column of an export: data type, row count, null count, distinct count and value range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vouchlens.functions.numbers import read_exact_number
from vouchlens.functions.text import present
from vouchlens.operators.conform import conform
from vouchlens.operators.profile import estimate_profile, profile_tables
from vouchlens.sources.catalog import Catalog, read_raw_catalog
from vouchlens.sources.csv_files import (
    export_as_csv,
    read_export,
    read_output,
    write_output,
)
from vouchlens.sources.filesystem import join
from vouchlens.sources.schema import ColumnKind

PROFILE_FOLDER = "profile"

# Column names and types of the profile output, in order.
PROFILE_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "data_type": "string",
    "total_rows": "bigint",
    "null_count": "bigint",
    "distinct_count": "bigint",
    "min_value": "string",
    "max_value": "string",
}
PROFILE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PROFILE_COLUMNS.items()
)


def cast_for_profiling(catalog: Catalog) -> dict[str, DataFrame]:
    """Cast raw tables, keeping full numeric precision and treating the string `null` as missing in every column."""
    typed_tables = {}
    for table, raw_df in catalog.items():
        parsers = dict.fromkeys(table.columns_of(ColumnKind.INTEGER), read_exact_number)
        parsers.update(dict.fromkeys(table.columns_of(ColumnKind.TEXT), present))
        typed_tables[table.name] = conform(raw_df, table, readers=parsers)
    return typed_tables


def build_profile(catalog: Catalog) -> DataFrame:
    """Build an exact profile of the raw tables as a single lazy plan."""
    return profile_tables(cast_for_profiling(catalog))


def run_profile(
    spark: SparkSession, input_dir: str, output_dir: str, multi_line: bool = True
) -> DataFrame:
    """Profile the CSV export in `input_dir`, overwrite `<output_dir>/profile`, and return the written rows."""
    write_profile(
        build_profile(read_export(spark, input_dir, multi_line=multi_line)), output_dir
    )
    return read_profile(spark, output_dir)


def write_profile(profile: DataFrame, output_dir: str) -> None:
    """Write a profile, which has just one row per column, as a single CSV file in table and column order."""
    sorted_profile = profile.repartition(1).sortWithinPartitions(
        "table_no", "column_no"
    )
    write_output(sorted_profile.select(*PROFILE_COLUMNS), output_dir, PROFILE_FOLDER)


def read_profile(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a saved profile using `PROFILE_SCHEMA`."""
    return read_output(spark, output_dir, PROFILE_FOLDER, PROFILE_SCHEMA)


def profile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables to CSV and run the full profiling job on the export."""
    export_dir = export_as_csv(spark, data_dir)
    return run_profile(spark, export_dir, join(export_dir, "output"))


def profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a low-cost profile for very large exports, using approximate distinct counts."""
    return estimate_profile(
        cast_for_profiling(read_raw_catalog(spark, data_dir))
    ).select(
        "table_name", "column_name", "total_rows", "null_count", "distinct_estimate"
    )


def profile_typed_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = ("lineitem", "orders", "events"),
) -> DataFrame:
    """Profile arbitrary typed Parquet tables, reporting ranges as numbers and timestamps."""
    tables = {
        name: spark.read.parquet(join(data_dir, f"{name}.parquet"))
        for name in table_names
    }
    return profile_tables(tables).select(
        "table_name",
        "column_name",
        "column_no",
        "data_type",
        "total_rows",
        "null_count",
        "distinct_count",
        "min_number",
        "max_number",
        "min_time",
        "max_time",
    )
