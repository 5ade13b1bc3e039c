"""Read and write tables in a data directory with one Parquet file or subdirectory per table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from vouchlens.operators.conform import COLUMN_PARSERS, conform
from vouchlens.session import run_concurrently
from vouchlens.sources.filesystem import HadoopFileSystem, join
from vouchlens.sources.schema import EXPORT_TABLES, ColumnKind, Table

# Raw DataFrames keyed by table definition. Jobs accept a catalog loaded from either CSV or Parquet.
Catalog = Mapping[Table, DataFrame]


def read_raw_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its raw schema, without parsing or cleaning."""
    return spark.read.schema(table.raw_schema).parquet(_path(data_dir, table))


def read_raw_catalog(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = EXPORT_TABLES
) -> Catalog:
    """Read raw tables into a catalog. Defaults to the seven export tables."""
    return {table: read_raw_table(spark, data_dir, table) for table in tables}


def list_existing_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> list[Table]:
    """Return the subset of `tables` that exist in `data_dir`."""
    return [
        table
        for table in tables
        if HadoopFileSystem(spark).exists(_path(data_dir, table))
    ]


def read_typed_table(
    spark: SparkSession, data_dir: str, table: Table, keep_null_text: bool = False
) -> DataFrame:
    """Read a table and parse its columns to their declared types. Missing and unparseable values become null."""
    return conform(read_raw_table(spark, data_dir, table), table, keep_null_text)


def write_raw_tables(spark: SparkSession, catalog: Catalog, data_dir: str) -> None:
    """Write tables loaded from CSV as new Parquet tables for `read_raw_table`. Only serial columns are cast."""

    def write_table(table: Table) -> None:
        serial_cols = {
            name: COLUMN_PARSERS[ColumnKind.SERIAL](name)
            for name in table.columns_of(ColumnKind.SERIAL)
        }
        catalog[table].withColumns(serial_cols).write.parquet(_path(data_dir, table))

    run_concurrently(spark, write_table, catalog)


def _path(data_dir: str, table: Table) -> str:
    return join(data_dir, f"{table.name}.parquet")
