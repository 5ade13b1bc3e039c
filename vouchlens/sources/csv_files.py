"""Read and write CSV exports and reports.

Readers and writers share one dialect (RFC 4180), so commas, quotes, backslashes, line breaks and leading or
trailing spaces survive a round trip. Nulls are represented as empty fields.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchlens.functions.text import quoted
from vouchlens.session import run_concurrently
from vouchlens.sources.catalog import Catalog, read_raw_catalog
from vouchlens.sources.filesystem import HadoopFileSystem, join
from vouchlens.sources.schema import EXPORT_TABLES, Table
from vouchlens.sources.scratch import scratch_folder

BYTE_ORDER_MARK = "\ufeff"

DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files aren't splittable (one task reads each file), so limit the size of output files.
MAX_ROWS_PER_FILE = 250_000
MIN_ROWS_PER_FILE = 10_000

# Staging exports are compressed. Gzip isn't splittable, but each file is small enough for a single task.
STAGING_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Matches a complete single-line record: each field is either fully quoted or contains no quotes.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_GLOB_ESCAPES = str.maketrans({character: "\\" + character for character in "\\*?[]{}"})


class ExportError(ValueError):
    """Raised when an export is missing a table or column."""


def write_csv(
    df: DataFrame,
    path: str,
    rows_per_file: int = MAX_ROWS_PER_FILE,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write CSV files with headers to a new directory. `options` are passed to the DataFrameWriter."""
    _writer(df, rows_per_file).options(**options or {}).csv(path)


def write_output(df: DataFrame, output_dir: str, name: str) -> None:
    """Write a job's CSV output to `output_dir/name`, overwriting only that subdirectory."""
    _writer(df, MAX_ROWS_PER_FILE).mode("overwrite").csv(join(output_dir, name))


def read_output(
    spark: SparkSession, output_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_output` with `schema`. Fails on a header mismatch or a malformed record."""
    reader = _reader(spark, multi_line=True).schema(schema)
    return reader.csv(join(output_dir, name), enforceSchema=False, mode="FAILFAST")


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = True
) -> DataFrame:
    """Read `columns` from a CSV file or directory as strings. Empty fields become null.

    Spark applies one file's header to all files by position. This function resolves columns against each file's
    own header, and files with the same header share a scan.

    An initial parallel pass collects the headers and detects files with multiline records. Those files aren't
    splittable, so each is parsed by one task and rebalanced right after the scan. Other files are split across
    tasks. If no value contains a line break, pass `multi_line=False` to limit that pass to the start of each file.
    """
    if not HadoopFileSystem(spark).exists(path):
        raise ExportError(f"The table at {path} is absent.")
    files_df = _describe_files(spark, path, multi_line)
    layouts = files_df.select("header", "spans_lines").distinct().collect()
    if not layouts:
        raise ExportError(f"The table at {path} has no header line.")

    scans = []
    for header_line, spans_lines in layouts:
        header = next(csv.reader([header_line.removeprefix(BYTE_ORDER_MARK)]))
        group_df = files_df.filter(
            (F.col("header") == header_line) & (F.col("spans_lines") == spans_lines)
        )
        missing_cols = [name for name in columns if name.lower() not in header]
        if missing_cols:
            raise ExportError(
                f"{unquote(group_df.first().file_path)} lacks the column(s) {', '.join(missing_cols)}."
            )
        # Spark needs explicit paths to read a subset of a directory, so list files only when layouts differ.
        paths = (
            [
                unquote(row.file_path).translate(_GLOB_ESCAPES)
                for row in group_df.collect()
            ]
            if layouts[1:]
            else path
        )
        positional_schema = ", ".join(
            f"field_{position} string" for position in range(len(header))
        )
        select_exprs = [
            f"nullif(field_{header.index(name.lower())}, '') AS {quoted(name)}"
            for name in columns
        ]
        df = (
            _reader(spark, spans_lines)
            .schema(positional_schema)
            .csv(paths)
            .selectExpr(*select_exprs)
        )
        scans.append(df.hint("rebalance") if spans_lines else df)
    return reduce(DataFrame.union, scans)


def read_export(
    spark: SparkSession,
    export_dir: str,
    tables: Sequence[Table] = EXPORT_TABLES,
    multi_line: bool = True,
) -> Catalog:
    """Read the tables of a CSV export into a catalog, with all columns as strings."""

    def read_table(table: Table) -> DataFrame:
        return read_csv(
            spark, join(export_dir, table.csv_name), list(table.columns), multi_line
        )

    return dict(zip(tables, run_concurrently(spark, read_table, tables)))


def write_export(
    spark: SparkSession,
    catalog: Catalog,
    export_dir: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write raw tables as a new export for `read_export`, split into enough files to use all cores."""

    def write_table(table: Table) -> None:
        rows_per_core = (
            catalog[table].count() // spark.sparkContext.defaultParallelism + 1
        )
        rows_per_file = min(max(rows_per_core, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE)
        write_csv(
            catalog[table], join(export_dir, table.csv_name), rows_per_file, options
        )

    run_concurrently(spark, write_table, catalog)


def export_as_csv(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = EXPORT_TABLES
) -> str:
    """Stage Parquet tables as an export for jobs that read CSV, and return the export path."""
    export_dir = scratch_folder(spark, "export")
    write_export(
        spark, read_raw_catalog(spark, data_dir, tables), export_dir, STAGING_OPTIONS
    )
    return export_dir


def _describe_files(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Return each non-blank file's `file_path`, lowercased `header` and multiline flag `spans_lines`."""
    line = F.col("value")
    is_first_split = F.col("_metadata.file_block_start") == 0
    lines_df = (
        spark.read.text(path)
        .filter(F.lit(multi_line) | is_first_split)
        .filter(F.trim(line) != "")
    )
    is_incomplete = (
        F.lit(multi_line) & line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN)
    )
    # The generated IDs depend on partitioning, but the resulting line order within a file doesn't.
    sort_key = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    flagged_df = lines_df.select(
        "_metadata.file_path",
        line,
        sort_key.alias("place"),
        is_incomplete.alias("is_broken"),
    )
    # Using collect_set makes Spark choose a hash-based aggregate instead of sorting all lines to find the first.
    return flagged_df.groupBy("file_path").agg(
        F.lower(F.min_by(line, "place")).alias("header"),
        F.array_max(F.collect_set("is_broken")).alias("spans_lines"),
    )


def _reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return spark.read.options(**DIALECT, multiLine=multi_line)


def _writer(df: DataFrame, rows_per_file: int) -> DataFrameWriter:
    return df.write.options(**DIALECT, maxRecordsPerFile=rows_per_file)
