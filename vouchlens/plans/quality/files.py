"""Parse and validate payment files from the clubs' point-of-sale systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.logic import first_true_name
from vouchlens.operators.frames import alias_columns
from vouchlens.sources.catalog import read_raw_table
from vouchlens.sources.filesystem import join
from vouchlens.sources.schema import PAYMENT_FILES, PAYMENTS
from vouchlens.sources.scratch import scratch_folder
from vouchlens.sources.stored_table import StoredTable
from vouchlens.sources.till_files import (
    find_missing_columns,
    parse_payment_records,
    split_files,
)


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all payment files into one table of string-typed payment columns, regardless of header layout."""
    records = parse_payment_records(read_raw_table(spark, data_dir, PAYMENT_FILES))
    return records.select("file_name", "record_no", *PAYMENTS.columns)


def quarantined_lines(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of raw lines with too few or too many fields. Re-auditing a file replaces its lines."""
    schema = "file_name string, record_no int, line string, surplus_fields int"
    return StoredTable(
        spark, join(output_dir, "quarantined_lines"), schema, ["file_name"]
    )


def audit_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Return one audit row per file, and write lines with the wrong field count to `quarantined_lines`."""
    malformed = parse_payment_records(files).filter("surplus_fields != 0")
    quarantined_lines(files.sparkSession, output_dir).replace_keys(
        files.select("file_name"), malformed
    )

    field_count_diffs = F.transform(
        "lines", lambda line: F.size(F.split(line, ",")) - F.size("header")
    )
    file_stats = (
        split_files(files)
        .withColumn("surplus", field_count_diffs)
        .select(
            "file_name",
            "header",
            *alias_columns(
                record_count=F.size("surplus").cast("bigint"),
                short_count=F.size(F.filter("surplus", lambda diff: diff < 0)).cast(
                    "bigint"
                ),
                long_count=F.size(F.filter("surplus", lambda diff: diff > 0)).cast(
                    "bigint"
                ),
                absent_columns=F.nullif(
                    F.array_join(find_missing_columns("header"), ","), F.lit("")
                ),
                unknown_count=F.size(
                    F.filter("header", lambda name: ~name.isin(*PAYMENTS.columns))
                ),
            ),
        )
    )
    failure_conditions = {
        "empty": F.size("header") == 0,
        "bad_header": F.isnotnull("absent_columns"),
        "bad_lines": F.expr("short_count + long_count > 0"),
    }
    return file_stats.withColumn(
        "outcome", first_true_name(failure_conditions, otherwise="ok")
    ).drop("header")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each payment file against the expected header and quarantine its malformed lines."""
    return audit_files(
        read_raw_table(spark, data_dir, PAYMENT_FILES),
        scratch_folder(spark, "file-audit"),
    )
