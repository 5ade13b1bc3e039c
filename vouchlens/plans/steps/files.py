"""Steps that read and write CSV files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vouchlens.operators.inference import cast_to_inferred_types
from vouchlens.plans.profiling.job import build_profile, read_profile, write_profile
from vouchlens.plans.report.job import build_report, read_report, write_report
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.sources.catalog import read_raw_catalog
from vouchlens.sources.csv_files import export_as_csv, read_export
from vouchlens.sources.schema import MEMBER_LOGS, REFERRALS, Table
from vouchlens.sources.scratch import scratch_folder


def csv_scan(spark: SparkSession, data_dir: str, table: Table = REFERRALS) -> DataFrame:
    """Read a table from CSV as the jobs do: all strings, with empty fields as null and the string `null` preserved."""
    return read_export(spark, export_as_csv(spark, data_dir, [table]), [table])[table]


def csv_scan_inferred(
    spark: SparkSession, data_dir: str, table: Table = MEMBER_LOGS
) -> DataFrame:
    """Read a table from CSV, inferring column types from the data instead of using the declared schema."""
    return cast_to_inferred_types(csv_scan(spark, data_dir, table))


def report_csv_sink(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the report from the stored tables, write it to CSV and read it back."""
    output_dir = scratch_folder(spark, "output")
    write_report(build_report(read_raw_catalog(spark, data_dir), as_of), output_dir)
    return read_report(spark, output_dir)


def profile_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile of the stored tables, write it to CSV and read it back."""
    output_dir = scratch_folder(spark, "output")
    write_profile(build_profile(read_raw_catalog(spark, data_dir)), output_dir)
    return read_profile(spark, output_dir)
