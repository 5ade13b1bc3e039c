"""The main job: read the seven exported CSV tables and write a report marking each referral valid or invalid."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vouchlens.plans.report.enrich import attach_in_bundles, enrich, prepare_lookups
from vouchlens.plans.report.readings import (
    CORRECTED_CONFIG,
    DEFAULT_CONFIG,
    CorrectionConfig,
)
from vouchlens.plans.report.validation import apply_validation_rules
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.sources.catalog import Catalog
from vouchlens.sources.csv_files import (
    export_as_csv,
    read_export,
    read_output,
    write_output,
)
from vouchlens.sources.filesystem import join
from vouchlens.sources.schema import REFERRALS

REPORT_FOLDER = "report"

# The report's columns and types, in the order that downstream consumers expect.
REPORT_COLUMNS = {
    "referral_details_id": "bigint",
    "referral_id": "string",
    "referral_source": "string",
    "referral_source_category": "string",
    "referral_at": "timestamp_ntz",
    "referrer_id": "string",
    "referrer_name": "string",
    "referrer_phone_number": "string",
    "referrer_homeclub": "string",
    "referee_id": "string",
    "referee_name": "string",
    "referee_phone": "string",
    "referral_status": "string",
    "num_reward_days": "int",
    "transaction_id": "string",
    "transaction_status": "string",
    "transaction_at": "timestamp_ntz",
    "transaction_location": "string",
    "transaction_type": "string",
    "updated_at": "timestamp_ntz",
    "reward_granted_at": "timestamp_ntz",
    "is_business_logic_valid": "boolean",
}
REPORT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REPORT_COLUMNS.items()
)


def build_report(
    catalog: Catalog, as_of: datetime, reading: CorrectionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the report from the seven raw tables as a single lazy query plan."""
    enriched_df = enrich(
        catalog[REFERRALS],
        prepare_lookups(catalog, reading),
        reading,
        attach_in_bundles,
    )
    return apply_validation_rules(enriched_df, as_of, reading).select(*REPORT_COLUMNS)


def run_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    reading: CorrectionConfig = DEFAULT_CONFIG,
    multi_line: bool = True,
) -> DataFrame:
    """Validate the CSV export in `input_dir`, overwrite `<output_dir>/report`, and return the written rows."""
    catalog = read_export(spark, input_dir, multi_line=multi_line)
    write_report(build_report(catalog, as_of, reading), output_dir)
    return read_report(spark, output_dir)


def write_report(report: DataFrame, output_dir: str) -> None:
    """Write the report as CSV files, in parallel across executors."""
    write_output(report, output_dir, REPORT_FOLDER)


def read_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a previously written report using `REPORT_SCHEMA`."""
    return read_output(spark, output_dir, REPORT_FOLDER, REPORT_SCHEMA)


def referral_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    reading: CorrectionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the stored tables to CSV and run the full report job on the export."""
    export_dir = export_as_csv(spark, data_dir)
    return run_report(spark, export_dir, join(export_dir, "output"), as_of, reading)


def referral_report_corrected(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the report with all corrections enabled, so that the rules apply as intended.

    These include converting `null` placeholders, parsing reward units, using fallback time zones and comparing instants.
    """
    return referral_report(spark, data_dir, as_of, CORRECTED_CONFIG)
