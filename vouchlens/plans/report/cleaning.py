"""The loading and cleaning stages, each with control totals for reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import valid_timezone_or_null
from vouchlens.functions.logic import first_true_name
from vouchlens.functions.text import NULL_TEXT, is_missing
from vouchlens.operators.conform import COLUMN_PARSERS, conform_table
from vouchlens.operators.frames import aggregate_columns, explode_rows, union_all
from vouchlens.plans.report.enrich import clean_payments
from vouchlens.session import run_concurrently
from vouchlens.sources.catalog import Catalog, read_raw_catalog, read_typed_table
from vouchlens.sources.csv_files import export_as_csv, read_export
from vouchlens.sources.filesystem import join
from vouchlens.sources.schema import PARSED_KINDS, PAYMENTS, Table
from vouchlens.sources.scratch import scratch_folder

_NULL_REASONS = ("missing", "unreadable", "no_zone")


def control_totals(catalog: Catalog) -> DataFrame:
    """Count rows, nulls, `null` placeholders and characters per column, to reconcile with the source system."""
    value_length = F.length("value")
    return aggregate_columns(
        {table.name: df for table, df in catalog.items()},
        row_count=F.count("*"),
        null_count=F.count_if(F.isnull("value")),
        null_text_count=F.count_if(F.col("value") == NULL_TEXT),
        total_chars=F.sum(value_length),
        max_chars=F.max(value_length),
    )


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven tables from a CSV export and return their control totals."""
    return control_totals(read_export(spark, export_as_csv(spark, data_dir)))


def write_typed_tables(
    spark: SparkSession, catalog: Catalog, output_dir: str
) -> DataFrame:
    """Overwrite `<output_dir>/typed/<table>` for every table and return reconciliation counts per parsed column.

    For each timestamp, integer and boolean column, the input values that are missing, unparseable or without a
    time zone, plus the non-null values in the written table, add up to the row count.
    """

    def write_and_count(table: Table) -> DataFrame:
        path = join(output_dir, "typed", table.name)
        typed_df = conform_table(catalog[table], table)
        typed_df.write.mode("overwrite").parquet(path)
        return _count_typed_values(
            spark.read.schema(typed_df.schema).parquet(path), table
        )

    typed_counts = union_all(run_concurrently(spark, write_and_count, catalog))
    null_counts = union_all(
        _count_null_reasons(raw_df, table) for table, raw_df in catalog.items()
    )
    return null_counts.join(typed_counts, ["table_name", "column_name"])


def conform_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed copies of the seven tables and return counts of parsed values and of nulls by reason."""
    return write_typed_tables(
        spark, read_raw_catalog(spark, data_dir), scratch_folder(spark, "conformed")
    )


def conform_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with title-cased labels and timestamps in each club's time zone."""
    return clean_payments(
        read_typed_table(spark, data_dir, PAYMENTS, keep_null_text=True)
    ).select(
        "transaction_id",
        "transaction_status",
        "transaction_instant",
        "transaction_at",
        "transaction_location",
        "timezone_transaction",
        "transaction_type",
    )


def _null_reason(table: Table, column_name: str) -> Column:
    """Return the reason a raw value converts to null (one of `_NULL_REASONS`), or null if conversion succeeds."""
    conditions = {
        "missing": is_missing(column_name),
        "unreadable": F.isnull(COLUMN_PARSERS[table.columns[column_name]](column_name)),
    }
    if column_name == table.local_time:
        conditions["no_zone"] = F.isnull(valid_timezone_or_null(table.zone))
    return first_true_name(conditions)


def _count_null_reasons(raw_df: DataFrame, table: Table) -> DataFrame:
    parsed_columns = table.columns_of(*PARSED_KINDS)
    return raw_df.select(
        *[_null_reason(table, name).alias(name) for name in parsed_columns]
    ).agg(
        explode_rows(
            {
                "table_name": F.lit(table.name),
                "column_name": F.lit(name),
                "row_count": F.count("*"),
                **{
                    f"{reason}_count": F.expr(f"count_if({name} = '{reason}')")
                    for reason in _NULL_REASONS
                },
            }
            for name in parsed_columns
        )
    )


def _count_typed_values(typed_df: DataFrame, table: Table) -> DataFrame:
    return typed_df.agg(
        explode_rows(
            {
                "table_name": F.lit(table.name),
                "column_name": F.lit(name),
                "typed_count": F.count(table.renames.get(name, name)),
            }
            for name in table.columns_of(*PARSED_KINDS)
        )
    )
