"""Deduplicate the three history tables to one current row per key for the report's joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.operators.conform import convert_to_local_time
from vouchlens.operators.ranking import latest_per_key
from vouchlens.sources.catalog import read_typed_table
from vouchlens.sources.schema import LEAD_LOGS, MEMBER_LOGS, REWARD_LOGS, Table

# The timestamp column that determines each key's current row. Tables with a time zone are ordered by local time.
ORDERING_TIME_COLUMNS = {
    REWARD_LOGS: "created_at",
    LEAD_LOGS: "created_at",
    MEMBER_LOGS: "membership_expired_date",
}


def get_current_rows(typed_df: DataFrame, table: Table) -> DataFrame:
    """Return the row with the latest ordering timestamp for each key, with the table's column renames applied.

    Rows with a null key are dropped, unparseable timestamps rank last, and ties are broken by the highest id.
    """
    filtered_df = typed_df.filter(F.isnotnull(table.key))
    local_time_df = (
        convert_to_local_time(filtered_df, table) if table.local_time else filtered_df
    )
    latest_df = latest_per_key(
        local_time_df, [table.key], [ORDERING_TIME_COLUMNS[table], "id"]
    )
    output_columns = [
        table.key,
        *(name for name in latest_df.columns if name != table.key),
    ]
    return latest_df.select(*output_columns).withColumnsRenamed(dict(table.renames))


def load_current_rows(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a history table, keeping `null` placeholders as strings, and apply `get_current_rows`."""
    return get_current_rows(
        read_typed_table(spark, data_dir, table, keep_null_text=True), table
    )


def latest_referral_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reward log for each referral, whether or not the reward was granted."""
    return load_current_rows(spark, data_dir, REWARD_LOGS)


def latest_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each sales lead, based on its club's local time."""
    return load_current_rows(spark, data_dir, LEAD_LOGS).drop("zone", "instant")


def latest_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's snapshot with the latest expiry date, which may not be the most recent snapshot."""
    return load_current_rows(spark, data_dir, MEMBER_LOGS).drop("zone", "instant")
