"""Erase deleted members' PII (names and phones) from stored tables, preserving all rows and validation results."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.text import non_empty
from vouchlens.operators.conform import conform
from vouchlens.operators.frames import aggregate_columns
from vouchlens.operators.lookup import transform_matching_rows, flag_match
from vouchlens.plans.report.history import get_current_rows
from vouchlens.plans.report.job import REPORT_SCHEMA, build_report
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.sources.catalog import Catalog, read_raw_catalog
from vouchlens.sources.filesystem import join
from vouchlens.sources.schema import (
    EXPORT_TABLES,
    MEMBER_LOGS,
    REFERRAL_UPDATES,
    REFERRALS,
)
from vouchlens.sources.scratch import Workspace, materialize, scratch_folder
from vouchlens.sources.stored_table import StoredTable

# PII columns, keyed by the id column of the person they belong to.
PII_COLUMNS = {
    "user_id": ("name", "phone_number"),
    "referrer_id": ("referrer_name", "referrer_phone_number"),
    "referee_id": ("referee_name", "referee_phone"),
}

_COPIED_TABLES = (MEMBER_LOGS, REFERRALS, REFERRAL_UPDATES)
_REPORT_TABLE = "referral_report"


class PiiTables:
    """The stored tables that contain PII: member snapshots, referrals, referral updates and the report."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        schemas = {
            **{table.name: table.raw_schema for table in _COPIED_TABLES},
            _REPORT_TABLE: REPORT_SCHEMA,
        }
        self.tables = {
            name: StoredTable(spark, join(folder, name), schema)
            for name, schema in schemas.items()
        }

    def initialize(self, catalog: Catalog, as_of: datetime) -> None:
        """Write copies of the three source tables and the report, skipping any that already exist."""
        initial_dfs = {
            **{table.name: catalog[table] for table in _COPIED_TABLES},
            _REPORT_TABLE: build_report(catalog, as_of),
        }
        for name, table in self.tables.items():
            if not table.exists():
                table.overwrite(initial_dfs[name])

    def erase(self) -> list[str]:
        """Null out the PII of members whose current snapshot is marked deleted. Safe to interrupt and rerun.

        Writes a new snapshot of each table and removes the earlier versions written by this instance. The library never
        deletes another run's output, so those folders are returned. The erasure is complete only once they are deleted.
        """
        members = get_current_rows(
            conform(self.tables[MEMBER_LOGS.name].read(), MEMBER_LOGS), MEMBER_LOGS
        )
        with Workspace(self._spark) as workspace:
            deleted_ids = workspace.store(
                members.filter("is_deleted").select("user_id")
            ).frame
            for table in self.tables.values():
                table.overwrite(_redact_pii(table.read(), deleted_ids))
                table.remove_own_superseded()
        return [
            folder
            for table in self.tables.values()
            for folder in table.superseded_folders()
        ]

    def count_values(self) -> DataFrame:
        """Return each PII column's `row_count` and its `kept_count` of non-null, non-empty values."""
        table_dfs = {name: table.read() for name, table in self.tables.items()}
        pii_dfs = {
            name: df.select(*sum(_pii_columns_by_owner(df).values(), ()))
            for name, df in table_dfs.items()
        }
        return aggregate_columns(
            pii_dfs, row_count=F.count("*"), kept_count=F.count(non_empty("value"))
        )


def member_erasure(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Erase deleted members' PII and return the counts of erased and retained values for each PII column."""
    store = PiiTables(spark, scratch_folder(spark, "personal-tables"))
    store.initialize(
        read_raw_catalog(spark, data_dir, [*EXPORT_TABLES, REFERRAL_UPDATES]), as_of
    )
    counts_before = materialize(
        store.count_values().selectExpr(
            "table_name", "column_name", "kept_count AS held"
        )
    ).frame
    store.erase()
    counts = store.count_values().join(counts_before, ["table_name", "column_name"])
    return counts.selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "held - kept_count AS erased_count",
        "kept_count",
    )


def _pii_columns_by_owner(df: DataFrame) -> Mapping[str, tuple[str, ...]]:
    return {
        id_column: columns
        for id_column, columns in PII_COLUMNS.items()
        if set(columns) <= set(df.columns)
    }


def _redact_pii(df: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    def nullify_pii(id_column: str, rows: DataFrame) -> DataFrame:
        flagged = flag_match(rows, deleted_ids, {id_column: "user_id"}, "is_erased")
        redacted_columns = {
            name: F.when(~F.col("is_erased"), F.col(name))
            for name in PII_COLUMNS[id_column]
        }
        return flagged.withColumns(redacted_columns).drop("is_erased")

    for id_column in _pii_columns_by_owner(df):
        df = transform_matching_rows(
            df, deleted_ids, {id_column: "user_id"}, partial(nullify_pii, id_column)
        )
    return df
