"""SCD Type 2 member history with one row per change, built from repeated member snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import utc_date
from vouchlens.functions.logic import coalesce_zero
from vouchlens.operators.conform import conform
from vouchlens.operators.frames import alias_columns, union_all
from vouchlens.operators.lookup import lookup
from vouchlens.operators.running import (
    first_after,
    greatest_after,
    last_before,
    running,
    total_after,
    total_before,
)
from vouchlens.sources.catalog import read_raw_table
from vouchlens.sources.filesystem import join
from vouchlens.sources.schema import MEMBER_LOGS
from vouchlens.sources.scratch import Workspace, scratch_folder
from vouchlens.sources.stored_table import StoredTable

TRACKED_COLUMNS = (
    "name",
    "phone_number",
    "homeclub",
    "timezone_homeclub",
    "expiry_date",
    "is_deleted",
)

# `last_id` is the id of the member's latest loaded snapshot. It is set on current versions only.
_SCHEMA = """
    user_id string, version_no int, from_id bigint, to_id bigint, snapshot_count bigint, is_current boolean,
    name string, phone_number string, homeclub string, timezone_homeclub string, expiry_date date,
    is_deleted boolean, last_id bigint
"""


class MembershipHistory:
    """Versioned member records. Consecutive snapshots that match on all `TRACKED_COLUMNS` form one version."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.table = StoredTable(
            spark,
            join(folder, "membership_versions"),
            _SCHEMA,
            ["user_id", "version_no"],
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("last_id")

    def load(self, snapshots: DataFrame) -> None:
        """Extend or close current versions and insert new ones. Closed versions are never rewritten.

        Batches must be loaded in id order. Snapshots at or below the member's `last_id` are skipped as duplicates.
        """
        staged = (
            conform(snapshots, MEMBER_LOGS)
            .filter("user_id IS NOT NULL")
            .withColumn("expiry_date", utc_date("membership_expired_date"))
            .selectExpr(
                "user_id",
                "1 AS version_no",
                "id AS from_id",
                "id AS last_id",
                "1L AS snapshot_count",
                *TRACKED_COLUMNS,
            )
        )
        with Workspace(self._spark) as workspace:
            if self.table.exists():
                current_versions = workspace.store(
                    self.table.read_matching(staged, "user_id").filter("is_current")
                ).frame
                with_loaded_id = lookup(
                    staged,
                    current_versions.selectExpr("user_id", "last_id AS loaded_id"),
                    "user_id",
                )
                new_snapshots = with_loaded_id.filter(
                    "loaded_id IS NULL OR from_id > loaded_id"
                )
                staged = union_all([current_versions, new_snapshots]).select(
                    *staged.columns
                )
            self.table.replace(_merge_into_versions(staged, workspace))


def membership_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all member snapshots in two batches split by id and return the resulting history."""
    snapshots = read_raw_table(spark, data_dir, MEMBER_LOGS)
    split_id = int(snapshots.agg(F.avg("id")).first()[0] or 0)
    history = MembershipHistory(spark, scratch_folder(spark, "membership-history"))
    history.load(snapshots.filter(F.col("id") <= split_id))
    history.load(snapshots.filter(F.col("id") > split_id))
    return history.read()


def _merge_into_versions(staged: DataFrame, workspace: Workspace) -> DataFrame:
    """Collapse consecutive rows with equal tracked values. Each input row is a snapshot or a stored current version.

    Snapshots have `version_no` 1 and stored versions keep their own, so a running sum gives the new version numbers.
    """
    partition_keys = ["user_id"]
    order_by = ["from_id"]
    tracked_values = F.struct(*TRACKED_COLUMNS)
    snapshot_aggs = {
        "values_before": last_before(tracked_values),
        "later_snapshots": total_after("snapshot_count"),
        "later_id": greatest_after("last_id"),
    }
    version_starts = (
        running(staged, partition_keys, order_by, snapshot_aggs, workspace.store)
        .filter(~F.equal_null(tracked_values, "values_before"))
        .selectExpr(
            "user_id",
            "version_no",
            "from_id",
            "greatest(last_id, later_id) AS last_id",
            "snapshot_count + later_snapshots AS remaining",
            *TRACKED_COLUMNS,
        )
    )
    version_aggs = {
        "earlier": total_before("version_no"),
        "successor": first_after(F.struct("from_id", "remaining")),
    }
    return running(
        version_starts, partition_keys, order_by, version_aggs, workspace.store
    ).select(
        "user_id",
        "from_id",
        *TRACKED_COLUMNS,
        *alias_columns(
            version_no=F.expr("CAST(earlier + version_no AS int)"),
            to_id=F.col("successor.from_id"),
            snapshot_count=F.col("remaining") - coalesce_zero("successor.remaining"),
            is_current=F.isnull("successor"),
            last_id=F.when(F.isnull("successor"), F.col("last_id")),
        ),
    )
