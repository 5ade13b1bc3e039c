"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics for choosing between a broadcast join and a shuffle join.
"""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vouchlens.sources.filesystem import ManagedFolder, join

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's default codec (Snappy) has no entropy coding, so hexadecimal IDs would take twice the space they need.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory. Requires a checkpoint directory unless in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vouchlens-"))
        checkpoint_dir = sc.getCheckpointDir()
    return join(checkpoint_dir, f"vouchlens-{sc.applicationId}")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return ManagedFolder(spark, scratch_root(spark), label).path


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its row count and any other metrics observed during the write."""

    frame: DataFrame
    rows: int
    metrics: Mapping[str, Any]
    folder: ManagedFolder


def materialize(frame: DataFrame, **metrics: Column) -> MaterializedTable:
    """Write a DataFrame to a scratch table. The table isn't cleaned up, so lazy results can depend on it."""
    spark = frame.sparkSession
    return _write(
        spark,
        frame,
        ManagedFolder(spark, scratch_root(spark), "table"),
        metrics,
        PARQUET_OPTIONS,
    )


class Workspace:
    """Context manager for temporary tables that are deleted on exit.

    Tables are read back in the workspace's session. This matters for streaming micro-batches, which run in a
    separate session with adaptive query execution (AQE) disabled.
    """

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str] = PARQUET_OPTIONS
    ) -> None:
        self._spark = spark
        self._options = options
        self._root = scratch_root(spark)
        self._folders: list[ManagedFolder] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        while self._folders:
            self._folders.pop().remove()

    def store(
        self,
        frame: DataFrame,
        replacing: MaterializedTable | None = None,
        **metrics: Column,
    ) -> MaterializedTable:
        """Materialize a DataFrame, then drop the previous iteration's table if `replacing` is given."""
        folder = ManagedFolder(self._spark, self._root, "table")
        self._folders.append(folder)
        table = _write(self._spark, frame, folder, metrics, self._options)
        if replacing is not None:
            self.drop(replacing)
        return table

    def drop(self, *tables: MaterializedTable) -> None:
        """Delete tables from this workspace. They must not be read afterwards."""
        for table in tables:
            self._folders.remove(table.folder)
            table.folder.remove()

    def keep(self, table: MaterializedTable) -> DataFrame:
        """Exclude a table from cleanup on exit and return its DataFrame."""
        self._folders.remove(table.folder)
        return table.frame


def _write(
    spark: SparkSession,
    frame: DataFrame,
    folder: ManagedFolder,
    metrics: Mapping[str, Column],
    options: Mapping[str, str],
) -> MaterializedTable:
    observation = Observation()
    aggregates = [
        metric.alias(name) for name, metric in {**metrics, "rows": F.count("*")}.items()
    ]
    frame.observe(observation, *aggregates).write.options(**options).parquet(
        folder.path
    )
    observed = observation.get
    return MaterializedTable(
        spark.read.schema(frame.schema).parquet(folder.path),
        observed["rows"],
        observed,
        folder,
    )
