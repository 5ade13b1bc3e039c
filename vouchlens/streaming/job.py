"""Shared infrastructure for streaming jobs: file sources, checkpointing and an exactly-once sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vouchlens.session import default_settings
from vouchlens.sources.filesystem import join
from vouchlens.sources.schema import Table
from vouchlens.sources.stored_table import StoredTable

# Without a watermark, state grows with the number of keys. RocksDB keeps it on disk rather than on the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession, input_dir: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Read Parquet files under `<input_dir>/<table name>` as a stream with the table's raw schema."""
    reader = spark.readStream.schema(table.raw_schema).option(
        "recursiveFileLookup", True
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(join(input_dir, table.name))


class StreamJob(ABC):
    """Base class for a streaming query over raw tables, with its output `table` and checkpoint under `folder`.

    Each micro-batch is committed with its batch ID as the table version. On restart, Spark replays the
    incomplete batch, and the table skips the write if that version already exists.
    """

    inputs: ClassVar[Sequence[Table]]
    schema: ClassVar[str]
    keys: ClassVar[Sequence[str]] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table = StoredTable(spark, join(folder, "table"), self.schema, self.keys)

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming query from one raw stream per table in `inputs`. It runs in update output mode."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the output table."""
        self.table.replace(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the result of all committed batches."""
        return self.table.read()

    def start(
        self, input_dir: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query on `input_dir`, reading at most `max_files` per table in each micro-batch.

        `every` sets a processing-time trigger interval. Without it, the query processes all available data and stops.
        """
        streams = [
            read_inbox(self.spark, input_dir, table, max_files) for table in self.inputs
        ]
        writer = (
            self.plan(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", join(self.folder, "checkpoint"))
            .foreachBatch(self.write)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with default_settings(self.spark, _stream_settings(self.spark)):
            return writer.start()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return STATE_SETTINGS
    # Stateful shuffle partitions are never coalesced, and local mode gains nothing from the default 200 state stores.
    return {
        **STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism),
    }
