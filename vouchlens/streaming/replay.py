"""Replay stored tables through a streaming job, to bootstrap its state or compare its output with a batch result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.sources.catalog import read_raw_table
from vouchlens.sources.filesystem import HadoopFileSystem, join
from vouchlens.sources.scratch import PARQUET_OPTIONS, scratch_folder
from vouchlens.streaming.job import StreamJob


def replay(job: StreamJob, data_dir: str, num_batches: int = 3) -> DataFrame:
    """Replay the job's input tables in batches through `<job folder>/inbox`, and return the job's result.

    Rows are assigned round-robin, so each batch spans the full time range and most rows arrive late. The job
    stops after each batch and resumes from its checkpoint, as a scheduled job does.
    """
    fs = HadoopFileSystem(job.spark)
    staging_dir = scratch_folder(job.spark, "deliveries")
    inbox_dir = join(job.folder, "inbox")
    for table in job.inputs:
        batched = read_raw_table(job.spark, data_dir, table).withColumn(
            "delivery", F.monotonically_increasing_id() % num_batches
        )
        batched.write.options(**PARQUET_OPTIONS).partitionBy("delivery").parquet(
            join(staging_dir, table.name)
        )
        fs.make_folder(join(inbox_dir, table.name))

    for batch_index in range(num_batches):
        for table in job.inputs:
            partition_path = join(table.name, f"delivery={batch_index}")
            if fs.exists(join(staging_dir, partition_path)):
                fs.move(
                    join(staging_dir, partition_path), join(inbox_dir, partition_path)
                )
        job.start(inbox_dir).awaitTermination()
    return job.result()
