"""Daily column profiling of incoming referral updates, for use between full profiling runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import utc_date
from vouchlens.functions.logic import coalesce_zero
from vouchlens.functions.parsing import read_time
from vouchlens.functions.text import present
from vouchlens.operators.conform import is_cell_parseable
from vouchlens.operators.frames import alias_columns, unpivot_as_strings
from vouchlens.sources.schema import REFERRAL_UPDATES, REFERRALS
from vouchlens.sources.scratch import scratch_folder
from vouchlens.streaming.job import StreamJob
from vouchlens.streaming.replay import replay


class DailyProfile(StreamJob):
    """Counts missing and unparseable values per column and UTC date of `updated_at`. The date may be null."""

    inputs = (REFERRAL_UPDATES,)
    schema = """
        update_date date, column_name string, row_count bigint, missing_count bigint, unreadable_count bigint,
        max_chars int
    """
    keys = ("update_date", "column_name")

    def plan(self, updates: DataFrame) -> DataFrame:
        updates_with_date = updates.withColumn(
            "update_date", utc_date(read_time("updated_at"))
        )
        unpivoted = unpivot_as_strings(
            updates_with_date, list(REFERRALS.columns), keep=["update_date"]
        )
        return (
            unpivoted.withColumn("value", present("value"))
            .groupBy(*self.keys)
            .agg(
                *alias_columns(
                    row_count=F.count("*"),
                    missing_count=F.count_if(F.isnull("value")),
                    unreadable_count=F.count_if(
                        F.isnotnull("value") & ~is_cell_parseable(REFERRALS)
                    ),
                    max_chars=coalesce_zero(F.max(F.length("value"))),
                )
            )
        )


def stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the referral updates and return their daily column profile."""
    return replay(DailyProfile(spark, scratch_folder(spark, "daily-profile")), data_dir)
