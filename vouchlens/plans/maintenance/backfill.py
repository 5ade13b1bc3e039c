"""Store the report partitioned by month, so that selected months can be backfilled without rewriting the others."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import timestamp_ntz_literal, utc_date
from vouchlens.functions.logic import any_of
from vouchlens.functions.parsing import read_time
from vouchlens.operators.frames import literal_rows, alias_columns
from vouchlens.plans.report.enrich import prefilter_raw_tables
from vouchlens.plans.report.job import REPORT_SCHEMA, build_report
from vouchlens.plans.report.readings import DEFAULT_CONFIG, CorrectionConfig
from vouchlens.plans.report.validation import VALIDITY_COLUMN
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.sources.catalog import Catalog, read_raw_catalog
from vouchlens.sources.filesystem import join
from vouchlens.sources.schema import REFERRALS
from vouchlens.sources.scratch import PARQUET_OPTIONS, scratch_folder

# Partition value for rows that have no local referral time.
UNKNOWN_MONTH = "unknown"

_FILE_SCHEMA = f"{REPORT_SCHEMA}, as_of_date date"


class MonthlyReport:
    """A Parquet table of the report, partitioned by `report_month`, with the `as_of_date` of each row."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        reading: CorrectionConfig = DEFAULT_CONFIG,
    ) -> None:
        self._spark = spark
        self._reading = reading
        self.path = join(folder, "monthly_report")

    def read(self) -> DataFrame:
        return self._spark.read.schema(f"{_FILE_SCHEMA}, report_month string").parquet(
            self.path
        )

    def write(self, catalog: Catalog, as_of: datetime) -> None:
        """Rebuild the report and overwrite all partitions."""
        self._write(self._report(catalog, as_of), "static")

    def backfill(
        self, catalog: Catalog, months: Sequence[str], as_of: datetime
    ) -> None:
        """Recompute the given months (e.g. `2024-05` or `unknown`) and overwrite only their partitions."""
        for month in months:
            if month != UNKNOWN_MONTH and not re.fullmatch(
                r"\d{4}-(0[1-9]|1[0-2])", month
            ):
                raise ValueError(
                    f"{month!r} is neither a month like 2024-05 nor {UNKNOWN_MONTH!r}."
                )
        if UNKNOWN_MONTH not in months:
            # UTC offsets are under 24 hours, so referrals over a day outside these months can be dropped before the joins.
            referral_date = utc_date(read_time("referral_at"))
            is_candidate = any_of(
                _month_of(F.date_add(referral_date, offset)).isin(*months)
                for offset in (-1, 1)
            )
            candidates = catalog[REFERRALS].filter(is_candidate)
            catalog = prefilter_raw_tables(
                candidates, {**catalog, REFERRALS: candidates}
            )

        write_metrics = Observation()
        report = self._report(catalog, as_of).filter(
            F.col("report_month").isin(*months)
        )
        self._write(
            report.observe(
                write_metrics, F.collect_set("report_month").alias("months")
            ),
            "dynamic",
        )
        # Dynamic partition overwrite skips months that are now empty, so clear their stale rows explicitly.
        for month in set(months) - set(write_metrics.get["months"]):
            empty_df = literal_rows(self._spark, [], _FILE_SCHEMA)
            empty_df.write.mode("overwrite").parquet(
                join(self.path, f"report_month={month}")
            )

    def _report(self, catalog: Catalog, as_of: datetime) -> DataFrame:
        return build_report(catalog, as_of, self._reading).withColumns(
            {
                "as_of_date": F.to_date(timestamp_ntz_literal(as_of)),
                "report_month": F.coalesce(
                    _month_of(F.to_date("referral_at")), F.lit(UNKNOWN_MONTH)
                ),
            }
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.partitionBy("report_month").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.options(**PARQUET_OPTIONS).mode("overwrite").parquet(self.path)


def report_month_backfill(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] = ("2024-04", "2024-05", "2024-06"),
    as_of: datetime = datetime(2025, 1, 15),
) -> DataFrame:
    """Backfill `months` as of a later date and return the total and valid row counts for each stored month."""
    catalog = read_raw_catalog(spark, data_dir)
    report = MonthlyReport(spark, scratch_folder(spark, "backfill"))
    report.write(catalog, DEFAULT_AS_OF)
    report.backfill(catalog, months, as_of)
    by_month = report.read().groupBy("report_month", "as_of_date")
    return by_month.agg(
        *alias_columns(row_count=F.count("*"), valid_rows=F.count_if(VALIDITY_COLUMN))
    )


def _month_of(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")
