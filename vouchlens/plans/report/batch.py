"""A resumable batch job that runs the profile and then the report on one export.

A stage is complete once its output folder contains a completion marker. The marker is written last, and its name
is a hash of the input file metadata, the parameters and the output file metadata. Output that is partially written,
later modified, or built from different inputs or parameters is therefore never treated as complete.
"""

from __future__ import annotations

import hashlib
import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import to_naive_utc
from vouchlens.operators.frames import alias_columns, union_all
from vouchlens.plans.profiling.job import PROFILE_FOLDER, read_profile, run_profile
from vouchlens.plans.report.job import REPORT_FOLDER, read_report, run_report
from vouchlens.plans.report.readings import DEFAULT_CONFIG, CorrectionConfig
from vouchlens.plans.report.validation import VALIDITY_COLUMN
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.sources.csv_files import export_as_csv, read_output, write_output
from vouchlens.sources.filesystem import HadoopFileSystem, join
from vouchlens.sources.schema import EXPORT_TABLES

MANIFEST_FOLDER = "manifest"
STAGES = (PROFILE_FOLDER, REPORT_FOLDER)

log = logging.getLogger(__name__)


class BatchJob:
    """A batch run that reads the CSV export in `input_dir` and writes the profile, the report and a manifest."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        as_of: datetime,
        reading: CorrectionConfig = DEFAULT_CONFIG,
        multi_line: bool = True,
    ) -> None:
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._input_dir = input_dir
        self._output_dir = output_dir
        self._input_state = self._state_of(
            [join(input_dir, table.csv_name) for table in EXPORT_TABLES]
        )
        self._jobs = {
            PROFILE_FOLDER: partial(run_profile, multi_line=multi_line),
            REPORT_FOLDER: partial(
                run_report,
                as_of=to_naive_utc(as_of),
                reading=reading,
                multi_line=multi_line,
            ),
        }

    def run(self) -> DataFrame:
        """Run any incomplete stages and return the manifest. Raises if a stage fails."""
        for stage in STAGES:
            self.complete(stage)
        manifest = self._manifest()
        write_output(
            manifest.repartition(1).sortWithinPartitions("stage_no"),
            self._output_dir,
            MANIFEST_FOLDER,
        )
        return read_output(
            self._spark, self._output_dir, MANIFEST_FOLDER, manifest.schema
        )

    def complete(self, stage: str) -> None:
        """Run one stage, unless a previous run completed it."""
        if self._files.exists(join(self._output_dir, stage)) and self._files.exists(
            self._marker(stage)
        ):
            log.info("Keeping the finished %s", stage)
            return
        log.info("Writing the %s", stage)
        self._jobs[stage](self._spark, self._input_dir, self._output_dir)
        self._files.touch(self._marker(stage))

    def _marker(self, stage: str) -> str:
        stage_dir = join(self._output_dir, stage)
        output_state = self._state_of([stage_dir]), self._files.exists(
            join(stage_dir, "_SUCCESS")
        )
        fingerprint = self._input_state, self._jobs[stage].keywords, output_state
        return join(
            stage_dir,
            f"_FINISHED-{hashlib.sha256(repr(fingerprint).encode()).hexdigest()}",
        )

    def _state_of(self, paths: list[str]) -> tuple[int, ...]:
        """Return the data file count and a hash of file paths, sizes and modification times. Contents aren't read."""
        files = self._spark.read.format("binaryFile").load(
            [path for path in paths if self._files.exists(path)]
        )
        return tuple(
            files.agg(
                F.count("*"),
                F.bit_xor(F.xxhash64("path", "length", "modificationTime")),
            ).first()
        )

    def _manifest(self) -> DataFrame:
        """Build one row of metrics per stage from the written outputs, which also verifies that both are readable."""
        profile = read_profile(self._spark, self._output_dir)
        report = read_report(self._spark, self._output_dir)
        rows_read = (
            profile.select("table_name", "total_rows")
            .distinct()
            .agg(F.sum("total_rows"))
            .scalar()
        )
        outputs = {
            PROFILE_FOLDER: (profile, F.col("null_count") > 0),
            REPORT_FOLDER: (report, ~F.col(VALIDITY_COLUMN)),
        }
        stage_metrics = union_all(
            output_df.agg(
                *alias_columns(
                    stage=F.lit(stage),
                    stage_no=F.lit(STAGES.index(stage) + 1),
                    rows_written=F.count("*"),
                    rows_flagged=F.count_if(is_flagged),
                )
            )
            for stage, (output_df, is_flagged) in outputs.items()
        )
        return stage_metrics.select(
            "stage",
            "stage_no",
            rows_read.alias("rows_read"),
            "rows_written",
            "rows_flagged",
        )


def profile_then_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the profile stage, resume the batch in a second job, and return the manifest."""
    export_dir = export_as_csv(spark, data_dir)
    output_dir = join(export_dir, "output")
    BatchJob(spark, export_dir, output_dir, as_of).complete(PROFILE_FOLDER)
    return BatchJob(spark, export_dir, output_dir, as_of).run()
