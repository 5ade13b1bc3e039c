"""Refresh the stored report incrementally, revalidating only the referrals affected by each batch."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import timestamp_literal
from vouchlens.functions.logic import holds
from vouchlens.functions.parsing import read_time
from vouchlens.functions.tokens import pack_tokens, unpack_tokens
from vouchlens.operators.frames import alias_columns, union_all
from vouchlens.operators.lookup import (
    transform_matching_rows,
    having_match,
    lookup,
    prefilter_by_keys,
)
from vouchlens.operators.running import running, total_after
from vouchlens.plans.maintenance.payments import PaymentStore
from vouchlens.plans.maintenance.referrals import ReferralStore
from vouchlens.plans.report.enrich import LOOKUP_SPECS, LookupSpec, prefilter_raw_tables
from vouchlens.plans.report.job import REPORT_SCHEMA, build_report
from vouchlens.plans.report.readings import DEFAULT_CONFIG, CorrectionConfig
from vouchlens.plans.report.validation import VALIDITY_COLUMN
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.sources.catalog import Catalog, read_raw_catalog
from vouchlens.sources.filesystem import join
from vouchlens.sources.schema import (
    LEAD_LOGS,
    MEMBER_LOGS,
    PAYMENT_FILES,
    PAYMENTS,
    REFERRAL_UPDATES,
    REFERRALS,
    REWARD_LOGS,
)
from vouchlens.sources.scratch import Workspace, materialize, scratch_folder
from vouchlens.sources.stored_table import StoredTable
from vouchlens.sources.till_files import parse_payment_records

# History tables that batches append to, mapped to the folders that store the appended rows.
_HISTORY_TABLES = {
    REWARD_LOGS: "delivered_logs",
    MEMBER_LOGS: "delivered_snapshots",
    LEAD_LOGS: "delivered_leads",
}

INCREMENTAL_TABLES = (REFERRAL_UPDATES, PAYMENT_FILES, *_HISTORY_TABLES)


class IncrementalReport:
    """The report over a base export and all incremental batches ingested since.

    Ingesting till files requires `merged_payments`. With it, payments are deduplicated to the latest row per
    transaction, even before the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        export: Catalog,
        as_of: datetime,
        reading: CorrectionConfig = DEFAULT_CONFIG,
        merged_payments: bool = False,
    ) -> None:
        self._spark = spark
        self._export = export
        self._as_of = as_of
        self._reading = reading
        self._referrals = ReferralStore(spark, folder)
        self._payments = PaymentStore(spark, folder) if merged_payments else None
        # Replaying a batch appends duplicate history rows, which don't affect the report.
        self._delivered = {
            t: StoredTable(spark, join(folder, name), t.raw_schema)
            for t, name in _HISTORY_TABLES.items()
        }
        self.table = StoredTable(
            spark, join(folder, "stored_report"), REPORT_SCHEMA, ["referral_id"]
        )

    def initialize(self) -> None:
        """Write the export's referrals, payments and report, skipping any that already exist."""
        self._referrals.initialize(self._export[REFERRALS])
        if self._payments:
            self._payments.initialize(self._export[PAYMENTS])
        if not self.table.exists():
            self.table.overwrite(
                build_report(self._lookups(), self._as_of, self._reading)
            )

    def refresh(self, batch: Catalog) -> None:
        """Ingest any of the `INCREMENTAL_TABLES`, revalidate the affected referrals, and replace their report rows.

        Every step is safe to retry, and the batch alone determines which referrals are affected. If a refresh is
        interrupted at any point, replaying the same batch completes it.
        """
        ingested = self._keep(batch)
        referrals = self._referrals.table.read()
        affected_dfs = [
            _find_affected_referrals(ingested[spec.table], spec, referrals)
            for spec in LOOKUP_SPECS
            if spec.table in ingested
        ]
        affected_dfs += (
            [ingested[REFERRAL_UPDATES]] if REFERRAL_UPDATES in ingested else []
        )
        if not affected_dfs:
            return
        with Workspace(self._spark) as workspace:
            affected_ids = workspace.store(
                union_all(df.select("referral_id") for df in affected_dfs).distinct()
            ).frame
            affected_referrals = workspace.store(
                self._referrals.table.read_matching(affected_ids, "referral_id")
            ).frame
            catalog = prefilter_raw_tables(
                affected_referrals, {**self._lookups(), REFERRALS: affected_referrals}
            )
            self.table.replace(build_report(catalog, self._as_of, self._reading))

    def verdicts(self, column_name: str) -> DataFrame:
        """Return one row per referral, with `column_name` indicating whether all its current report rows are valid."""
        return (
            self.table.read()
            .groupBy("referral_id")
            .agg(F.bool_and(VALIDITY_COLUMN).alias(column_name))
        )

    def _keep(self, batch: Catalog) -> Catalog:
        """Store a batch for this and later refreshes, and return it with its till files parsed into payments."""
        ingested = dict(batch)
        if PAYMENT_FILES in batch:
            if not self._payments:
                raise ValueError(
                    "Only a report with merged payments can take till files."
                )
            self._payments.merge(batch[PAYMENT_FILES])
            ingested[PAYMENTS] = parse_payment_records(batch[PAYMENT_FILES])
        if REFERRAL_UPDATES in batch:
            self._referrals.merge(batch[REFERRAL_UPDATES])
        for table, stored_table in self._delivered.items():
            if table in batch:
                stored_table.append(batch[table])
        return ingested

    def _lookups(self) -> Catalog:
        histories = {
            table: union_all([self._export[table], stored_table.read()])
            for table, stored_table in self._delivered.items()
        }
        return {
            **self._export,
            **histories,
            **({PAYMENTS: self._payments.table.read()} if self._payments else {}),
        }


def report_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    delivered_from: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Apply one incremental batch and return the report, with each referral's previous validity in `was_valid`.

    The batch contains the referral updates and the reward logs created at or after `delivered_from`.
    """
    catalog = read_raw_catalog(spark, data_dir)
    logs = catalog[REWARD_LOGS]
    is_in_batch = holds(read_time("created_at") >= timestamp_literal(delivered_from))
    export = {**catalog, REWARD_LOGS: logs.filter(~is_in_batch)}

    report = IncrementalReport(
        spark, scratch_folder(spark, "incremental-report"), export, as_of
    )
    report.initialize()
    previous_report = report.table.read()
    report.refresh(
        {
            **read_raw_catalog(spark, data_dir, [REFERRAL_UPDATES]),
            REWARD_LOGS: logs.filter(is_in_batch),
        }
    )
    return _add_previous_validity(report.table.read(), previous_report).select(
        "referral_id",
        "referral_details_id",
        "referral_status",
        "transaction_id",
        "updated_at",
        "reward_granted_at",
        "num_reward_days",
        VALIDITY_COLUMN,
        "was_valid",
    )


def report_lookup_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    delivered_percent: int = 5,
) -> DataFrame:
    """Apply a batch of lookup table changes and return the report, with the previous validity in `was_valid`.

    The batch contains the till files and the latest `delivered_percent` percent of both member snapshots and lead logs.
    """
    export = dict(read_raw_catalog(spark, data_dir))
    batch = dict(read_raw_catalog(spark, data_dir, [PAYMENT_FILES]))
    for table in (MEMBER_LOGS, LEAD_LOGS):
        is_in_batch = holds(
            F.col("id") >= _min_id_of_latest_rows(export[table], delivered_percent)
        )
        export[table], batch[table] = export[table].filter(~is_in_batch), export[
            table
        ].filter(is_in_batch)

    report = IncrementalReport(
        spark,
        scratch_folder(spark, "incremental-report"),
        export,
        as_of,
        merged_payments=True,
    )
    report.initialize()
    previous_report = report.table.read()
    report.refresh(batch)
    return _add_previous_validity(report.table.read(), previous_report)


def _find_affected_referrals(
    incoming: DataFrame, spec: LookupSpec, referrals: DataFrame
) -> DataFrame:
    """Return rows with the id of each referral that joins to an incoming row through the lookup `spec`."""
    if spec.via == REFERRALS.key:
        return incoming.withColumnRenamed(spec.table.key, spec.via)
    join_keys = {spec.via: spec.table.key}
    return having_match(
        prefilter_by_keys(referrals.filter(spec.applies()), incoming, join_keys),
        incoming,
        join_keys,
    )


def _add_previous_validity(report: DataFrame, previous_report: DataFrame) -> DataFrame:
    """Add `was_valid`: whether all the referral's rows in `previous_report` were valid, or null if it had none.

    This almost always equals the row's current validity, so only the referrals where it differs are joined.
    """
    validity = union_all(
        df.select("referral_id", F.col(VALIDITY_COLUMN).alias(name))
        for name, df in {"old": previous_report, "new": report}.items()
    )
    comparison = (
        pack_tokens(validity, ["referral_id"])
        .groupBy("referral_id")
        .agg(
            *alias_columns(
                earlier=F.bool_and("old"),
                worst=F.bool_and("new"),
                best=F.bool_or("new"),
            )
        )
    )
    mismatches = comparison.filter(
        "NOT (earlier <=> worst AND earlier <=> best)"
    ).select("referral_id", "earlier")
    changed = materialize(
        unpack_tokens(mismatches, ["referral_id"]).withColumn("differs", F.lit(True))
    ).frame

    def apply_previous_validity(df: DataFrame) -> DataFrame:
        joined = lookup(df, changed, "referral_id")
        return joined.withColumn(
            "was_valid", F.expr("IF(differs, earlier, was_valid)")
        ).select(*df.columns)

    return transform_matching_rows(
        report.withColumn("was_valid", F.col(VALIDITY_COLUMN)),
        changed,
        "referral_id",
        apply_previous_validity,
    )


def _min_id_of_latest_rows(history: DataFrame, percent: int) -> int | None:
    """Return the minimum id among the top `percent` percent of rows by id, rounding the row count down."""
    with Workspace(history.sparkSession) as workspace:
        ids = history.select("id", F.lit(0).alias("all"))
        ranked = running(
            ids, ["all"], ["id"], {"newer": total_after(F.lit(1))}, workspace.store
        )
        return (
            ranked.filter(F.col("newer") < history.count() * percent // 100)
            .agg(F.min("id"))
            .first()[0]
        )
