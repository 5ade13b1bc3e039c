"""Tests that stored tables reach the same state when input batches are split, replayed or interrupted."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import tables
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    sorted_rows,
    sql_records,
)
from tests.odd_tables import MISSING, generate_edge_case_tables
from tests.stops import run_with_crash_after_each_write
from vouchlens.cli import main
from vouchlens.plans.maintenance.backfill import MonthlyReport
from vouchlens.plans.maintenance.erasure import PiiTables
from vouchlens.plans.maintenance.memberships import MembershipHistory
from vouchlens.plans.maintenance.payments import PaymentStore
from vouchlens.plans.maintenance.referrals import ReferralStore
from vouchlens.plans.maintenance.refresh import IncrementalReport
from vouchlens.plans.quality.files import audit_files, quarantined_lines
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.sources.catalog import read_raw_catalog
from vouchlens.sources.schema import (
    EXPORT_TABLES,
    LEAD_LOGS,
    MEMBER_LOGS,
    PAYMENT_FILES,
    PAYMENTS,
    REFERRAL_UPDATES,
    REFERRALS,
    REWARD_LOGS,
)

ROWS = generate_edge_case_tables(seed=1)


def test_referral_merge_handles_split_replayed_and_interrupted_batches(
    spark, odd_dir, tmp_path
):
    def merge(batch_dir):
        main(
            [
                "merge-referrals",
                "--data",
                odd_dir,
                "--delivery",
                batch_dir,
                "--output",
                str(tmp_path),
            ]
        )

    updates = ROWS[REFERRAL_UPDATES]
    first_batch, second_batch = (
        tables.write_tables(tmp_path / f"in{n}", {REFERRAL_UPDATES: updates[n::2]})
        for n in (0, 1)
    )
    assert run_with_crash_after_each_write(lambda: merge(first_batch)) > 1
    merge(second_batch)
    merge(first_batch)
    store = ReferralStore(spark, str(tmp_path))
    assert_matches_sql(store.table.read(), "referral_upsert", odd_dir)
    rejected_ids = {
        (row["update_id"],) for row in updates if row["referral_id"] in MISSING
    }
    assert sorted_rows(store.quarantine.read().select("update_id")) == sorted(
        rejected_ids
    )


def test_payment_merge_handles_split_replayed_and_interrupted_batches(
    spark, odd_dir, tmp_path
):
    def merge(batch_dir):
        main(
            [
                "merge-payments",
                "--data",
                odd_dir,
                "--delivery",
                batch_dir,
                "--output",
                str(tmp_path),
            ]
        )

    files = ROWS[PAYMENT_FILES]
    first_batch, second_batch = (
        tables.write_tables(tmp_path / f"in{n}", {PAYMENT_FILES: files[n::2]})
        for n in (0, 1)
    )
    store = PaymentStore(spark, str(tmp_path))
    assert run_with_crash_after_each_write(lambda: merge(first_batch)) > 1
    merge(second_batch)
    quarantined_df = store.quarantine.read()
    merge(first_batch)
    assert_matches_sql(store.table.read(), "payment_merge", odd_dir)
    assert_same_rows(store.quarantine.read(), quarantined_df)
    assert quarantined_df.select("reason").distinct().count() == 4
    payments_without_id = [
        row for row in ROWS[PAYMENTS] if row["transaction_id"] in MISSING
    ]
    assert quarantined_df.filter("origin = 'table'").count() == len(payments_without_id)


def test_snapshot_load_handles_overlapping_and_replayed_batches(
    spark, odd_dir, tmp_path
):
    snapshots = sorted(ROWS[MEMBER_LOGS], key=lambda row: row["id"])
    for index, batch_rows in enumerate(
        [snapshots[:70], snapshots[50:170], snapshots[170:], snapshots[50:170]]
    ):
        batch_dir = tables.write_tables(
            tmp_path / f"in{index}", {MEMBER_LOGS: batch_rows}
        )
        main(["load-members", "--delivery", batch_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        MembershipHistory(spark, str(tmp_path)).read(), "membership_versions", odd_dir
    )


def test_incremental_refresh_matches_full_rebuild_and_rewrites_only_affected_referrals(
    spark, odd_dir, tmp_path
):
    logs = ROWS[REWARD_LOGS]
    updates = ROWS[REFERRAL_UPDATES]
    export_dir = tables.write_tables(
        tmp_path / "export", {**ROWS, REWARD_LOGS: logs[200:]}
    )
    first_batch = tables.write_tables(
        tmp_path / "first", {REWARD_LOGS: logs[10:200], REFERRAL_UPDATES: updates[10:]}
    )
    second_batch = tables.write_tables(
        tmp_path / "second", {REWARD_LOGS: logs[:10], REFERRAL_UPDATES: updates[:10]}
    )
    merged_dir = tables.write_tables(
        tmp_path / "merged",
        {**ROWS, REFERRALS: sql_records("referral_upsert", odd_dir)},
    )

    def refresh(batch_dir):
        main(
            [
                "refresh",
                "--data",
                export_dir,
                "--delivery",
                batch_dir,
                "--output",
                str(tmp_path),
                "--as-of",
                "2024-07-15",
            ]
        )

    assert run_with_crash_after_each_write(lambda: refresh(first_batch)) > 2
    refresh(second_batch)
    report = IncrementalReport(
        spark, str(tmp_path), read_raw_catalog(spark, export_dir), DEFAULT_AS_OF
    )
    assert_matches_sql(report.table.read(), "referral_report", merged_dir)

    latest_changes_df = spark.read.parquet(
        str(max((tmp_path / "stored_report").iterdir()))
    )
    affected_ids = {row["user_referral_id"] for row in logs[:10]} | {
        row["referral_id"] for row in updates[:10]
    }
    assert {row.referral_id for row in latest_changes_df.collect()} <= affected_ids


def test_refresh_handles_separate_and_interrupted_lookup_batches(
    spark, odd_dir, tmp_path
):
    snapshots = ROWS[MEMBER_LOGS]
    leads = ROWS[LEAD_LOGS]
    export_dir = tables.write_tables(
        tmp_path / "export",
        {**ROWS, MEMBER_LOGS: snapshots[60:], LEAD_LOGS: leads[10:]},
    )
    first_batch = tables.write_tables(
        tmp_path / "first",
        {MEMBER_LOGS: snapshots[:60], PAYMENT_FILES: ROWS[PAYMENT_FILES]},
    )
    tables.frame(spark, LEAD_LOGS, leads[:10]).write.parquet(
        str(tmp_path / "second" / "lead_logs.parquet")
    )
    merged_dir = tables.write_tables(
        tmp_path / "merged", {**ROWS, PAYMENTS: sql_records("payment_merge", odd_dir)}
    )
    command = [
        "refresh",
        "--data",
        export_dir,
        "--output",
        str(tmp_path),
        "--as-of",
        "2024-07-15",
        "--merged-payments",
    ]

    main([*command, "--delivery", first_batch])
    assert (
        run_with_crash_after_each_write(
            lambda: main([*command, "--delivery", str(tmp_path / "second")])
        )
        > 1
    )
    report = IncrementalReport(
        spark, str(tmp_path), read_raw_catalog(spark, export_dir), DEFAULT_AS_OF
    )
    assert_matches_sql(report.table.read(), "referral_report", merged_dir)
    latest_changes_df = spark.read.parquet(
        str(max((tmp_path / "stored_report").iterdir()))
    )
    assert {row.referee_id for row in latest_changes_df.collect()} <= {
        row["lead_id"] for row in leads[:10]
    }


def test_reloading_corrected_file_removes_it_from_quarantine_tables(spark, tmp_path):
    def create_payment_files_df(**line_by_file):
        header = ",".join(PAYMENTS.columns)
        rows = [
            {"file_name": name, "csv_text": f"{header}\n{line}"}
            for name, line in line_by_file.items()
        ]
        return tables.frame(spark, PAYMENT_FILES, rows)

    store = PaymentStore(spark, str(tmp_path))
    for batch_df in (
        create_payment_files_df(mended="cut,short", other="cut,short"),
        create_payment_files_df(mended=",".join(tables.payment().values())),
    ):
        audit_files(batch_df, str(tmp_path))
        store.merge(batch_df)
    for quarantine in (store.quarantine, quarantined_lines(spark, str(tmp_path))):
        assert sorted_rows(quarantine.read().select("file_name")) == [("other",)]


def test_erasure_recovers_from_crashes_and_purges_pii_from_all_files(spark, tmp_path):
    deleted_referee = {
        "referee_id": "member-gone",
        "referee_name": "erase me",
        "referee_phone": "erase me",
    }
    rows_by_table = {
        MEMBER_LOGS: [
            tables.member(1, "gone", name="erase me"),
            tables.member(2, "gone", is_deleted="y"),
            tables.member(3),
        ],
        REFERRALS: [tables.referral("a", **deleted_referee), tables.referral("gone")],
        REFERRAL_UPDATES: [tables.referral("a", update_id=1, **deleted_referee)],
    }
    catalog = read_raw_catalog(
        spark,
        tables.write_tables(tmp_path / "in", rows_by_table),
        [*EXPORT_TABLES, REFERRAL_UPDATES],
    )
    store = PiiTables(spark, str(tmp_path / "out"))
    store.initialize(catalog, DEFAULT_AS_OF)
    assert run_with_crash_after_each_write(store.erase) == 4

    stored_text = str(
        [
            pq.read_table(file).to_pylist()
            for file in (tmp_path / "out").rglob("*.parquet")
        ]
    ).lower()
    assert "erase me" not in stored_text and "member-phone-gone" not in stored_text
    report_df = (
        store.tables["referral_report"]
        .read()
        .select("referral_id", "referrer_name", "referee_name")
    )
    assert sorted_rows(report_df) == [
        ("a", "member a", None),
        ("gone", None, "Ada Lovely"),
    ]
    assert len(PiiTables(spark, str(tmp_path / "out")).erase()) == 4


def test_backfill_overwrites_only_requested_partitions(spark, odd_dir, tmp_path):
    def list_report_files():
        return set(Path(report.path).rglob("*.parquet"))

    report = MonthlyReport(spark, str(tmp_path))
    command = ["backfill", "--data", odd_dir, "--output", str(tmp_path)]
    main([*command, "--as-of", "2024-07-15"])
    initial_files = list_report_files()
    monthly_counts = sorted_rows(report.read().groupBy("report_month").count())
    for months in (["2024-03"], ["2024-03", "unknown"]):
        main([*command, "--as-of", "2025-01-15", "--months", *months])
        assert {path.parent.name for path in initial_files ^ list_report_files()} == {
            f"report_month={month}" for month in months
        }
        assert (
            sorted_rows(report.read().groupBy("report_month").count()) == monthly_counts
        )


def test_backfill_clears_partition_with_no_source_rows(spark, odd_dir, tmp_path):
    catalog = read_raw_catalog(spark, odd_dir)
    report = MonthlyReport(spark, str(tmp_path))
    report.write(catalog, DEFAULT_AS_OF)
    expected_count = report.read().filter("report_month != '2024-03'").count()
    report.backfill(
        {**catalog, REFERRALS: catalog[REFERRALS].filter(F.lit(False))},
        ["2024-03"],
        DEFAULT_AS_OF,
    )
    assert report.read().count() == expected_count


@pytest.mark.parametrize("month", ["2024-13", "2024-3", "../2024-03"])
def test_backfill_rejects_invalid_month(spark, odd_dir, tmp_path, month):
    with pytest.raises(ValueError, match="neither a month"):
        MonthlyReport(spark, str(tmp_path)).backfill(
            read_raw_catalog(spark, odd_dir), [month], datetime(2025, 1, 1)
        )
