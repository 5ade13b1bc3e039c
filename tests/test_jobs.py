"""Tests for the output files of batch jobs run through the CLI."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import tables
from tests.comparison import assert_matches_sql, sorted_rows, sql_records
from vouchlens.cli import main
from vouchlens.plans.quality.files import quarantined_lines
from vouchlens.plans.report import batch
from vouchlens.plans.report.job import REPORT_COLUMNS, read_report
from vouchlens.queries import QUERIES
from vouchlens.sources.schema import (
    EXPORT_TABLES,
    MEMBER_LOGS,
    PAYMENTS,
    REFERRALS,
    REWARD_LOGS,
    REWARDS,
    STATUSES,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: object) -> None:
    main([str(arg) for arg in args])


def write_export(export_dir: Path, referrals: list[dict]) -> Path:
    """Simulate an upstream export: write one CSV per table, with columns sorted by name rather than in schema order."""
    rows_by_table = {
        REFERRALS: referrals,
        REWARD_LOGS: [tables.reward_log(1)],
        MEMBER_LOGS: [tables.member(1)],
        PAYMENTS: [tables.payment()],
        STATUSES: tables.STATUS_ROWS,
        REWARDS: tables.REWARD_ROWS,
    }
    export_dir.mkdir(exist_ok=True)
    for table in EXPORT_TABLES:
        with open(
            export_dir / table.csv_name, "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, sorted(table.columns))
            writer.writeheader()
            writer.writerows(rows_by_table.get(table, []))
    return export_dir


def read_csv_rows(csv_dir: Path) -> list[dict]:
    return [
        row
        for part_file in csv_dir.glob("*.csv")
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


@pytest.fixture
def export(tmp_path):
    return write_export(tmp_path / "export", [tables.referral(), tables.referral("b")])


@pytest.fixture(scope="module")
def odd_export(spark, odd_dir, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("odd-export")
    run("to-csv", "--data", odd_dir, "--output", export_dir)
    return export_dir


def test_report_writes_plain_csv_and_rerun_overwrites_only_the_report(export, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    run("report", "--input", export, "--output", tmp_path, "--as-of", "2024-07-15")
    rows = {row["referral_id"]: row for row in read_csv_rows(tmp_path / "report")}
    assert list(rows["a"]) == list(REPORT_COLUMNS)
    assert (rows["a"]["referral_at"], rows["a"]["is_business_logic_valid"]) == (
        "2024-05-10 10:00:00.000000",
        "true",
    )
    assert (rows["b"]["referral_at"], rows["b"]["referrer_name"]) == ("", "")

    run(
        "report",
        "--input",
        export,
        "--output",
        tmp_path,
        "--as-of",
        "2026-01-01",
        "--correct",
        "fallback_zones",
    )
    rerun_rows = read_csv_rows(tmp_path / "report")
    assert [row["is_business_logic_valid"] for row in rerun_rows] == ["false", "false"]
    assert all(row["referral_at"] for row in rerun_rows)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_report_with_corrected_option_matches_reference_sql(
    spark, odd_dir, odd_export, tmp_path
):
    run(
        "report",
        "--input",
        odd_export,
        "--output",
        tmp_path,
        "--as-of",
        "2024-07-15",
        "--reading",
        "corrected",
    )
    assert_matches_sql(
        read_report(spark, str(tmp_path)), "referral_report_corrected", odd_dir
    )


def test_profile_writes_single_file_in_table_and_column_order(export, tmp_path):
    for _ in range(2):
        run("profile", "--input", export, "--output", tmp_path, "--single-line")
    assert len(list((tmp_path / "profile").glob("*.csv"))) == 1
    assert [
        (row["table_name"], row["column_name"])
        for row in read_csv_rows(tmp_path / "profile")
    ] == [(table.name, name) for table in EXPORT_TABLES for name in table.columns]


def test_batch_restart_skips_completed_stage_and_reruns_failed_stage(
    export, tmp_path, monkeypatch
):
    def fail_after_partial_write(*_, **__):
        (tmp_path / "report").mkdir()
        (tmp_path / "report" / "part-half.csv").write_text(
            ",".join(REPORT_COLUMNS) + "\n1,cut"
        )
        raise RuntimeError("stopped")

    command = (
        "batch",
        "--input",
        export,
        "--output",
        tmp_path,
        "--as-of",
        "2024-07-15",
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(batch, "run_report", fail_after_partial_write)
        run(*command)
    profile_files = sorted((tmp_path / "profile").iterdir())

    run(*command)
    report_files = sorted((tmp_path / "report").iterdir())
    run(*command)
    assert sorted((tmp_path / "profile").iterdir()) == profile_files
    assert sorted((tmp_path / "report").iterdir()) == report_files
    assert [tuple(row.values()) for row in read_csv_rows(tmp_path / "manifest")] == [
        ("profile", "1", "16", "44", "1"),
        ("report", "2", "16", "2", "1"),
    ]

    next((tmp_path / "profile").glob("*.csv")).write_text("cut short")
    run(*command)
    assert len(read_csv_rows(tmp_path / "profile")) == 44
    assert sorted((tmp_path / "report").iterdir()) == report_files

    write_export(export, [tables.referral()])
    run(*command)
    assert [row["rows_read"] for row in read_csv_rows(tmp_path / "manifest")] == [
        "15",
        "15",
    ]
    assert len(read_csv_rows(tmp_path / "report")) == 1


@pytest.mark.parametrize("command", ["report", "profile", "batch"])
def test_job_exits_with_error_when_export_file_is_missing(tmp_path, command):
    with pytest.raises(SystemExit, match="user_referrals.csv is absent"):
        run(command, "--input", tmp_path, "--output", tmp_path)


def test_conform_preserves_row_counts_and_renames_generic_columns(
    odd_dir, odd_export, tmp_path
):
    for _ in range(2):
        run("conform", "--input", odd_export, "--output", tmp_path)
    for table in EXPORT_TABLES:
        typed_table = pq.read_table(tmp_path / "typed" / table.name)
        assert (
            typed_table.num_rows
            == pq.read_table(f"{odd_dir}/{table.name}.parquet").num_rows
        )
        assert not {"id", "created_at"} & set(typed_table.column_names)


def test_rejected_referrals_are_quarantined_unchanged(export, tmp_path):
    rejected = tables.referral("b", referral_at="soon", referral_reward_id="#2")
    write_export(export, [tables.referral(), rejected])
    for _ in range(2):
        run("quarantine", "--input", export, "--output", tmp_path)
    [accepted] = pq.read_table(tmp_path / "accepted_referrals").to_pylist()
    assert (accepted["referral_id"], accepted["referral_reward_id"]) == ("a", 1)
    assert pq.read_table(tmp_path / "quarantined_referrals").to_pylist() == [
        {**rejected, "reasons": "bad_referral_at,unknown_reward"}
    ]


def test_malformed_payment_lines_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    for _ in range(2):
        run("audit-files", "--delivery", odd_dir, "--output", tmp_path)
    csv_text_by_file = dict(
        sorted_rows(pq.read_table(f"{odd_dir}/payment_files.parquet"))
    )
    quarantined_rows = quarantined_lines(spark, str(tmp_path)).read().collect()
    assert len(quarantined_rows) == sum(
        row["short_count"] + row["long_count"]
        for row in sql_records("csv_file_audit", odd_dir)
    )
    for row in quarantined_rows:
        assert [
            line for line in csv_text_by_file[row["file_name"]].splitlines() if line
        ][row["record_no"]] == row["line"]


def test_query_runs_on_csv_export_converted_to_parquet(
    spark, odd_dir, odd_export, tmp_path
):
    run("to-parquet", "--input", odd_export, "--output", tmp_path)
    run("query", "latest_lead", "--data", tmp_path, "--save", tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), "latest_lead", odd_dir
    )


def test_list_command_prints_every_query(capsys):
    run("list")
    query_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    ]
    assert query_names == list(QUERIES)
