"""Test that streaming jobs neither lose nor duplicate rows after mid-batch failures or late-arriving data."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import tables
from tests.comparison import assert_matches_sql, sorted_rows
from tests.odd_tables import generate_edge_case_tables
from tests.stops import run_with_crash_after_each_write
from vouchlens.cli import main
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.sources.catalog import read_raw_catalog
from vouchlens.sources.schema import PAYMENTS, REFERRALS, REWARD_LOGS
from vouchlens.streaming.logs import LogIngest, LogSessions, RewardState
from vouchlens.streaming.payments import ClubDailyPayments, PaymentMatch
from vouchlens.streaming.profile import DailyProfile
from vouchlens.streaming.referrals import (
    OverdueRewards,
    ReferralValidation,
    ReferrerVelocity,
)

JOBS = {
    "stream_log_ingest": LogIngest,
    "stream_reward_state": RewardState,
    "stream_log_sessions": LogSessions,
    "stream_club_daily_payments": ClubDailyPayments,
    "stream_referral_payment_match": PaymentMatch,
    "stream_referral_validation": ReferralValidation,
    "stream_referrer_velocity": ReferrerVelocity,
    "stream_overdue_rewards": OverdueRewards,
    "stream_profile": DailyProfile,
}


def write_to_inbox(inbox: Path, rows_by_table: dict) -> None:
    for table, records in rows_by_table.items():
        table_dir = inbox / table.name
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            tables.arrow_table(table, records),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_crash_between_write_and_checkpoint(
    spark, odd_dir, tmp_path, name
):
    rows_by_table = generate_edge_case_tables(seed=1)
    inbox = tmp_path / "inbox"
    job_cls = JOBS[name]
    job_args = (
        (read_raw_catalog(spark, odd_dir), DEFAULT_AS_OF)
        if job_cls in (ReferralValidation, OverdueRewards)
        else ()
    )
    job = job_cls(spark, str(tmp_path), *job_args)

    def process_available_files():
        job.start(str(inbox), max_files=1).awaitTermination()

    write_to_inbox(inbox, {table: rows_by_table[table][0::3] for table in job.inputs})
    process_available_files()
    for offset in (1, 2):
        write_to_inbox(
            inbox, {table: rows_by_table[table][offset::3] for table in job.inputs}
        )
    assert run_with_crash_after_each_write(process_available_files) > 0
    assert_matches_sql(job.result(), name, odd_dir)


def test_late_arriving_grant_dated_within_deadline_retracts_alert(
    spark, odd_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    command = [
        "stream",
        "overdue-rewards",
        "--inbox",
        str(inbox),
        "--output",
        str(tmp_path),
        "--lookups",
        odd_dir,
    ]
    job = OverdueRewards(
        spark, str(tmp_path), read_raw_catalog(spark, odd_dir), DEFAULT_AS_OF
    )

    write_to_inbox(
        inbox,
        {
            REFERRALS: [tables.referral()],
            REWARD_LOGS: [tables.reward_log(1, created_at="2024-06-01")],
        },
    )
    main(command)
    assert sorted_rows(job.result()) == [
        ("a", datetime(2024, 5, 18, 3), datetime(2024, 6, 1))
    ]
    write_to_inbox(
        inbox, {REWARD_LOGS: [tables.reward_log(2, created_at="2024-05-18T03:00:00Z")]}
    )
    main(command)
    assert sorted_rows(job.result()) == []


def test_payment_matches_at_window_boundary_regardless_of_arrival_order(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    job = PaymentMatch(spark, str(tmp_path))
    at_window_end = {"transaction_at": "2024-06-10T03:00:00Z"}
    batches = [
        {
            REFERRALS: [tables.referral("early"), tables.referral("unpaid")],
            PAYMENTS: [],
        },
        {
            PAYMENTS: [
                tables.payment("early", **at_window_end),
                tables.payment("late", **at_window_end),
            ]
        },
        {REFERRALS: [tables.referral("late")]},
        {
            PAYMENTS: [
                tables.payment(key, transaction_at="2024-06-10T03:00:00.001Z")
                for key in ("early", "unpaid")
            ]
        },
    ]
    for batch in batches:
        write_to_inbox(inbox, batch)
        job.start(str(inbox)).awaitTermination()
    paid_at = datetime(2024, 6, 10, 3)
    matches = dict(sorted_rows(job.result().select("referral_id", "paid_at")))
    assert matches == {"early": paid_at, "late": paid_at, "unpaid": None}


def test_new_log_rewrites_only_sessions_within_gap_duration(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = LogSessions(spark, str(tmp_path))
    for times in (["01:00", "02:00", "03:00", "04:01"], ["02:30"], ["03:30"]):
        logs = [
            tables.reward_log(
                int(time.replace(":", "")), created_at=f"2024-05-01T{time}:00"
            )
            for time in times
        ]
        write_to_inbox(inbox, {REWARD_LOGS: logs})
        job.start(str(inbox)).awaitTermination()
    sessions = [
        (f"{start:%H:%M}", f"{end:%H:%M}", count)
        for _, start, end, count, _ in sorted_rows(job.result())
    ]
    assert sessions == [
        ("01:00", "01:00", 1),
        ("02:00", "03:30", 4),
        ("04:01", "04:01", 1),
    ]
    latest_change_df = spark.read.parquet(str(max((tmp_path / "table").iterdir())))
    assert set(sorted_rows(latest_change_df.select("first_at"))) == {
        (datetime(2024, 5, 1, 2),)
    }


def test_quarantined_logs_preserve_raw_values(spark, tmp_path):
    invalid_log = tables.reward_log(2, created_at="31/05/2024")
    write_to_inbox(
        tmp_path / "inbox",
        {REWARD_LOGS: [tables.reward_log(1), invalid_log, invalid_log]},
    )
    job = LogIngest(spark, str(tmp_path))
    job.start(str(tmp_path / "inbox")).awaitTermination()
    assert [row.asDict() for row in job.quarantine.read().collect()] == [
        {**invalid_log, "outcome": "bad_time"}
    ]


def test_running_job_processes_new_files_and_checkpoints_state(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = RewardState(spark, str(tmp_path))
    write_to_inbox(inbox, {REWARD_LOGS: [tables.reward_log(1, is_reward_granted="no")]})
    query = job.start(str(inbox), every="200 milliseconds")
    try:
        query.processAllAvailable()
        late_grant_df = tables.frame(
            spark, REWARD_LOGS, [tables.reward_log(2, created_at="2024-05-01")]
        )
        late_grant_df.write.parquet(str(inbox / REWARD_LOGS.name / "later"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows(job.result()) == [
        ("a", 1, datetime(2024, 5, 12, 3), False, datetime(2024, 5, 1))
    ]
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
