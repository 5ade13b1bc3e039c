"""Command-line interface: `python -m vouchlens <command>`. Failed jobs exit with a non-zero status."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from vouchlens.plans.fraud.review import screen_rewards
from vouchlens.plans.maintenance.backfill import MonthlyReport
from vouchlens.plans.maintenance.erasure import PiiTables
from vouchlens.plans.maintenance.memberships import MembershipHistory
from vouchlens.plans.maintenance.payments import PaymentStore
from vouchlens.plans.maintenance.referrals import ReferralStore
from vouchlens.plans.maintenance.refresh import INCREMENTAL_TABLES, IncrementalReport
from vouchlens.plans.profiling.job import run_profile
from vouchlens.plans.quality.files import audit_files
from vouchlens.plans.quality.referrals import quarantine_referrals
from vouchlens.plans.report.batch import BatchJob
from vouchlens.plans.report.cleaning import write_typed_tables
from vouchlens.plans.report.job import run_report
from vouchlens.plans.report.readings import (
    CORRECTIONS,
    CORRECTION_CONFIGS,
    CorrectionConfig,
)
from vouchlens.queries import PACKAGES, QUERIES
from vouchlens.session import build_session
from vouchlens.sources.catalog import (
    read_raw_catalog,
    read_raw_table,
    write_raw_tables,
    list_existing_tables,
)
from vouchlens.sources.csv_files import ExportError, read_export, write_export
from vouchlens.sources.schema import (
    EXPORT_TABLES,
    MEMBER_LOGS,
    PAYMENT_FILES,
    PAYMENTS,
    REFERRAL_UPDATES,
    REFERRALS,
)
from vouchlens.streaming.logs import LogIngest, LogSessions, RewardState
from vouchlens.streaming.payments import ClubDailyPayments, PaymentMatch
from vouchlens.streaming.profile import DailyProfile
from vouchlens.streaming.referrals import (
    OverdueRewards,
    ReferralValidation,
    ReferrerVelocity,
)

Handler = Callable[[SparkSession, Namespace], object]

STREAMS = {
    "log-ingest": LogIngest,
    "reward-state": RewardState,
    "log-sessions": LogSessions,
    "club-daily-payments": ClubDailyPayments,
    "payment-match": PaymentMatch,
    "referrer-velocity": ReferrerVelocity,
    "daily-profile": DailyProfile,
}
STREAMS_WITH_LOOKUPS = {
    "referral-validation": ReferralValidation,
    "overdue-rewards": OverdueRewards,
}

OPTIONS = {
    "--input": {"required": True, "help": "folder with the seven CSV exports"},
    "--data": {"required": True, "help": "folder with the tables as Parquet"},
    "--delivery": {
        "required": True,
        "help": "folder with the newly delivered tables as Parquet",
    },
    "--output": {
        "required": True,
        "help": "folder below which the job keeps its outputs",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "moment at which memberships must be active; default now",
    },
    "--reading": {
        "choices": CORRECTION_CONFIGS,
        "default": "default",
        "help": "how the report reads its inputs",
    },
    "--correct": {
        "choices": CORRECTIONS,
        "nargs": "+",
        "default": [],
        "help": "single corrections to turn on",
    },
    "--single-line": {
        "dest": "multi_line",
        "action": "store_false",
        "help": "no value holds a line break, so the CSV files needn't be searched for one",
    },
    "--merged-payments": {
        "action": "store_true",
        "help": "keep one row per transaction, and take till files",
    },
    "--months": {
        "nargs": "+",
        "help": "months to judge again, like 2024-05; default all",
    },
    "--inbox": {
        "required": True,
        "help": "folder with a sub-folder of arriving Parquet files per table",
    },
    "--lookups": {"help": "folder with the tables that stand still, as Parquet"},
    "--every": {
        "help": "keep running, with a batch this often (like '1 minute'); default stop when caught up"
    },
    "--max-files": {"type": int, "help": "most files per table in one batch"},
    "--save": {
        "help": "new folder to write the result to as Parquet; default print its first rows"
    },
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "one of the names that `list` prints",
    },
    "stream": {"choices": [*STREAMS, *STREAMS_WITH_LOOKUPS]},
}
_VALIDATION_OPTIONS = ("--as-of", "--reading", "--correct")

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. An already active SparkSession is reused and left running."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(describe_queries())
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vouchlens").setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    spark = active_session or build_session()
    try:
        args.handler(spark, args)
    except ExportError as error:
        raise SystemExit(str(error)) from error
    finally:
        if active_session is None:
            spark.stop()


def describe_queries() -> str:
    """Return the name and summary of every query, grouped by package."""
    lines = []
    for package in PACKAGES:
        lines.append(package.__doc__.splitlines()[0])
        lines += [
            f"  {name:<31}{QUERIES[name].__doc__.splitlines()[0]}"
            for name in package.__all__
        ]
    return "\n".join(lines)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="vouchlens",
        description="Validate and profile a member-referral programme.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Print the name and purpose of every query.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(handler=handler, as_of=datetime.now(timezone.utc))
    return parser


def _command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _reading(args: Namespace) -> CorrectionConfig:
    return replace(
        CORRECTION_CONFIGS[args.reading], **dict.fromkeys(args.correct, True)
    )


@_command("report", "--input", "--output", *_VALIDATION_OPTIONS, "--single-line")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the report that marks each referral valid or invalid."""
    run_report(
        spark, args.input, args.output, args.as_of, _reading(args), args.multi_line
    )


@_command("profile", "--input", "--output", "--single-line")
def _profile(spark: SparkSession, args: Namespace) -> None:
    """Write the profile of every column."""
    run_profile(spark, args.input, args.output, args.multi_line)


@_command("batch", "--input", "--output", *_VALIDATION_OPTIONS, "--single-line")
def _batch(spark: SparkSession, args: Namespace) -> None:
    """Write the profile and then the report, skipping stages completed by an earlier run."""
    BatchJob(
        spark, args.input, args.output, args.as_of, _reading(args), args.multi_line
    ).run().show()


@_command("conform", "--input", "--output", "--single-line")
def _conform(spark: SparkSession, args: Namespace) -> None:
    """Write typed copies of the seven tables and print a summary of values lost in type conversion."""
    export = read_export(spark, args.input, multi_line=args.multi_line)
    write_typed_tables(spark, export, args.output).show(truncate=False)


@_command("quarantine", "--input", "--output", "--single-line")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write clean referrals with typed columns and quarantine the rest with their failure reasons."""
    quarantine_referrals(
        spark, read_export(spark, args.input, multi_line=args.multi_line), args.output
    )


@_command("to-parquet", "--input", "--output", "--single-line")
def _to_parquet(spark: SparkSession, args: Namespace) -> None:
    """Convert a CSV export to the raw Parquet tables that queries read."""
    write_raw_tables(
        spark, read_export(spark, args.input, multi_line=args.multi_line), args.output
    )


@_command("to-csv", "--data", "--output")
def _to_csv(spark: SparkSession, args: Namespace) -> None:
    """Write raw Parquet tables as a CSV export."""
    write_export(spark, read_raw_catalog(spark, args.data), args.output)


@_command("audit-files", "--delivery", "--output")
def _audit_files(spark: SparkSession, args: Namespace) -> None:
    """Quarantine malformed lines from incoming payment files and count the files by outcome."""
    audit_df = audit_files(
        read_raw_table(spark, args.delivery, PAYMENT_FILES), args.output
    )
    audit_df.groupBy("outcome").count().show()


@_command("merge-referrals", "--data", "--delivery", "--output")
def _merge_referrals(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming referral updates into the stored referrals."""
    store = ReferralStore(spark, args.output)
    store.initialize(read_raw_table(spark, args.data, REFERRALS))
    store.merge(read_raw_table(spark, args.delivery, REFERRAL_UPDATES))


@_command("merge-payments", "--data", "--delivery", "--output")
def _merge_payments(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming payment files into the stored payments."""
    store = PaymentStore(spark, args.output)
    store.initialize(read_raw_table(spark, args.data, PAYMENTS))
    store.merge(read_raw_table(spark, args.delivery, PAYMENT_FILES))


@_command("load-members", "--delivery", "--output")
def _load_members(spark: SparkSession, args: Namespace) -> None:
    """Load incoming member snapshots into the SCD Type 2 membership history."""
    MembershipHistory(spark, args.output).load(
        read_raw_table(spark, args.delivery, MEMBER_LOGS)
    )


@_command(
    "refresh",
    "--data",
    "--delivery",
    "--output",
    *_VALIDATION_OPTIONS,
    "--merged-payments",
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the report from any incoming updates, logs, snapshots, leads and payment files."""
    export = read_raw_catalog(spark, args.data)
    report = IncrementalReport(
        spark, args.output, export, args.as_of, _reading(args), args.merged_payments
    )
    report.initialize()
    accepted_tables = [
        table
        for table in INCREMENTAL_TABLES
        if args.merged_payments or table is not PAYMENT_FILES
    ]
    report.refresh(
        read_raw_catalog(
            spark,
            args.delivery,
            list_existing_tables(spark, args.delivery, accepted_tables),
        )
    )


@_command("screen", "--data", "--output", "--as-of")
def _screen(spark: SparkSession, args: Namespace) -> None:
    """Run validation and fraud checks on all active reward grants and write the review queue."""
    screen_rewards(spark, args.data, args.output, args.as_of).orderBy("queue_no").show(
        truncate=False
    )


@_command("erase", "--data", "--output", "--as-of")
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase deleted members' PII (names and phone numbers) from the stored table copies and report."""
    store = PiiTables(spark, args.output)
    store.initialize(
        read_raw_catalog(spark, args.data, [*EXPORT_TABLES, REFERRAL_UPDATES]),
        args.as_of,
    )
    if stale_versions := store.erase():
        raise SystemExit(
            "\n".join(
                [
                    "To complete the erasure, delete these versions of earlier runs:",
                    *stale_versions,
                ]
            )
        )


@_command("backfill", "--data", "--output", "--months", *_VALIDATION_OPTIONS)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Write the report partitioned by month, or backfill only the selected months."""
    report = MonthlyReport(spark, args.output, _reading(args))
    catalog = read_raw_catalog(spark, args.data)
    if args.months:
        report.backfill(catalog, args.months, args.as_of)
    else:
        report.write(catalog, args.as_of)


@_command(
    "stream",
    "stream",
    "--inbox",
    "--output",
    "--lookups",
    "--as-of",
    "--every",
    "--max-files",
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    if args.stream in STREAMS:
        job = STREAMS[args.stream](spark, args.output)
    elif args.lookups:
        job = STREAMS_WITH_LOOKUPS[args.stream](
            spark, args.output, read_raw_catalog(spark, args.lookups), args.as_of
        )
    else:
        raise SystemExit(f"{args.stream} needs --lookups.")
    job.start(args.inbox, args.every, args.max_files).awaitTermination()
    job.result().show(truncate=False)


@_command("query", "query", "--data", "--save")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run the named query on a directory of Parquet tables."""
    result_df = QUERIES[args.query](spark, args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)
