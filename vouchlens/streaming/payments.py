"""Streaming jobs over payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import DAY, micros_between
from vouchlens.functions.text import normalize_club, equals_ignore_case
from vouchlens.operators.as_of import join_as_of
from vouchlens.operators.conform import conform, convert_to_local_time
from vouchlens.operators.frames import alias_columns, union_all
from vouchlens.operators.lookup import having_match
from vouchlens.plans.outcomes import is_paid
from vouchlens.plans.referrals import clean_referrals
from vouchlens.plans.vocabulary import NEW_MEMBERSHIP
from vouchlens.sources.filesystem import join
from vouchlens.sources.schema import PAYMENTS, REFERRALS
from vouchlens.sources.scratch import Workspace, scratch_folder
from vouchlens.sources.stored_table import StoredTable
from vouchlens.streaming.job import StreamJob
from vouchlens.streaming.replay import replay

# Maximum time from a referral to a matching payment.
MATCH_PERIOD = 31 * DAY


class ClubDailyPayments(StreamJob):
    """Counts distinct paid transactions, and the new memberships among them, per club and local day."""

    inputs = (PAYMENTS,)
    schema = "club string, local_date date, paid_count bigint, new_count bigint"
    keys = ("club", "local_date")

    def plan(self, payments: DataFrame) -> DataFrame:
        # Count a transaction once per category, even if its rows have conflicting transaction types.
        categories = F.when(
            equals_ignore_case("transaction_type", NEW_MEMBERSHIP),
            F.lit(["paid", "new"]),
        ).otherwise(F.lit(["paid"]))
        categorized_payments = (
            convert_to_local_time(
                conform(payments, PAYMENTS).filter(is_paid()), PAYMENTS
            )
            .select(
                "transaction_id",
                *alias_columns(
                    club=normalize_club("transaction_location"),
                    local_date=F.to_date("transaction_at"),
                    counted_as=F.explode(categories),
                ),
            )
            .dropna()
            .dropDuplicates()
        )
        return categorized_payments.groupBy(*self.keys).agg(
            *[
                F.count_if(F.col("counted_as") == name).alias(f"{name}_count")
                for name in ("paid", "new")
            ]
        )


class PaymentMatch(StreamJob):
    """Matches each referral to its first payment within `MATCH_PERIOD`, regardless of arrival order.

    A stream-stream join emits unmatched rows only after the watermark passes, and pairs every referral with every
    payment for the same transaction. Instead, both streams are appended to one events table, and each micro-batch
    recomputes the matches for its transactions, using an as-of join over the affected time range.
    """

    inputs = (REFERRALS, PAYMENTS)
    schema = """
        referral_id string, transaction_id string, referral_at timestamp_ltz, paid_at timestamp_ltz,
        is_matched boolean
    """
    keys = ("referral_id",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        # Payment events have a null referral_id. Timestamps are epoch microseconds to enable Parquet data skipping.
        event_schema = "referral_id string, transaction_id string, at bigint"
        self._events = StoredTable(
            spark, join(folder, "events"), event_schema, clustered_by="at"
        )

    def plan(self, referrals: DataFrame, payments: DataFrame) -> DataFrame:
        referral_events = clean_referrals(referrals).selectExpr(
            "referral_id", "transaction_id", "referral_at AS at"
        )
        payment_events = (
            conform(payments, PAYMENTS)
            .filter(is_paid())
            .selectExpr("transaction_id", "transaction_at AS at")
        )
        events = union_all([referral_events, payment_events]).dropna(
            subset=["transaction_id", "at"]
        )
        return events.withColumn("at", F.unix_micros("at"))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with Workspace(self.spark) as workspace:
            new_events = workspace.store(batch, first=F.min("at"), last=F.max("at"))
            if not new_events.rows:
                return
            self._events.append(new_events.frame, batch_id)
            start = new_events.metrics["first"] - MATCH_PERIOD
            end = new_events.metrics["last"]
            events_in_range = self._events.read().filter(
                F.col("at").between(start, end + MATCH_PERIOD)
            )
            affected_events = having_match(
                events_in_range, new_events.frame, "transaction_id"
            )
            referrals = affected_events.filter(
                F.isnotnull("referral_id") & (F.col("at") <= end)
            )
            payments = (
                affected_events.filter(F.isnull("referral_id"))
                .select("transaction_id", "at")
                .distinct()
            )
            self.table.replace(
                _match_first_payments(referrals, payments, workspace), batch_id
            )


def stream_club_daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payments and return paid transaction counts per club and local day."""
    return replay(
        ClubDailyPayments(spark, scratch_folder(spark, "club-payments")), data_dir
    )


def stream_referral_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both streams and return each referral that has a transaction ID, with its matching payment, if any."""
    return replay(PaymentMatch(spark, scratch_folder(spark, "payment-match")), data_dir)


def _match_first_payments(
    referrals: DataFrame, payments: DataFrame, workspace: Workspace
) -> DataFrame:
    joined = join_as_of(
        referrals,
        payments,
        "transaction_id",
        "at",
        "referral_id",
        store=workspace.store,
    )
    referral_at = F.timestamp_micros("at")
    next_payment_at = F.timestamp_micros("following.at")
    paid_at = F.when(
        micros_between(referral_at, next_payment_at) <= MATCH_PERIOD, next_payment_at
    )
    return joined.select(
        "referral_id",
        "transaction_id",
        *alias_columns(
            referral_at=referral_at, paid_at=paid_at, is_matched=F.isnotnull(paid_at)
        ),
    )
