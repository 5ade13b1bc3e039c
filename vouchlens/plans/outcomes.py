"""Referral outcomes, reduced to one row per key so that duplicates in joined tables don't affect results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.functions.parsing import read_time
from vouchlens.functions.text import equals_ignore_case
from vouchlens.operators.lookup import flag_match
from vouchlens.operators.ranking import latest_per_key
from vouchlens.plans.vocabulary import PAID, SUCCESSFUL
from vouchlens.sources.schema import PAYMENTS


def is_paid() -> Column:
    """Return whether a payment row's status is paid (case-insensitive)."""
    return equals_ignore_case("transaction_status", PAID)


def summarize_payments(payments: DataFrame) -> DataFrame:
    """Aggregate by `transaction_id` into `is_paid` (any row is paid) and `paid_at` (earliest paid timestamp)."""
    return payments.groupBy("transaction_id").agg(
        F.bool_or(is_paid()).alias("is_paid"),
        F.min(F.when(is_paid(), F.col("transaction_at"))).alias("paid_at"),
    )


def get_latest_payments(raw_payments: DataFrame, *tiebreakers: Column) -> DataFrame:
    """Return the latest row for each transaction.

    Unparseable timestamps rank last. Ties are resolved by `tiebreakers`, then by the raw string values.
    """
    value_columns = [name for name in PAYMENTS.columns if name != "transaction_id"]
    return latest_per_key(
        raw_payments,
        ["transaction_id"],
        [read_time("transaction_at"), *tiebreakers, *value_columns],
    )


def flag_paid(referrals: DataFrame, payments: DataFrame) -> DataFrame:
    """Add `is_paid`, which is true if any payment row for the referral's transaction is paid."""
    return flag_match(
        referrals,
        payments.filter(is_paid()),
        "transaction_id",
        "is_paid",
        spread_by="referral_id",
    )


def flag_successful(referrals: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add `is_successful`, which is true if the referral's status description is successful (case-insensitive)."""
    successful_statuses = statuses.filter(equals_ignore_case("description", SUCCESSFUL))
    return flag_match(
        referrals,
        successful_statuses,
        {"user_referral_status_id": "id"},
        "is_successful",
    )
