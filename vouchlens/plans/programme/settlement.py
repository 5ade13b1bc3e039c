"""Reward reconciliation: rewards still owed to members, and rewards to revoke after a refund."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import (
    DAY,
    timestamp_literal,
    micros_between,
    floor_to_units,
)
from vouchlens.functions.logic import all_of, first_true_name, holds
from vouchlens.functions.parsing import read_time
from vouchlens.functions.text import is_missing, equals_ignore_case
from vouchlens.operators.conform import nullify_empty_strings
from vouchlens.operators.frames import alias_columns
from vouchlens.operators.lookup import lacking_match, lookup, matched
from vouchlens.plans.outcomes import get_latest_payments
from vouchlens.plans.referrals import load_referrals
from vouchlens.plans.report.enrich import enrich_catalog
from vouchlens.plans.report.history import get_current_rows
from vouchlens.plans.report.readings import CORRECTED_CONFIG
from vouchlens.plans.report.validation import RulePredicates
from vouchlens.plans.vocabulary import DEFAULT_AS_OF, REFUNDED
from vouchlens.sources.catalog import read_raw_catalog, read_raw_table, read_typed_table
from vouchlens.sources.schema import EXPORT_TABLES, PAYMENTS, REWARD_LOGS
from vouchlens.sources.scratch import materialize


def owed_rewards(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find eligible referrals that were never granted a reward, which the report doesn't distinguish from abuse.

    Excludes referrals with any logged grant, even one that was later reversed, since the reversal was deliberate.
    Also excludes referrals whose payment is currently refunded. `missing_step` is `assignment` if the referral has no
    reward assigned, `reward_value` if the assigned reward is unknown or has no value, and `grant` otherwise.
    """
    predicates = RulePredicates.of(as_of, CORRECTED_CONFIG)
    is_eligible = all_of(
        replace(predicates, reward_granted=F.lit(True)).reward_conditions()
    )
    eligible = (
        enrich_catalog(
            read_raw_catalog(
                spark, data_dir, [t for t in EXPORT_TABLES if t is not REWARD_LOGS]
            ),
            CORRECTED_CONFIG,
        )
        .filter(is_eligible)
        .groupBy("referral_id", "referrer_id", "referrer_homeclub", "transaction_id")
        .agg(
            *alias_columns(
                paid_at=F.min("transaction_instant"),
                has_value=F.bool_or(holds(predicates.has_reward)),
            )
        )
    )
    grants = read_typed_table(spark, data_dir, REWARD_LOGS).filter("is_reward_granted")
    ungranted = lacking_match(eligible, grants, {"referral_id": "user_referral_id"})
    unsettled = matched(
        ungranted,
        load_referrals(spark, data_dir).select("referral_id", "is_rewarded"),
        "referral_id",
    )
    missing_steps = {
        "assignment": ~F.col("is_rewarded"),
        "reward_value": ~F.col("has_value"),
    }
    return lacking_match(
        unsettled, _load_refunds(spark, data_dir), "transaction_id"
    ).select(
        "referral_id",
        "referrer_id",
        "referrer_homeclub",
        "transaction_id",
        first_true_name(missing_steps, otherwise="grant").alias("missing_step"),
        "paid_at",
        floor_to_units(micros_between("paid_at", timestamp_literal(as_of)), DAY).alias(
            "days_waiting"
        ),
    )


def refunded_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rewards whose latest log row is a grant but which are linked to a currently refunded payment.

    The grant and the referral can reference different payments. `refunded_payment` identifies the refunded one:
    `cited` (the grant's), `named` (the referral's) or `both`. A payment made again after a refund counts as paid.
    """
    latest_grants = get_current_rows(
        read_typed_table(spark, data_dir, REWARD_LOGS), REWARD_LOGS
    ).filter("is_reward_granted")
    grants = latest_grants.selectExpr(
        "user_referral_id AS referral_id", "source_transaction_id", "reward_granted_at"
    )
    rewards = load_referrals(spark, data_dir).join(grants, "referral_id")
    refunds = materialize(_load_refunds(spark, data_dir)).frame
    for role, key in (("cited", "source_transaction_id"), ("named", "transaction_id")):
        rewards = lookup(
            rewards,
            refunds.withColumnRenamed("refunded_at", role),
            {key: "transaction_id"},
            "referral_id",
        )
    is_refunded = {role: F.isnotnull(role) for role in ("cited", "named")}
    return rewards.filter(is_refunded["cited"] | is_refunded["named"]).select(
        "referral_id",
        "referrer_id",
        "transaction_id",
        "source_transaction_id",
        first_true_name({"both": all_of(is_refunded.values()), **is_refunded}).alias(
            "refunded_payment"
        ),
        F.greatest("cited.time", "named.time").alias("refunded_at"),
        "reward_granted_at",
    )


def _load_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions whose latest row is a refund.

    `refunded_at` is a struct, so it is non-null even when its `time` field is null.
    """
    payments = nullify_empty_strings(
        read_raw_table(spark, data_dir, PAYMENTS), PAYMENTS
    ).filter(~is_missing("transaction_id"))
    refunds = get_latest_payments(payments).filter(
        equals_ignore_case("transaction_status", REFUNDED)
    )
    return refunds.select(
        "transaction_id",
        F.struct(read_time("transaction_at").alias("time")).alias("refunded_at"),
    )
