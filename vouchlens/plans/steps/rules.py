"""Validation steps: individual predicates, individual rules and their combined result. Null means unknown.

Each step joins only the tables it needs. Steps that join payments repeat a referral for each matching payment row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from vouchlens.functions.clock import calendar_days_between
from vouchlens.functions.logic import any_of
from vouchlens.operators.frames import alias_columns
from vouchlens.plans.report.enrich import enrich_catalog
from vouchlens.plans.report.validation import (
    VALIDITY_COLUMN,
    RulePredicates,
    load_validated_referrals,
)
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.sources.catalog import read_raw_catalog
from vouchlens.sources.schema import (
    MEMBER_LOGS,
    PAYMENTS,
    REFERRALS,
    REWARD_LOGS,
    REWARDS,
    STATUSES,
    Table,
)

# Comparing referral and payment local times requires the referrer's time zone.
_TIMEZONE_TABLES = (PAYMENTS, MEMBER_LOGS)
_RULE_INPUT_TABLES = (*_TIMEZONE_TABLES, REWARDS, STATUSES, REWARD_LOGS)


def compare_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the numeric, string and timestamp comparison predicates."""
    predicates = RulePredicates.of(DEFAULT_AS_OF)
    return _select_enriched(
        spark,
        data_dir,
        [*_TIMEZONE_TABLES, REWARDS, STATUSES],
        has_reward=predicates.has_reward,
        is_successful=predicates.is_successful,
        is_paid=predicates.is_paid,
        is_new_membership=predicates.is_new_membership,
        paid_after_referral=predicates.paid_after_referral,
        paid_before_referral=predicates.paid_before_referral,
    )


def null_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the null-check predicates. The string `null` counts as a transaction ID."""
    predicates = RulePredicates.of(DEFAULT_AS_OF)
    return _select_enriched(
        spark,
        data_dir,
        [REWARDS],
        lacks_reward=predicates.lacks_reward,
        names_transaction=predicates.names_transaction,
    )


def in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the status is pending or failed, the statuses that are valid without a reward."""
    predicates = RulePredicates.of(DEFAULT_AS_OF)
    return _select_enriched(
        spark,
        data_dir,
        [STATUSES],
        "referral_status",
        is_pending_or_failed=predicates.is_pending_or_failed,
    )


def same_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a referral and its payment fall in the same month and year, each in its own local time."""
    predicates = RulePredicates.of(DEFAULT_AS_OF)
    return _select_enriched(
        spark,
        data_dir,
        _TIMEZONE_TABLES,
        "referral_at",
        "transaction_at",
        same_month=predicates.same_month_number & predicates.same_year,
    )


def membership_active(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check whether the referrer's membership expires strictly after `as_of`."""
    is_active = RulePredicates.of(as_of).membership_active
    return _select_enriched(
        spark,
        data_dir,
        [MEMBER_LOGS],
        "membership_expired_date",
        membership_active=is_active,
    )


def num_reward_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local calendar days from each referral to its latest reward log."""
    time_columns = "referral_at", "reward_granted_at"
    return _select_enriched(
        spark,
        data_dir,
        [MEMBER_LOGS, REWARD_LOGS],
        *time_columns,
        num_reward_days=calendar_days_between(*time_columns),
    )


def valid_rewarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule that accepts a rewarded referral meeting every reward condition."""
    return _select_rule_result(
        spark, data_dir, "valid_rewarded", _RULE_INPUT_TABLES, "reward_value"
    )


def valid_unrewarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule that accepts a pending or failed referral without a reward."""
    return _select_rule_result(
        spark,
        data_dir,
        "valid_unrewarded",
        [REWARDS, STATUSES],
        "reward_value",
        "referral_status",
    )


def reward_without_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule that rejects a rewarded referral whose status is not successful."""
    return _select_rule_result(
        spark,
        data_dir,
        "reward_without_success",
        [REWARDS, STATUSES],
        "reward_value",
        "referral_status",
    )


def reward_without_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that rejects a reward for a referral which names no transaction."""
    return _select_rule_result(
        spark,
        data_dir,
        "reward_without_transaction",
        [REWARDS],
        "reward_value",
        "transaction_id",
    )


def paid_without_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule that rejects a referral with a subsequent payment but no reward."""
    return _select_rule_result(
        spark,
        data_dir,
        "paid_without_reward",
        [*_TIMEZONE_TABLES, REWARDS],
        "reward_value",
        "transaction_status",
    )


def success_without_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule that rejects a successful referral whose reward is null or 0."""
    return _select_rule_result(
        spark,
        data_dir,
        "success_without_reward",
        [REWARDS, STATUSES],
        "reward_value",
        "referral_status",
    )


def transaction_before_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule that rejects a referral created after its payment."""
    return _select_rule_result(
        spark,
        data_dir,
        "transaction_before_referral",
        _TIMEZONE_TABLES,
        "referral_at",
        "transaction_at",
    )


def boolean_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether any rule accepts and whether any rule rejects, before nulls are treated as false."""
    rules = RulePredicates.of(DEFAULT_AS_OF).rules()
    accepted = any_of(rules.accept.values())
    rejected = any_of(rules.reject.values())
    return _select_enriched(
        spark, data_dir, _RULE_INPUT_TABLES, accepted=accepted, rejected=rejected
    )


def rule_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the referral ID and the validity flag."""
    return load_validated_referrals(spark, data_dir).select(
        "referral_id", VALIDITY_COLUMN
    )


def _select_rule_result(
    spark: SparkSession,
    data_dir: str,
    rule_name: str,
    tables: Sequence[Table],
    *columns: str,
) -> DataFrame:
    rules = RulePredicates.of(DEFAULT_AS_OF).rules()
    return _select_enriched(
        spark,
        data_dir,
        tables,
        *columns,
        **{rule_name: {**rules.accept, **rules.reject}[rule_name]},
    )


def _select_enriched(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    *columns: str,
    **exprs: Column,
) -> DataFrame:
    enriched_df = enrich_catalog(
        read_raw_catalog(spark, data_dir, [REFERRALS, *tables])
    )
    return enriched_df.select("referral_id", *columns, *alias_columns(**exprs))
