"""Steps that deduplicate history tables, join lookups to referrals and derive the report columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.operators.frames import union_all
from vouchlens.plans.report.enrich import (
    PAYMENT_LABELS,
    REFERRER_ZONE_TIME_COLUMNS,
    enrich_catalog,
    load_referrals_with_lookups,
    with_source_category,
)
from vouchlens.plans.report.history import ORDERING_TIME_COLUMNS, load_current_rows
from vouchlens.plans.report.job import build_report
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.sources.catalog import read_raw_catalog
from vouchlens.sources.schema import (
    LEAD_LOGS,
    MEMBER_LOGS,
    PAYMENTS,
    REFERRALS,
    REWARD_LOGS,
    REWARDS,
    STATUSES,
)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID of the top-ranked row per key in each of the three history tables."""
    return union_all(
        load_current_rows(spark, data_dir, table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS key_value",
            f"{table.renames['id']} AS kept_id",
        )
        for table in ORDERING_TIME_COLUMNS
    )


def join_latest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each referral to its latest reward log."""
    return load_referrals_with_lookups(spark, data_dir, REWARD_LOGS).select(
        "referral_id", "referral_details_id", "reward_granted_at", "is_reward_granted"
    )


def join_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each referral to its status label."""
    return load_referrals_with_lookups(spark, data_dir, STATUSES).select(
        "referral_id", "user_referral_status_id", "referral_status"
    )


def join_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each referral to its reward value and type."""
    return load_referrals_with_lookups(spark, data_dir, REWARDS).select(
        "referral_id", "referral_reward_id", "reward_value", "reward_type"
    )


def join_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each referral to all payment rows for its transaction. Unmatched referrals keep their `transaction_id`."""
    return load_referrals_with_lookups(spark, data_dir, PAYMENTS).select(
        "referral_id", "transaction_id", "transaction_at", *PAYMENT_LABELS
    )


def join_lead_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each referral to its latest lead log, matching only when the referral source is a lead."""
    return load_referrals_with_lookups(spark, data_dir, LEAD_LOGS).select(
        "referral_id",
        "referral_source",
        "referee_id",
        "lead_log_id",
        "lead_source_category",
    )


def join_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each referral to its referrer's current membership record."""
    return load_referrals_with_lookups(spark, data_dir, MEMBER_LOGS).select(
        "referral_id",
        "referrer_id",
        "referrer_name",
        "referrer_phone_number",
        "referrer_homeclub",
        "timezone_homeclub",
        "membership_expired_date",
        "is_deleted",
    )


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referrals by raw source value and derived source category."""
    referrals_df = load_referrals_with_lookups(spark, data_dir, LEAD_LOGS).withColumn(
        "written_source", F.col("referral_source")
    )
    grouped = with_source_category(referrals_df).groupBy(
        "written_source", "referral_source_category"
    )
    return grouped.agg(F.count("*").alias("referral_count"))


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referral columns that the enrichment stage adds or rewrites after the lookup joins."""
    return enrich_catalog(
        read_raw_catalog(spark, data_dir, [REFERRALS, LEAD_LOGS])
    ).select(
        "referral_id", "referral_source", "referral_source_category", "referee_name"
    )


def localize_joined_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five timestamps converted to the referrer's time zone. They are null if the zone is missing."""
    catalog = read_raw_catalog(
        spark, data_dir, [REFERRALS, REWARD_LOGS, MEMBER_LOGS, STATUSES, REWARDS]
    )
    return enrich_catalog(catalog).select(
        "referral_id", "timezone_homeclub", *REFERRER_ZONE_TIME_COLUMNS
    )


def report_projection(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the 22-column report directly from the stored tables, without intermediate files."""
    return build_report(read_raw_catalog(spark, data_dir), as_of)
