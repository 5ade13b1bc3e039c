"""Referral volume, conversion and time to payment, by source and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchlens.functions.clock import (
    SECOND,
    WEEK,
    micros_between,
    month_start,
    utc_date,
    floor_to_units,
)
from vouchlens.functions.logic import all_of
from vouchlens.functions.text import is_missing, equals_ignore_case, normalize_label
from vouchlens.operators.as_of import join_as_of
from vouchlens.operators.frames import alias_columns
from vouchlens.operators.lookup import matched
from vouchlens.operators.profile import SKETCH_PRECISION
from vouchlens.plans.outcomes import (
    flag_paid,
    flag_successful,
    is_paid,
    summarize_payments,
)
from vouchlens.plans.referrals import load_referrals
from vouchlens.plans.report.enrich import (
    load_referrals_with_lookups,
    with_source_category,
)
from vouchlens.plans.vocabulary import NEW_MEMBERSHIP
from vouchlens.sources.catalog import read_typed_table
from vouchlens.sources.schema import LEAD_LOGS, PAYMENTS, REWARD_LOGS, STATUSES


def source_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the referral-to-reward funnel by source and category. Each stage is a subset of the previous one."""
    referrals = with_source_category(
        load_referrals_with_lookups(spark, data_dir, LEAD_LOGS, REWARD_LOGS)
    )
    referrals = flag_successful(referrals, read_typed_table(spark, data_dir, STATUSES))
    referrals = flag_paid(referrals, read_typed_table(spark, data_dir, PAYMENTS))
    stages = {
        "referred": F.lit(True),
        "with_transaction": ~is_missing("transaction_id"),
        "paid": F.col("is_paid"),
        "successful": F.col("is_successful"),
        "granted": F.col("is_reward_granted"),
    }
    conditions = list(stages.values())
    stage_counts = {
        name: F.count_if(all_of(conditions[: index + 1]))
        for index, name in enumerate(stages)
    }
    return referrals.groupBy("referral_source", "referral_source_category").agg(
        *alias_columns(**stage_counts)
    )


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly and cumulative conversions to a new paid membership for each monthly (UTC) referral cohort."""
    referrals = (
        load_referrals(spark, data_dir)
        .select("referral_id", "transaction_id", F.col("referral_at").alias("at"))
        .withColumn("cohort_month", month_start(utc_date("at")))
    )
    paid_signups = (
        read_typed_table(spark, data_dir, PAYMENTS)
        .filter(is_paid() & equals_ignore_case("transaction_type", NEW_MEMBERSHIP))
        .selectExpr("transaction_id", "transaction_at AS at")
        .dropna()
        .distinct()
    )
    week_no = floor_to_units(micros_between("at", "following.at"), WEEK).cast("int")
    weekly = (
        join_as_of(
            referrals.dropna(), paid_signups, "transaction_id", "at", "referral_id"
        )
        .filter("following IS NOT NULL")
        .groupBy("cohort_month", week_no.alias("week_no"))
        .agg(F.count("*").alias("converted"))
    )
    running_total = F.sum("converted").over(
        Window.partitionBy("cohort_month").orderBy("week_no")
    )
    cohort_sizes = referrals.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return matched(
        weekly.withColumn("converted_to_date", running_total),
        cohort_sizes,
        "cohort_month",
    ).selectExpr(
        "cohort_month",
        "week_no",
        "cohort_size",
        "converted",
        "converted_to_date",
        "converted_to_date / cohort_size AS share_to_date",
    )


def payment_delay_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of the referral-to-payment delay, in seconds, for each source.

    Each result is an observed delay with a rank error of at most 0.1%.
    """
    referrals = load_referrals(spark, data_dir).filter("transaction_id IS NOT NULL")
    joined = matched(
        referrals,
        summarize_payments(read_typed_table(spark, data_dir, PAYMENTS)),
        "transaction_id",
    )
    delays = joined.select(
        normalize_label("referral_source").alias("referral_source"),
        floor_to_units(micros_between("referral_at", "paid_at"), SECOND).alias("delay"),
    )
    quantiles = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], accuracy=10_000
    )
    source_stats = (
        delays.filter("delay IS NOT NULL")
        .groupBy("referral_source")
        .agg(
            *alias_columns(
                referral_count=F.count("*"),
                levels=F.map_from_arrays(F.lit(list(percentiles)), quantiles),
            )
        )
    )
    exploded = source_stats.select(
        "*", F.explode("levels").alias("percent_level", "delay_seconds")
    )
    return exploded.select(
        "referral_source", "percent_level", "referral_count", "delay_seconds"
    )


def referee_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct referee phones per source by UTC month, over a rolling three months, and to date.

    Each month is aggregated into one HyperLogLog sketch, and longer periods are unions of the monthly sketches.
    """
    contacts = load_referrals(spark, data_dir).select(
        normalize_label("referral_source").alias("referral_source"),
        month_start(utc_date("referral_at")).alias("referral_month"),
        "referee_phone",
    )
    monthly_sketches = (
        contacts.dropna(subset=["referral_month", "referee_phone"])
        .groupBy("referral_source", "referral_month")
        .agg(
            *alias_columns(
                referral_count=F.count("*"),
                phones=F.hll_sketch_agg("referee_phone", SKETCH_PRECISION),
            )
        )
    )
    month_window = Window.partitionBy("referral_source").orderBy(
        F.year("referral_month") * 12 + F.month("referral_month")
    )

    def estimate_reach(start_offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("phones").over(month_window.rangeBetween(start_offset, 0))
        )

    reach_columns = {
        "month_reach": F.hll_sketch_estimate("phones"),
        "three_month_reach": estimate_reach(-2),
        "total_reach": estimate_reach(Window.unboundedPreceding),
    }
    return monthly_sketches.withColumns(reach_columns).drop("phones")
