"""Report summaries for clubs, finance and auditors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchlens.functions.clock import month_start
from vouchlens.functions.text import is_missing, present
from vouchlens.operators.frames import alias_columns
from vouchlens.operators.lookup import matched
from vouchlens.operators.ranking import top_per_group
from vouchlens.plans.report.readings import CORRECTED_CONFIG
from vouchlens.plans.report.validation import VALIDITY_COLUMN, load_validated_referrals
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.sources.scratch import materialize


def validity_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count invalid rows by club, local month and source category, with all subtotals.

    `total_level` is the grouping ID bitmask of the rolled-up dimensions: 4 for club, 2 for month and 1 for category.
    """
    dimensions = ["referrer_homeclub", "referral_month", "referral_source_category"]
    report_df = load_validated_referrals(
        spark, data_dir, as_of, with_category=True
    ).withColumns(
        {
            "referral_month": month_start("referral_at"),
            "referrer_id": present("referrer_id"),
        }
    )
    # Pre-aggregate per referrer because the cube expands each input row into eight.
    referrer_counts_df = report_df.groupBy(*dimensions, "referrer_id").agg(
        *alias_columns(rows=F.count("*"), invalid=F.count_if(~F.col(VALIDITY_COLUMN)))
    )
    cube_df = referrer_counts_df.cube(*dimensions).agg(
        *alias_columns(
            total_level=F.grouping_id().cast("int"),
            row_count=F.sum("rows"),
            invalid_rows=F.sum("invalid"),
            referrer_count=F.count_distinct("referrer_id"),
        )
    )
    return cube_df.selectExpr(
        "total_level",
        *dimensions,
        "row_count",
        "invalid_rows",
        "invalid_rows / row_count AS invalid_share",
        "referrer_count",
    )


def top_invalid_referrers(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, top: int = 10
) -> DataFrame:
    """Return each club's top referrers by invalid referral count, breaking ties by fewest total referrals."""
    report_df = load_validated_referrals(spark, data_dir, as_of)
    with_referrer_df = report_df.filter(
        ~is_missing("referrer_id") & ~is_missing("referrer_homeclub")
    )
    referrer_counts_df = (
        _aggregate_per_referral(with_referrer_df, "referrer_homeclub", "referrer_id")
        .groupBy("referrer_homeclub", "referrer_id")
        .agg(
            *alias_columns(
                referral_count=F.count("*"),
                invalid_count=F.count_if(~F.col("is_valid")),
            )
        )
        .filter("invalid_count > 0")
    )
    order_by = [F.desc("invalid_count"), "referral_count", "referrer_id"]
    return top_per_group(
        referrer_counts_df, ["referrer_homeclub"], order_by, top, "club_rank"
    ).select(
        "referrer_homeclub",
        "club_rank",
        "referrer_id",
        "referral_count",
        "invalid_count",
    )


def reward_liability(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Sum the free membership days granted per club and month, in total and for invalid referrals."""
    grants_df = (
        load_validated_referrals(spark, data_dir, as_of, CORRECTED_CONFIG)
        .filter(
            "reward_value > 0 AND is_reward_granted AND reward_granted_at IS NOT NULL"
        )
        .groupBy("referral_id", "referrer_homeclub")
        .agg(
            *alias_columns(
                days=F.max("reward_value"),
                at=F.min("reward_granted_at"),
                is_valid=F.bool_and(VALIDITY_COLUMN),
            )
        )
    )
    monthly_df = grants_df.groupBy(
        "referrer_homeclub", month_start("at").alias("grant_month")
    ).agg(
        F.count("*").alias("grant_count"),
        F.sum("days").alias("granted_days"),
        F.expr("sum(IF(is_valid, 0, days))").alias("invalid_days"),
    )
    cumulative_window = Window.partitionBy("referrer_homeclub").orderBy("grant_month")
    return monthly_df.withColumn(
        "invalid_days_to_date", F.sum("invalid_days").over(cumulative_window)
    )


def reward_delay_percentiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the reward delay in days, per club and source category.

    Percentiles come from a histogram, so each group needs one row per distinct delay regardless of its referral count.
    """
    group_keys = ["referrer_homeclub", "referral_source_category"]
    histogram_df = (
        load_validated_referrals(
            spark, data_dir, reading=CORRECTED_CONFIG, with_category=True
        )
        .filter("is_reward_granted AND num_reward_days IS NOT NULL")
        .groupBy(*group_keys, F.col("num_reward_days").alias("days"))
        .count()
    )
    window = Window.partitionBy(*group_keys)
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("days")),
            "total": F.sum("count").over(window),
        }
    )
    percentile_exprs = {
        f"p{p}_days": F.expr(f"min(days) FILTER (WHERE 100 * reached >= {p} * total)")
        for p in percentiles
    }
    return cumulative_df.groupBy(*group_keys).agg(
        *alias_columns(
            row_count=F.sum("count"),
            **percentile_exprs,
            mean_days=F.expr("sum(days * count) / sum(count)"),
            max_days=F.max("days"),
        )
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    size: int = 20,
    seed: str = "audit",
) -> DataFrame:
    """Return a sample of referrals stratified by club and validity, with weights that sum to the total referral count.

    Referrals are selected in order of the SHA-256 digest of `<seed>:<referral_id>`, so an auditor can reproduce
    the sample with any tool.
    """
    # Materialize to avoid computing the report twice, once for the sample and once for the stratum sizes.
    validity_df = materialize(
        _aggregate_per_referral(
            load_validated_referrals(spark, data_dir, as_of), "referrer_homeclub"
        )
    ).frame
    referrals_df = validity_df.withColumn(
        "stratum", F.struct("referrer_homeclub", "is_valid")
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), "referral_id"), 256)
    sample_df = top_per_group(
        referrals_df, ["referrer_homeclub", "is_valid"], [digest], size, "draw_no"
    )
    stratum_sizes_df = referrals_df.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    return matched(sample_df, stratum_sizes_df, "stratum").selectExpr(
        "referral_id",
        "referrer_homeclub",
        "is_valid",
        "draw_no",
        "stratum_size",
        f"stratum_size / least(stratum_size, {size}) AS weight",
    )


def _aggregate_per_referral(report_df: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate to one row per referral, with `is_valid` true only if all of its rows are valid."""
    return report_df.groupBy("referral_id", *group_keys).agg(
        F.bool_and(VALIDITY_COLUMN).alias("is_valid")
    )
