"""Diagnostics that explain the report's validation results and what would change them."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchlens.functions.clock import timestamp_ntz_literal
from vouchlens.functions.logic import holds, concat_true_names, coalesce_zero
from vouchlens.operators.frames import explode_rows, alias_columns
from vouchlens.plans.report.enrich import load_enriched
from vouchlens.plans.report.readings import CORRECTED_CONFIG
from vouchlens.plans.report.validation import (
    VALIDITY_COLUMN,
    RulePredicates,
    load_validated_referrals,
    referral_rule_flags,
)
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.sources.scratch import materialize

# Report columns used to build patterns, in display order.
PATTERN_COLUMNS = (
    "referral_source",
    "referral_source_category",
    "referrer_homeclub",
    "transaction_location",
    "transaction_status",
    "transaction_type",
)


def rule_combinations(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count how often each combination of rules matches. Rows that match no rule are labelled `none`."""
    flags_df = referral_rule_flags(spark, data_dir, as_of)
    rules = {
        name: F.col(name)
        for name in sorted(flags_df.drop("referral_id", VALIDITY_COLUMN).columns)
    }
    matched_rules = F.coalesce(concat_true_names(rules), F.lit("none"))
    combinations_df = flags_df.groupBy(
        matched_rules.alias("rules"), VALIDITY_COLUMN
    ).agg(
        *alias_columns(
            row_count=F.count("*"), referral_count=F.count_distinct("referral_id")
        )
    )
    # The unpartitioned window is safe because seven rules produce at most 128 combinations.
    return combinations_df.withColumn(
        "share", F.col("row_count") / F.sum("row_count").over(Window.partitionBy())
    )


def rewarded_condition_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """For each reward condition, count rewarded rows that fail it, fail only it, or pass it and all earlier ones.

    `condition_no` is the 1-based position in `RulePredicates.reward_conditions`.
    """
    predicates = RulePredicates.of(as_of)
    conditions = dict(enumerate(predicates.reward_conditions(), start=1))
    failed_conditions = F.array_compact(
        F.array(
            *[
                F.when(~holds(condition), condition_no)
                for condition_no, condition in conditions.items()
            ]
        )
    )
    rewarded_df = load_enriched(spark, data_dir).filter(predicates.has_reward)
    failure_counts_df = (
        rewarded_df.select(failed_conditions.alias("missed")).groupBy("missed").count()
    )
    return failure_counts_df.agg(
        explode_rows(
            {
                "condition_no": F.lit(condition_no),
                "failed_rows": _count_rows_where(
                    f"array_contains(missed, {condition_no})"
                ),
                "only_failure_rows": _count_rows_where(
                    f"missed = array({condition_no})"
                ),
                "surviving_rows": _count_rows_where(
                    f"size(missed) = 0 OR array_min(missed) > {condition_no}"
                ),
            }
            for condition_no in conditions
        )
    )


def report_dictionary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the report rows that violate each constraint in the data dictionary."""
    # Each log belongs to one referral, so a log ID is duplicated exactly when its referral has multiple rows.
    referral_counts_df = (
        load_validated_referrals(spark, data_dir)
        .groupBy("referral_id")
        .agg(
            *alias_columns(
                rows=F.count("*"),
                details_id_null=F.count_if(F.isnull("referral_details_id")),
                referrer_unknown=F.count_if(F.isnull("user_log_id")),
                referral_at_null=F.count_if(F.isnull("referral_at")),
                status_null=F.count_if(F.isnull("referral_status")),
                reward_days_negative=F.count_if(F.col("num_reward_days") < 0),
            )
        )
        .selectExpr(
            "*",
            "IF(rows > 1, rows, 0) AS referral_id_repeated",
            "IF(rows > 1, rows - details_id_null, 0) AS details_id_repeated",
        )
    )
    check_names = referral_counts_df.drop("referral_id", "rows").columns
    totals_df = referral_counts_df.agg(
        coalesce_zero(F.sum("rows")).alias("checked_rows"),
        *[coalesce_zero(F.sum(name)).alias(name) for name in check_names],
    )
    failures_df = totals_df.unpivot(
        "checked_rows", check_names, "check_name", "failed_rows"
    )
    return failures_df.select("check_name", "checked_rows", "failed_rows")


def verdict_expiry_outlook(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 12,
) -> DataFrame:
    """Forecast how many valid rows become invalid each month solely because the referrer's membership expires.

    Membership expiry is the only predicate that depends on `as_of`. Each row is therefore validated twice,
    once as active and once as expired, which avoids rebuilding the report for every date.
    """
    predicates = RulePredicates.of(as_of)
    df = load_enriched(spark, data_dir)
    for validity_column, is_active in (
        ("valid_if_active", True),
        ("valid_if_expired", False),
    ):
        df = (
            replace(predicates, membership_active=F.lit(is_active))
            .rules()
            .evaluate(df, validity_column)
        )

    cutoffs = [
        F.timestamp_add("MONTH", F.lit(month), timestamp_ntz_literal(as_of))
        for month in range(months + 1)
    ]
    expiry = F.col("membership_expired_date")
    valid_if_active = F.col("valid_if_active")
    valid_if_expired = F.col("valid_if_expired")
    valid_counts = [
        F.count_if(F.when(expiry > cutoff, valid_if_active).otherwise(valid_if_expired))
        for cutoff in cutoffs
    ]
    return df.agg(
        explode_rows(
            {
                "as_of_date": F.to_date(cutoff),
                "valid_rows": valid_count,
                "invalid_rows": F.count("*") - valid_count,
                "lapsed_rows": prev_valid_count - valid_count,
            }
            for cutoff, valid_count, prev_valid_count in zip(
                cutoffs, valid_counts, [valid_counts[0], *valid_counts]
            )
        )
    )


def invalid_patterns(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    min_rows: int = 3,
    min_support: Fraction = Fraction("0.005"),
    min_lift: Fraction = Fraction("1.2"),
) -> DataFrame:
    """Find combinations of club, source and payment attributes with an unusually high invalid rate.

    A pattern needs at least `min_rows` invalid rows, `min_support` of all invalid rows, and an invalid rate of
    `min_lift` times the overall rate. The cube runs on pre-aggregated combinations rather than individual rows.
    """
    report_df = load_validated_referrals(
        spark, data_dir, as_of, CORRECTED_CONFIG, with_category=True
    )
    combinations = materialize(
        report_df.groupBy(*PATTERN_COLUMNS).agg(
            *alias_columns(
                total=F.count("*"), invalid=F.count_if(~F.col(VALIDITY_COLUMN))
            )
        ),
        total=coalesce_zero(F.sum("total")),
        invalid=coalesce_zero(F.sum("invalid")),
    )
    total_rows = combinations.metrics["total"]
    total_invalid = combinations.metrics["invalid"]
    cube_df = combinations.frame.cube(*PATTERN_COLUMNS).agg(
        *alias_columns(
            row_count=F.sum("total"),
            invalid_rows=F.sum("invalid"),
            left_out=F.bit_count(F.grouping_id()),
        )
    )
    items = F.array_compact(
        F.array(*[F.concat(F.lit(f"{name}="), name) for name in PATTERN_COLUMNS])
    )
    # Exclude cube cells grouped on a null value, which have fewer items than grouping columns.
    is_pattern = (F.size(items) > 0) & (
        F.size(items) + F.col("left_out") == len(PATTERN_COLUMNS)
    )
    row_count = F.col("row_count").cast("decimal(38,0)")
    invalid_count = F.col("invalid_rows").cast("decimal(38,0)")
    return cube_df.filter(
        is_pattern
        & (invalid_count >= min_rows)
        & (
            invalid_count * min_support.denominator
            >= total_invalid * min_support.numerator
        )
        & (
            invalid_count * (total_rows * min_lift.denominator)
            >= row_count * (total_invalid * min_lift.numerator)
        )
    ).select(
        F.array_join(items, " & ").alias("pattern"),
        F.size(items).alias("item_count"),
        "row_count",
        "invalid_rows",
        F.try_divide(
            F.expr("invalid_rows / row_count") * total_rows, F.lit(total_invalid)
        ).alias("lift"),
    )


def _count_rows_where(condition: str) -> Column:
    return coalesce_zero(F.expr(f"sum(count) FILTER (WHERE {condition})"))
