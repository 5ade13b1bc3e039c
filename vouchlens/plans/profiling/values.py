"""Profile each column's raw strings: inferred types, frequent values, format patterns and drift."""

from __future__ import annotations

import math
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.text import NULL_TEXT, present
from vouchlens.operators.conform import is_cell_parseable
from vouchlens.operators.frames import (
    literal_rows,
    alias_columns,
    unpivot_tables,
    unpivot_as_strings,
    union_all,
)
from vouchlens.operators.inference import infer_types
from vouchlens.operators.ranking import top_per_group
from vouchlens.sources.catalog import read_raw_catalog, read_raw_table
from vouchlens.sources.schema import (
    LEAD_LOGS,
    MEMBER_LOGS,
    PARSED_KINDS,
    PAYMENTS,
    REFERRAL_UPDATES,
    REFERRALS,
    REWARD_LOGS,
)

# Join and grouping keys of the tables that grow with the programme.
JOIN_KEYS = {
    REFERRALS: ("referrer_id", "referee_id", "referee_phone", "transaction_id"),
    REWARD_LOGS: ("user_referral_id",),
    MEMBER_LOGS: ("user_id",),
    LEAD_LOGS: ("lead_id",),
    PAYMENTS: ("transaction_id",),
}

# Pre-aggregate sketches into this many groups, so that no single task merges a sketch from every other task.
_SKETCH_GROUPS = 256


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from its raw strings, both strictly and tolerating 5% invalid values."""
    return infer_types(
        {
            table.name: raw_df
            for table, raw_df in read_raw_catalog(spark, data_dir).items()
        }
    )


def column_top_values(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the most frequent values of every string column, to expose placeholders and label variants."""
    tables = {
        table.name: raw_df.drop("id")
        for table, raw_df in read_raw_catalog(spark, data_dir, JOIN_KEYS).items()
    }
    value_counts = (
        unpivot_tables(tables)
        .filter(F.isnotnull(present("value")))
        .groupBy("table_name", "column_name", F.col("value").alias("value_text"))
        .agg(F.count("*").alias("row_count"))
    )
    order_by = [F.desc("row_count"), "value_text"]
    top_values = top_per_group(
        value_counts, ["table_name", "column_name"], order_by, top, "value_rank"
    )
    row_counts = union_all(
        raw_df.agg(*alias_columns(table_name=F.lit(name), table_rows=F.count("*")))
        for name, raw_df in tables.items()
    )
    return top_values.join(row_counts, "table_name").selectExpr(
        "table_name",
        "column_name",
        "value_rank",
        "value_text",
        "row_count",
        "row_count / table_rows AS share",
    )


def column_format_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and unparseable values per format pattern in time, integer and boolean columns.

    Patterns use 9 for a digit, and A or a for an uppercase or lowercase ASCII letter.
    """
    cells = union_all(
        unpivot_as_strings(raw_df, table.columns_of(*PARSED_KINDS)).withColumns(
            {"table_name": F.lit(table.name), "is_readable": is_cell_parseable(table)}
        )
        for table, raw_df in read_raw_catalog(spark, data_dir).items()
    )
    characters = string.digits + string.ascii_uppercase + string.ascii_lowercase
    pattern = F.translate("value", characters, "9" * 10 + "A" * 26 + "a" * 26)
    return (
        cells.filter("value != ''")
        .groupBy("table_name", "column_name", pattern.alias("pattern"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("is_readable")).alias("unreadable_count"),
            F.min("value").alias("example"),
        )
    )


def compare_columns(base_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Measure the drift between each column of `base_df` and the same column of `new_df`.

    `distance` is the total variation distance between the two value distributions, from 0 to 1, treating
    all missing values as one category. Metrics that divide by an empty table's row count are null.
    """
    cells = union_all(
        unpivot_as_strings(df, base_df.columns).withColumn("is_new", F.lit(is_new))
        for df, is_new in ((base_df, False), (new_df, True))
    )
    value_counts = cells.groupBy("column_name", present("value").alias("value")).agg(
        *alias_columns(
            in_base=F.count_if(~F.col("is_new")), in_new=F.count_if("is_new")
        )
    )
    base_count, new_count = (df.agg(F.count("*")).scalar() for df in (base_df, new_df))
    share_diffs = value_counts.withColumn(
        "gap",
        F.abs(F.try_divide("in_base", base_count) - F.try_divide("in_new", new_count)),
    )
    metrics = share_diffs.groupBy("column_name").agg(
        *alias_columns(
            base_missing=F.expr("sum(in_base) FILTER (WHERE value IS NULL)"),
            new_missing=F.expr("sum(in_new) FILTER (WHERE value IS NULL)"),
            unseen_values=F.expr("count_if(value IS NOT NULL AND in_base = 0)"),
            gap=F.sum("gap"),
        )
    )
    columns_df = literal_rows(
        base_df.sparkSession,
        [(name,) for name in base_df.columns],
        "column_name string",
    )
    filled = columns_df.join(metrics, "column_name", "left").fillna(
        0, ["base_missing", "new_missing", "unseen_values"]
    )
    return filled.select(
        "column_name",
        F.try_divide("base_missing", base_count).alias("base_missing_share"),
        F.try_divide("new_missing", new_count).alias("new_missing_share"),
        "unseen_values",
        # Cap the distance at 1, since floating-point error can push the sum above 2.
        F.expr("IF(gap > 2, 1, gap / 2)").alias("distance"),
    )


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between the stored referrals and an incoming batch, before it is merged."""
    updates = read_raw_table(spark, data_dir, REFERRAL_UPDATES).dropDuplicates(
        ["update_id"]
    )
    return compare_columns(read_raw_table(spark, data_dir, REFERRALS), updates)


def hot_join_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find skewed join key values, such as stuck referrals, bulk accounts and placeholders.

    Returns every value found in at least `min_share` of the rows, and none below half that share. Uses
    frequent-items sketches in a single pass, without shuffling the keys. Missing values are shown as `null`.
    """
    catalog = read_raw_catalog(spark, data_dir, JOIN_KEYS)
    cells = unpivot_tables(
        {
            table.name: raw_df.select(*JOIN_KEYS[table])
            for table, raw_df in catalog.items()
        }
    )
    keys = cells.withColumns(
        {
            "value": F.coalesce(present("value"), F.lit(NULL_TEXT)),
            "sketch_group": F.spark_partition_id() % _SKETCH_GROUPS,
        }
    )
    # An n-item sketch has an error below 3 / n of the row count. This size keeps it under a fifth of `min_share`.
    sketch_size = math.ceil(15 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = keys.groupBy("table_name", "column_name", "sketch_group").agg(
        *alias_columns(
            rows=F.count("*"),
            sketch=F.expr(f"approx_top_k_accumulate(value, {sketch_size})"),
        )
    )
    merged_sketches = partial_sketches.groupBy("table_name", "column_name").agg(
        *alias_columns(
            table_rows=F.sum("rows"),
            sketch=F.expr(f"approx_top_k_combine(sketch, {sketch_size})"),
        )
    )
    return (
        merged_sketches.selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, row_estimate)",
        )
        .filter(F.col("row_estimate") >= F.col("table_rows") * (0.75 * min_share))
        .select("table_name", "column_name", "key_value", "table_rows", "row_estimate")
    )
