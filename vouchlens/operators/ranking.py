"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group sorted by `order_by`, numbered from 1 in `rank_col`.

    Filtering directly on the row number makes Spark plan a partial WindowGroupLimit: each task shuffles at
    most `limit` rows per group, so a skewed group is never sent to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls rank lowest.

    End `order_by` with a unique tiebreaker column, or the result depends on the input order.
    """
    return top_per_group(
        df, keys, [F.desc(sort_col) for sort_col in order_by], 1, "_rank"
    ).drop("_rank")


def earliest(time_col: str, *other_cols: str) -> Column:
    """Return an aggregate for the minimum struct of `time_col` and `other_cols`, with null timestamps sorted last."""
    return F.min(F.struct(F.isnull(time_col).alias("_undated"), time_col, *other_cols))
