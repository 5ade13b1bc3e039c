"""Helpers for combining and reshaping DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from vouchlens.functions.text import quoted


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [value.alias(name) for name, value in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return an expression that explodes each input row into `rows`, which must share the same column names."""
    return F.inline(F.array(*[F.struct(*alias_columns(**row)) for row in rows]))


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, this starts no Python workers on executors."""
    struct = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct)))
    )


def repartition_deterministically(
    df: DataFrame, row_count: int, rows_per_partition: int = 100_000
) -> DataFrame:
    """Hash-partition and sort by all columns, so that seeded algorithms give reproducible results."""
    num_partitions = row_count // rows_per_partition + 1
    return df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)


def unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `column_name` and a string `value`, with `keep` as the identifier columns."""
    cast_exprs = [
        f"CAST({quoted(name)} AS string) AS {quoted(name)}" for name in columns
    ]
    id_cols = [quoted(name) for name in keep]
    return df.selectExpr(*id_cols, *cast_exprs).unpivot(
        id_cols, None, "column_name", "value"
    )


def unpivot_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all tables into `table_name`, `column_name` and `value`, scanning each table once."""
    return union_all(
        unpivot_as_strings(df, df.columns).select(
            F.lit(name).alias("table_name"), "column_name", "value"
        )
        for name, df in tables.items()
    )


def aggregate_columns(
    tables: Mapping[str, DataFrame],
    derived: Mapping[str, Column] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return one row of numeric aggregates per table and column, using 0 where there is nothing to aggregate.

    The aggregates can reference the string column `value`, which holds each cell, and any columns `derived` from it.
    """
    cells = unpivot_tables(tables).withColumns(dict(derived or {}))
    stats = cells.groupBy("table_name", "column_name").agg(*alias_columns(**aggregates))
    all_columns = literal_rows(
        cells.sparkSession,
        [(table, name) for table, df in tables.items() for name in df.columns],
        "table_name string, column_name string",
    )
    return all_columns.join(stats, ["table_name", "column_name"], "left").fillna(
        0, list(aggregates)
    )
