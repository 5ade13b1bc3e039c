"""Schema-driven column profiling for typed tables.

All tables are scanned once in a single plan. Each cell is unpivoted into a row with its column id and its
value in a field of the matching type. Grouping by value first lets partial aggregation collapse frequent values
in each task and distributes the rest across the cluster, so no single task processes a whole column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from vouchlens.functions.clock import to_utc_ntz
from vouchlens.functions.logic import any_of, coalesce_zero
from vouchlens.functions.numbers import (
    SORTABLE_FIELD,
    is_exact_number,
    format_exact_number,
)
from vouchlens.functions.text import column
from vouchlens.functions.tokens import pack_tokens
from vouchlens.operators.frames import literal_rows, alias_columns, union_all

# 2^14 registers give a standard error of 0.8% in at most 16 KB per column.
SKETCH_PRECISION = 14

_FLOATS = (FloatType, DoubleType)
_TIMES = (TimestampType, TimestampNTZType, DateType)
_RANGE_AGGREGATES = {"min": F.min, "max": F.max}


def type_family(data_type: DataType) -> str:
    """Classify a data type as `numeric`, `timestamp`, `boolean` or `string`."""
    if isinstance(data_type, NumericType) or is_exact_number(data_type):
        return "numeric"
    if isinstance(data_type, _TIMES):
        return "timestamp"
    return "boolean" if isinstance(data_type, BooleanType) else "string"


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of exact statistics per column of each table, including empty tables.

    - `table_name`, `table_no`, `column_name`, `column_no` and `data_type` identify the column.
    - `total_rows`, `null_count` (including NaN) and `distinct_count` (excluding null) count its values.
    - `min_number` and `max_number` give the numeric range, and `min_time` and `max_time` the timestamp range,
      with instants in UTC. `min_value` and `max_value` give either as strings, and also cover booleans.
    """
    storage_types = sorted(
        {_storage_type(f.dataType) for df in tables.values() for f in df.schema}
    )
    value_cols = {
        storage_type: f"value_{index}"
        for index, storage_type in enumerate(storage_types)
    }
    typed_nulls = {
        storage_type: F.lit(None)
        .cast("string" if storage_type == SORTABLE_FIELD else storage_type)
        .alias(value_col)
        for storage_type, value_col in value_cols.items()
    }

    def build_cell(field: StructField) -> list[Column]:
        storage_type = _storage_type(field.dataType)
        return list(
            {
                **typed_nulls,
                storage_type: _cast_to_storage_type(field).alias(
                    value_cols[storage_type]
                ),
            }.values()
        )

    # Strings get no min or max, so their packed form is enough to count distinct values.
    cells = pack_tokens(
        _unpivot_with_column_ids(tables, build_cell),
        [
            value_col
            for storage_type, value_col in value_cols.items()
            if storage_type == "string"
        ],
    )
    value_counts = cells.groupBy("column_id", *value_cols.values()).count()
    has_value = any_of(F.isnotnull(value_col) for value_col in value_cols.values())
    range_cols = {
        storage_type: value_col
        for storage_type, value_col in value_cols.items()
        if storage_type != "string"
    }
    counts = {
        "total_rows": F.col("count"),
        "null_count": F.when(~has_value, F.col("count")),
    }
    counts["distinct_count"] = has_value.cast("long")
    # A string min forces a sort aggregate, so aggregate everything else first and keep exact numbers as grouping keys.
    exact_cols = [value_cols[SORTABLE_FIELD]] if SORTABLE_FIELD in value_cols else []
    subtotals = value_counts.groupBy("column_id", *exact_cols).agg(
        *[F.sum(count).alias(name) for name, count in counts.items()],
        *[
            (F.col(value_col) if value_col in exact_cols else agg_fn(value_col)).alias(
                f"{bound}_{value_col}"
            )
            for bound, agg_fn in _RANGE_AGGREGATES.items()
            for value_col in range_cols.values()
        ],
    )
    bounds = [
        _range_bound_columns(
            bound,
            {
                storage_type: agg_fn(f"{bound}_{value_col}")
                for storage_type, value_col in range_cols.items()
            },
        )
        for bound, agg_fn in _RANGE_AGGREGATES.items()
    ]
    stats = subtotals.groupBy("column_id").agg(
        *[F.sum(name).alias(name) for name in counts], *bounds[0], *bounds[1]
    )
    return _add_column_metadata(tables, stats, list(counts))


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like `profile_tables`, but omit `distinct_count` so that each table needs only one global aggregation."""
    summaries, first_id = [], 0
    for df in tables.values():
        rows = []
        for column_id, field in enumerate(df.schema, start=first_id):
            storage_type, value = _storage_type(field.dataType), _cast_to_storage_type(
                field
            )
            bounds = [
                _range_bound_columns(
                    bound,
                    {} if storage_type == "string" else {storage_type: agg_fn(value)},
                )
                for bound, agg_fn in _RANGE_AGGREGATES.items()
            ]
            counts = alias_columns(
                column_id=F.lit(column_id),
                total_rows=F.count("*"),
                null_count=F.count("*") - F.count(value),
            )
            rows.append(F.struct(*counts, *bounds[0], *bounds[1]))
        summaries.append(df.agg(F.inline(F.array(*rows))))
        first_id += len(rows)
    return _add_column_metadata(tables, union_all(summaries), [])


def estimate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like `profile_tables`, but compute only exact `total_rows` and `null_count`, plus a `distinct_estimate`.

    Each task emits one HyperLogLog sketch per column, so the shuffle size doesn't grow with cardinality.
    """

    def hash_cell(field: StructField) -> list[Column]:
        value = _cast_to_storage_type(field)
        return [F.when(F.isnotnull(value), F.xxhash64(value)).alias("digest")]

    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("digest", SKETCH_PRECISION))
    stats = (
        _unpivot_with_column_ids(tables, hash_cell)
        .groupBy("column_id")
        .agg(
            *alias_columns(
                total_rows=F.count("*"),
                null_count=F.count("*") - F.count("digest"),
                distinct_estimate=F.least(estimate, F.count("digest")),
            )
        )
    )
    return _add_column_metadata(
        tables, stats, ["total_rows", "null_count", "distinct_estimate"]
    )


def _unpivot_with_column_ids(
    tables: Mapping[str, DataFrame], build_cell: Callable[[StructField], list[Column]]
) -> DataFrame:
    """Unpivot to one row per cell, with a `column_id` that is sequential across all tables."""
    unpivoted, first_id = [], 0
    for df in tables.values():
        indexed_fields = enumerate(df.schema, start=first_id)
        cells = [
            F.struct(F.lit(column_id).alias("column_id"), *build_cell(field))
            for column_id, field in indexed_fields
        ]
        unpivoted.append(df.select(F.inline(F.array(*cells))))
        first_id += len(cells)
    return union_all(unpivoted)


def _add_column_metadata(
    tables: Mapping[str, DataFrame], stats: DataFrame, count_cols: list[str]
) -> DataFrame:
    """Join table and column metadata to the statistics, filling `count_cols` with zero for empty tables."""
    columns = [
        (name, table_no, field.name, column_no, type_family(field.dataType))
        for table_no, (name, df) in enumerate(tables.items(), start=1)
        for column_no, field in enumerate(df.schema, start=1)
    ]
    metadata = literal_rows(
        stats.sparkSession,
        [(column_id, *description) for column_id, description in enumerate(columns)],
        "column_id int, table_name string, table_no int, column_name string, column_no int, data_type string",
    )
    profile = metadata.join(stats, "column_id", "left").drop("column_id")
    return profile.withColumns({name: coalesce_zero(name) for name in count_cols})


def _storage_type(data_type: DataType) -> str:
    """Return a common type that holds the values losslessly and can be shared by many columns."""
    if is_exact_number(data_type):
        return SORTABLE_FIELD
    if isinstance(data_type, IntegralType):
        return "bigint"
    if isinstance(data_type, _FLOATS):
        return "double"
    if isinstance(data_type, _TIMES):
        return "timestamp_ntz"
    return (
        data_type.simpleString()
        if isinstance(data_type, (DecimalType, BooleanType))
        else "string"
    )


def _cast_to_storage_type(field: StructField) -> Column:
    value = column(field.name)
    if is_exact_number(field.dataType):
        return value[SORTABLE_FIELD]
    if isinstance(field.dataType, _FLOATS):
        return F.nanvl(value.cast("double"), F.lit(None))
    if isinstance(field.dataType, TimestampType):
        return to_utc_ntz(value)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.to_json(value)
    return value.cast(_storage_type(field.dataType))


def _range_bound_columns(
    bound: str, values_by_type: Mapping[str, Column]
) -> list[Column]:
    """Return a column's min or max as a number, a timestamp and a string. At most one input value is non-null."""
    values_by_type = {
        storage_type: (
            format_exact_number(value) if storage_type == SORTABLE_FIELD else value
        )
        for storage_type, value in values_by_type.items()
    }
    numbers = [
        v.cast("double")
        for storage_type, v in values_by_type.items()
        if storage_type not in ("timestamp_ntz", "boolean")
    ]
    strings = [
        _cast_to_string(value, storage_type)
        for storage_type, value in values_by_type.items()
    ]
    return [
        F.coalesce(*numbers, F.lit(None).cast("double")).alias(f"{bound}_number"),
        values_by_type.get("timestamp_ntz", F.lit(None).cast("timestamp_ntz")).alias(
            f"{bound}_time"
        ),
        F.coalesce(*strings, F.lit(None).cast("string")).alias(f"{bound}_value"),
    ]


def _cast_to_string(value: Column, storage_type: str) -> Column:
    if storage_type.startswith("decimal"):
        return F.call_function("format_number", value, F.lit("0." + "#" * 38))
    if storage_type == "timestamp_ntz":
        # date_format would convert through the session time zone and shift timestamps that fall in a DST gap.
        return F.when(
            F.isnotnull(value),
            F.to_csv(
                F.struct(value), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
            ),
        )
    return value.cast("string")
