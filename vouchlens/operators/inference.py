"""Type inference for string columns, based on their values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.functions.logic import first_true_name
from vouchlens.functions.parsing import read_flag, read_number, read_time
from vouchlens.functions.text import is_missing, present
from vouchlens.operators.frames import aggregate_columns

# Value classes, in the order they are checked.
VALUE_CLASSES = ("missing", "whole", "decimal", "boolean", "time", "other")

# Candidate types in order of preference, with the classes that each covers.
COVERED_CLASSES = {
    "bigint": ("whole",),
    "double": ("whole", "decimal"),
    "boolean": ("boolean",),
    "timestamp": ("time",),
}

_PARSERS = {
    "bigint": lambda name: read_number(name, "bigint"),
    "double": lambda name: read_number(name, "double"),
    "boolean": read_flag,
    "timestamp": read_time,
    "string": present,
}


def infer_types(
    tables: Mapping[str, DataFrame], min_coverage_percent: int = 95
) -> DataFrame:
    """Return one row per column, with the value count for each class and two inferred types.

    `strict_type` covers all non-missing values, and `likely_type` covers at least `min_coverage_percent` of them.
    """
    value = F.col("value")
    value_class = first_true_name(
        {
            "missing": is_missing("value"),
            "whole": value.rlike(r"\A *[+-]?\d++ *\z"),
            "decimal": value.rlike(r"\A *[+-]?\d++\.\d++ *\z"),
            "boolean": value.rlike(r"\A *(?i:true|false) *\z"),
            "time": F.isnotnull(read_time("value")),
        },
        otherwise="other",
    )
    counts = {
        f"{name}_count": F.count_if(F.col("value_class") == name)
        for name in VALUE_CLASSES
    }
    return aggregate_columns(
        tables, {"value_class": value_class}, **counts
    ).withColumns(
        {
            "strict_type": _narrowest_covering_type(100),
            "likely_type": _narrowest_covering_type(min_coverage_percent),
        }
    )


def cast_to_inferred_types(df: DataFrame, min_coverage_percent: int = 95) -> DataFrame:
    """Cast each column of an all-string DataFrame to its likely type. Values that fail to parse become null.

    The schema depends on the data, so this eagerly runs one aggregation and collects one row per column.
    """
    inferred = infer_types({"input": df}, min_coverage_percent).select(
        "column_name", "likely_type"
    )
    column_types = dict(inferred.collect())
    return df.select(
        *[_PARSERS[column_types[name]](name).alias(name) for name in df.columns]
    )


def _narrowest_covering_type(min_coverage_percent: int) -> Column:
    def sum_counts(classes: tuple[str, ...]) -> Column:
        return F.expr(" + ".join(f"{name}_count" for name in classes))

    non_missing_count = sum_counts(VALUE_CLASSES[1:])
    coverage_checks = {
        name: (non_missing_count > 0)
        & (sum_counts(classes) * 100 >= non_missing_count * min_coverage_percent)
        for name, classes in COVERED_CLASSES.items()
    }
    return first_true_name(coverage_checks, otherwise="string")
