"""Helpers for combining nullable conditions and reporting which are true."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND using three-valued logic. Empty input returns true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR using three-valued logic. Empty input returns false."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_true_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or `otherwise` if none is true."""
    name_exprs = [F.when(condition, name) for name, condition in conditions.items()]
    return F.coalesce(*name_exprs, F.lit(otherwise))


def concat_true_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions in input order, or null if none is true."""
    name_exprs = [F.when(condition, name) for name, condition in conditions.items()]
    return F.nullif(F.concat_ws(",", *name_exprs), F.lit(""))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))
