"""Column profiling: the main profiling job, plus value, format and drift analysis."""

from vouchlens.plans.profiling.job import (
    profile_approx,
    profile_catalog,
    profile_typed_tables,
)
from vouchlens.plans.profiling.values import (
    column_format_patterns,
    column_top_values,
    hot_join_keys,
    infer_column_types,
    profile_drift,
)

__all__ = [
    "column_format_patterns",
    "column_top_values",
    "hot_join_keys",
    "infer_column_types",
    "profile_approx",
    "profile_catalog",
    "profile_drift",
    "profile_typed_tables",
]
