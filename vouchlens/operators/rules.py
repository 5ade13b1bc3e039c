"""Row validation against named rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from vouchlens.functions.logic import any_of, holds


@dataclass(frozen=True)
class RuleSet:
    """Named, nullable conditions. A row is valid if any `accept` rule is true and no `reject` rule is."""

    accept: Mapping[str, Column]
    reject: Mapping[str, Column]

    @property
    def names(self) -> list[str]:
        return [*self.accept, *self.reject]

    def evaluate(self, df: DataFrame, result_col: str) -> DataFrame:
        """Add a column per rule (null if its outcome is unknown) and a non-null validity flag in `result_col`."""
        accepted = any_of(holds(name) for name in self.accept)
        rejected = any_of(holds(name) for name in self.reject)
        return df.withColumns({**self.accept, **self.reject}).withColumn(
            result_col, accepted & ~rejected
        )
