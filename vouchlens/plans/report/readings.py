"""Configuration for the optional corrections that the report applies to its inputs."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from vouchlens.functions.parsing import read_leading_integer
from vouchlens.operators.conform import conform
from vouchlens.sources.schema import REWARDS, Table


@dataclass(frozen=True)
class CorrectionConfig:
    """Flags for five independent corrections to how an export is interpreted. All are disabled by default.

    Attributes:
        real_nulls: Treat the `null` placeholder as null rather than as a string.
        reward_units: Parse a reward value such as `7 days` as 7 rather than treating it as unparseable.
        fallback_zones: If the referrer's time zone is missing, fall back to the payment's, then the lead's,
            then UTC, rather than returning null timestamps.
        true_time_order: Compare instants in rules, rather than local timestamps that may be in different time zones.
        granted_only: Populate `reward_granted_at` only if the latest reward log grants the reward.
    """

    real_nulls: bool = False
    reward_units: bool = False
    fallback_zones: bool = False
    true_time_order: bool = False
    granted_only: bool = False

    def conform(self, raw_df: DataFrame, table: Table) -> DataFrame:
        """Cast a raw table to its schema, applying the enabled parsing corrections."""
        parser_overrides = (
            {"reward_value": read_leading_integer}
            if self.reward_units and table is REWARDS
            else {}
        )
        return conform(
            raw_df, table, keep_null_text=not self.real_nulls, readers=parser_overrides
        )


CORRECTIONS = tuple(field.name for field in fields(CorrectionConfig))

DEFAULT_CONFIG = CorrectionConfig()
CORRECTED_CONFIG = CorrectionConfig(**dict.fromkeys(CORRECTIONS, True))
CORRECTION_CONFIGS = {"default": DEFAULT_CONFIG, "corrected": CORRECTED_CONFIG}
