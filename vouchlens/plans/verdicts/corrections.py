"""Measure how data corrections would change validation results, joining the export's tables only once."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import to_local_ntz
from vouchlens.functions.text import NULL_TEXT
from vouchlens.functions.tokens import unpack_tokens
from vouchlens.operators.frames import explode_rows
from vouchlens.operators.lookup import lookup
from vouchlens.plans.report.enrich import (
    attach_lookups_to_packed,
    convert_to_report_zone,
    pack_referrals,
    prepare_lookups,
)
from vouchlens.plans.report.readings import (
    CORRECTED_CONFIG,
    CORRECTIONS,
    DEFAULT_CONFIG,
    CORRECTION_CONFIGS,
    CorrectionConfig,
)
from vouchlens.plans.report.validation import RulePredicates
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.sources.catalog import Catalog, read_raw_catalog
from vouchlens.sources.schema import MEMBER_LOGS, REFERRALS, REWARDS

# Lookup columns required for validation, grouped by string join key.
_LOOKUP_COLUMNS_BY_JOIN_KEY = {
    "referral_id": ("is_reward_granted",),
    "referee_id": ("lead_zone",),
    "referrer_id": (
        "referrer_zone",
        "membership_expired_date",
        "expiry_instant",
        "is_deleted",
    ),
    "transaction_id": (
        "transaction_status",
        "transaction_type",
        "transaction_at",
        "transaction_instant",
        "transaction_zone",
    ),
}
_ID_COLUMNS = ("referral_id", "transaction_id")

# For keys outside `_ID_COLUMNS`, the joins keep only a flag that the key is not the `null` placeholder.
_JOIN_KEY_BY_COLUMN = {
    **{key: key for key in _ID_COLUMNS},
    **{
        name: key
        for key, names in _LOOKUP_COLUMNS_BY_JOIN_KEY.items()
        for name in names
    },
}

# Local times derived after the joins from timestamp and time zone columns that are needed anyway.
_LOCAL_TIME_SOURCES = {
    "membership_expired_date": ("expiry_instant", "referrer_zone"),
    "transaction_at": ("transaction_instant", "transaction_zone"),
}


def validate_per_config(
    catalog: Catalog, configs: Mapping[str, CorrectionConfig], as_of: datetime
) -> DataFrame:
    """Return each referral with one flag per config, true if all of its rows are valid under that config.

    The tables are joined once using the default config, which also provides `transaction_id` and `default_rows`.
    Other configs reuse those rows: with `real_nulls`, a `null` placeholder join key is treated as unmatched.
    """
    has_key_flags = {
        f"has_{key}": F.col(key) != NULL_TEXT for key in _LOOKUP_COLUMNS_BY_JOIN_KEY
    }
    referrals_df = pack_referrals(
        DEFAULT_CONFIG.conform(catalog[REFERRALS], REFERRALS).withColumns(has_key_flags)
    )
    lookups = prepare_lookups(catalog)
    # Join referrers first, as their columns are smaller than their ID. The groupBy then reuses the log join's shuffle.
    with_referrer_df = attach_lookups_to_packed(
        referrals_df, {MEMBER_LOGS: lookups.pop(MEMBER_LOGS)}
    )
    local_times = {
        name: to_local_ntz(instant, F.col(zone))
        for name, (instant, zone) in _LOCAL_TIME_SOURCES.items()
    }
    has_id_flags = {
        f"has_{key}": F.col(key) != F.lit(NULL_TEXT).cast("binary")
        for key in _ID_COLUMNS
    }
    joined_df = attach_lookups_to_packed(with_referrer_df, lookups).withColumns(
        {**local_times, **has_id_flags}
    )
    corrected_rewards_df = CORRECTED_CONFIG.conform(
        catalog[REWARDS], REWARDS
    ).selectExpr("id", "reward_value AS value_with_units")
    rule_inputs = F.struct(
        *_JOIN_KEY_BY_COLUMN,
        *has_key_flags,
        "referral_at",
        "referral_status",
        "reward_value",
        "value_with_units",
    )
    id_columns = [F.col(key).alias(f"own_{key}") for key in _ID_COLUMNS]
    df = lookup(joined_df, corrected_rewards_df, {"referral_reward_id": "id"}).select(
        *id_columns, rule_inputs.alias("literal")
    )
    for name, config in configs.items():
        input_df = df.select("*", "literal.*")
        if config.real_nulls:
            input_df = input_df.withColumns(
                {
                    column: F.when(F.col(f"has_{key}"), F.col(column))
                    for column, key in _JOIN_KEY_BY_COLUMN.items()
                }
            )
        if config.reward_units:
            input_df = input_df.withColumn("reward_value", F.col("value_with_units"))
        rules = RulePredicates.of(as_of, config).rules()
        df = rules.evaluate(convert_to_report_zone(input_df, config), name).select(
            *df.columns, name
        )
    validated_df = df.select(
        *[F.col(f"own_{key}").alias(key) for key in _ID_COLUMNS], *configs
    )
    validity_df = validated_df.groupBy(*_ID_COLUMNS).agg(
        *[F.bool_and(name).alias(name) for name in configs],
        F.count("*").alias("default_rows"),
    )
    return unpack_tokens(validity_df, _ID_COLUMNS)


def preset_verdict_diff(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return referrals whose validity differs between the default and corrected configs."""
    configs = {f"valid_{name}": config for name, config in CORRECTION_CONFIGS.items()}
    validity_df = validate_per_config(read_raw_catalog(spark, data_dir), configs, as_of)
    changed_df = validity_df.filter("valid_default != valid_corrected")
    corrected_rows_expr = (
        f"IF(transaction_id = '{NULL_TEXT}', 1, default_rows) AS corrected_rows"
    )
    return changed_df.selectExpr(
        "referral_id", *configs, "default_rows", corrected_rows_expr
    )


def correction_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the referrals each correction makes valid or invalid in isolation, to support incremental adoption.

    `correction_no` is the 1-based position of the correction among the fields of `CorrectionConfig`.
    """
    configs = {
        "before": DEFAULT_CONFIG,
        **{name: CorrectionConfig(**{name: True}) for name in CORRECTIONS},
    }
    was_valid = F.col("before")
    return validate_per_config(read_raw_catalog(spark, data_dir), configs, as_of).agg(
        explode_rows(
            {
                "correction_no": F.lit(correction_no),
                "valid_before": F.count_if(was_valid),
                "turned_valid": F.count_if(F.col(name) & ~was_valid),
                "turned_invalid": F.count_if(was_valid & ~F.col(name)),
                "valid_after": F.count_if(name),
            }
            for correction_no, name in enumerate(CORRECTIONS, start=1)
        )
    )
