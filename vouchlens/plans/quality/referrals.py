"""Row-level data quality checks for referrals and the rewards they reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.logic import holds, concat_true_names, coalesce_zero
from vouchlens.functions.parsing import (
    read_integer,
    read_leading_integer,
    read_number,
    read_time,
)
from vouchlens.functions.text import is_missing, non_empty
from vouchlens.operators.conform import conform
from vouchlens.operators.frames import alias_columns, union_all
from vouchlens.operators.lookup import flag_match, lookup
from vouchlens.plans.vocabulary import KNOWN_SOURCES
from vouchlens.session import run_concurrently
from vouchlens.sources.catalog import (
    Catalog,
    read_raw_catalog,
    read_raw_table,
    read_typed_table,
)
from vouchlens.sources.filesystem import join
from vouchlens.sources.schema import REFERRALS, REWARDS, STATUSES
from vouchlens.sources.scratch import scratch_folder

ACCEPTED_FOLDER = "accepted_referrals"
REJECTED_FOLDER = "quarantined_referrals"


def add_rejection_reasons(catalog: Catalog) -> DataFrame:
    """Return the raw referrals with a `reasons` column listing the failed checks, or null if all pass."""
    referrals = catalog[REFERRALS].withColumns(
        {
            "referred": read_time("referral_at"),
            "updated": read_time("updated_at"),
            "status_id": read_integer("user_referral_status_id"),
            "reward_id": read_integer("referral_reward_id"),
        }
    )
    referrals = flag_match(
        referrals,
        conform(catalog[STATUSES], STATUSES),
        {"status_id": "id"},
        "known_status",
    )
    referrals = flag_match(
        referrals,
        conform(catalog[REWARDS], REWARDS),
        {"reward_id": "id"},
        "known_reward",
    )
    failure_conditions = {
        "bad_referral_at": F.isnull("referred"),
        "bad_updated_at": F.isnull("updated"),
        "updated_before_referral": F.col("updated") < F.col("referred"),
        "unknown_source": ~holds(F.col("referral_source").isin(*KNOWN_SOURCES)),
        "unknown_status": ~F.col("known_status"),
        "unknown_reward": ~is_missing("referral_reward_id") & ~F.col("known_reward"),
        "no_referee": is_missing("referee_id") & is_missing("referee_phone"),
    }
    return referrals.select(
        *REFERRALS.columns, concat_true_names(failure_conditions).alias("reasons")
    )


def quarantine_referrals(
    spark: SparkSession, catalog: Catalog, output_dir: str
) -> DataFrame:
    """Write valid referrals as typed rows, quarantine the rest unchanged, and return each referral's outcome.

    Overwrites the `accepted_referrals` and `quarantined_referrals` tables under `output_dir`.
    """
    checked_df = add_rejection_reasons(catalog)
    outputs = {
        ACCEPTED_FOLDER: conform(checked_df.filter("reasons IS NULL"), REFERRALS),
        REJECTED_FOLDER: checked_df.filter("reasons IS NOT NULL"),
    }

    def write_and_read_back(folder: str) -> DataFrame:
        path = join(output_dir, folder)
        outputs[folder].write.mode("overwrite").parquet(path)
        written_df = spark.read.schema(outputs[folder].schema).parquet(path)
        return written_df.withColumn("accepted", F.lit(folder == ACCEPTED_FOLDER))

    return union_all(run_concurrently(spark, write_and_read_back, outputs)).select(
        "referral_id", "accepted", "reasons"
    )


def referral_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each referral is accepted or quarantined, with any rejection reasons."""
    catalog = read_raw_catalog(spark, data_dir, [REFERRALS, STATUSES, REWARDS])
    return quarantine_referrals(spark, catalog, scratch_folder(spark, "quarantine"))


def reward_value_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reward's value as parsed by the profile, report and corrected report, with its referral count."""
    referral_counts = (
        read_typed_table(spark, data_dir, REFERRALS)
        .groupBy("referral_reward_id")
        .count()
    )
    rewards = read_raw_table(spark, data_dir, REWARDS).withColumn(
        "referral_reward_id", read_integer("id")
    )
    return lookup(rewards, referral_counts, "referral_reward_id").select(
        *alias_columns(
            reward_id=non_empty("id"),
            reward_text=non_empty("reward_value"),
            as_number=read_number("reward_value", "double"),
            as_integer=read_integer("reward_value"),
            leading_integer=read_leading_integer("reward_value"),
            referral_count=coalesce_zero("count"),
        )
    )
