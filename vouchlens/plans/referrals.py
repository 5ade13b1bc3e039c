"""Load and clean referrals for analyses outside the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchlens.functions.text import is_missing
from vouchlens.operators.conform import conform
from vouchlens.sources.catalog import read_raw_table
from vouchlens.sources.schema import REFERRALS


def clean_referrals(raw_df: DataFrame) -> DataFrame:
    """Return typed referrals with missing values set to null and the reward id replaced by `is_rewarded`.

    A referral counts as rewarded if it has any reward id, even an unparseable one.
    """
    typed_df = conform(
        raw_df,
        REFERRALS,
        readers={"referral_reward_id": lambda column_name: ~is_missing(column_name)},
    )
    return typed_df.withColumnRenamed("referral_reward_id", "is_rewarded")


def load_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw referrals table and apply `clean_referrals`."""
    return clean_referrals(read_raw_table(spark, data_dir, REFERRALS))
