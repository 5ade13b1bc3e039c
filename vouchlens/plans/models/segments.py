"""Referrer segmentation for programme planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.operators.clustering import assign_clusters
from vouchlens.operators.frames import alias_columns
from vouchlens.plans.referrals import load_referrals
from vouchlens.plans.vocabulary import LEAD_SOURCE


def referrer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster referrers by referral volume and mix. Segment 0 has the lowest volume."""
    features = {
        "log_volume": F.log(F.count("*") + 1),
        "reward_share": _fraction_where(F.col("is_rewarded")),
        "transaction_share": _fraction_where(F.isnotnull("transaction_id")),
        "lead_share": _fraction_where(F.col("referral_source") == LEAD_SOURCE),
    }
    referrers = (
        load_referrals(spark, data_dir)
        .filter("referrer_id IS NOT NULL")
        .groupBy("referrer_id")
    )
    return assign_clusters(
        referrers.agg(*alias_columns(**features)), list(features), segments, "segment"
    )


def _fraction_where(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")
