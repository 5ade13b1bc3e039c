"""Detect referees that the same member submits again under an identical or slightly different name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.logic import holds
from vouchlens.functions.text import normalize_name
from vouchlens.functions.tokens import pack_tokens, unpack_tokens
from vouchlens.operators.frames import explode_rows, alias_columns
from vouchlens.operators.lookup import matched
from vouchlens.plans.referrals import load_referrals
from vouchlens.sources.scratch import materialize


def respelled_referees(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Return referrals whose referee name is within `max_edits` edits of one the same member submitted earlier.

    `earlier_referral_id` is the earliest match, even if a later one is closer. `edits` and `same_phone` are computed
    against that referral. Names are lowercased and their whitespace is collapsed before comparison.
    """
    referral_struct = F.struct("referral_at", "referral_id", "name", "referee_phone")
    referrals = load_referrals(spark, data_dir).withColumn(
        "name", normalize_name("referee_name")
    )
    eligible = referrals.filter(
        "referral_at IS NOT NULL AND referrer_id IS NOT NULL AND name != ''"
    )
    eligible = pack_tokens(eligible, ["referrer_id", "referee_phone"])
    names = materialize(
        eligible.groupBy("referrer_id", "name").agg(
            F.min(referral_struct).alias("first")
        )
    ).frame
    earliest_matches = (
        _find_similar_names(names, max_edits)
        .groupBy("referrer_id", "name")
        .agg(F.min("other").alias("earlier"))
    )
    duplicates = matched(eligible, earliest_matches, ["referrer_id", "name"]).filter(
        "earlier.referral_id != referral_id"
    )
    return unpack_tokens(duplicates, ["referrer_id"]).select(
        "referral_id",
        "referrer_id",
        *alias_columns(
            earlier_referral_id=F.col("earlier.referral_id"),
            edits=F.levenshtein("name", "earlier.name", max_edits),
            same_phone=holds(F.col("referee_phone") == F.col("earlier.referee_phone")),
        ),
    )


def _find_similar_names(names: DataFrame, max_edits: int) -> DataFrame:
    """Pair each name with the first use (`other`) of itself and of its member's similar names that are no newer.

    Each name is split into `max_edits + 1` segments, so any similar name contains at least one of them unchanged at a
    nearby offset (Li, Deng, Wang and Feng, 2011). The segment is a blocking key that avoids joining on the member alone.
    """
    length = F.length("name")
    segment_indices = range(max_edits + 1)

    def build_segment_key(
        name_length: Column, index: int, shift: int
    ) -> dict[str, Column]:
        start, end = (
            F.floor(name_length * boundary / len(segment_indices)).cast("int")
            for boundary in (index, index + 1)
        )
        return {
            "piece": F.xxhash64(
                name_length,
                F.lit(index),
                F.substring("name", start + shift + 1, end - start),
            )
        }

    indexed_segments = names.select(
        "referrer_id",
        F.col("first").alias("other"),
        explode_rows(build_segment_key(length, n, 0) for n in segment_indices),
    )
    # Edits before a segment bound its shift from the start of the name; edits after it bound its shift from the end.
    probe_keys = explode_rows(
        build_segment_key(length - length_diff, index, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for index in segment_indices
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_edits - index
    )
    # The probe side has several times as many rows as the indexed side, so it omits the referral id and phone.
    probes = names.select("referrer_id", "name", "first.referral_at", probe_keys)
    candidates = matched(probes, indexed_segments, ["referrer_id", "piece"])
    is_at_or_before = F.col("other.referral_at") <= F.col("referral_at")
    return candidates.filter(
        is_at_or_before & (F.levenshtein("name", "other.name", max_edits) >= 0)
    )
