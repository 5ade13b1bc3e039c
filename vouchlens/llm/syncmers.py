"""Fingerprint documents with closed syncmers (Edgar, 2021), using only built-in Spark functions.

A k-mer is a closed syncmer if its smallest s-mer is at its start or end. Selection depends only on the k-mer itself,
so a passage has the same anchors regardless of its position, and an edit affects only the anchors it overlaps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.llm.corpus import text_or_empty
from vouchlens.operators.frames import alias_columns


@dataclass(frozen=True)
class SyncmerConfig:
    """The k-mer and s-mer lengths, in UTF-8 bytes.

    About `2 / (k - s + 1)` of all k-mers are selected, at most `k - s` positions apart. Texts with a common substring
    of `2 * k - s - 1` bytes therefore share an anchor.
    """

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k - 1:
            raise ValueError("s must be positive, and at least 2 less than k.")


def with_anchors(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "anchors",
    syncmers: SyncmerConfig = SyncmerConfig(),
) -> DataFrame:
    """Add an ordered array of each text's anchors: the zero-based byte `position` and 32-bit `hash` of each syncmer.

    If several s-mers tie for the minimum, only one has to be at the start or end. A text too short to have a syncmer
    becomes a single anchor, so the array is never empty. Null text is treated as empty. Rows are processed
    independently, without a shuffle, and an existing `output_col` is replaced.
    """
    return df.withColumn(
        output_col,
        _let(
            text_or_empty(text_col).cast("binary"),
            lambda data: _extract_anchors(data, syncmers),
        ),
    )


def fingerprint(anchors: Column) -> Column:
    """Concatenate the anchor hashes in order, as eight hexadecimal digits each."""
    return F.array_join(
        F.transform(
            anchors["hash"], lambda value: F.substring(F.hex(value + 2**33), -8, 8)
        ),
        "",
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor hashes, from 0 to 1."""
    left_hashes = left["hash"]
    right_hashes = right["hash"]
    return F.size(F.array_intersect(left_hashes, right_hashes)) / F.size(
        F.array_union(left_hashes, right_hashes)
    )


def find_aligned_passages(
    pairs: DataFrame, pair_id: str, left: str, right: str, min_anchors: int = 2
) -> DataFrame:
    """Find matching passages in each pair of texts, given the names of their anchor columns.

    Anchors that occur exactly once in each text are grouped by `shift`, their offset from the left text to the right.
    Each pair gets one row per shift with at least `min_anchors` anchors, containing `n_anchors` and their
    `first_position` and `last_position` in the left text. Rows with the same `pair_id`, including null, are treated
    as one pair.
    """
    sides = pairs.select(
        F.col(pair_id).alias("pair"),
        F.posexplode(F.array(left, right)).alias("side", "anchors"),
    )
    anchors = sides.select("pair", "side", F.inline("anchors"))

    def unique_position(side: int) -> Column:
        position = F.when(F.col("side") == side, F.col("position"))
        return F.when(F.min(position) == F.max(position), F.min(position))

    hashes = anchors.groupBy("pair", "hash").agg(
        *alias_columns(ours=unique_position(0), theirs=unique_position(1))
    )
    shifts = hashes.selectExpr("pair", "theirs - ours AS shift", "ours").filter(
        "shift IS NOT NULL"
    )
    passages = shifts.groupBy("pair", "shift").agg(
        *alias_columns(
            n_anchors=F.count("*"),
            first_position=F.min("ours"),
            last_position=F.max("ours"),
        )
    )
    return passages.filter(F.col("n_anchors") >= min_anchors).withColumnRenamed(
        "pair", pair_id
    )


def _extract_anchors(data: Column, syncmers: SyncmerConfig) -> Column:
    def anchor(position: Column, size: Column | int) -> Column:
        return F.struct(
            *alias_columns(
                position=position, hash=F.hash(F.substring(data, position + 1, size))
            )
        )

    starts = F.sequence(F.lit(1), F.length(data) - (syncmers.s - 1))
    smer_hashes = F.transform(
        starts, lambda start: F.hash(F.substring(data, start, syncmers.s))
    )
    positions = F.when(
        F.length(data) >= syncmers.k,
        _let(smer_hashes, lambda hashes: _syncmer_positions(hashes, syncmers)),
    )
    fallback = F.array(anchor(F.lit(0), F.length(data)))
    return _let(
        positions,
        lambda offsets: F.when(
            F.size(offsets) > 0,
            F.transform(offsets, lambda pos: anchor(pos, syncmers.k)),
        ).otherwise(fallback),
    )


def _syncmer_positions(hashes: Column, syncmers: SyncmerConfig) -> Column:
    """Return the start offsets of k-mers whose minimum s-mer hash is at the first or last position."""
    max_offset = syncmers.k - syncmers.s
    count = F.size(hashes) - max_offset
    edge_minima = F.zip_with(
        F.slice(hashes, 1, count),
        F.slice(hashes, max_offset + 1, count),
        lambda a, b: F.call_function("if", a < b, a, b),
    )

    def position_if_syncmer(edge_min: Column, position: Column) -> Column:
        # Nest the ANDs to the right to short-circuit at the first smaller hash, after five comparisons on average.
        conditions = [
            edge_min <= F.get(hashes, position + offset)
            for offset in range(1, max_offset)
        ]
        return F.call_function(
            "if",
            reduce(lambda acc, condition: condition & acc, conditions),
            position,
            F.lit(-1),
        )

    return F.array_remove(F.transform(edge_minima, position_if_syncmer), -1)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Used directly in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), body)[0]
