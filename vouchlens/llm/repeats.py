"""Remove long duplicate substrings using suffix sorting over a prefix-free parse (Boucher et al., 2019).

1. A rolling hash marks some windows of the text as triggers. A phrase runs from one trigger through the next.
   Whether a window is a trigger depends only on its own bytes, so no phrase suffix is a prefix of another.
2. Corpus suffixes therefore sort first by phrase suffix (the dictionary's suffix order), and then by the phrases
   that follow (the parse's suffix order).
3. A substring is duplicated if and only if it is a common prefix of two adjacent suffixes in that order.

Suffixes whose phrases end in different triggers can't share such a prefix, so they are sorted in parallel per closing
trigger, and only up to the minimum repeat length. A *context* is a phrase plus the text that follows it up to that
depth. Contexts are deduplicated before sorting, which keeps repetitive text cheap to process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.llm import hashing
from vouchlens.llm.corpus import (
    Columns,
    attach,
    keyed_texts,
    map_batches,
    map_partitions,
    steps,
    text_or_empty,
    column_type,
)
from vouchlens.llm.hashing import RaggedArray
from vouchlens.operators.frames import alias_columns, union_all
from vouchlens.operators.lookup import matched

# Window size of the rolling hash, in bytes.
ROLLING_HASH_BYTES = 8


@dataclass(frozen=True)
class ParsingConfig:
    """The minimum repeat length in bytes, and the maximum number of contexts per trigger to sort in one task."""

    min_bytes: int = 200
    max_contexts: int = 2000

    def __post_init__(self) -> None:
        if self.min_bytes < 2 * ROLLING_HASH_BYTES:
            raise ValueError(
                f"A repeat must have at least {2 * ROLLING_HASH_BYTES} bytes."
            )

    @property
    def trigger_bytes(self) -> int:
        """The largest trigger length that guarantees every repeat contains a complete trigger."""
        return (self.min_bytes + ROLLING_HASH_BYTES) // 2

    @property
    def max_gap(self) -> int:
        """The number of consecutive windows guaranteed to include at least one trigger."""
        return self.trigger_bytes - ROLLING_HASH_BYTES


def remove_repeats(
    documents: DataFrame, parsing: ParsingConfig = ParsingConfig()
) -> DataFrame:
    """Add `removed_spans` and `kept_bytes`, the UTF-8 text with those spans removed.

    A byte is removed if it falls in a substring of length `min_bytes` that also occurs at another position, in the
    same row or another, including overlapping occurrences. Every occurrence is removed, including the first, even for
    duplicate rows. Substrings never cross rows. Spans are maximal and sorted, with a `start` and an exclusive `end`
    in bytes, and may split a multi-byte character. Null text is treated as empty. Triggers and contexts are each
    compared by a 64-bit hash.
    """
    texts = keyed_texts(documents)
    doc_type = column_type(texts, "doc")
    with steps(documents.sparkSession) as workspace:
        phrase_type = "struct<trigger: bigint, context: bigint, start: int, reach: int, size: int>"
        parsed = workspace.store(
            map_batches(
                texts,
                partial(_parse, parsing),
                f"doc {doc_type}, phrases array<{phrase_type}>",
            )
        )
        phrases = parsed.frame.select("doc", F.inline("phrases"))
        trigger_counts = (
            parsed.frame.select(F.explode("phrases.trigger").alias("trigger"))
            .groupBy("trigger")
            .count()
        )
        phrases = matched(
            phrases, trigger_counts.filter("count > 1").drop("count"), "trigger"
        )
        phrases = workspace.store(phrases, replacing=parsed).frame

        representative = F.min(F.struct("doc", "start", "reach", "size"))
        contexts = phrases.groupBy("trigger", "context").agg(
            *alias_columns(uses=F.count("*"), example=representative)
        )
        contexts = workspace.store(contexts).frame
        duplicate_contexts = matched(
            phrases, contexts.filter("uses > 1"), ["trigger", "context"]
        )

        branching = workspace.store(_branching_contexts(contexts, texts)).frame
        is_skewed = F.col("variants") > parsing.max_contexts
        by_trigger = (
            branching.filter(~is_skewed)
            .repartition("trigger")
            .sortWithinPartitions("trigger")
        )
        spans = [
            duplicate_contexts.selectExpr("doc", "start", "start + size AS end"),
            map_partitions(
                by_trigger,
                partial(_find_repeats_in_partition, parsing),
                f"doc {doc_type}, start int, end int",
            ),
            _find_skewed_trigger_repeats(branching.filter(is_skewed), parsing),
        ]
        by_document = (
            union_all(spans)
            .groupBy("doc")
            .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        )
        merged = map_batches(
            by_document,
            _merge,
            f"doc {doc_type}, removed_spans array<struct<start: int, end: int>>",
        )
        return _remove_spans(attach(documents, workspace.keep(workspace.store(merged))))


def find_triggers(data: np.ndarray, parsing: ParsingConfig) -> np.ndarray:
    """Return the start offsets of windows whose minimum rolling hash is at the first or last position.

    Unlike the usual rule (hash modulo p is 0), this guarantees that every long repeat contains a trigger.
    """
    hashes = (
        hashing.mix64(hashing.sliding_uint64(data)[: 1 - ROLLING_HASH_BYTES])
        >> np.uint64(32)
    ).astype(np.uint32)
    minima, window_size = hashes, 1
    while window_size <= parsing.max_gap:
        step = min(window_size, parsing.max_gap + 1 - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return np.flatnonzero(
        (minima == hashes[: len(minima)]) | (minima == hashes[parsing.max_gap :])
    )


def _parse(parsing: ParsingConfig, batch: pa.RecordBatch) -> Columns:
    """Split texts into phrases. Each covers the suffixes from `start` to its closing trigger at `start + reach`."""
    texts = hashing.text_bytes(batch["text"])
    triggers = find_triggers(texts.values, parsing)
    rows = texts.row_of(triggers)
    starts = np.maximum(np.concatenate([[0], triggers + 1])[:-1], texts.bounds[rows])
    ends = np.minimum(triggers + parsing.min_bytes, texts.bounds[rows + 1])
    is_long = ends - starts >= parsing.min_bytes
    triggers = triggers[is_long]
    rows = rows[is_long]
    starts = starts[is_long]
    ends = ends[is_long]
    fields = {
        "trigger": hashing.span_hashes(
            texts.values, triggers, triggers + parsing.trigger_bytes
        ).view(np.int64),
        "context": hashing.span_hashes(texts.values, starts, ends).view(np.int64),
        "start": starts - texts.bounds[rows],
        "reach": triggers - starts,
        "size": ends - starts,
    }
    return batch["doc"], _to_list_array(np.searchsorted(starts, texts.bounds), fields)


def _branching_contexts(contexts: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch context `bytes` for triggers with multiple distinct contexts, at least one of which occurs only once."""
    trigger_stats = contexts.groupBy("trigger").agg(
        *alias_columns(variants=F.count("*"), fewest=F.min("uses"))
    )
    branching = matched(
        contexts, trigger_stats.filter("variants > 1 AND fewest = 1"), "trigger"
    )
    metadata = F.struct(
        "trigger", "variants", "uses", "example.start", "example.reach", "example.size"
    )
    by_document = branching.groupBy(F.col("example.doc").alias("doc")).agg(
        F.collect_list(metadata).alias("wanted")
    )
    # Use a generator so that each text is converted to bytes once rather than once per context.
    joined = matched(texts, by_document, "doc").selectExpr(
        "doc", "wanted", "explode(array(binary(text))) AS data"
    )
    return (
        joined.select("doc", "data", F.inline("wanted"))
        .withColumn("bytes", F.expr("substring(data, start + 1, size)"))
        .drop("data")
    )


def _find_repeats_in_partition(
    parsing: ParsingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the span covered by repeats in each context.

    All suffixes of a context start within `min_bytes` of each other, so its repeats form a single span.
    """
    for batch in _rebatch_by_trigger(batches):
        trigger_offsets = batch["reach"].to_numpy()
        nearest, farthest = _repeated_suffixes(
            hashing.text_bytes(batch["bytes"]), trigger_offsets, parsing
        )
        rows = np.flatnonzero((farthest >= 0) & (batch["uses"].to_numpy() == 1))
        triggers = (batch["start"].to_numpy() + trigger_offsets)[rows]
        yield batch["doc"].take(rows), triggers - farthest[rows], triggers - nearest[
            rows
        ] + parsing.min_bytes


def _rebatch_by_trigger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that all rows with the same trigger are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = hashing.run_starts(combined["trigger"].to_numpy())[-1]
        pending = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from pending


def _repeated_suffixes(
    contexts: RaggedArray, offsets: np.ndarray, parsing: ParsingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far before the closing trigger each context's nearest and farthest repeats start, or -1 if none.

    `offsets` gives the position of the closing trigger within each context. Dictionary suffixes are ordered by
    induced sorting, one length at a time: by first byte, then by the rank of the remaining suffix. A stable sort
    starting from the parse's order breaks ties between equal phrase suffixes by the text that follows, so `order` is
    always the corpus suffix order at the current distance.
    """
    triggers = contexts.bounds[:-1] + offsets
    suffix_sizes = contexts.sizes - offsets
    order, lcp = _parse_suffix_array(
        contexts.values, triggers, suffix_sizes, parsing.min_bytes
    )
    parse_rank = np.argsort(order)
    phrase_rank = np.cumsum(lcp < parsing.trigger_bytes)
    nearest = np.full(len(offsets), -1)
    farthest = np.full(len(offsets), -1)
    for distance in range(offsets.max() + 1):
        if distance:
            is_active = offsets[order] >= distance
            first_byte = contexts.values[triggers[order[is_active]] - distance]
            induced = np.argsort(first_byte, kind="stable")
            order = order[is_active][induced]
            tail_rank = phrase_rank[is_active][induced]
            phrase_rank = np.cumsum(
                np.diff(tail_rank << 8 | first_byte[induced], prepend=-1) != 0
            )
        continuation_rank = np.cumsum(lcp < parsing.min_bytes - distance)[
            parse_rank[order]
        ]
        matches = np.flatnonzero(
            (np.diff(phrase_rank) == 0) & (np.diff(continuation_rank) == 0)
        )
        repeated = order[np.concatenate([matches, matches + 1])]
        nearest[repeated[farthest[repeated] < 0]] = distance
        farthest[repeated] = distance
    return nearest, farthest


def _parse_suffix_array(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array for the suffixes that start at a trigger.

    Phrases are prefix-free, so comparing their bytes gives the same order as comparing their ranks.
    """
    windows = np.lib.stride_tricks.sliding_window_view(
        np.concatenate([data, np.zeros(depth, np.uint8)]), depth
    )
    # UTF-8 never contains 0xFF, so adding one frees up zero as the end-of-text sentinel.
    sort_keys = (windows[starts] + np.uint8(1)) * (np.arange(depth) < sizes[:, None])
    order = np.argsort(sort_keys.view(f"S{depth}").ravel(), kind="stable")
    sort_keys = sort_keys[order]
    mismatches = np.ones((len(order), depth + 1), bool)
    mismatches[1:, :depth] = (sort_keys[1:] != sort_keys[:-1]) | (sort_keys[1:] == 0)
    return order, mismatches.argmax(axis=1)


def _find_skewed_trigger_repeats(
    contexts: DataFrame, parsing: ParsingConfig
) -> DataFrame:
    """Find repeats for triggers with too many contexts for one task by distributing their suffixes across tasks."""
    offsets = (
        f"explode(sequence(0, least(reach, size - {parsing.min_bytes}))) AS offset"
    )
    suffixes = contexts.selectExpr("*", offsets).selectExpr(
        "doc",
        "uses",
        "trigger",
        "start + offset AS start",
        f"xxhash64(substring(bytes, offset + 1, {parsing.min_bytes})) AS head",
    )
    counts = suffixes.groupBy("trigger", "head").agg(F.sum("uses").alias("total"))
    repeated = matched(
        suffixes.filter("uses = 1"), counts.filter("total > 1"), ["trigger", "head"]
    )
    return repeated.selectExpr("doc", "start", f"start + {parsing.min_bytes} AS end")


def _merge(batch: pa.RecordBatch) -> Columns:
    """Merge each document's adjacent or overlapping spans. The row index is packed into each offset's high 32 bits."""
    spans = batch["spans"].flatten()
    row_bits = batch["spans"].value_parent_indices().to_numpy().astype(np.int64) << 32
    starts, ends = (
        np.sort(row_bits | spans.field(name).to_numpy()) for name in ("start", "end")
    )
    is_new_span = np.concatenate([[True], starts[1:] > ends[:-1]])
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    bounds = np.searchsorted(starts >> 32, np.arange(batch.num_rows + 1))
    return batch["doc"], _to_list_array(
        bounds, {"start": starts & 0xFFFFFFFF, "end": ends & 0xFFFFFFFF}
    )


def _to_list_array(bounds: np.ndarray, fields: dict[str, np.ndarray]) -> pa.ListArray:
    values = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def _remove_spans(documents: DataFrame) -> DataFrame:
    spans = F.coalesce("removed_spans", F.array())

    def strip_spans(data):
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        # Casts between string and binary preserve the bytes, even for a partial multi-byte character.
        return F.array_join(parts, "").cast("binary")

    kept_bytes = F.transform(F.array(text_or_empty().cast("binary")), strip_spans)[0]
    return documents.withColumns({"removed_spans": spans, "kept_bytes": kept_bytes})
