"""Detect benchmark contamination in training documents, including edited or reworded items.

Every word n-gram of a benchmark item is a seed. When a document contains a seed, the surrounding passage is aligned
with the item using Smith-Waterman, which allows word substitutions, insertions and deletions. A document's result
therefore never depends on how many other documents contain the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.llm import hashing
from vouchlens.llm.corpus import (
    Columns,
    attach,
    keyed_texts,
    map_partitions,
    estimate_num_partitions,
    steps,
    column_type,
)
from vouchlens.llm.hashing import RaggedArray
from vouchlens.operators.frames import alias_columns, union_all

MATCH, MISMATCH, GAP = 2, -1, -1

# The seed filter is fixed at 2^24 bits (2 MB) for any benchmark. False positives only cost extra n-gram lookups.
FILTER_BITS = 24

# Each item's words are hashed into 2^10 slots. Collisions only cause extra passages to be aligned.
WORD_BITS = 10

# Tasks process items in chunks whose candidate passages total about this many words.
PASSAGE_WORDS = 2**19


@dataclass(frozen=True)
class LeakRules:
    """Seed length and alignment score thresholds for leak detection.

    An alignment is a leak if it reaches `min_score` times an exact copy's score, or the score of `long_match` matches.
    It must always reach the score of `short_match` matching words, or of the whole item if that is shorter.
    """

    seed_words: int = 3
    min_score: float = 0.4
    short_match: int = 6
    long_match: int = 13


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one benchmark partition, broadcast to the executors."""

    keys: pa.Array
    words: RaggedArray
    seeds: RaggedArray
    seed_filter: np.ndarray


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    part_bytes: int = 2**22,
) -> DataFrame:
    """Add a `contaminated` flag and the number of matching benchmark items (`n_items`) to each document.

    `benchmark` must have `item_id` and `text`. For a contaminated document, `item_id` is the best-aligned item (ties
    go to the smallest id) and `score` is its alignment score relative to an exact copy. Otherwise they are null and 0.
    Matching ignores case and punctuation. Null texts and texts shorter than a seed never match. Benchmark items are
    deduplicated by id and text.

    The benchmark is broadcast in partitions of about `part_bytes` of text, with one scan of the documents for each.
    """
    spark = documents.sparkSession
    texts_df = keyed_texts(documents)
    items_df = (
        keyed_texts(benchmark.selectExpr("item_id AS doc_id", "text"))
        .withColumnRenamed("doc", "item")
        .distinct()
    )
    schema = f"doc {column_type(texts_df, 'doc')}, item {column_type(items_df, 'item')}, score double"
    with steps(spark) as workspace:
        items_df = workspace.store(items_df).frame
        num_partitions = estimate_num_partitions(
            items_df, F.octet_length("text"), part_bytes
        )
        leak_dfs = []
        for partition_id in range(num_partitions):
            partition_df = items_df.filter(
                F.pmod(F.xxhash64("item"), F.lit(num_partitions)) == partition_id
            )
            shared = spark.sparkContext.broadcast(
                _build_benchmark_index(rules, partition_df.toArrow())
            )
            leak_dfs.append(
                workspace.store(
                    map_partitions(
                        texts_df, partial(_detect_leaks, rules, shared), schema
                    )
                ).frame
            )
            shared.unpersist()
        leaks_df = union_all(leak_dfs)

        best_match = F.min(F.struct((-F.col("score")).alias("deficit"), "item"))
        results = leaks_df.distinct().groupBy("doc")
        results = results.agg(
            *alias_columns(
                n_items=F.count("*"),
                item_id=best_match["item"]["id"],
                score=F.max("score"),
            )
        )
        joined_df = attach(documents, workspace.keep(workspace.store(results)))
    return joined_df.withColumns(
        {
            "contaminated": F.isnotnull("n_items"),
            "n_items": F.coalesce("n_items", F.lit(0)),
            "score": F.coalesce("score", F.lit(0.0)),
        }
    )


def local_alignment_score(item: np.ndarray, passage: np.ndarray) -> int:
    """Return the best local alignment score of two sequences."""
    return int(
        local_alignment_scores(
            *(
                RaggedArray(words, np.array([0, len(words)]))
                for words in (item, passage)
            )
        )[0]
    )


def local_alignment_scores(items: RaggedArray, passages: RaggedArray) -> np.ndarray:
    """Return the best local alignment score of each item against the passage at the same index.

    The scoring matrices are concatenated horizontally, tallest first, and filled row by row. With a linear gap
    penalty, gaps within a row reduce to a running maximum. Crossing into the next matrix costs more than any
    alignment can score.
    """
    order = np.argsort(-items.sizes)
    heights = items.sizes[order]
    widths = passages.sizes[order] + 1
    bounds = hashing.sizes_to_bounds(widths)
    item_starts = items.bounds[order]
    words = np.zeros(bounds[-1], passages.values.dtype)
    words[hashing.concat_ranges(bounds[:-1] + 1, widths - 1)] = _slice_words(
        passages, passages.bounds[order], widths - 1
    ).values
    gap_offsets = GAP * np.arange(bounds[-1]) - np.repeat(
        hashing.sizes_to_bounds(MATCH * heights)[:-1], widths
    )
    row, best_scores = np.zeros((2, bounds[-1]), np.int64)
    for row_idx in range(heights.max(initial=0)):
        num_active = np.count_nonzero(heights > row_idx)
        end = bounds[num_active]
        row = row[:end]
        is_match = words[:end] == np.repeat(
            items.values[item_starts[:num_active] + row_idx], widths[:num_active]
        )
        diagonal_scores = row[:-1] + np.where(is_match[1:], MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        row[bounds[:num_active]] = 0
        row = np.maximum.accumulate(row - gap_offsets[:end]) + gap_offsets[:end]
        np.maximum(best_scores[:end], row, out=best_scores[:end])
    return np.maximum.reduceat(best_scores, bounds[:-1])[np.argsort(order)]


def _words(texts: pa.Array) -> RaggedArray:
    """Hash the lowercased words. Non-ASCII characters are word characters, except Latin-1 and general punctuation."""
    lowercased = hashing.text_bytes(pc.utf8_lower(texts))
    data = lowercased.values
    in_word = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    latin_idx = np.flatnonzero(data == 0xC2)
    general_idx = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    in_word[
        np.concatenate(
            [latin_idx, latin_idx + 1, general_idx, general_idx + 1, general_idx + 2]
        )
    ] = False
    return hashing.word_hashes(lowercased, in_word)


def _slice_words(
    words: RaggedArray, starts: np.ndarray, sizes: np.ndarray
) -> RaggedArray:
    return RaggedArray(
        words.values[hashing.concat_ranges(starts, sizes)],
        hashing.sizes_to_bounds(sizes),
    )


def _hash_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _build_benchmark_index(rules: LeakRules, items: pa.Table) -> _BenchmarkIndex:
    words = _words(items["text"].combine_chunks())
    seeds = hashing.ngram_hashes(words, rules.seed_words)
    slots = _hash_slots(seeds.values, FILTER_BITS)
    seed_filter = np.zeros(2**FILTER_BITS // 64, np.int64)
    np.bitwise_or.at(seed_filter, slots >> 6, 1 << (slots & 63))
    return _BenchmarkIndex(items["item"].combine_chunks(), words, seeds, seed_filter)


def _detect_leaks(
    rules: LeakRules, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield batches of contaminated (document, item) pairs, with each pair's best passage score."""
    index = shared.value
    item_sizes = index.words.sizes
    thresholds = MATCH * np.minimum(
        np.clip(rules.min_score * item_sizes, rules.short_match, rules.long_match),
        item_sizes,
    )
    for batch in batches:
        doc_words = _words(batch["text"])
        for hits in _find_seed_hits(
            index, hashing.ngram_hashes(doc_words, rules.seed_words)
        ):
            item_idx, doc_idx, starts, lengths = _candidate_passages(
                doc_words, item_sizes, *hits
            )
            upper_bounds = _score_upper_bounds(
                index.words, item_idx, _slice_words(doc_words, starts, lengths)
            )
            item_idx, doc_idx, starts, lengths = (
                arr[upper_bounds >= thresholds[item_idx]]
                for arr in (item_idx, doc_idx, starts, lengths)
            )
            item_words = _slice_words(
                index.words, index.words.bounds[item_idx], item_sizes[item_idx]
            )
            raw_scores = local_alignment_scores(
                item_words, _slice_words(doc_words, starts, lengths)
            )
            item_idx, doc_idx, raw_scores = (
                arr[raw_scores >= thresholds[item_idx]]
                for arr in (item_idx, doc_idx, raw_scores)
            )
            if len(raw_scores):
                pair_starts = hashing.run_starts(item_idx * len(batch) + doc_idx)
                scores = np.maximum.reduceat(
                    raw_scores / (MATCH * item_sizes[item_idx]), pair_starts
                )
                yield batch["doc"].take(doc_idx[pair_starts]), index.keys.take(
                    item_idx[pair_starts]
                ), scores


def _find_seed_hits(
    index: _BenchmarkIndex, ngrams: RaggedArray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield seed hits per chunk of items: item index, document index, and word offset where the item would start."""
    slots = _hash_slots(ngrams.values, FILTER_BITS)
    positions = np.flatnonzero(index.seed_filter[slots >> 6] >> (slots & 63) & 1)
    positions = positions[np.argsort(ngrams.values[positions])]
    starts, ends = (
        ngrams.values[positions].searchsorted(index.seeds.values, side)
        for side in ("left", "right")
    )
    seed_idx = np.flatnonzero(ends > starts)
    seed_items, starts, counts = (
        index.seeds.row_of(seed_idx),
        starts[seed_idx],
        (ends - starts)[seed_idx],
    )
    offsets = seed_idx - index.seeds.bounds[seed_items]
    sizes = index.words.sizes[seed_items]
    item_starts = hashing.run_starts(seed_items)
    cumulative_words = hashing.sizes_to_bounds(counts * (sizes + 2 * _max_gaps(sizes)))[
        item_starts
    ]
    chunk_starts = item_starts[hashing.run_starts(cumulative_words // PASSAGE_WORDS)]
    for chunk in map(slice, chunk_starts, [*chunk_starts[1:], len(seed_idx)]):
        hit_positions = positions[hashing.concat_ranges(starts[chunk], counts[chunk])]
        item_idx = np.repeat(seed_items[chunk], counts[chunk])
        doc_idx = ngrams.row_of(hit_positions)
        yield item_idx, doc_idx, hit_positions - ngrams.bounds[doc_idx] - np.repeat(
            offsets[chunk], counts[chunk]
        )


def _max_gaps(item_sizes: np.ndarray) -> np.ndarray:
    """Return the maximum number of gaps each item's alignment can contain without a negative score."""
    return MATCH * item_sizes // -GAP


def _candidate_passages(
    doc_words: RaggedArray,
    item_sizes: np.ndarray,
    item_idx: np.ndarray,
    doc_idx: np.ndarray,
    starts: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Merge overlapping windows around seed hits into sorted passages: item index, document index, start, length."""
    order = np.lexsort((starts, doc_idx, item_idx))
    item_idx = item_idx[order]
    doc_idx = doc_idx[order]
    starts = starts[order]
    sizes = item_sizes[item_idx]
    low = np.maximum(starts - _max_gaps(sizes), 0)
    high = np.minimum(starts + sizes + _max_gaps(sizes), doc_words.sizes[doc_idx])
    is_new_passage = (
        (np.diff(item_idx) != 0) | (np.diff(doc_idx) != 0) | (low[1:] > high[:-1])
    )
    group_starts = np.flatnonzero(np.concatenate([[True], is_new_passage]))
    item_idx = item_idx[group_starts]
    doc_idx = doc_idx[group_starts]
    low = low[group_starts]
    return (
        item_idx,
        doc_idx,
        doc_words.bounds[doc_idx] + low,
        np.maximum.reduceat(high, group_starts) - low,
    )


def _score_upper_bounds(
    items: RaggedArray, item_idx: np.ndarray, passages: RaggedArray
) -> np.ndarray:
    """Return an upper bound on each passage's score: its best span, counting any word in the item as a match."""
    unique_items, inverse_idx = np.unique(item_idx, return_inverse=True)
    words = _slice_words(items, items.bounds[unique_items], items.sizes[unique_items])

    def get_flat_indices(table_idx: np.ndarray, rows: RaggedArray) -> np.ndarray:
        return np.repeat(table_idx << WORD_BITS, rows.sizes) + _hash_slots(
            rows.values, WORD_BITS
        )

    score_table = np.full(len(unique_items) << WORD_BITS, max(MISMATCH, GAP), np.int8)
    score_table[get_flat_indices(np.arange(len(unique_items)), words)] = MATCH
    word_scores = score_table[get_flat_indices(inverse_idx, passages)]
    # Offset each passage below all earlier prefix sums so that no span crosses a passage boundary.
    prefix_sums = np.cumsum(word_scores) - np.repeat(
        MATCH * passages.bounds[:-1], passages.sizes
    )
    return np.maximum.reduceat(
        prefix_sums - np.minimum.accumulate(prefix_sums - word_scores),
        passages.bounds[:-1],
    )
