"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), with its counts sharded by hash.

The full model is never loaded into one process. Texts are hash-partitioned into blocks, each block requests the counts
of its distinct n-grams from the shards, and the responses are joined back to the block. A frequent n-gram is thus
looked up once per block, which avoids hot shards. Requests and responses are packed arrays of a few bytes per n-gram.

Tokens are split on ASCII whitespace, preserving case and punctuation. N-grams are keyed by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.functions.logic import coalesce_zero
from vouchlens.llm import hashing
from vouchlens.llm.corpus import (
    Columns,
    keyed_texts,
    map_batches,
    map_groups,
    estimate_num_partitions,
    steps,
    text_or_empty,
    column_type,
)
from vouchlens.llm.hashing import RaggedArray
from vouchlens.operators.frames import union_all

# Sentinel hashes for the start-of-text and end-of-text tokens.
START, END = np.uint64(1), np.uint64(2)

# Layout of the per-n-gram statistics. Below the highest order, COUNT is the continuation count (distinct preceding
# tokens). For the n-gram as a context, TOTAL sums its successors' counts and FOLLOWERS holds how many are 1, 2 and 3+.
COUNT = 0
TOTAL = 1
FOLLOWERS = slice(2, 5)
FIGURES = 5

# Discounts for counts of 1, 2 and 3+, used when there is too little training data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SHARD_SCHEMA = (
    "n int, shard int, ngrams binary, figures binary, histogram array<bigint>"
)
_MESSAGE_SCHEMA = "block bigint, n int, shard int, data binary"


@dataclass(frozen=True)
class SmoothingParams:
    """The small set of model parameters sent to every task."""

    order: int
    shards: int
    discounts: Sequence[Sequence[float]]
    vocabulary: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` has one row per order and shard, with sorted n-gram hashes and their statistics."""

    counts: DataFrame
    smoothing: SmoothingParams


def train(
    training_df: DataFrame, order: int = 2, shard_bytes: int = 2**22, passes: int = 3
) -> LanguageModel:
    """Train on the full `text` of every row, with one shard per `shard_bytes` of text. Rows are not deduplicated.

    Orders are aggregated from highest to lowest, each producing the continuation counts for the next. Loading the
    texts and aggregating the highest order shuffle the most, so both run in several passes to limit peak disk usage.
    """
    input_df = training_df.select(text_or_empty().alias("text"))
    with steps(training_df.sparkSession) as workspace:
        pass_col = F.pmod(F.xxhash64("text"), F.lit(passes))
        total_bytes = coalesce_zero(F.sum(F.octet_length("text")))
        partitions = [
            workspace.store(input_df.filter(pass_col == pass_idx), bytes=total_bytes)
            for pass_idx in range(passes)
        ]
        num_shards = (
            sum(partition.metrics["bytes"] for partition in partitions) // shard_bytes
            + 1
        )
        texts_df = union_all(partition.frame for partition in partitions)

        def aggregate_counts(partial_counts_df: DataFrame) -> DataFrame:
            aggregated_df = map_groups(
                partial_counts_df.groupBy("n", "shard"),
                partial(_aggregate_shard, num_shards),
                _SHARD_SCHEMA,
            )
            return workspace.store(aggregated_df).frame

        highest_order_df = map_batches(
            texts_df, partial(_count_batch, order, num_shards), _SHARD_SCHEMA
        )
        aggregated_df = union_all(
            aggregate_counts(
                highest_order_df.filter(F.col("shard") % passes == pass_idx)
            )
            for pass_idx in range(min(passes, num_shards))
        )
        per_order_dfs = [aggregated_df.filter(F.col("n") == order)]
        for n in reversed(range(order)):
            aggregated_df = aggregate_counts(aggregated_df.filter(F.col("n") == n))
            per_order_dfs.append(aggregated_df.filter(F.col("n") == n))
        counts_df = workspace.keep(workspace.store(union_all(per_order_dfs)))
    histograms = dict(
        counts_df.groupBy("n")
        .agg(F.array(*[F.sum(F.col("histogram")[i]) for i in range(5)]))
        .collect()
    )
    discounts = [
        estimate_discounts(histograms.get(n, [0] * 5)) for n in range(1, order + 1)
    ]
    return LanguageModel(
        counts_df.drop("histogram"),
        SmoothingParams(order, num_shards, discounts, sum(histograms.get(1, []))),
    )


def estimate_discounts(histogram: Sequence[int]) -> Sequence[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(histogram[:4]):
        return FALLBACK_DISCOUNTS
    scale = histogram[0] / (histogram[0] + 2 * histogram[1])
    discounts = [
        count - (count + 1) * scale * histogram[count] / histogram[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def compute_perplexities(
    documents: DataFrame,
    model: LanguageModel,
    block_bytes: int = 2**21,
    passes: int = 8,
) -> DataFrame:
    """Return `n_tokens` (including the end-of-text token) and `log_perplexity` for each distinct `doc`.

    Blocks are scored in several passes, which divides peak shuffle disk usage by the number of passes.
    """
    texts_df = keyed_texts(documents)
    with steps(documents.sparkSession) as workspace:
        num_blocks = estimate_num_partitions(
            texts_df, F.octet_length("text"), block_bytes
        )
        blocks_df = texts_df.withColumn(
            "block", F.pmod(F.xxhash64("doc"), F.lit(num_blocks))
        )
        schema = f"doc {column_type(texts_df, 'doc')}, n_tokens bigint, log_perplexity double"
        score_tables = []
        for pass_idx in range(min(passes, num_blocks)):
            pass_df = (
                blocks_df.filter(F.col("block") % passes == pass_idx)
                .repartition("block")
                .dropDuplicates(["block", "doc"])
            )
            requests_df = map_groups(
                pass_df.groupBy("block"),
                partial(_build_lookup_requests, model.smoothing),
                _MESSAGE_SCHEMA,
            )
            shard_cogroups = requests_df.groupBy("n", "shard").cogroup(
                model.counts.groupBy("n", "shard")
            )
            responses_df = map_groups(
                shard_cogroups, _lookup_ngram_stats, _MESSAGE_SCHEMA
            )
            block_cogroups = pass_df.groupBy("block").cogroup(
                responses_df.groupBy("block")
            )
            score_tables.append(
                workspace.store(
                    map_groups(
                        block_cogroups, partial(_score_block, model.smoothing), schema
                    )
                )
            )
        return union_all(map(workspace.keep, score_tables))


def _tokenize_with_padding(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the tokens, with each text padded by `order - 1` START tokens and one END, and the positions to predict."""
    data = hashing.text_bytes(texts)
    words = hashing.word_hashes(data, ~hashing.is_ascii_space(data.values))
    bounds = hashing.sizes_to_bounds(words.sizes + order)
    tokens = np.full(bounds[-1], START)
    tokens[hashing.concat_ranges(bounds[:-1] + order - 1, words.sizes)] = words.values
    tokens[bounds[1:] - 1] = END
    return tokens, RaggedArray(
        hashing.concat_ranges(bounds[:-1] + order - 1, words.sizes + 1),
        hashing.sizes_to_bounds(words.sizes + 1),
    )


def _shard_slices(keys: np.ndarray, num_shards: int) -> Iterator[tuple[int, slice]]:
    """Split sorted keys into (shard, slice) pairs. Shards are hash ranges, so each shard's keys are contiguous."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(num_shards)) >> np.uint64(32)
    starts = hashing.run_starts(shard_ids)
    return zip(shard_ids[starts].tolist(), map(slice, starts, [*starts[1:], len(keys)]))


def _pack(matrix: np.ndarray) -> bytes:
    """Serialize an unsigned integer matrix as a header (shape and smallest item size) followed by compressed rows."""
    downcast = np.ascontiguousarray(matrix, np.min_scalar_type(matrix.max(initial=0)))
    return np.array(
        [*downcast.shape, downcast.itemsize], "<u4"
    ).tobytes() + zstandard.compress(downcast.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    num_rows, num_columns, item_size = np.frombuffer(packed, "<u4", 3)
    return np.frombuffer(zstandard.decompress(packed[12:]), f"<u{item_size}").reshape(
        num_rows, num_columns
    )


def _pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and byte-shuffle sorted hashes. The deltas' high bytes are nearly all zero and compress well."""
    return _pack(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T)


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(_unpack(packed).T).view(np.uint64))


def _unpack_and_concat(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([_unpack(packed) for packed in column.to_pylist()], axis=1)


def _aggregate_ngrams(
    ngrams: np.ndarray, stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hashes, tokens and summed statistics of the distinct n-grams. Each n-gram is a column."""
    keys = hashing.combine_hashes(ngrams, ngrams.shape[1])
    order = np.argsort(keys)
    starts = hashing.run_starts(keys[order])
    unique_idx = order[starts]
    return (
        keys[unique_idx],
        ngrams.take(unique_idx, 1),
        np.add.reduceat(stats.take(order, 1), starts, 1, dtype=np.uint64),
    )


def _build_shard_rows(
    ngrams: np.ndarray, stats: np.ndarray, num_shards: int
) -> list[tuple]:
    keys, ngrams, stats = _aggregate_ngrams(ngrams, stats)
    slices = _shard_slices(keys, num_shards)
    return [
        (len(ngrams), shard, _pack(ngrams[:, span]), _pack(stats[:, span]), None)
        for shard, span in slices
    ]


def _count_batch(order: int, num_shards: int, batch: pa.RecordBatch) -> Columns:
    tokens, targets = _tokenize_with_padding(batch["text"], order)
    ngrams = np.stack([tokens[targets.values - lag] for lag in reversed(range(order))])
    return list(
        zip(
            *_build_shard_rows(
                ngrams, np.ones((1, ngrams.shape[1]), np.uint8), num_shards
            )
        )
    )


def _aggregate_shard(num_shards: int, partial_counts: pa.Table) -> Columns:
    """Merge a shard's partial counts into its final row, and emit partial counts for the next lower order."""
    n = partial_counts["n"][0].as_py()
    shard = partial_counts["shard"][0].as_py()
    keys, ngrams, stats = _aggregate_ngrams(
        _unpack_and_concat(partial_counts["ngrams"]),
        _unpack_and_concat(partial_counts["figures"]),
    )
    histogram = np.bincount(np.minimum(stats[COUNT], 5).astype(np.int64), minlength=6)[
        1:
    ]
    rows = [(n, shard, _pack_keys(keys), _pack(stats), histogram)]
    if n:
        is_observed = stats[COUNT] > 0
        observed = ngrams[:, is_observed]
        counts = stats[COUNT][is_observed]
        suffix_stats, context_stats = np.zeros(
            (2, FIGURES, len(counts)), np.min_scalar_type(counts.max(initial=0))
        )
        # No other token can precede START, so n-grams that begin with it use raw counts, not continuation counts.
        suffix_stats[COUNT] = np.where(observed[1] == START, counts, 1) if n > 1 else 1
        context_stats[TOTAL], context_stats[FOLLOWERS] = counts, [
            counts == 1,
            counts == 2,
            counts >= 3,
        ]
        rows += _build_shard_rows(
            np.hstack([observed[1:], observed[:-1]]),
            np.hstack([suffix_stats, context_stats]),
            num_shards,
        )
    return list(zip(*rows))


def _keys_by_length(tokens: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """For each length from 0 to `order`, yield the hashes of the n-grams ending at each token."""
    keys = hashing.combine_hashes([], len(tokens))
    yield keys
    for _ in range(order):
        keys = hashing.mix64(np.roll(keys, 1) + tokens)
        yield keys


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically so that a retried task builds the same lookup requests."""
    return block.sort_by("text").combine_chunks()


def _build_lookup_requests(smoothing: SmoothingParams, block: pa.Table) -> Columns:
    tokens, _ = _tokenize_with_padding(
        _sort_block(block)["text"].chunk(0), smoothing.order
    )
    rows = [
        (block["block"][0].as_py(), n, shard, _pack_keys(keys[span]))
        for n, keys in enumerate(
            map(hashing.distinct, _keys_by_length(tokens, smoothing.order))
        )
        for shard, span in _shard_slices(keys, smoothing.shards)
    ]
    return list(zip(*rows))


def _lookup_ngram_stats(requests: pa.Table, shard: pa.Table) -> Columns:
    """Return the statistics of the requested n-grams in request order, with zeros for unseen n-grams."""
    shard_keys = (
        _unpack_keys(shard["ngrams"][0].as_py())
        if shard.num_rows
        else np.zeros(1, np.uint64)
    )
    stats = (
        _unpack_and_concat(shard["figures"])
        if shard.num_rows
        else np.zeros((1, 1), np.uint8)
    )
    responses = []
    for request in requests["data"]:
        keys = _unpack_keys(request.as_py())
        positions = shard_keys[:-1].searchsorted(keys)
        responses.append(
            _pack(stats.take(positions, 1) * (shard_keys[positions] == keys))
        )
    return (
        *(requests[name].combine_chunks() for name in ("block", "n", "shard")),
        responses,
    )


def _gather_token_stats(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Expand the shard responses for the distinct n-grams into statistics for each token position."""
    shard_stats = [
        _unpack(packed) for packed in responses.sort_by("shard")["data"].to_pylist()
    ]
    shard_stats = [
        np.vstack(
            [stats, np.zeros((FIGURES - len(stats), stats.shape[1]), stats.dtype)]
        )
        for stats in shard_stats
    ]
    return np.hstack(shard_stats).take(np.unique(keys, return_inverse=True)[1], 1)


def _score_block(
    smoothing: SmoothingParams, block: pa.Table, responses: pa.Table
) -> Columns:
    block = _sort_block(block)
    tokens, targets = _tokenize_with_padding(block["text"].chunk(0), smoothing.order)
    ngram_orders = responses["n"].to_numpy()
    keys_by_order = _keys_by_length(tokens, smoothing.order)
    stats = [
        _gather_token_stats(keys, responses.filter(ngram_orders == n))
        for n, keys in enumerate(keys_by_order)
    ]
    # Start interpolating from a uniform distribution over the vocabulary plus one out-of-vocabulary token.
    probs = np.full(len(targets.values), 1 / (smoothing.vocabulary + 1))
    for n, discounts in enumerate(smoothing.discounts, 1):
        count, context = stats[n][COUNT][targets.values], stats[n - 1].take(
            targets.values - 1, 1
        )
        discounted_count = count - np.array([0, *discounts])[np.minimum(count, 3)]
        backoff_mass = sum(
            discount * num_successors
            for discount, num_successors in zip(discounts, context[FOLLOWERS])
        )
        np.divide(
            discounted_count + backoff_mass * probs,
            context[TOTAL],
            out=probs,
            where=context[TOTAL] > 0,
        )
    return (
        block["doc"].chunk(0),
        targets.sizes,
        -np.add.reduceat(np.log(probs), targets.bounds[:-1]) / targets.sizes,
    )
