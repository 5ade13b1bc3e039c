"""Vectorized hashing of words, n-grams and byte spans over batches of texts."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class RaggedArray(NamedTuple):
    """Array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows(self) -> list[np.ndarray]:
        return [self.row(index) for index in range(len(self.bounds) - 1)]

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def to_arrow(self) -> pa.ListArray:
        """Convert rows of hashes to Arrow lists of signed longs, matching Spark's representation."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(columns: Iterable[np.ndarray], size: int) -> np.ndarray:
    """Combine columns of hashes, each of length `size`, into one hash per row."""
    hashes = np.full(size, GOLDEN_GAMMA)
    for column in columns:
        hashes = mix64(hashes + column)
    return hashes


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy byte view of a string or binary array, which must not contain nulls."""
    _, offsets, data = texts.buffers()
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    bounds = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds.astype(np.int64) - bounds[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span `data[start:end]`. Spans must be non-empty."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    bounds = sizes_to_bounds(chunk_counts)
    chunk_idx = concat_ranges(0, chunk_counts)
    chunks = sliding_uint64(data)[np.repeat(starts, chunk_counts) + 8 * chunk_idx]
    chunks[bounds[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    weights = mix64(
        np.arange(1, chunk_counts.max(initial=0) + 1, dtype=np.uint64)
    ) | np.uint64(1)
    return (
        np.add.reduceat(mix64(chunks) * weights[chunk_idx], bounds[:-1])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_hashes(texts: RaggedArray, in_word: np.ndarray) -> RaggedArray:
    """Hash each text's words, where a word is a run of bytes selected by the `in_word` mask."""
    is_continuation = np.zeros(len(in_word) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    return RaggedArray(
        span_hashes(texts.values, starts, ends), np.searchsorted(starts, texts.bounds)
    )


def ngram_hashes(words: RaggedArray, n: int) -> RaggedArray:
    """Hash each text's word n-grams, in order. Texts with fewer than `n` words produce an empty row."""
    size = max(len(words.values) - n + 1, 0)
    hashes = combine_hashes(
        (words.values[shift : shift + size] for shift in range(n)), size
    )
    counts = np.maximum(words.sizes - n + 1, 0)
    return RaggedArray(
        hashes[concat_ranges(words.bounds[:-1], counts)], sizes_to_bounds(counts)
    )
