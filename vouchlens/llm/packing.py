"""Pack examples into training sequences using vector bin packing (Panigrahy, Talwar, Uyeda and Wieder, 2011).

Each sequence has three limits: total tokens, segments, and tokens that contribute to the loss. Sequences are filled
one at a time. Among the buffered chunks that fit, the packer greedily picks the one whose demand vector has the
largest dot product with the remaining capacity, both normalized by the limits. This favours large chunks, and chunks
that use the dimension with the most capacity left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.llm import hashing
from vouchlens.llm.corpus import (
    Columns,
    map_partitions,
    estimate_num_partitions,
    text_or_empty,
    column_type,
)
from vouchlens.llm.tokens import BulkTokenizer, read_tokenizer
from vouchlens.operators.frames import alias_columns

# Target bytes of text per task, tokenized in one call. Each task can leave one sequence partially filled.
TASK_BYTES = 2**25

# Maximum number of candidate chunks considered at each packing step.
MAX_BUFFERED_CHUNKS = 1024

_CHUNKS_PER_BATCH = 256
_CHUNK_FIELDS = (
    "start",
    "length",
    "example_tokens",
    "loss_tokens",
    "sequence_id",
    "offset",
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a packed sequence.

    By default, an example is split only if it can't fit in an empty sequence. If `max_padding` is set, a chunk is
    also split to fill a sequence that would otherwise need more than `max_padding` padding tokens.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    max_padding: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1.")


class Chunk(NamedTuple):
    example_id: object
    example_tokens: int
    start: int
    ids: np.ndarray
    bears_loss: np.ndarray

    def cut(self, tokens: int, loss_tokens: int) -> tuple[Chunk, Chunk]:
        """Split the chunk into the longest prefix within the given limits and the remainder."""
        size = int(
            np.searchsorted(
                np.cumsum(self.bears_loss[:tokens]), loss_tokens, side="right"
            )
        )
        head = self._replace(ids=self.ids[:size], bears_loss=self.bears_loss[:size])
        return head, self._replace(
            start=self.start + size,
            ids=self.ids[size:],
            bears_loss=self.bears_loss[size:],
        )


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    tokenizer_path: str | None = None,
    eos_id: int = 1,
) -> DataFrame:
    """Pack rows of `example_id`, `parts` (texts) and `bears_loss` (a flag per part), and return one row per chunk.

    Each part is tokenized and terminated with `eos_id`, so a null or empty part has one token. Null flags are treated
    as false, and examples without parts produce no chunks. Rows with null or duplicate ids are still packed.

    A chunk covers `length` of its example's `example_tokens`, beginning at `start`, and is placed contiguously at
    `offset` in sequence `sequence_id`. `ids` holds its tokens as little-endian 32-bit integers. `loss_mask` has one
    bit per token, most significant bit first, with `loss_tokens` bits set. Examples are partitioned and sorted by a
    content hash, so the result is independent of input partitioning and task retries.
    """
    fields = ", ".join(f"{name} bigint" for name in _CHUNK_FIELDS)
    schema = f"example_id {column_type(examples, 'example_id')}, {fields}, ids binary, loss_mask binary"
    normalized = examples.filter("size(parts) > 0").selectExpr(
        "example_id",
        "transform(parts, part -> coalesce(part, '')) AS parts",
        "transform(parts, (part, i) -> get(bears_loss, i) <=> true) AS bears_loss",
    )
    num_partitions = estimate_num_partitions(
        normalized, F.octet_length(F.concat_ws(" ", "parts")) + 1, TASK_BYTES
    )
    content_hash = F.xxhash64(*normalized.columns)
    partitioned = normalized.repartition(
        num_partitions, content_hash
    ).sortWithinPartitions(content_hash)
    tokenizer_bc = examples.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )
    return map_partitions(
        partitioned, partial(_pack_partition, limits, tokenizer_bc, eos_id), schema
    )


def pack_documents(
    documents: DataFrame,
    limits: SequenceLimits = SequenceLimits(max_padding=8),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack plain documents, with every token contributing to the loss. Chunks have `doc_id` and `doc_tokens`."""
    examples = documents.select(
        *alias_columns(
            example_id=F.col("doc_id"),
            parts=F.array(text_or_empty()),
            bears_loss=F.lit([True]),
        )
    )
    chunks = pack_examples(examples, limits, tokenizer_path)
    return chunks.withColumnsRenamed(
        {"example_id": "doc_id", "example_tokens": "doc_tokens"}
    )


def pack_conversations(
    turns: DataFrame,
    limits: SequenceLimits = SequenceLimits(segments=16, loss_tokens=1280),
    tokenizer_path: str | None = None,
    turns_per_example: int = 1024,
) -> DataFrame:
    """Pack rows of `conv_id`, `turn`, `role` and `text`. Only assistant turns contribute to the loss.

    Each example is one `section` of a conversation, covering `turns_per_example` turn numbers in order. Ties are
    broken by role and text, null turn numbers are treated as 0, and duplicate rows are dropped. Each row with a null
    `conv_id` becomes a separate example, since it belongs to no conversation.
    """
    turn_number = F.coalesce("turn", F.lit(0))
    sectioned = turns.select(
        "conv_id",
        *alias_columns(
            section=F.floor(turn_number / turns_per_example),
            turn=F.struct(turn_number, "role", text_or_empty().alias("text")),
        ),
    )
    grouped = sectioned.groupBy(
        "conv_id", "section", F.when(F.isnull("conv_id"), F.xxhash64("turn"))
    )
    examples = grouped.agg(
        F.sort_array(F.collect_set("turn")).alias("turns")
    ).selectExpr(
        "struct(conv_id, section) AS example_id",
        "turns.text AS parts",
        "transform(turns.role, role -> role = 'assistant') AS bears_loss",
    )
    return (
        pack_examples(examples, limits, tokenizer_path)
        .select("example_id.*", "*")
        .drop("example_id")
    )


def fill_sequences(
    examples: Iterable[Chunk], limits: SequenceLimits
) -> Iterator[list[Chunk]]:
    """Pack all example tokens into sequences, buffering at most `MAX_BUFFERED_CHUNKS` chunks at a time."""
    capacity = np.array([limits.tokens, limits.loss_tokens, limits.segments], float)
    chunks = (chunk for example in examples for chunk in _split_to_fit(example, limits))
    buffer: dict[int, Chunk] = {}
    demands = np.empty((len(capacity), MAX_BUFFERED_CHUNKS))

    def set_slot(slot: int, piece: Chunk | None) -> None:
        if piece is None:
            buffer.pop(slot, None)
            demands[:, slot] = capacity + 1
        else:
            buffer[slot], demands[:, slot] = piece, _required_capacity(piece)

    for slot in range(MAX_BUFFERED_CHUNKS):
        set_slot(slot, next(chunks, None))
    while buffer:
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[2]:
            fits = (demands[0] <= remaining[0]) & (demands[1] <= remaining[1])
            best_slot = int((((remaining / capacity**2) @ demands) * fits).argmax())
            if not fits[best_slot]:
                break
            sequence.append(buffer[best_slot])
            remaining -= demands[:, best_slot]
            set_slot(best_slot, next(chunks, None))
        if (
            buffer
            and remaining[2]
            and limits.max_padding is not None
            and remaining[0] > limits.max_padding
        ):
            slot = next(iter(buffer))
            head, tail = buffer[slot].cut(int(remaining[0]), int(remaining[1]))
            sequence += [head] if len(head.ids) else []
            set_slot(slot, tail)
        yield sequence


def _required_capacity(piece: Chunk) -> tuple[int, int, int]:
    return len(piece.ids), np.count_nonzero(piece.bears_loss), 1


def _split_to_fit(chunk: Chunk, limits: SequenceLimits) -> Iterator[Chunk]:
    while len(chunk.ids):
        head, chunk = chunk.cut(limits.tokens, limits.loss_tokens)
        yield head


def _pack_partition(
    limits: SequenceLimits,
    tokenizer_bc: Broadcast,
    eos_id: int,
    batches: Iterator[pa.RecordBatch],
):
    tokenizer = BulkTokenizer(tokenizer_bc.value)
    examples = (
        example
        for group in _group_batches(batches)
        for example in _tokenize_batches(group, tokenizer, eos_id)
    )
    sequences = enumerate(
        fill_sequences(examples, limits), TaskContext.get().partitionId() << 32
    )
    rows = (
        row
        for sequence_id, sequence in sequences
        for row in _chunk_rows(sequence_id, sequence)
    )
    while batch_rows := list(islice(rows, _CHUNKS_PER_BATCH)):
        yield list(zip(*batch_rows))


def _group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Yield a partition's batches as a single group, or as several groups if the partition is oversized."""
    group, group_bytes = [], 0
    for batch in batches:
        if group_bytes > 1.5 * TASK_BYTES:
            yield group
            group, group_bytes = [], 0
        group.append(batch)
        group_bytes += batch.nbytes
    yield group


def _tokenize_batches(
    batches: list[pa.RecordBatch], tokenizer: BulkTokenizer, eos_id: int
) -> Iterator[Chunk]:
    for batch, parts in zip(
        batches, tokenizer.encode([batch["parts"].flatten() for batch in batches])
    ):
        ids = np.insert(parts.values, parts.bounds[1:], eos_id)
        loss_mask = np.repeat(
            batch["bears_loss"].flatten().to_numpy(zero_copy_only=False),
            parts.sizes + 1,
        )
        bounds = hashing.sizes_to_bounds(parts.sizes + 1)[
            hashing.sizes_to_bounds(batch["parts"].value_lengths())
        ].tolist()
        for example_id, start, end in zip(
            batch["example_id"].to_pylist(), bounds, bounds[1:]
        ):
            # Copy the slices so that a buffered chunk doesn't keep its whole batch in memory.
            yield Chunk(
                example_id,
                end - start,
                0,
                ids[start:end].copy(),
                loss_mask[start:end].copy(),
            )


def _chunk_rows(sequence_id: int, sequence: list[Chunk]) -> Iterator[Columns]:
    offset = 0
    for chunk in sequence:
        length, loss_tokens, _ = _required_capacity(chunk)
        metadata = (
            chunk.start,
            length,
            chunk.example_tokens,
            loss_tokens,
            sequence_id,
            offset,
        )
        yield chunk.example_id, *metadata, chunk.ids.tobytes(), np.packbits(
            chunk.bears_loss
        ).tobytes()
        offset += length
