from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from vouchlens.llm import packing
from vouchlens.llm.corpus import read_table
from vouchlens.llm.packing import (
    SequenceLimits,
    Chunk,
    fill_sequences,
    pack_conversations,
    pack_documents,
)
from vouchlens.llm.queries import packed_documents
from vouchlens.llm.tokens import BulkTokenizer, read_tokenizer


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def validate_and_group_sequences(chunks, limits: SequenceLimits) -> list[list]:
    """Group chunks by sequence, asserting that each sequence is contiguous and within `limits`."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        assert (
            len(sequence) <= limits.segments
            and sum(chunk.length for chunk in sequence) <= limits.tokens
        )
        assert (
            sum(getattr(chunk, "loss_tokens", 0) for chunk in sequence)
            <= limits.loss_tokens
        )
    return list(sequences.values())


@pytest.mark.parametrize("normalizer", [None, normalizers.Replace("a b", "c")])
def test_bulk_token_ids_match_reference_tokenizer(normalizer):
    rng = random.Random(14)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        " ",
        "　",
        "\x85",
        "\x1c",
        "a",
        "b",
        "'s",
        "'",
        "7",
        "é",
        "漢",
        "🙂",
    ]
    texts = [
        "".join(
            rng.choices([*fragments, "<|endoftext|>", "\x00"], k=rng.randint(0, 30))
        )
        for _ in range(3000)
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.normalizer = normalizer
    batches = [
        pa.array(texts)[:1000],
        pa.array([], pa.string()),
        pa.array(texts)[1000:],
        pa.array([""]),
    ]
    actual = [
        row.tolist()
        for ids in BulkTokenizer(tokenizer.to_str()).encode(batches)
        for row in ids.rows()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in [*texts, ""]
    ]


@pytest.mark.parametrize("prefix_space", [False, True])
def test_concatenates_distinct_words_unless_tokenizer_adds_prefix_space(prefix_space):
    text = "".join(f" w{index}é" for index in range(1000))
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.pre_tokenizer.add_prefix_space = prefix_space
    bulk_tokenizer = BulkTokenizer(tokenizer.to_str())
    with patch.object(
        bulk_tokenizer, "_encode_each", wraps=bulk_tokenizer._encode_each
    ) as encode_each_spy:
        [ids] = bulk_tokenizer.encode([pa.array([text])])
    assert ids.values.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encode_each_spy.call_args.args[0]) == (1000 if prefix_space else 16)


def test_sample_documents_round_trip_with_little_padding(spark, medium_dir, encode):
    chunks = packed_documents(spark, medium_dir).collect()
    token_ids_by_doc = {
        row.doc_id: np.array(encode(row.text), "<u4")
        for row in read_table(spark, medium_dir, "documents").collect()
    }
    packed_token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = token_ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            packed_token_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        packed_token_counts[chunk.doc_id] += chunk.length
    assert packed_token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert packed_token_counts.total() > 0.995 * 2048 * len(
        validate_and_group_sequences(chunks, SequenceLimits())
    )


def test_packs_all_edge_case_rows_regardless_of_order_and_partitioning(
    spark, encode, monkeypatch
):
    monkeypatch.setattr(packing, "TASK_BYTES", 200_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, random_text(random.Random(15), 100_000)),
        (2, " a" * 2047),
        (3, " a" * 2048),
    ]
    chunks = pack_documents(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    validate_and_group_sequences(chunks, SequenceLimits())
    actual = Counter(
        (chunk.doc_id, token)
        for chunk in chunks
        for token in np.frombuffer(chunk.ids, "<u4").tolist()
    )
    assert actual == Counter(
        (doc_id, token) for doc_id, text in rows for token in encode(text)
    )
    assert (
        pack_documents(create_documents_df(spark, rows[::-1]).coalesce(1)).collect()
        == chunks
    )


def test_dot_product_heuristic_pairs_complementary_examples():
    def make_example(example_id: str, loss_tokens: int) -> Chunk:
        return Chunk(example_id, 50, 0, np.zeros(50), np.arange(50) < loss_tokens)

    examples = [make_example("prompt", 10)] * 20 + [make_example("answer", 45)] * 20
    sequences = fill_sequences(
        examples, SequenceLimits(tokens=100, segments=4, loss_tokens=60)
    )
    assert [[chunk.example_id for chunk in sequence] for sequence in sequences] == [
        ["answer", "prompt"]
    ] * 20


def test_conversation_packing_respects_limits_and_preserves_loss_masks(spark, encode):
    # Synthetic chat turns.
    rng = random.Random(16)
    roles = ("user", "assistant")
    turns = [
        (c, t, roles[t % 2], random_text(rng, rng.randint(0, c)))
        for c in range(40)
        for t in range(rng.randint(1, 5))
    ]
    edge_case_turns = [
        turns[0],
        (50, None, None, None),
        (None, 0, "user", "alone"),
        (None, 1, "assistant", "alone too"),
    ]
    df = spark.createDataFrame(
        [*turns[::-1], *edge_case_turns],
        "conv_id long, turn long, role string, text string",
    )
    limits = SequenceLimits(tokens=200, segments=3, loss_tokens=80)
    chunks = pack_conversations(df, limits).orderBy("start").collect()
    validate_and_group_sequences(chunks, limits)
    assert Counter(
        chunk.conv_id for chunk in chunks if chunk.conv_id in (None, 50)
    ) == {None: 2, 50: 1}
    for conv_id in range(40):
        conv_chunks = [chunk for chunk in chunks if chunk.conv_id == conv_id]
        expected = [
            (token, role == "assistant")
            for c, _, role, text in turns
            if c == conv_id
            for token in encode(text)
        ]
        unpacked = [
            zip(
                np.frombuffer(chunk.ids, "<u4"),
                np.unpackbits(np.frombuffer(chunk.loss_mask, np.uint8)),
            )
            for chunk in conv_chunks
        ]
        assert [pair for chunk in unpacked for pair in chunk] == expected
        assert (len(conv_chunks) == 1) == (
            len(expected) <= 200
            and sum(is_loss_token for _, is_loss_token in expected) <= 80
        )


def test_empty_table(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []
