from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from vouchlens.llm.corpus import read_table
from vouchlens.llm.queries import repeated_passages
from vouchlens.llm.repeats import ParsingConfig, remove_repeats, find_triggers


def brute_force(rows: list[tuple], size: int) -> list[tuple]:
    """Remove repeated substrings of at least `size` bytes and return each row's ID, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[offset : offset + size]
        for text in texts
        for offset in range(len(text) - size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - size + 1):
            if counts[text[offset : offset + size]] > 1:
                duplicate_mask[offset : offset + size] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (doc_id, tuple((run[0], run[-1] + 1) for run in runs), kept_bytes)
        )
    return results


def edge_case_rows(size: int) -> list[tuple]:
    rng = random.Random(size)
    unicode_text = random_text(rng, size, ["é", "漢", "a", "\x00", "🙂", "bc"])
    repeated_text = random_text(rng, size // 2)
    min_length_text = random_text(rng, size)[:size]
    short_text = random_text(rng, size)[: size - 1]
    texts = [
        min_length_text,
        f"<{min_length_text}>",
        f"[{short_text}]",
        f"({short_text})",
        short_text,
        f"{repeated_text}#{repeated_text}",
        "z" * size,
        "y" * (size + 1),
    ]
    texts += ["ab" * size, "abc" * size + "d", "q" * (size // 2), "q" * (size // 2 + 2)]
    texts += [replace_random_words(rng, unicode_text, 4) for _ in range(4)]
    passage = random_text(rng, size)
    for _ in range(80):
        start = rng.randrange(3 * size)
        excerpt = passage[start : start + rng.randint(size // 2, 3 * size // 2)]
        texts.append(
            random_text(rng, rng.randint(0, 9))
            + excerpt
            + random_text(rng, rng.randint(0, 9))
        )
    texts += [
        "".join(rng.choices("ab", weights=(size // 4, 1), k=4 * size))
        for _ in range(15)
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, random_text(rng, size))] * 2]


@pytest.mark.parametrize(
    "parsing",
    [ParsingConfig(), ParsingConfig(max_contexts=3), ParsingConfig(min_bytes=21)],
    ids=str,
)
def test_remove_repeats_matches_brute_force(session_with, parsing):
    spark = session_with(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
            "spark.sql.execution.arrow.maxBytesPerBatch": 4096,
        }
    )
    rows = edge_case_rows(parsing.min_bytes)
    results = remove_repeats(
        with_conflicting_columns(create_documents_df(spark, rows)), parsing
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in results
    ]
    assert Counter(actual) == Counter(brute_force(rows, parsing.min_bytes))


def test_repeated_passages_match_brute_force_on_sample_documents(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            len(row.text.encode()),
            len(row.text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (doc_id, spans, kept_bytes) in zip(rows, brute_force(rows, 200))
    ]
    assert sorted(map(tuple, repeated_passages(spark, small_dir).collect())) == sorted(
        expected
    )


def test_removes_repeat_at_end_of_long_text(spark):
    text = random_text(random.Random(10), 400_000)
    results = (
        remove_repeats(create_documents_df(spark, [(1, text), (2, "#" + text[-200:])]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_spans for row in results] == [
        [(len(text) - 200, len(text))],
        [(1, 201)],
    ]


def test_triggers_are_content_defined_and_within_max_gap():
    parsing = ParsingConfig()
    data = np.frombuffer(
        (random_text(random.Random(11), 3000) + "to " * 300).encode(), np.uint8
    )
    trigger_offsets = find_triggers(data, parsing)
    assert np.diff(trigger_offsets).max() <= parsing.max_gap
    assert (find_triggers(data[777:], parsing) + 777).tolist() == trigger_offsets[
        trigger_offsets >= 777
    ].tolist()


def test_empty_table(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
