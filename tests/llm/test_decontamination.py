from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from vouchlens.llm.corpus import read_table
from vouchlens.llm.decontamination import (
    LeakRules,
    find_leaks,
    local_alignment_score,
    local_alignment_scores,
)
from vouchlens.llm.hashing import RaggedArray, sizes_to_bounds
from vouchlens.llm.queries import benchmark_leaks


def plain_alignment(first, second) -> int:
    scores = [[0] * (len(second) + 1) for _ in range(len(first) + 1)]
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            scores[i + 1][j + 1] = max(
                0,
                scores[i][j] + (2 if a == b else -1),
                scores[i][j + 1] - 1,
                scores[i + 1][j] - 1,
            )
    return max(map(max, scores))


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_alignment_score_matches_reference_smith_waterman():
    rng = np.random.default_rng(17)
    for _ in range(300):
        first, second = (rng.integers(0, 5, rng.integers(0, 25)) for _ in range(2))
        assert local_alignment_score(first, second) == plain_alignment(first, second)


def test_batched_alignments_are_independent():
    rng = np.random.default_rng(26)
    batches = [
        [rng.integers(0, 4, rng.integers(0, 25)) for _ in range(300)] for _ in range(2)
    ]
    scores = local_alignment_scores(
        *(
            RaggedArray(np.concatenate(rows), sizes_to_bounds(list(map(len, rows))))
            for rows in batches
        )
    )
    assert scores.tolist() == list(map(plain_alignment, *batches))


def test_flags_edited_copies_but_not_incidental_overlaps(spark):
    rng = random.Random(18)
    item = random_text(rng, 40).split()
    other_item = random_text(rng, 30).split()
    leaks = [
        item,
        ["new" if index % 4 == 3 else word for index, word in enumerate(item)],
        [word for index, word in enumerate(item) if index % 5],
        [
            token
            for index, word in enumerate(item)
            for token in ([word] if index % 4 else ["and", word])
        ],
        item[20:] + item[:20],
        item[10:24],
    ]
    non_leaks = [
        item[:5],
        rng.sample(item, 40),
        item[:4] + random_text(rng, 200).split() + item[-4:],
    ]
    texts = [
        f"{random_text(rng, 50)} {' '.join(passage)} {random_text(rng, 50)}"
        for passage in leaks + non_leaks
    ]
    reformatted_text = "“" + "”, «".join(item).upper() + "»\n" + " ".join(other_item)
    rows = [
        *enumerate(texts),
        (20, reformatted_text),
        (21, f"{random_text(rng, 300_000)} {' '.join(other_item)}"),
        *EDGE_CASE_ROWS,
    ]
    items = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (8, " ".join(other_item)),
        (9, None),
        (10, "ka"),
        (None, ""),
    ]
    result = find_leaks(
        with_conflicting_columns(create_documents_df(spark, rows)),
        with_conflicting_columns(create_benchmark_df(spark, items)),
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    expected = {
        doc_id: (1, 7, plain_alignment(item, texts[doc_id].split()) / 80)
        for doc_id in range(len(leaks))
    }
    flagged = {
        row.doc_id: (row.n_items, row.item_id, row.score)
        for row in result
        if row.contaminated
    }
    assert flagged == {**expected, 20: (2, 7, 1.0), 21: (1, 8, 1.0)}


def test_flags_widely_leaked_items_and_long_preambles_but_not_common_phrases(spark):
    rng = random.Random(19)
    preamble = random_text(rng, 15)
    leaked_item = random_text(rng, 30)
    texts = [
        f"{random_text(rng, 20)} {passage} {random_text(rng, 20)}"
        for passage in [leaked_item] * 300 + [preamble] * 300
    ]
    texts += [
        f"{random_text(rng, 20)} {' '.join(preamble.split()[:5])} {random_text(rng, 20)}"
        for _ in range(300)
    ]
    benchmark_df = create_benchmark_df(
        spark, [(1, leaked_item), (2, f"{preamble} {random_text(rng, 30)}")]
    )
    flagged_df = find_leaks(
        create_documents_df(spark, enumerate(texts)), benchmark_df
    ).filter("contaminated")
    assert sorted((row.doc_id, row.item_id) for row in flagged_df.collect()) == list(
        enumerate([1] * 300 + [2] * 300)
    )


def test_flags_edited_items_and_excerpts_across_hundreds_of_documents(spark):
    # Synthetic items. Each leak appears in 200 distinct texts, plus 200 exact duplicates of one of them.
    rng = random.Random(27)
    items = [random_text(rng, 40).split() for _ in range(2)]
    leaks = [
        ["new" if index % 4 == 3 else word for index, word in enumerate(items[0])],
        items[1][10:24],
    ]
    texts, expected = [], []
    for item_id, leak in enumerate(leaks):
        for num_copies in [201] + [1] * 199:
            texts += [
                f"{random_text(rng, 20)} {' '.join(leak)} {random_text(rng, 20)}"
            ] * num_copies
            expected += [
                (item_id, plain_alignment(items[item_id], texts[-1].split()) / 80)
            ] * num_copies
    result = find_leaks(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    assert {row.doc_id: (row.item_id, row.score) for row in result.collect()} == dict(
        enumerate(expected)
    )


def test_sharded_benchmark_matches_brute_force_alignment_of_pairs_sharing_a_seed(spark):
    rng = random.Random(28)
    items, texts = (
        [rng.choices("abcdefghijkl", k=20) for _ in range(count)] for count in (20, 200)
    )

    def is_leak(item: list[str], text: list[str]) -> bool:
        has_seed = any(
            "".join(item[start : start + 3]) in "".join(text) for start in range(18)
        )
        return has_seed and plain_alignment(item, text) >= 12

    expected = {
        doc_id: sum(is_leak(item, text) for item in items)
        for doc_id, text in enumerate(texts)
    }
    input_dfs = create_documents_df(
        spark, enumerate(map(" ".join, texts))
    ), create_benchmark_df(spark, enumerate(map(" ".join, items)))
    result = find_leaks(*input_dfs, LeakRules(min_score=0.3), part_bytes=300)
    assert (
        any(expected.values())
        and {row.doc_id: row.n_items for row in result.collect()} == expected
    )


def test_flags_sample_documents_sharing_long_ngrams_with_benchmark(spark, medium_dir):
    def extract_ngrams(text: str, n: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}

    def find_overlapping_doc_ids(n: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(row.text, n)
                for row in read_table(spark, medium_dir, "benchmark").collect()
            )
        )
        return {
            row.doc_id
            for row in read_table(spark, medium_dir, "documents").collect()
            if benchmark_ngrams & extract_ngrams(row.text, n)
        }

    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, medium_dir).filter("contaminated").collect()
    }
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= flagged_ids
        <= find_overlapping_doc_ids(6)
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "one two three")]), ([(1, "one two three")], [])]
)
def test_empty_tables(spark, rows, items):
    result = find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    assert [
        (row.contaminated, row.n_items, row.item_id, row.score) for row in result
    ] == [(False, 0, None, 0)] * len(rows)
