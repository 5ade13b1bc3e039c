from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    components_by_node,
    random_text,
    with_conflicting_columns,
)
from vouchlens.llm import hashing, linking, near_duplicates
from vouchlens.llm.corpus import read_table
from vouchlens.llm.near_duplicates import (
    fast_sketch,
    find_near_duplicates,
    deduplicate_documents,
)
from vouchlens.llm.queries import near_duplicate_groups

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force(rows: list[tuple]) -> Counter:
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    ]
    expected = Counter()
    for index, component in components_by_node(range(len(rows)), edges).items():
        min_doc_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        expected[
            rows[index][0],
            len(shingle_sets[index]),
            min_doc_id,
            rows[index][0] == min_doc_id,
        ] += 1
    return expected


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "SLICE_MEMBERS", 4)
    rng = random.Random(5)
    original = random_text(rng, 200)
    boilerplate = random_text(rng, 60)
    long_text = random_text(rng, 100_000)
    edit_chain = [random_text(rng, 120)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    texts = [
        *edit_chain,
        *[replace_random_words(rng, original, rng.randint(0, 8)) for _ in range(60)],
        *[f"{boilerplate} {random_text(rng, rng.randint(5, 25))}" for _ in range(60)],
        *[
            long_text,
            replace_random_words(rng, long_text, 500),
            long_text[: len(long_text) // 2],
        ],
        *[
            "a b c d e f g h",
            "A b\tc d\ne f  g",
            "a b c d e f",
            "two words",
            "TWO  WORDS",
            "É x",
            "é x",
            "a\xa0b",
        ],
        "A row without any id at all",
    ]
    rows = [*zip(rng.sample(range(1000), len(texts)), texts), *EDGE_CASE_ROWS]
    result = find_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert Counter(map(tuple, result.select(*COLUMNS).collect())) == brute_force(rows)


def test_sample_document_groups_match_brute_force(spark, medium_dir):
    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    assert Counter(
        map(tuple, near_duplicate_groups(spark, medium_dir).collect())
    ) == brute_force(rows)


def test_large_duplicate_and_boilerplate_clusters_need_few_comparisons(
    spark, monkeypatch
):
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(similarity, texts, pairs):
        pair_counts.append(pairs.count())
        return original_confirm(similarity, texts, pairs)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    rng = random.Random(6)
    original = random_text(rng, 150)
    boilerplate = random_text(rng, 100)
    duplicate_texts = [
        original,
        *[replace_random_words(rng, original, 3) for _ in range(500)],
    ]
    boilerplate_texts = [f"{boilerplate} {random_text(rng, 30)}" for _ in range(500)]
    deduped_df = deduplicate_documents(
        create_documents_df(spark, enumerate(duplicate_texts + boilerplate_texts))
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, *range(501, 1001)]
    assert sum(pair_counts) < 15_000


def test_keeps_one_row_per_group_with_duplicate_rows_and_ids(spark):
    rows = [
        (None, "same old text"),
        (4, "Same old text"),
        (4, "same OLD text"),
        (7, "twice"),
        (7, "twice"),
        (8, None),
    ]
    assert sorted(
        row.doc_id
        for row in deduplicate_documents(
            with_conflicting_columns(create_documents_df(spark, rows))
        ).collect()
    ) == [4, 7, 8]


def test_empty_table(spark):
    assert (
        find_near_duplicates(create_documents_df(spark, [])).select(*COLUMNS).collect()
        == []
    )


@pytest.mark.parametrize("scale", [1, 10, 1000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(scale):
    estimates = []
    for trial in range(60):
        elements = hashing.mix64(
            np.arange(4 * scale, dtype=np.uint64) + np.uint64(trial << 32)
        )
        left_sketch = fast_sketch(elements[: 3 * scale], 240)
        right_sketch = fast_sketch(elements[scale:], 240)
        assert left_sketch.max() < np.iinfo(np.uint64).max
        estimates.append((left_sketch == right_sketch).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.015)
    assert np.std(estimates) < 1.25 * (0.25 / 240) ** 0.5


def test_union_sketch_equals_elementwise_minimum_of_sketches():
    elements = hashing.mix64(np.arange(1, 500, dtype=np.uint64))
    for split_index in (1, 3, 250):
        sketches = fast_sketch(elements[:split_index], 64), fast_sketch(
            elements[split_index : 2 * split_index], 64
        )
        assert (
            np.minimum(*sketches) == fast_sketch(elements[: 2 * split_index], 64)
        ).all()
