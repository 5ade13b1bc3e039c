from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import plan_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from vouchlens.llm.syncmers import (
    SyncmerConfig,
    find_aligned_passages,
    fingerprint,
    jaccard_similarity,
    with_anchors,
)


def spark_hashes(spark, strings: set[bytes]) -> dict[bytes, int]:
    df = spark.createDataFrame([(string,) for string in strings], "data binary")
    return {
        bytes(data): value
        for data, value in df.select("data", F.hash("data")).collect()
    }


def create_anchored_pairs(spark, pairs: list[tuple[str, str]]):
    df = spark.createDataFrame(
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "id int, a string, b string",
    )
    return with_anchors(with_anchors(df, "a", "a"), "b", "b")


@pytest.mark.parametrize(
    "syncmers", [SyncmerConfig(), SyncmerConfig(k=5, s=2)], ids=str
)
def test_anchors_match_brute_force(spark, syncmers):
    rng = random.Random(20)
    k = syncmers.k
    s = syncmers.s
    rows = [
        *enumerate(
            [
                random_text(rng, 150),
                "a" * 50,
                "ab" * 40,
                *(random_text(rng, 20)[: k + delta] for delta in (-1, 0, 1)),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    texts = [(text or "").encode() for _, text in rows]
    hashes = spark_hashes(
        spark,
        {
            *texts,
            *(
                text[offset : offset + n]
                for text in texts
                for offset in range(len(text))
                for n in (s, k)
            ),
        },
    )
    results = with_anchors(
        with_conflicting_columns(create_documents_df(spark, rows)), syncmers=syncmers
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        text, expected = (row.text or "").encode(), []
        for offset in range(len(text) - k + 1):
            smer_hashes = [
                hashes[text[start : start + s]]
                for start in range(offset, offset + k - s + 1)
            ]
            if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
                expected.append((offset, hashes[text[offset : offset + k]]))
        assert row.anchors == (expected or [(0, hashes[text])])


def test_anchors_cover_entire_long_text_evenly(spark):
    text = random_text(random.Random(21), 150_000)
    anchored_df = with_anchors(create_documents_df(spark, [(1, text)]))
    positions = [-1, *anchored_df.select("anchors.position").first()[0], len(text) - 31]
    assert (
        max(current - previous for previous, current in zip(positions, positions[1:]))
        <= 24
    )
    assert len(positions) / len(text) == pytest.approx(2 / 25, rel=0.05)
    assert "Python" not in plan_of(anchored_df)


def test_jaccard_similarity_and_fingerprints_reflect_text_overlap(spark):
    rng = random.Random(22)
    a, b, c = (random_text(rng, 500) for _ in range(3))
    pairs_df = create_anchored_pairs(
        spark, [(a, a), (None, ""), (a + b, a + c), (b, c), ("short", "other")]
    )
    left, right = F.col("a"), F.col("b")
    rows = (
        pairs_df.orderBy("id")
        .select(
            jaccard_similarity(left, right), fingerprint(left) == fingerprint(right)
        )
        .collect()
    )
    assert [row[0] for row in rows] == [1, 1, pytest.approx(1 / 3, abs=0.04), 0, 0]
    assert [row[1] for row in rows] == [True, True, False, False, False]
    hashes, hex_fingerprint = pairs_df.select("a.hash", fingerprint(left)).first()
    assert hex_fingerprint == "".join(f"{value % 2**32:08X}" for value in hashes)


def test_finds_moved_passages_with_correct_shifts(spark):
    rng = random.Random(23)
    a = random_text(rng, 100)[:400]
    b = random_text(rng, 100)[:300]
    passages = (
        find_aligned_passages(
            create_anchored_pairs(spark, [(a + b, f"{b}---{a}"), (a, b)]),
            "id",
            "a",
            "b",
        )
        .orderBy("shift")
        .collect()
    )
    assert [(row.id, row.shift) for row in passages] == [(0, -400), (0, 303)]
    assert (
        400 <= passages[0].first_position < 424
        and 644 < passages[0].last_position <= 668
    )


def test_empty_table(spark):
    assert with_anchors(create_documents_df(spark, [])).collect() == []
