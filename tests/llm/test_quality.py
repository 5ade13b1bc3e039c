from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from vouchlens.llm import kneser_ney
from vouchlens.llm.corpus import attach, read_table
from vouchlens.llm.quality import classify_quality, filter_trusted_documents
from vouchlens.llm.queries import document_quality


class ReferenceModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int) -> None:
        self.order = order
        counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            counts[n] = Counter()
            for ngram, count in counts[n + 1].items():
                counts[n][ngram[1:]] += count if ngram[1] == "<s>" else 1
        self.vocabulary = [word for word, in counts[1]]
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n, ngram_counts in counts.items():
            count_of_counts = Counter(ngram_counts.values())
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            self.discounts[n] = [0] + [
                k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = ["<s>"] * (self.order - 1) + (text or "").encode().split() + ["</s>"]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.vocabulary) + 1)
        follower_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not follower_counts:
            return self.chance(ngram[1:])
        count = follower_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(freq, 3)] for freq in follower_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * self.chance(ngram[1:])
        ) / sum(follower_counts.values())


def zipf_text(rng: random.Random) -> str:
    return " ".join(
        f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, 80))
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_perplexities_match_reference_model(spark, order):
    rng = random.Random(12)
    training_texts = [zipf_text(rng) for _ in range(300)]
    rows = [
        *enumerate(zipf_text(rng) for _ in range(30)),
        (50, training_texts[0]),
        *EDGE_CASE_ROWS,
    ]
    reference = ReferenceModel(training_texts, order)
    context = reference.ngrams(training_texts[0])[-1][:-1]
    assert sum(
        reference.chance((*context, word))
        for word in [*reference.vocabulary, "<unknown>"]
    ) == pytest.approx(1)

    model = kneser_ney.train(
        create_documents_df(spark, enumerate(training_texts)), order, shard_bytes=6000
    )
    df = create_documents_df(spark, rows)
    results = attach(
        df, kneser_ney.compute_perplexities(df, model, block_bytes=800, passes=2)
    ).collect()
    assert model.smoothing.shards > 5 and len(results) == len(rows)
    for row in results:
        log_probs = [
            math.log(reference.chance(ngram)) for ngram in reference.ngrams(row.text)
        ]
        assert (row.n_tokens, row.log_perplexity) == (
            len(log_probs),
            pytest.approx(-sum(log_probs) / len(log_probs)),
        )


def test_perplexity_threshold_is_computed_per_language(spark):
    rng = random.Random(13)
    model = kneser_ney.train(
        create_documents_df(spark, [(0, zipf_text(rng)) for _ in range(200)])
    )
    rows = [(i, f"w1 {zipf_text(rng)}", "known") for i in range(20)]
    rows += [(100 + i, random_text(rng, i + 1), None) for i in range(9)] + [
        (200, random_text(rng, 300_000), None)
    ]
    rows += [(300, None, "known"), (301, " ", "blank")]
    results = classify_quality(
        with_conflicting_columns(create_documents_df(spark, rows, lang=pa.string())),
        model,
        0.8,
    ).collect()
    assert Counter((row.lang, row.kept) for row in results) == {
        ("known", True): 16,
        ("known", False): 5,
        (None, True): 8,
        (None, False): 2,
        ("blank", False): 1,
    }
    assert {row.doc_id: row.n_tokens for row in results if row.doc_id >= 200} == {
        200: 300_000,
        300: 0,
        301: 0,
    }


def test_empty_tables(spark):
    empty_df = create_documents_df(spark, [], lang=pa.string())
    model = kneser_ney.train(empty_df)
    assert classify_quality(empty_df, model).collect() == []
    result = classify_quality(
        create_documents_df(spark, [(1, "any text", "en")], lang=pa.string()), model
    ).first()
    assert (result.perplexity, result.kept) == (1, True)


def test_only_documents_without_a_bad_label_are_trusted(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, None),
        (None, 1, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    trusted_df = filter_trusted_documents(
        create_documents_df(spark, [(doc_id, "text") for doc_id in [*range(7), None]]),
        labels,
    )
    assert sorted(row.doc_id for row in trusted_df.collect()) == [1, 5]


def test_keeps_high_quality_and_drops_most_low_quality_held_out_documents(
    spark, large_dir
):
    docs_df = read_table(spark, large_dir, "documents")
    labels_df = read_table(spark, large_dir, "labels")
    is_held_out = F.xxhash64("text") % 3 == 0
    classified_df = classify_quality(
        docs_df,
        kneser_ney.train(
            filter_trusted_documents(docs_df.filter(~is_held_out), labels_df)
        ),
    )
    retention_df = (
        classified_df.filter(is_held_out)
        .join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    retention_by_quality = dict(retention_df.collect())
    assert retention_by_quality[1] > 0.97 and retention_by_quality[0] < 0.4


def test_every_sample_document_is_classified(spark, small_dir):
    kept_flags = [row.kept for row in document_quality(spark, small_dir).collect()]
    assert len(kept_flags) == read_table(spark, small_dir, "documents").count()
    assert 0.9 <= sum(kept_flags) / len(kept_flags) < 0.95
