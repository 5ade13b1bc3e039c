from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from vouchlens.llm.corpus import read_table
from vouchlens.llm.language import identify_language, learn_profiles
from vouchlens.llm.queries import document_languages

LANGUAGES = {
    "aa": "ka lo mi ren tu".split(),
    "bb": "sch ung ei ö tu".split(),
    "cc": "да не по ж".split(),
}


def reference_profile(text: str, size: int) -> list[int]:
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[start : start + n]
        for word in padded_words
        for n in range(1, 5)
        for start in range(len(word) - n + 1)
    )
    del counts[" "]
    counts_by_code = {
        int.from_bytes(ngram.encode("utf-16-be")): count
        for ngram, count in counts.items()
    }
    return sorted(counts_by_code, key=lambda code: (-counts_by_code[code], code))[:size]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(2)
    return [
        (0, random_text(rng, 80, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for _ in range(10)
    ]


@pytest.fixture(scope="module")
def profiles(spark, training):
    invalid_rows = [(1, "unlabelled", None), (2, None, "dd"), (3, "123", "dd")]
    return learn_profiles(
        create_documents_df(spark, training + invalid_rows, lang=pa.string()), size=60
    )


def test_profiles_contain_most_frequent_ngrams(profiles, training):
    texts = {
        lang: " ".join(text for _, text, label in training if label == lang)
        for lang in LANGUAGES
    }
    assert profiles == {
        lang: reference_profile(text, 60) for lang, text in texts.items()
    }


def test_scores_use_out_of_place_distance(spark, profiles):
    rng = random.Random(3)
    texts = [
        random_text(rng, size, syllables).title() + ", 42!"
        for syllables in LANGUAGES.values()
        for size in (1, 5, 200)
    ] + ["q"]
    for row in identify_language(
        create_documents_df(spark, enumerate(texts)), profiles, document_size=40
    ).collect():
        doc_profile = reference_profile(row.text, 40)
        distances = {
            lang: sum(
                abs(lang_profile.index(code) - rank) if code in lang_profile else 60
                for rank, code in enumerate(doc_profile)
            )
            for lang, lang_profile in sorted(profiles.items())
        }
        assert row.lang_pred == min(distances, key=distances.get)
        assert row.score == pytest.approx(
            1 - min(distances.values()) / (60 * len(doc_profile))
        )


def test_prediction_uses_full_text_of_long_documents(spark, profiles):
    rng = random.Random(4)
    text = f"{random_text(rng, 20_000, LANGUAGES['aa'])} {random_text(rng, 200_000, LANGUAGES['cc'])}"
    assert (
        identify_language(create_documents_df(spark, [(1, text)]), profiles, 40)
        .first()
        .lang_pred
        == "cc"
    )


def test_edge_case_rows(spark, profiles):
    rows = identify_language(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)), profiles
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (row.lang_pred == "und") == (not re.search("[a-z]", row.text or ""))
        assert 0 <= row.margin <= row.score <= 1


def test_empty_table_produces_no_profiles(spark):
    empty_df = create_documents_df(spark, [], lang=pa.string())
    assert learn_profiles(empty_df) == {}
    assert identify_language(empty_df, {}).count() == 0
    assert (
        identify_language(create_documents_df(spark, [(1, "words")]), {})
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, medium_dir):
    rows = (
        document_languages(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)
