"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams. Each text is assigned the language whose profile has the
smallest out-of-place distance to the text's own profile.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vouchlens.llm.corpus import (
    Columns,
    map_partitions,
    text_or_empty,
    with_text_features,
)
from vouchlens.llm.hashing import run_starts

UNDETERMINED = "und"

# Together with the profile size, this limits how much data is collected to the driver and broadcast.
MAX_LANGUAGES = 2000

# Each n-gram is packed losslessly into one long as up to four 16-bit symbols.
MAX_NGRAM_LENGTH = 4
WORD_BOUNDARY = ord(" ")

# Maps each language to its n-grams, in descending order of frequency.
Profiles = Mapping[str, Sequence[int]]


def learn_profiles(labelled_df: DataFrame, size: int = 1000) -> Profiles:
    """Return the `size` most frequent n-grams for each `lang`, counted over the full `text` of every row.

    Rows with a null language or no letters are ignored, and rows are not deduplicated. Frequency ties are broken
    deterministically. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    symbols = _symbol_table()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts_by_lang = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts_by_lang[lang].append(text)
            for lang, texts in texts_by_lang.items():
                ngrams, counts = _ngram_counts(" ".join(texts), symbols)
                yield pa.repeat(lang, len(ngrams)), ngrams, counts

    input_df = labelled_df.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    counts_df = map_partitions(
        input_df.filter("lang IS NOT NULL"),
        count_ngrams,
        "lang string, ngram bigint, count bigint",
    )
    totals_df = counts_df.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
    )
    top_ngrams_df = totals_df.withColumn("rank", rank).filter(F.col("rank") <= size)
    profiles_df = top_ngrams_df.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "ngram")))["ngram"]
    )
    profile_rows = profiles_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    return dict(profile_rows)


def identify_language(
    documents: DataFrame, profiles: Profiles, document_size: int = 400
) -> DataFrame:
    """Add `lang_pred`, the language predicted from the `document_size` most frequent n-grams of the full text.

    An n-gram's out-of-place distance is its rank difference, or the maximum rank if the language profile lacks it.
    `score` is 1 minus the normalized distance, and `margin` is the gap to the second-best score. Ties go to the
    language that sorts first. Texts that are null or have no letters get `und` with a score of 0, as do all texts
    if there are no profiles. Each row is classified independently, using only its text.
    """
    languages = sorted(profiles)
    max_distance = max([document_size, *map(len, profiles.values())])
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (_symbol_table(), [_index_profile(profiles[lang]) for lang in languages])
    )

    def predict(text: str) -> tuple[str, float, float]:
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        symbols, lang_profiles = broadcast_model.value
        ngrams, counts = _ngram_counts(text, symbols)
        doc_profile = _index_profile(
            ngrams[np.argsort(-counts, kind="stable")[:document_size]]
        )
        scores = [
            1
            - _out_of_place_distances(doc_profile, profile, max_distance).mean()
            / max_distance
            for profile in lang_profiles
        ]
        second_best_score, best_score = sorted([0.0, *scores])[-2:]
        return (
            languages[scores.index(best_score)],
            best_score,
            best_score - second_best_score,
        )

    return with_text_features(
        documents, predict, "lang_pred string, score double, margin double"
    )


def _index_profile(profile: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return a profile's n-grams sorted in ascending order, along with their ranks."""
    ngrams = np.asarray(profile, np.int64)
    ranks = np.argsort(ngrams)
    return ngrams[ranks], ranks


def _out_of_place_distances(
    doc_profile: tuple[np.ndarray, np.ndarray],
    lang_profile: tuple[np.ndarray, np.ndarray],
    max_distance: int,
) -> np.ndarray:
    (doc_ngrams, doc_ranks), (lang_ngrams, lang_ranks) = doc_profile, lang_profile
    positions = lang_ngrams[:-1].searchsorted(doc_ngrams)
    return np.where(
        lang_ngrams[positions] == doc_ngrams,
        np.abs(lang_ranks[positions] - doc_ranks),
        max_distance,
    )


def _ngram_counts(text: str, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct character n-grams and their counts. Words are lowercased and space-padded on both sides."""
    encoded = symbols[np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)]
    in_word = encoded != WORD_BOUNDARY
    ngrams = encoded.astype(np.int64)
    ngrams_by_length = [ngrams[in_word]]
    interior_in_word = np.ones(len(encoded) - 1, bool)
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        ngrams = ngrams[:-1] << 16 | encoded[length - 1 :]
        ngrams_by_length.append(
            ngrams[interior_in_word if length > 2 else in_word[:-1] | in_word[1:]]
        )
        interior_in_word = interior_in_word[:-1] & in_word[length - 1 : -1]
    sorted_ngrams = np.concatenate(ngrams_by_length)
    sorted_ngrams.sort()
    starts = run_starts(sorted_ngrams)
    return sorted_ngrams[starts], np.diff(starts, append=len(sorted_ngrams))


@cache
def _symbol_table() -> np.ndarray:
    """Map each code point to a 16-bit symbol. Letters and marks above U+FFFF share the surrogate range."""
    code_points = np.arange(sys.maxunicode + 1)
    in_word = np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(len(code_points))
        ]
    )
    return np.where(
        in_word,
        np.where(code_points > 0xFFFF, 0xD800 + code_points % 0x800, code_points),
        WORD_BOUNDARY,
    ).astype(np.uint16)
