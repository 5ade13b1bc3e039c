"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the other tables. All
stages except the last preserve their input columns. See each operator's docstring for how it handles nulls,
duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.llm.corpus import read_table, steps
from vouchlens.llm.decontamination import find_leaks
from vouchlens.llm.language import identify_language, learn_profiles
from vouchlens.llm.line_dedup import dedup_lines
from vouchlens.llm.near_duplicates import deduplicate_documents
from vouchlens.llm.packing import pack_documents

# Below this score, almost none of a text's n-grams appear in a known language profile.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match no language profile learned from the labelled documents.

    If no documents are labelled, there are no profiles to filter on, so only documents without letters are dropped.
    """
    profiles = learn_profiles(docs)
    is_known = (
        F.col("score") >= MIN_LANGUAGE_SCORE
        if profiles
        else F.col("text").rlike(r"\p{L}")
    )
    return _restore_columns(
        identify_language(_alias_passthrough_columns(docs), profiles).filter(is_known),
        docs,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first line of each near-duplicate group, drop documents left blank, and recompute `n_chars`."""
    deduped_df = _restore_columns(
        dedup_lines(_alias_passthrough_columns(docs)), docs
    ).filter(F.col("text").rlike(r"\S"))
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group. Documents without words are always kept."""
    return _restore_columns(
        deduplicate_documents(_alias_passthrough_columns(docs)), docs
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    scored_df = find_leaks(
        _alias_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(scored_df.filter("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a packed sequence."""
    return (
        pack_documents(docs)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("loss_tokens", "loss_mask")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    with steps(spark) as workspace:
        for _, stage in STAGES:
            checkpoint = workspace.store(
                stage(spark, docs, sf_dir), replacing=checkpoint
            )
            docs = checkpoint.frame
        return workspace.keep(checkpoint)


def _internal_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except `doc_id` and `text` so that operator output columns cannot overwrite them."""
    return docs.toDF(*_internal_column_names(docs))


def _restore_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*_internal_column_names(docs)).toDF(*docs.columns)
