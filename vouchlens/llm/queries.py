"""Queries that run each operator on a full table in a data directory and summarize the result as metrics and hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.llm import kneser_ney
from vouchlens.llm.corpus import read_table, text_or_empty
from vouchlens.llm.decontamination import find_leaks
from vouchlens.llm.language import identify_language, learn_profiles
from vouchlens.llm.line_dedup import dedup_lines
from vouchlens.llm.near_duplicates import find_near_duplicates
from vouchlens.llm.packing import pack_documents
from vouchlens.llm.personal_data import find_personal_data
from vouchlens.llm.quality import classify_quality, filter_trusted_documents
from vouchlens.llm.repeats import remove_repeats

# PII types that are reported regardless of context.
BASE_KINDS = ("email", "ip", "card", "phone")

# Number of folds. One fold is held out of training to measure accuracy.
FOLDS = 5


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts and `kind:start:end` spans, without exposing the PII values."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("max_score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on the 80% of documents that aren't `held_out`."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    predicted = identify_language(
        documents, learn_profiles(documents.filter("NOT held_out"))
    )
    return predicted.select("doc_id", "held_out", "lang_pred", "score", "margin")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes of each document covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    num_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag, using a model trained on all trusted documents."""
    documents = read_table(spark, data_dir, "documents")
    model = kneser_ney.train(
        filter_trusted_documents(documents, read_table(spark, data_dir, "labels"))
    )
    return classify_quality(documents, model).select(
        "doc_id", "lang", "n_tokens", "perplexity", "max_perplexity", "kept"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, and return each chunk's position and token id checksum."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by a benchmark item, and return the similarity score of each one's best match."""
    flagged = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "score", "n_items", "item_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    clustered = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")
