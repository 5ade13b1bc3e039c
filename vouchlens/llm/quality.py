"""Classify document quality by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.llm.corpus import attach, steps, unused_column_name
from vouchlens.llm.kneser_ney import LanguageModel, compute_perplexities
from vouchlens.operators.lookup import having_match, lookup

# Decimal places for log perplexities. Rounding reduces cardinality, which keeps the exact quantile cheap.
DECIMALS = 3


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with at least one high-quality label (`quality` 1) and no low-quality or `toxic` labels."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return having_match(
        documents, doc_labels.filter("quality = 1 AND NOT toxic <=> 1"), "doc_id"
    )


def classify_quality(
    documents: DataFrame, model: LanguageModel, keep_quantile: float = 0.9
) -> DataFrame:
    """Add `n_tokens`, `perplexity`, the `max_perplexity` threshold for the document's `lang`, and a `kept` flag.

    Perplexity varies by language, so each has its own threshold: the exact `keep_quantile` of the perplexities of all
    its rows. The threshold is inclusive, and a null `lang` forms its own group. A text that is null or has no tokens
    gets a null perplexity, is excluded from the quantile, and isn't kept. A model trained on an empty corpus scores
    all texts equally, so they all meet the threshold.
    """
    scores = compute_perplexities(documents, model).select(
        "doc",
        (F.col("n_tokens") - 1).alias("n_tokens"),
        F.when(F.col("n_tokens") > 1, F.exp(F.round("log_perplexity", DECIMALS))).alias(
            "perplexity"
        ),
    )
    lang_key = unused_column_name(documents, "language")
    scored = attach(documents.drop("max_perplexity"), scores).withColumn(
        lang_key, F.struct("lang")
    )
    threshold = F.expr(
        f"percentile_disc({keep_quantile:f}) WITHIN GROUP (ORDER BY perplexity) AS max_perplexity"
    )
    with steps(documents.sparkSession) as workspace:
        thresholds = workspace.keep(
            workspace.store(scored.groupBy(lang_key).agg(threshold))
        )
    is_kept = F.coalesce(F.col("perplexity") <= F.col("max_perplexity"), F.lit(False))
    return (
        lookup(scored, thresholds, lang_key).withColumn("kept", is_kept).drop(lang_key)
    )
