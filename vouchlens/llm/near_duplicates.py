"""Near-duplicate document detection using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

Sketches are split into LSH bands, documents that match on a band become candidates, and each link is verified against
the full shingle sets. Documents with identical sets are processed once, through a single representative.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.llm import hashing
from vouchlens.llm.corpus import (
    Columns,
    attach,
    document_key,
    keyed_texts,
    map_batches,
    steps,
    column_type,
    unused_column_name,
)
from vouchlens.llm.hashing import RaggedArray
from vouchlens.llm.linking import linked_groups, find_shared_buckets, with_pair_texts
from vouchlens.operators.lookup import having_match, lookup, matched
from vouchlens.sources.scratch import Workspace

# The size of a set's parity bitmap, in longs.
PARITY_LONGS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH banding settings for near-duplicate detection.

    With the default bands, the false negative rate is about two in a million for a pair exactly at the threshold, and
    five in a billion at 80% similarity.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_size: int = 5

    def holds(self, overlap, first_size, second_size):
        """Check whether sets with these sizes and overlap meet the Jaccard threshold. Accepts numbers or columns."""
        return 100 * overlap >= self.min_percent * (first_size + second_size - overlap)

    def may_link(self, first: Column, second: Column) -> Column:
        """Check whether two sets could meet the threshold, using upper bounds on their overlap.

        Each differing bit in their parity bitmaps implies a shingle that is in only one set (Sandes, Teodoro and Melo,
        2017). The overlap also cannot exceed either set's `shareable` count.
        """
        sizes = first["size"], second["size"]
        hamming_distance = sum(
            F.bit_count(first["parity"][i].bitwiseXOR(second["parity"][i]))
            for i in range(PARITY_LONGS)
        )
        has_enough_shareable = self.holds(
            F.least(first["shareable"], second["shareable"]), *sizes
        )
        return has_enough_shareable & self.holds(
            F.shiftright(sum(sizes) - hamming_distance, 1), *sizes
        )


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest id in the document's connected component) and `kept`.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle counts as one shingle.
    A text that is null or has no words has no shingles and is never linked. Shingles are compared by 64-bit hash. A
    document is kept if its id equals its component id, so all duplicates of a kept row are kept, and a row with a null
    id is kept only if every id in its component is null.
    """
    return attach(
        documents, _find_duplicate_groups(documents, similarity).drop("is_first")
    )


def deduplicate_documents(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per group of near duplicates, choosing the smallest id.

    Ties on id are broken deterministically by text. Among rows with the same id and text, an arbitrary one is kept.
    """
    key = unused_column_name(documents, "doc")
    representatives = (
        _find_duplicate_groups(documents, similarity)
        .filter("is_first")
        .select(F.col("doc").alias(key))
    )
    distinct_documents = documents.withColumn(key, document_key()).dropDuplicates([key])
    return distinct_documents.join(representatives, key, "left_semi").drop(key)


def _find_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = keyed_texts(documents)
    with steps(documents.sparkSession) as workspace:
        fields = "size bigint, set_digest binary, parity array<bigint>, buckets array<bigint>"
        schema = f"doc {column_type(texts, 'doc')}, {fields}"
        sketches = workspace.store(
            map_batches(texts, partial(_sketch_batch, similarity), schema)
        ).frame
        first = F.min(F.struct("doc", "size", "parity", "buckets")).alias("first")
        distinct_sets = workspace.store(
            sketches.filter("size > 0").groupBy("set_digest").agg(first)
        ).frame
        items = distinct_sets.select("first.*").selectExpr(
            "doc AS node",
            "struct(size, size AS shareable, parity) AS traits",
            "buckets",
        )
        members = find_shared_buckets(workspace, items)

        candidate_texts = having_match(
            texts.withColumnRenamed("doc", "node"), members, "node"
        )
        candidate_texts = workspace.store(
            candidate_texts.dropDuplicates(["node"])
        ).frame
        labels = linked_groups(
            workspace,
            members,
            may_link=similarity.may_link,
            confirm=partial(_confirm, similarity, candidate_texts),
            sharpen=partial(
                _overlap_upper_bounds, workspace, similarity, candidate_texts
            ),
        )

        set_labels = lookup(
            distinct_sets.selectExpr("set_digest", "first.doc AS node"), labels, "node"
        )
        doc_labels = lookup(
            sketches.select("doc", "size", "set_digest").distinct(),
            set_labels,
            "set_digest",
        )
        doc_labels = workspace.store(
            doc_labels.selectExpr("doc", "size", "coalesce(label, node, doc) AS label")
        ).frame
        representatives = doc_labels.groupBy("label").agg(
            F.min(F.struct(F.isnull("doc.id"), "doc"))["doc"].alias("first")
        )
        results = matched(doc_labels, representatives, "label").selectExpr(
            "doc",
            "size AS n_shingles",
            "first.id AS component_id",
            "doc.id <=> first.id AS kept",
            "doc = first AS is_first",
        )
        return workspace.keep(workspace.store(results))


def fast_sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """Sketch a non-empty set. Two sketches match at a position with probability equal to the sets' Jaccard similarity.

    In each of the first `size` rounds, every element is hashed to a bin and a value. Each bin keeps its minimum value,
    with earlier rounds taking precedence. Round `size + i` assigns every element to bin `i`, so no bin stays empty.
    Once all bins are filled, later rounds have no effect and are skipped.
    """
    empty = np.iinfo(np.uint64).max
    sketch = np.full(size, empty, np.uint64)
    rounds_per_batch = 6 * size // len(shingles) + 1
    for first in range(0, size, rounds_per_batch):
        hashes, values = _hash_rounds(
            shingles, np.arange(first, min(first + rounds_per_batch, size))
        )
        bins = ((hashes >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        np.minimum.at(sketch, bins.view(np.int64).ravel(), values.ravel())
        if sketch.max() < empty:
            return sketch
    empty_bins = np.flatnonzero(sketch == empty)
    sketch[empty_bins] = _hash_rounds(shingles, size + empty_bins)[1].min(axis=1)
    return sketch


def _hash_rounds(
    shingles: np.ndarray, rounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for each round and element, and a value that packs the round number above its low 48 bits."""
    rounds = rounds.astype(np.uint64)[:, None]
    hashes = hashing.mix64(shingles + rounds * hashing.GOLDEN_GAMMA)
    return hashes, rounds << np.uint64(48) | hashes & np.uint64(2**48 - 1)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    data, bounds = hashing.text_bytes(texts)
    lowercased = data | ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(0x20)
    words = hashing.word_hashes(
        RaggedArray(lowercased, bounds), ~hashing.is_ascii_space(data)
    )
    sets = [
        hashing.distinct(row)
        for row in hashing.ngram_hashes(words, shingle_words).rows()
    ]
    for short_index in np.flatnonzero(
        (words.sizes > 0) & (words.sizes < shingle_words)
    ):
        sets[short_index] = hashing.combine_hashes(words.row(short_index), 1)
    return sets


def _sketch_batch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    sets = _shingle_sets(batch["text"], similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = [
        fast_sketch(shingles, similarity.bands * similarity.band_size)
        for shingles in sets
        if len(shingles)
    ]
    bands = np.array(sketches, np.uint64).reshape(-1, similarity.band_size)
    buckets = RaggedArray(
        hashing.combine_hashes(bands.T, len(bands)),
        hashing.sizes_to_bounds((sizes > 0) * similarity.bands),
    )
    digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
    return (
        batch["doc"],
        sizes,
        digests,
        [_parity_bitmap(shingles) for shingles in sets],
        buckets.to_arrow(),
    )


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each bit is set if an odd number of shingles hash to it."""
    num_bits = 64 * PARITY_LONGS
    return np.packbits(
        np.bincount(shingles.view(np.int64) % num_bits, minlength=num_bits) & 1
    ).view(np.int64)


def _confirm(
    similarity: SimilarityConfig, texts: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold.

    Texts are shuffled instead of shingle sets, which are three times as large.
    """

    def filter_similar_pairs(batch: pa.RecordBatch) -> Columns:
        sets_by_side = (
            _shingle_sets(batch[name], similarity.shingle_words)
            for name in ("src_text", "dst_text")
        )
        is_similar = [
            similarity.holds(
                len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)
            )
            for a, b in zip(*sets_by_side)
        ]
        return (
            batch.select(["src", "dst"])
            .filter(pa.array(is_similar, pa.bool_()))
            .columns
        )

    node_type = column_type(texts, "node")
    return map_batches(
        with_pair_texts(pairs, texts),
        filter_similar_pairs,
        f"src {node_type}, dst {node_type}",
    )


def _overlap_upper_bounds(
    workspace: Workspace,
    similarity: SimilarityConfig,
    texts: DataFrame,
    nodes: DataFrame,
) -> DataFrame:
    """Bound each node's overlap by the number of its shingles that occur in any other unresolved component.

    Documents that share only boilerplate create large buckets, and this prunes them without generating pairs.
    """

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        sets = _shingle_sets(batch["text"], similarity.shingle_words)
        return *batch.drop_columns("text").columns, [
            shingle_set.view(np.int64) for shingle_set in sets
        ]

    unresolved = matched(texts, nodes, "node").select(
        "node", "traits", F.xxhash64("label").alias("group"), "text"
    )
    schema = f"node {column_type(nodes, 'node')}, traits {column_type(nodes, 'traits')}, group bigint, shingles array<bigint>"
    sets = workspace.store(
        map_batches(unresolved, compute_shingles, schema)
    ).frame.withColumn("handle", F.xxhash64("node"))
    postings = sets.select("handle", "group", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg((F.min("group") != F.max("group")).alias("is_shared"))
        .filter("is_shared")
    )
    with_bounds = sets.join(
        matched(postings, shared_shingles, "shingle").groupBy("handle").count(),
        "handle",
    )
    candidates = with_bounds.filter(
        similarity.holds(F.col("count"), F.col("traits.size"), F.col("count"))
    )
    return candidates.select(
        "node", F.col("traits").withField("shareable", F.col("count")).alias("traits")
    )
