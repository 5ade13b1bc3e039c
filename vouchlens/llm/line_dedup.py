"""Corpus-wide exact and near-duplicate line removal, using only built-in Spark functions.

Each normalised line gets a SimHash of its words (Charikar, 2002). Signatures are split into blocks, and lines that
match on enough blocks become candidate pairs (Manku, Jain and Das Sarma, 2007). A few edits can change many signature
bits, so candidates are also generated from each line's rarest shingles, using a prefix filter with no false negatives
(Chaudhuri, Ganti and Kaushik, 2006). The prefix filter runs first, and signatures are only computed for lines that
pass it. Whether a candidate pair is linked depends only on word-level edit distance.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchlens.functions.logic import coalesce_zero
from vouchlens.llm.corpus import (
    attach,
    keyed_texts,
    bloom_prefilter,
    steps,
    text_or_empty,
)
from vouchlens.llm.linking import linked_groups, find_shared_buckets, with_pair_texts
from vouchlens.llm.shared_runs import HANDLE_MASK, find_shared_shingles
from vouchlens.operators.frames import explode_rows, alias_columns, union_all
from vouchlens.operators.lookup import having_match, lookup, matched
from vouchlens.session import default_settings
from vouchlens.sources.scratch import MaterializedTable, Workspace

SIGNATURE_BITS = 64
MAX_WEIGHT = 8

# Sums of votes and positions cannot overflow, and ANSI overflow checks are about a quarter of the SimHash cost.
# The window outputs shingles sorted by line, so a sort aggregate can collect them without another hash or sort.
LINE_DEDUP_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.execution.replaceHashWithSortAgg": "true",
}

# A stored line is small compared with the blocking keys it explodes into, so files are sized by key count.
KEYS_PER_FILE = 2**19
MAX_FILES = 100_000

# Spark sizes tasks by input bytes, so keep each word hash at four bytes and use small row groups for fine splits.
UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**22),
}

# The two hash columns that together identify a normalised line.
NORMALIZED_LINE_KEYS = ["digest", "checksum"]

# Words per shingle. Fewer are used if the allowed edits could otherwise change every shingle in a line.
SHINGLE_WORDS = 3

# A shingle's rank packs its log frequency (RANK_STEPS per doubling) above RANK_HASH_BITS of its hash in one long.
RANK_STEPS = 16
RANK_HASH_BITS = 53

# Shingles with fewer than eight occurrences rank below this. Most lines can fill their prefix with these alone.
COMMON_RANK = (3 * RANK_STEPS) << RANK_HASH_BITS

# Bitmap size in longs; each word flips one bit. Saturation only sends more pairs to the edit distance check.
BITMAP_LONGS = 4

# The few lines still unresolved after comparison with their bucket centres have many candidates, so use a wider bitmap.
WIDE_BITMAP_LONGS = 16

# Bits used to number the repeats of a word within a line, so that they don't cancel out in the bitmap.
REPEAT_BITS = 6

# Spark's edit distance is quadratic in length, so longer lines are first compared in chunks of about this many words.
CHUNK_WORDS = 1000


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and blocking settings for line deduplication.

    Two lines are linked if word insertions, deletions and substitutions turn one into the other while preserving
    `min_percent` of the longer line. They become candidates if they share a rare shingle or if `equal_blocks` of their
    signatures' `blocks` match. Every linked pair shares a rare shingle, so the block settings never affect the result.

    A block key has `64 * equal_blocks / blocks` bits, and its key space should exceed the number of distinct lines.
    Increase both settings together for a larger corpus: 3 of 6 suits 10^9 lines, and 5 of 8 suits 10^12.
    """

    blocks: int = 6
    equal_blocks: int = 3
    min_percent: int = 80

    @property
    def run_words(self) -> int:
        return min(SHINGLE_WORDS, 100 // max(100 - self.min_percent, 1))

    def masks(self) -> list[int]:
        """Return a bit mask, as a signed long, for each combination of `equal_blocks` blocks."""
        bounds = [
            SIGNATURE_BITS * block // self.blocks for block in range(self.blocks + 1)
        ]
        block_masks = [2**high - 2**low for low, high in zip(bounds, bounds[1:])]
        return [
            (sum(subset) + 2**63) % 2**64 - 2**63
            for subset in combinations(block_masks, self.equal_blocks)
        ]

    def allowed_edits(self, first_length: Column, second_length: Column) -> Column:
        return F.floor(
            F.greatest(first_length, second_length).cast("long")
            * (100 - self.min_percent)
            / 100
        )

    def breakable_runs(self, length: Column) -> Column:
        """Return the maximum number of a line's shingles that can be missing from a linked line.

        An edit changes at most `run_words` shingles. A longer line is allowed more edits, but this is offset because
        each extra word is an insertion, which changes one fewer shingle.
        """
        return F.floor(
            length.cast("long") * self.run_words * (100 - self.min_percent) / 100
        )

    def may_link(
        self, first: Column, second: Column, longs: int = BITMAP_LONGS
    ) -> Column:
        """Check whether two lines' lengths and bitmaps allow a link. Each differing bit implies an unmatched word."""
        hamming_distance = sum(
            F.bit_count(first[f"bits_{i}"].bitwiseXOR(second[f"bits_{i}"]))
            for i in range(longs)
        )
        lengths = first["length"], second["length"]
        min_overlap = F.greatest(*lengths) - self.allowed_edits(*lengths)
        return (F.least(*lengths) >= min_overlap) & (
            sum(lengths) - hamming_distance >= 2 * min_overlap
        )


def dedup_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate `text` to one line per connected component, and add `n_lines` and `removed_lines`.

    Lines are split on line feeds. The first occurrence is kept verbatim, ordered by `doc_id` (nulls first, ties broken
    deterministically) and then by position in the text. Lines without a letter or digit are always kept.
    `removed_lines` holds the zero-based indices of the dropped lines. Null text stays null and, like empty text, has no
    lines. Rows with the same id and text are treated as one document, and each keeps that document's lines.
    """
    spark = documents.sparkSession
    texts = keyed_texts(documents)
    with steps(spark) as workspace, Workspace(
        spark, UNCOMPRESSED_WRITE_OPTIONS
    ) as uncompressed, default_settings(spark, LINE_DEDUP_CONF):
        total_shingles = coalesce_zero(
            F.sum(F.col("length") + similarity.run_words - 1)
        )
        hashed = uncompressed.store(
            _hashed_lines(similarity, texts), runs=total_shingles
        )
        occurrences = hashed.frame.filter("length IS NULL").select(
            *NORMALIZED_LINE_KEYS, "place"
        )
        normalized_lines = hashed.frame.filter("length IS NOT NULL").drop("place")
        prefixes = _rare_shingles(
            workspace, similarity, normalized_lines, hashed.metrics["runs"]
        )
        linkable = matched(
            bloom_prefilter(normalized_lines, prefixes, "digest"),
            prefixes.frame,
            NORMALIZED_LINE_KEYS,
        )
        lines = occurrences.groupBy(*NORMALIZED_LINE_KEYS).agg(
            *alias_columns(node=F.min("place"), uses=F.count("*"))
        )
        lines = lines.join(linkable, NORMALIZED_LINE_KEYS, "left").filter(
            "uses > 1 OR length IS NOT NULL"
        )
        stored = workspace.store(lines, replacing=prefixes)
        lines, candidates = stored.frame, replace(
            stored, frame=stored.frame.filter("length IS NOT NULL"), rows=prefixes.rows
        )
        num_files = (
            prefixes.rows * len(similarity.masks()) + prefixes.metrics["runs"]
        ) // KEYS_PER_FILE + 1
        blocking_keys = _build_blocking_keys(
            workspace, similarity, texts, candidates, min(num_files, MAX_FILES)
        )
        members = find_shared_buckets(workspace, blocking_keys.frame, distinct=True)
        workspace.drop(blocking_keys)
        confirm = partial(_confirm, similarity, lines)
        refine_features = partial(_wide_bitmap_features, lines)
        may_link_refined = partial(similarity.may_link, longs=WIDE_BITMAP_LONGS)
        labels = linked_groups(
            workspace,
            members,
            similarity.may_link,
            confirm,
            refine_features,
            may_link_refined,
        )

        representatives = matched(
            labels, labels.groupBy("label").agg(F.min("node").alias("first")), "label"
        )
        duplicates = lookup(lines, representatives, "node").filter(
            "uses > 1 OR first != node"
        )
        canonical_positions = duplicates.selectExpr(
            *NORMALIZED_LINE_KEYS, "coalesce(first, node) AS keeper"
        )
        removed = matched(
            occurrences, canonical_positions, NORMALIZED_LINE_KEYS
        ).filter("place != keeper")
        line_numbers = F.sort_array(F.collect_set("place.number")).alias(
            "removed_lines"
        )
        removals = workspace.keep(
            workspace.store(
                removed.groupBy(F.col("place.doc").alias("doc")).agg(line_numbers)
            )
        )
    return _remove_lines(attach(documents, removals))


def tokenize_line(line: Column) -> Column:
    """Normalise a line into lowercase tokens of letters, marks, digits and underscores."""
    return F.array_remove(F.split(F.lower(line), r"\P{javaUnicodeIdentifierPart}"), "")


def line_signatures(
    texts: DataFrame, candidates: MaterializedTable | None = None
) -> DataFrame:
    """Return the position (`place`) and SimHash `signature` of each line that contains words.

    If `candidates` is given, lines are Bloom-filtered on its `node` column, so a few false positives may remain.

    Each word's hash votes on every bit, weighted by word length to limit the influence of short, common words. For
    the same reason, each distinct word votes only once, regardless of line length.
    """
    lines = _tokenized_lines(texts, candidates).withColumn(
        "words", F.array_distinct("words")
    )
    return _simhash(lines, ["id", "doc_digest", "pos"]).select(
        _line_position().alias("place"), "signature"
    )


def _line_position() -> Column:
    return F.expr("struct(struct(id, doc_digest AS digest) AS doc, pos AS number)")


def _tokenized_lines(
    texts: DataFrame, candidates: MaterializedTable | None = None
) -> DataFrame:
    lines = texts.select(
        "doc.id",
        F.col("doc.digest").alias("doc_digest"),
        F.posexplode(F.split("text", "\n")),
    )
    if candidates is not None:
        lines = bloom_prefilter(
            lines.withColumn("node", _line_position()), candidates, "node"
        )
    # Wrap in a generator so that downstream filters don't tokenize the line again.
    lines = lines.select(
        "id",
        "doc_digest",
        "pos",
        F.explode(F.array(tokenize_line(F.col("col")))).alias("words"),
    )
    return lines.filter("size(words) > 0")


def _hashed_lines(similarity: LineSimilarity, texts: DataFrame) -> DataFrame:
    """Return two kinds of rows, keyed by normalised line hashes, from a single scan of the texts.

    Each occurrence of a line gets a row with its position (`place`). Each distinct normalised line that is long enough
    to allow an edit also gets one row with its `length` and hashed `words`.
    """
    hashes = F.transform("words", lambda word: F.hash(word))
    lines = _tokenized_lines(texts).select(
        *alias_columns(place=_line_position(), digest=F.xxhash64("words"), words=hashes)
    )
    null, length = F.lit(None), F.col("length")
    occurrence = {"place": F.col("place"), "length": null, "words": null}
    normalized_line = {
        "place": null,
        "length": F.size("words"),
        "words": F.col("words"),
    }
    rows = lines.withColumn("checksum", F.xxhash64("words")).select(
        *NORMALIZED_LINE_KEYS, explode_rows([occurrence, normalized_line])
    )
    return rows.filter(
        length.isNull() | (similarity.allowed_edits(length, length + 1) > 0)
    ).distinct()


def _rare_shingles(
    workspace: Workspace,
    similarity: LineSimilarity,
    lines: DataFrame,
    total_shingles: int,
) -> MaterializedTable:
    """Prefix-filter the normalised lines, returning the ranks of each candidate's rarest shared shingles as `runs`.

    Shingles have one global order, rarest first. In two linked lines, every shingle before the first shared one is
    missing from the other line, so that one is among the first `breakable_runs + 1` of both. Shingles that occur only
    once fill prefix slots without creating a bucket, which prunes most lines. Lines that collide on `handle` get each
    other's shingles, along with an extra prefix slot for each.
    """
    length = F.col("length")
    padding = similarity.run_words - 1
    lines = lines.withColumn("handle", F.col("digest").bitwiseAND(HANDLE_MASK))

    # Pad both ends of the line so that every word appears in the same number of shingles.
    offsets = lines.withColumn("at", F.explode(F.sequence(F.lit(-padding), length - 1)))
    shingle = F.xxhash64(
        *[
            F.expr(f"coalesce(get(words, at + {i}), 0)")
            for i in range(similarity.run_words)
        ]
    )
    tables = find_shared_shingles(
        workspace,
        offsets.select("handle", shingle.alias("run")),
        total_shingles,
        _rank(),
    )
    postings = union_all(table.frame for table in tables).select(
        F.explode("holders").alias("handle"), "rank", "runs"
    )

    is_rare = F.col("rank") < COMMON_RANK
    totals = postings.groupBy("handle").agg(
        *alias_columns(
            shared=F.sum("runs"), rare=F.sum(F.col("runs") * is_rare.cast("int"))
        )
    )
    prefix_slots = (
        similarity.breakable_runs(length) + 1 - (length + padding - F.col("shared"))
    )
    line_stats = lines.join(totals, "handle").select(
        *NORMALIZED_LINE_KEYS, "handle", "rare", prefix_slots.alias("places")
    )
    linkable = workspace.store(line_stats.filter("places > 0"))
    needs_common = replace(linkable, frame=linkable.frame.filter("rare < places"))
    rare_postings = bloom_prefilter(postings.filter(is_rare), linkable, "handle")
    ranked = rare_postings.union(
        bloom_prefilter(postings.filter(~is_rare), needs_common, "handle")
    ).join(linkable.frame, "handle")
    cumulative_window = (
        Window.partitionBy("handle", *NORMALIZED_LINE_KEYS)
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rarest = ranked.withColumn(
        "rarer", F.sum("runs").over(cumulative_window) - F.col("runs")
    ).filter("rarer < places")
    prefixes = (
        rarest.groupBy("handle", *NORMALIZED_LINE_KEYS)
        .agg(F.collect_set("rank").alias("runs"))
        .drop("handle")
    )
    stored = workspace.store(prefixes, runs=coalesce_zero(F.sum(F.size("runs"))))
    workspace.drop(linkable, *tables)
    return stored


def _rank() -> Column:
    """Build a long that identifies a shingle (`run`) and sorts by its `count`. Collisions only merge buckets."""
    frequency_bits = F.shiftleft(F.floor(F.log2("count") * RANK_STEPS), RANK_HASH_BITS)
    return frequency_bits.bitwiseOR(F.shiftrightunsigned("run", 64 - RANK_HASH_BITS))


def _build_blocking_keys(
    workspace: Workspace,
    similarity: LineSimilarity,
    texts: DataFrame,
    lines: MaterializedTable,
    num_files: int,
) -> MaterializedTable:
    """Materialize each line's `node`, `traits` and `buckets` (its signature block keys and rarest shingle ranks)."""
    features = lines.frame.select("node", "runs").join(
        _bitmap_features(lines.frame, BITMAP_LONGS), "node"
    )
    with_signatures = features.join(
        line_signatures(texts, lines).withColumnRenamed("place", "node"), "node"
    )
    block_keys = F.array(
        *[F.col("signature").bitwiseAND(mask) for mask in similarity.masks()]
    )
    items = with_signatures.select(
        "node", "traits", F.array_union(block_keys, "runs").alias("buckets")
    )
    return workspace.store(items.repartition(num_files, "node"))


def _bitmap_features(lines: DataFrame, longs: int) -> DataFrame:
    """Return each `node` with its `traits`: its `length` and a bitmap of `longs` longs in which each word flips a bit.

    The bit also depends on the number of earlier occurrences of the word, found by binary search in the sorted words.
    """
    keys = ["id", "doc_digest", "pos", "length"]
    position_exprs = [
        "node.doc.id",
        "node.doc.digest AS doc_digest",
        "node.number AS pos",
    ]
    sorted_words = lines.selectExpr(
        *position_exprs, "length", "sort_array(words) AS words"
    )
    words = sorted_words.selectExpr(
        "*", "posexplode(words) AS (at, word)", "0 AS before"
    )
    for bit in reversed(range(REPEAT_BITS)):
        probe_offset = f"(before | {2**bit})"
        words = words.withColumn(
            "before",
            F.expr(
                f"IF(get(words, at - {probe_offset}) = word, {probe_offset}, before)"
            ),
        )
    bit_positions = words.selectExpr(
        *keys, f"pmod(hash(word, before), {64 * longs}) AS bit"
    )
    bitmap_exprs = [
        f"bit_xor(IF(shiftright(bit, 6) = {i}, shiftleft(1L, bit & 63), 0L)) AS bits_{i}"
        for i in range(longs)
    ]
    features = bit_positions.groupBy(*keys).agg(
        F.struct("length", *map(F.expr, bitmap_exprs)).alias("traits")
    )
    return features.select(_line_position().alias("node"), "traits")


def _wide_bitmap_features(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    return _bitmap_features(
        having_match(lines.filter("length IS NOT NULL"), nodes, "node"),
        WIDE_BITMAP_LONGS,
    )


def _simhash(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Return `keys` and the SimHash `signature` of each row's `words`, using only expressions that support codegen.

    Several vote counters are packed into each long. Votes from eight words are summed in 8-bit lanes, and those sums
    are accumulated in 32-bit lanes, which no line can overflow. The sign of each lane gives one signature bit.
    """
    indices = range(8)
    lane_mask_8 = 0x0101010101010101
    lane_mask_32 = 0x0000000100000001
    chunks = lines.selectExpr(
        *keys, "words", "explode(sequence(0, size(words) - 1, 8)) AS at"
    )
    words = chunks.selectExpr(
        *keys, *[f"coalesce(get(words, at | {i}), '') AS word_{i}" for i in indices]
    )
    hashed = words.selectExpr(
        *keys,
        *[f"xxhash64(word_{i}) AS hash_{i}" for i in indices],
        *[
            f"bigint(least(octet_length(word_{i}), {MAX_WEIGHT})) AS weight_{i}"
            for i in indices
        ],
    )
    positive_votes = [
        " + ".join(
            f"(shiftright(hash_{i}, {bit}) & {lane_mask_8}) * weight_{i}"
            for i in indices
        )
        for bit in indices
    ]
    vote_counts = hashed.selectExpr(
        *keys,
        *[f"{total} AS ayes_{bit}" for bit, total in enumerate(positive_votes)],
        f"({' + '.join(f'weight_{i}' for i in indices)}) * {lane_mask_32} AS cast_votes",
    )
    net_votes = [
        F.expr(
            f"sum(shiftleft(shiftright(ayes_{bit}, {8 * byte}) & {255 * lane_mask_32}, 1) - cast_votes)"
        )
        for byte in range(4)
        for bit in indices
    ]
    sign_bits = [
        F.shiftleft(F.shiftright(votes, 31).bitwiseAND(lane_mask_32), bit)
        for bit, votes in enumerate(net_votes)
    ]
    return vote_counts.groupBy(*keys).agg(
        reduce(lambda a, b: a.bitwiseOR(b), sign_bits).alias("signature")
    )


def _confirm(
    similarity: LineSimilarity, lines: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the node pairs whose hashed words are within the allowed edit distance."""
    pair_texts = with_pair_texts(
        pairs, lines.filter("length IS NOT NULL").selectExpr("node", "words AS text")
    )
    pair_texts = pair_texts.withColumn(
        "allowed",
        similarity.allowed_edits(F.size("src_text"), F.size("dst_text")).cast("int"),
    )
    src = F.col("src_symbols")
    dst = F.col("dst_symbols")
    max_edits = F.col("allowed")

    # Pairs with few enough positional mismatches skip the edit distance. The generator encodes the rest only once.
    mismatches = F.size(
        F.array_remove(
            F.zip_with("src_text", "dst_text", lambda a, b: a.eqNullSafe(b)), True
        )
    )
    symbols = F.struct(
        *[
            _encode_as_symbols(F.col(f"{side}_text")).alias(f"{side}_symbols")
            for side in ("src", "dst")
        ]
    )
    pair_texts = pair_texts.select(
        "src",
        "dst",
        "allowed",
        F.inline(F.array(F.when(mismatches > max_edits, symbols))),
    )
    num_chunks = F.ceil(F.length(src) / CHUNK_WORDS)

    def get_chunk(text: Column, index: Column) -> Column:
        size = F.ceil(F.length(text) / num_chunks)
        return F.substring(text, (index * size + 1).cast("int"), size.cast("int"))

    # The sum of chunk distances is an upper bound on the full distance, so pairs that pass can skip the exact check.
    upper_bound = F.aggregate(
        F.sequence(F.lit(0), num_chunks - 1),
        F.lit(0),
        lambda acc, i: acc + F.levenshtein(get_chunk(src, i), get_chunk(dst, i)),
    )
    is_similar = ((num_chunks > 1) & (upper_bound <= max_edits)) | (
        F.call_function("levenshtein", src, dst, max_edits) >= 0
    )
    return pair_texts.filter(src.isNull() | is_similar).select("src", "dst")


def _encode_as_symbols(words: Column) -> Column:
    """Encode each word hash as one character from the 2^20 supplementary Unicode code points."""
    code_points = F.transform(
        words, lambda word: F.lpad(F.hex(word.bitwiseAND(2**20 - 1) + 2**16), 8, "0")
    )
    return F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")


def _remove_lines(documents: DataFrame) -> DataFrame:
    lines = F.split(text_or_empty(), "\n")
    removed = F.col("removed_lines")

    def join_remaining_lines(parts: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), removed)
        return F.array_join(
            F.transform(indices, lambda index: F.get(parts, index)), "\n"
        )

    return documents.withColumns(
        {
            "text": F.when(removed.isNull(), F.col("text")).otherwise(
                F.transform(F.array(lines), join_remaining_lines)[0]
            ),
            "n_lines": F.when(text_or_empty() == "", 0)
            .otherwise(F.size(lines))
            .cast("long"),
            "removed_lines": F.coalesce(removed, F.array()),
        }
    )
