"""Build posting lists of the lines that share each word shingle, in a corpus where most shingles are unique.

Shuffle cost is dominated by row count rather than bytes. Each occurrence is therefore packed into one long, with the
high bits of the shingle hash above the line id (`handle`), and bucketed into arrays by the low bits of the hash.
Sorting an array makes each shingle's postings contiguous. Shingles or lines that collide on these bits are treated
as one, which can only add postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.operators.frames import alias_columns
from vouchlens.session import fixed_settings
from vouchlens.sources.scratch import MaterializedTable, Workspace

# Mask for the bits of a line's digest that form its line id (`handle`).
HANDLE_MASK = 2**38 - 1

# Number of aggregation passes. Peak shuffle disk usage drops by the same factor.
PASSES = 3

# Target number of occurrences per array and per task. A Spark array always holds fewer than 2^ARRAY_BITS longs.
SHINGLES_PER_ARRAY = 2**17
SHINGLES_PER_TASK = 2**21
ARRAY_BITS = 28

# Shingles with more than POSTINGS_PER_PART postings are salted across several arrays. Sampling one in SAMPLED_LINES
# lines is enough to detect them.
POSTINGS_PER_PART = 2**14
SAMPLED_LINES = 256
MAX_FREQUENT_SHINGLES = 2**16

# Arrays are built in memory, so tasks must be small. Whole-stage codegen is needed to avoid copying an array per row.
AGGREGATION_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2**18),
    "spark.sql.codegen.wholeStage": "true",
}


def find_shared_shingles(
    workspace: Workspace, shingles: DataFrame, num_rows: int, rank: Column
) -> list[MaterializedTable]:
    """Return tables of distinct posting lists (`holders`), each with its shingle count (`runs`) and `rank`.

    `shingles` has `num_rows` rows of a shingle hash (`run`) and a line id (`handle`). A line that contains a shingle
    twice is listed twice. `rank` is an expression over the `count` and `run` columns. Shingles with the same posting
    list share a rank, since they link the same lines. A frequent shingle has its own rank, and one row for each part
    of its posting list.
    """
    spark = shingles.sparkSession
    frequent = workspace.store(_find_frequent_shingles(shingles, rank))
    num_tasks = max(
        num_rows // (PASSES * SHINGLES_PER_TASK) + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_buckets = PASSES * num_tasks * (SHINGLES_PER_TASK // SHINGLES_PER_ARRAY)
    shingle, line_id = F.col("run"), F.col("handle")
    low_bits = shingle.bitwiseAND(HANDLE_MASK)
    cols = alias_columns(
        array=F.coalesce(line_id % F.col("parts"), low_bits % num_buckets),
        entry=shingle - low_bits + line_id,
    )

    def run_pass(index: int) -> MaterializedTable:
        entries = (
            shingles.filter(low_bits % PASSES == index)
            .join(F.broadcast(frequent.frame), "run", "left")
            .select("rank", *cols)
        )
        buckets = entries.groupBy("array", "rank").agg(
            F.sort_array(F.collect_list("entry")).alias("entries")
        )
        postings = (
            _build_posting_lists(buckets)
            .groupBy("rank", "holders")
            .agg(F.count("*").alias("runs"))
        )
        postings = postings.withColumns(
            {"count": F.size("holders"), "run": F.xxhash64("holders")}
        )
        return workspace.store(
            postings.select("holders", "runs", F.coalesce("rank", rank).alias("rank"))
        )

    with fixed_settings(
        spark, {**AGGREGATION_CONF, "spark.sql.shuffle.partitions": str(num_tasks)}
    ):
        tables = [run_pass(index) for index in range(PASSES)]
    workspace.drop(frequent)
    return tables


def _find_frequent_shingles(shingles: DataFrame, rank: Column) -> DataFrame:
    """Return each frequent shingle's `rank` and number of `parts`. Shingles missed here are aggregated unsalted."""
    sample = shingles.filter(F.col("handle") % SAMPLED_LINES == 0)
    counts = sample.groupBy("run").agg((F.count("*") * SAMPLED_LINES).alias("count"))
    top = (
        counts.filter(F.col("count") > POSTINGS_PER_PART)
        .orderBy(F.desc("count"), "run")
        .limit(MAX_FREQUENT_SHINGLES)
    )
    return top.select(
        "run",
        *alias_columns(rank=rank, parts=F.ceil(F.col("count") / POSTINGS_PER_PART)),
    )


def _build_posting_lists(buckets: DataFrame) -> DataFrame:
    """Return the posting list (`holders`) of each shingle that repeats in the sorted `entries` or has a `rank`.

    The end of each list is found by binary search.
    """
    entries = buckets.selectExpr(
        "rank", "entries", "posexplode(entries) AS (first, entry)"
    )
    is_first = f"first = 0 OR get(entries, first - 1) < (entry & {~HANDLE_MASK})"
    is_shared = (
        f"get(entries, first + 1) <= (entry | {HANDLE_MASK}) OR rank IS NOT NULL"
    )
    cols = ["rank", "entries", "first"]
    spans = (
        entries.filter(is_shared)
        .filter(is_first)
        .selectExpr(*cols, f"entry | {HANDLE_MASK} AS top", "first AS last")
    )
    for bit in reversed(range(ARRAY_BITS)):
        probe = f"last + {2**bit}"
        spans = spans.selectExpr(
            *cols, "top", f"IF(get(entries, {probe}) <= top, {probe}, last) AS last"
        )
    # The generator keeps the full array out of the projection with the lambda, which doesn't support codegen.
    slices = spans.selectExpr(
        "rank", "explode(array(slice(entries, first + 1, last - first + 1))) AS own"
    )
    return slices.selectExpr(
        "rank", f"transform(own, entry -> entry & {HANDLE_MASK}) AS holders"
    )
