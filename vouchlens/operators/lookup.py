"""Joins from a large, skewed table to its lookup tables.

Only size-bounded Bloom filters get a broadcast hint. Spark broadcasts a side when it is under the session's
threshold, and otherwise shuffles both and lets adaptive query execution split skewed partitions.

Spark only splits a partition if both sides come directly from a shuffle and nothing downstream relies on
the join's partitioning. A plain join to a table that was just aggregated by the same key meets neither
condition, and leaves a hot key in one task. A null-safe join to a side without null keys returns the
same rows but partitions by a derived key, which no aggregation shares.

Two consecutive joins on the same key do share that partitioning. If the key can be hot, combine their right sides first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchlens.functions.text import NULL_TEXT, column, quoted

# One or more shared column names, or a mapping from left column names to right column names.
JoinKeys = str | Sequence[str] | Mapping[str, str]

# Number of salts used to distribute rows with a missing or hot key across tasks.
NUM_SALTS = 64

# Session setting for the target rows per task for a single key, and the maximum number of hot keys salted per lookup.
ROWS_PER_SALT_SETTING = "spark.vouchlens.sliceRows"
DEFAULT_ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 256

# Hot key detection first counts rows per hash bucket. Only a bucket above the row threshold can contain a hot key.
NUM_KEY_BUCKETS = 4096

# Maximum Bloom filter size in longs, enough for about five million keys. More keys raise the false positive rate.
BLOOM_FILTER_WORDS = 2**19


def lookup(
    left: DataFrame, right: DataFrame, on: JoinKeys, spread_by: str | None = None
) -> DataFrame:
    """Left join the right side's non-key columns, with nulls for unmatched rows.

    Null keys never match, and duplicate keys on the right duplicate the left row.

    If a string key is often missing, pass the left side's id column as `spread_by`. Rows with a null key or the
    placeholder `null` are then salted across tasks up front, even below the size at which Spark would
    split a skewed partition.
    """
    if spread_by is None:
        return _join(left, right, on, "left")
    [(left_key, right_key)] = _normalise_join_keys(on).items()
    salted_left = left.selectExpr(
        "*", f"{_salt_if_missing(left_key, spread_by)} AS _salt"
    )
    return _join(
        salted_left,
        _replicate_across_salts(right, right_key),
        {left_key: right_key, "_salt": "_salt"},
        "left",
    ).drop("_salt")


def salted_lookup(
    left: DataFrame, right: DataFrame, on: JoinKeys, spread_by: str
) -> DataFrame:
    """Like `lookup` on a single string key, but also handle skew on the right side, which Spark can't split itself.

    Right rows with the most frequent keys are salted, and matching left rows are replicated to every non-empty
    salt. Any key outside the top `MAX_HOT_KEYS` holds under 0.4% of the rows and is not split.
    """
    if _will_be_broadcast(right):
        return lookup(left, right, on, spread_by)
    [(left_key, right_key)] = _normalise_join_keys(on).items()
    salted_sides = _salt_hot_keys(left, right, left_key, right_key, spread_by)
    return _join(*salted_sides, {left_key: right_key, "_salt": "_salt"}, "left").drop(
        "_salt"
    )


def lookup_unique_and_salted(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    unique: DataFrame,
    unique_on: JoinKeys,
    gather_by: str,
) -> DataFrame:
    """Combine a `lookup` in `unique` (one row per key) with a `salted_lookup` in `right`. Key types must match.

    Of the two lookups, only the join with `right` shuffles full left rows. A row with a key for `unique` adds a narrow
    probe row to that same join, and the probe's values are copied back in a shuffle by `gather_by`. This saves a shuffle
    of the left rows if a join on `gather_by` follows. `gather_by` may contain duplicates, but should have no hot keys.
    """
    if _will_be_broadcast(right) or _will_be_broadcast(unique):
        return salted_lookup(
            lookup(left, unique, unique_on, gather_by), right, on, gather_by
        )
    [(left_key, right_key)], [(probe_key, unique_key)] = (
        _normalise_join_keys(on).items(),
        _normalise_join_keys(unique_on).items(),
    )
    lookup_cols = unique.drop(unique_key).columns
    output_cols = [*left.columns, *lookup_cols, *right.drop(right_key).columns]
    left, right = _salt_hot_keys(left, right, left_key, right_key, gather_by)

    # Negative salts prevent collisions between the keys of the two lookup tables.
    salt = f"-1 - {_salt_if_missing(probe_key, gather_by)}"
    probe_exprs = {
        gather_by: quoted(gather_by),
        probe_key: quoted(probe_key),
        left_key: quoted(probe_key),
        "_salt": salt,
    }
    with_probes = left.selectExpr(
        "*",
        f"explode(IF({quoted(probe_key)} IS NULL, array(false), array(false, true))) AS _errand",
    )
    select_exprs = [
        f"IF(_errand, {probe_exprs.get(name, 'NULL')}, {quoted(name)}) AS {quoted(name)}"
        for name in left.columns
    ]
    salted_unique = (
        _replicate_across_salts(unique, unique_key)
        .withColumn("_salt", -1 - F.col("_salt"))
        .withColumnRenamed(unique_key, right_key)
    )
    combined_right = right.unionByName(salted_unique, allowMissingColumns=True)
    joined = _join(
        with_probes.selectExpr("_errand", *select_exprs),
        combined_right,
        {left_key: right_key, "_salt": "_salt"},
        "left",
    )

    same_key_window = (
        Window.partitionBy(column(gather_by))
        .orderBy(column(probe_key))
        .rangeBetween(0, 0)
    )
    enriched = joined.withColumns(
        {
            name: F.first(column(name), ignorenulls=True).over(same_key_window)
            for name in lookup_cols
        }
    )
    return enriched.filter("NOT _errand").selectExpr(*map(quoted, output_cols))


def _salt_if_missing(key: str, spread_by: str) -> str:
    return f"IF(coalesce({quoted(key)} = '{NULL_TEXT}', true), pmod(hash({quoted(spread_by)}), {NUM_SALTS}), 0)"


def _replicate_across_salts(right: DataFrame, key: str) -> DataFrame:
    salts = f"IF({quoted(key)} = '{NULL_TEXT}', sequence(0, {NUM_SALTS - 1}), array(0))"
    return right.selectExpr("*", f"explode({salts}) AS _salt")


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Return both sides with the `_salt` column that `salted_lookup` joins on."""
    salt = F.pmod(F.hash(*map(column, right.columns)), F.lit(NUM_SALTS))
    # Keys are counted by hash. Colliding keys are salted together, which doesn't affect the result.
    key_hash = F.xxhash64(column(right_key))
    non_null_right = right.filter(column(right_key).isNotNull())
    key_bucket = F.pmod(key_hash, F.lit(NUM_KEY_BUCKETS))
    hot_buckets = (
        non_null_right.groupBy(key_bucket.alias("key_class"))
        .count()
        .filter(F.col("count") > get_rows_per_salt(right))
    )
    candidates = non_null_right.filter(
        F.array_contains(
            hot_buckets.agg(F.collect_list("key_class")).scalar(), key_bucket
        )
    )
    key_salts = candidates.select(key_hash.alias("digest"), salt.alias("salt"))
    key_stats = key_salts.groupBy("digest").agg(
        F.count("*").alias("rows"), F.expr("bit_or(shiftleft(1L, salt)) AS salts")
    )
    hot_keys = (
        key_stats.filter(F.col("rows") > get_rows_per_salt(right))
        .orderBy(F.desc("rows"), "digest")
        .limit(MAX_HOT_KEYS)
    )
    salt_masks = hot_keys.agg(
        F.map_from_entries(F.collect_list(F.struct("digest", "salts")))
    ).scalar()

    used_salts = F.filter(
        F.lit(list(range(NUM_SALTS))), lambda salt_id: F.getbit("_salts", salt_id) == 1
    )
    is_missing_key = F.coalesce(column(left_key) == NULL_TEXT, F.lit(True))
    default_left_salt = F.when(
        is_missing_key, F.pmod(F.hash(column(spread_by)), F.lit(NUM_SALTS))
    ).otherwise(0)
    left = left.withColumn(
        "_salts", F.try_element_at(salt_masks, F.xxhash64(column(left_key)))
    )
    left = left.withColumn(
        "_salt",
        F.explode(
            F.when(F.isnull("_salts"), F.array(default_left_salt)).otherwise(used_salts)
        ),
    )
    default_right_salts = F.when(
        column(right_key) == NULL_TEXT, F.lit(list(range(NUM_SALTS)))
    ).otherwise(F.lit([0]))
    is_hot = F.isnotnull(F.try_element_at(salt_masks, key_hash))
    right = right.withColumn(
        "_salt", F.when(is_hot, F.array(salt)).otherwise(default_right_salts)
    )
    return left.drop("_salts"), right.withColumn("_salt", F.explode("_salt"))


def get_rows_per_salt(df: DataFrame) -> int:
    """Return the value of `ROWS_PER_SALT_SETTING` in the DataFrame's session."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )


def matched(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Like `lookup`, but drop unmatched left rows (inner join)."""
    return _join(left, right, on, "inner")


def having_match(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the left rows whose key exists on the right (left semi join)."""
    return _join(left, _distinct_keys(right, on), on, "left_semi")


def lacking_match(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the left rows whose key is null or doesn't exist on the right (left anti join)."""
    return _join(left, _distinct_keys(right, on), on, "left_anti")


def flag_match(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    flag_col: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Return each left row once, with a boolean `flag_col` indicating whether its key exists on the right."""
    flagged_keys = _distinct_keys(right, on).withColumn(flag_col, F.lit(True))
    return lookup(left, flagged_keys, on, spread_by).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def prefilter_by_keys(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Filter the left side to keys that exist on the right, without shuffling it. A few false positives may remain.

    The keys must have the same types on both sides.
    """
    if _will_be_broadcast(_distinct_keys(right, on)):
        return having_match(left, right, on)
    return apply_bloom_filter(left, right, on)


def transform_matching_rows(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute `transform(left)`, where `transform` is a join that only changes rows whose key exists on the right.

    Nearly all unmatched rows bypass the join, so they are scanned twice but not shuffled.
    """
    if _will_be_broadcast(left) or _will_be_broadcast(right):
        return transform(left)
    return transform(apply_bloom_filter(left, right, on)).unionByName(
        apply_bloom_filter(left, right, on, "left_anti")
    )


def apply_bloom_filter(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "left_semi",
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return the left rows that pass a Bloom filter of the right side's keys, or with `left_anti` those that fail it.

    Each key sets three bits in one of `words` longs, which bounds the broadcast size.
    """

    def get_word_and_mask(key_cols: Sequence[str]) -> tuple[Column, Column]:
        key_hash = f"xxhash64({', '.join(map(quoted, key_cols))})"
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
        return F.expr(f"pmod(shiftright({key_hash}, 18), {words})"), F.expr(mask)

    (left_word, left_mask), (right_word, right_mask) = map(
        get_word_and_mask, zip(*_normalise_join_keys(on).items())
    )
    bloom_filter = right.groupBy(right_word.alias("_filter_word")).agg(
        F.bit_or(right_mask).alias("_filter_bits")
    )
    might_contain = (left_word == F.col("_filter_word")) & (
        left_mask.bitwiseAND(F.col("_filter_bits")) == left_mask
    )
    return left.join(F.broadcast(bloom_filter), might_contain, how)


def _will_be_broadcast(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        estimated_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _normalise_join_keys(on: JoinKeys) -> Mapping[str, str]:
    if isinstance(on, Mapping):
        return on
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def _distinct_keys(right: DataFrame, on: JoinKeys) -> DataFrame:
    return right.select(*_normalise_join_keys(on).values()).distinct()


def _join(left: DataFrame, right: DataFrame, on: JoinKeys, how: str) -> DataFrame:
    join_keys = _normalise_join_keys(on)
    key_aliases = {
        name: f"_vouchlens_key_{index}" for index, name in enumerate(join_keys.values())
    }
    # Spark pushes the null checks below the join on each side whose unmatched rows aren't preserved.
    join_condition = " AND ".join(
        f"{quoted(left_key)} <=> {key_aliases[right_key]} AND {key_aliases[right_key]} IS NOT NULL AND {quoted(left_key)} IS NOT NULL"
        for left_key, right_key in join_keys.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())
