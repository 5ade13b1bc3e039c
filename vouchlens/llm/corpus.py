"""Helpers for keying documents, joining results back to them, and processing text in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vouchlens.operators.lookup import apply_bloom_filter, lookup
from vouchlens.session import default_settings
from vouchlens.sources.filesystem import join
from vouchlens.sources.scratch import MaterializedTable, Workspace

# These stay set because results are evaluated lazily. They limit memory use and avoid sorts without affecting results.
SESSION_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# A step's shuffle files are no longer needed once its output is materialized.
STEP_DEFAULTS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Bloom filters use 16 bits per key, capped at this many 64-bit words. The cap only raises the false positive rate.
MAX_FILTER_WORDS = 2**21

# One output batch: an Arrow array, a numpy array or a list for each column.
Columns = Sequence[object]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build the document key from the id and text hash. It is never null and sorts by id, null ids first."""
    return F.struct(
        F.col("doc_id").alias("id"), F.xxhash64(text_or_empty()).alias("digest")
    )


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each row's document key as `doc`, along with its `text`."""
    return documents.select(document_key().alias("doc"), text_or_empty().alias("text"))


def attach(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which must have at most one row per `doc`. Unmatched documents get nulls."""
    join_key = unused_column_name(documents, "doc")
    keyed_df = documents.withColumn(join_key, document_key()).drop(
        *results.drop("doc").columns
    )
    return lookup(keyed_df, results, {join_key: "doc"}).drop(join_key)


def bloom_prefilter(
    df: DataFrame,
    key_table: MaterializedTable,
    key: str,
    max_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Keep rows whose `key` is in `key_table`, plus some false positives, so a later join shuffles less data.

    The Bloom filter sets three bits of one word per key, and its broadcast size has a fixed upper bound.
    """
    return apply_bloom_filter(
        df, key_table.frame, key, words=min(key_table.rows // 4 + 1, max_words)
    )


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def column_type(df: DataFrame, col_name: str) -> str:
    return df.schema[col_name].dataType.simpleString()


def estimate_num_partitions(df: DataFrame, size: Column, target_size: int) -> int:
    """Return the number of partitions needed for `size` to sum to about `target_size` in each."""
    return (df.agg(F.sum(size)).first()[0] or 0) // target_size + 1


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply `SESSION_DEFAULTS` without overriding values already set on the session."""
    for name, value in SESSION_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def steps(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace in the shared directory, cleaning up each step's shuffle files once it is materialized."""
    apply_session_defaults(spark)
    # Input splits are based on file size, so stronger compression would put more text into each task.
    with default_settings(spark, STEP_DEFAULTS), Workspace(
        spark, options={}
    ) as workspace:
        yield workspace


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that tasks can use to convert columns into a record batch with the given schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
            for values, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of record batches."""
    apply_session_defaults(df.sparkSession)
    build_batch = make_batch_builder(schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each record batch to produce the columns of an output batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    groups: GroupedData | PandasCogroupedOps, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group's table or each cogroup's pair of tables. The caller must limit the group size."""
    build_batch = make_batch_builder(schema)
    if isinstance(groups, GroupedData):
        return groups.applyInArrow(
            lambda table: pa.table(build_batch(func(table))), schema
        )
    return groups.applyInArrow(
        lambda left, right: pa.table(build_batch(func(left, right))), schema
    )


def with_text_features(
    documents: DataFrame, func: Callable[[str], tuple], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to each text independently, without a shuffle."""
    apply_session_defaults(documents.sparkSession)
    feature_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(feature_schema))

    def compute_features(texts):
        return pa.array([func(text) for text in texts.to_pylist()], row_type)

    features = F.arrow_udf(compute_features, feature_schema)(text_or_empty())
    # Wrap the UDF in a generator so it is evaluated once, however many of its fields are selected or filtered on.
    return documents.drop(*feature_schema.names).select(
        "*", F.inline(F.array(features))
    )
