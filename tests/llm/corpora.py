"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ren tu sha vek dor ni pa zu eth gor bli an os wy".split()

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "score",
    "KEPT",
    "node",
    "label",
    "spans",
    "size",
    "language",
    "count",
    "a.b",
    "pos",
    "col",
)

# Covers null, empty, blank and non-alphabetic text, null and duplicate IDs, and an exact duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (9004, "12 34 ?!"),
    (None, "a row without any id at all"),
    (None, None),
    (9005, "one of two texts under the same id"),
    (9005, "Another, with ünïcödé, 漢字, 🙂 and a NUL \x00 in it"),
    (9006, "this very row was delivered twice"),
    (9006, "this very row was delivered twice"),
]


def words(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, num_words, syllables))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return `text` with `num_replacements` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = "x" + words(rng, 1)[0]
    return " ".join(tokens)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with `doc_id`, `text` and any extra columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **extra_columns})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def components_by_node(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
