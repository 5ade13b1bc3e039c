from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from vouchlens.llm.corpus import steps
from vouchlens.llm.shared_runs import (
    AGGREGATION_CONF,
    POSTINGS_PER_PART,
    find_shared_shingles,
)


def test_posting_lists_are_complete_and_split_for_frequent_shingles(session_with):
    spark = session_with({"spark.sql.files.maxPartitionBytes": "1g"})
    rng = random.Random(4)
    sizes = [*[1] * 50, *[2] * 50, *range(3, 20), 255, 256, 257]
    posting_lists = {
        rng.getrandbits(64) - 2**63: sorted(rng.choices(range(1, 6), k=size))
        for size in sizes
    }
    rare_df = spark.createDataFrame(
        [
            (shingle, handle)
            for shingle, handles in posting_lists.items()
            for handle in handles
        ],
        "run long, handle long",
    )
    frequent_df = spark.range(3 * POSTINGS_PER_PART).selectExpr(
        "7L AS run", "id AS handle"
    )
    with steps(spark) as workspace:
        tables = find_shared_shingles(
            workspace,
            rare_df.union(frequent_df),
            sum(sizes) + 3 * POSTINGS_PER_PART,
            F.col("run"),
        )
        results = [row for table in tables for row in table.frame.collect()]

    frequent_parts = [row.holders for row in results if row.rank == 7]
    rare_rows = [row for row in results if row.rank != 7]
    assert list(map(len, frequent_parts)) == [POSTINGS_PER_PART] * 3 and sorted(
        sum(frequent_parts, [])
    ) == list(range(3 * POSTINGS_PER_PART))
    expected = Counter(
        tuple(handles) for handles in posting_lists.values() if len(handles) > 1
    )
    assert (
        Counter(tuple(row.holders) for row in rare_rows for _ in range(row.runs))
        == expected
    )
    assert len({row.rank for row in rare_rows}) == len(expected)
    assert [spark.conf.get(name, None) for name in AGGREGATION_CONF] == [
        "1g",
        None,
        None,
        None,
    ]
