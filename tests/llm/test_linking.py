from __future__ import annotations

from itertools import combinations

import pyarrow.parquet as pq
import pytest

from vouchlens.llm import linking
from vouchlens.llm.corpus import steps
from vouchlens.llm.linking import linked_groups


def test_materializes_one_copy_of_members_without_pivot_traits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "vouchlens.sources.scratch.scratch_root", lambda _: str(tmp_path)
    )
    members = spark.range(6).selectExpr(
        "0L AS bucket", "id AS node", "id % 2 AS traits", "6L AS company"
    )
    traits_column_counts = []

    def confirm(pairs):
        schemas = [
            str(pq.read_table(path).schema.remove_metadata())
            for path in tmp_path.iterdir()
        ]
        traits_column_counts.append("".join(schemas).count("traits"))
        return pairs

    with steps(spark) as workspace:
        labels = dict(
            linked_groups(
                workspace, members, lambda left, right: left == right, confirm
            ).collect()
        )
    assert labels[0] == labels[2] == labels[4] != labels[1] == labels[3] == labels[5]
    assert traits_column_counts == [1, 1]


def test_nodes_sharing_many_buckets_are_paired_once_without_losing_edges(
    spark, monkeypatch
):
    # Nodes below 40 share up to 20 nested buckets. Node 1 shares one with node 100, whose primary bucket is different.
    rows = [(bucket, node) for bucket in range(20) for node in range(40 - bucket)]
    rows += [(7, 100), *((50, node) for node in range(100, 160))]
    members = spark.createDataFrame(rows, "bucket long, node long").selectExpr(
        "*", "0 AS traits", "-node AS company"
    )
    original_pairs_across_groups = linking._pairs_across_groups
    candidate_pairs = []

    def pairs_across_groups_spy(*args):
        pairs = original_pairs_across_groups(*args)
        candidate_pairs.extend(pairs.filter("dst < 40").collect())
        return pairs

    def confirm(pairs):
        return pairs.filter("(src = 1 AND dst = 100) OR (src = 2 AND dst = 3)")

    monkeypatch.setattr(linking, "_pairs_across_groups", pairs_across_groups_spy)
    with steps(spark) as workspace:
        labels = dict(
            linked_groups(
                workspace, members, lambda left, right: left == right, confirm
            ).collect()
        )
    assert len(labels) == 4 and labels[1] == labels[100] != labels[2] == labels[3]
    assert len(candidate_pairs) == len(set(candidate_pairs)) == 39 * 38 // 2


def test_nodes_each_missing_from_one_shared_bucket_are_paired_once(spark):
    members = (
        spark.range(20 * 60)
        .selectExpr("id div 60 AS bucket", "id % 60 AS node")
        .filter("bucket != node % 3")
    )
    assigned_members = linking._with_primary_buckets(
        linking._filter_multi_component_buckets(
            members.selectExpr("*", "0 AS traits", "node AS label")
        )
    )
    candidate_pairs = linking._pairs_across_groups(
        assigned_members, lambda left, right: left == right
    ).collect()
    assert len(candidate_pairs) == len(set(candidate_pairs)) == 60 * 59 // 2


@pytest.mark.parametrize("size", [1000, 5000])
def test_large_bucket_partially_matching_its_pivot_merges_with_linear_pair_count(
    spark, size
):
    # The pivot (node 0) matches the even nodes, which match all the odd nodes. Node -1 matches only node 7.
    members = spark.range(-2, size).selectExpr(
        "0L AS bucket", "id AS node", "0 AS traits", "-abs(id) AS company"
    )
    pair_counts = []

    def confirm(pairs):
        pair_counts.append(pairs.count())
        return pairs.filter(
            "(src = 0 AND dst > 0 AND dst % 2 = 0) OR (src > 0 AND src % 2 != dst % 2) OR (src = -1 AND dst = 7)"
        )

    with steps(spark) as workspace:
        labels = linked_groups(
            workspace, members, lambda left, right: left == right, confirm
        ).collect()
    assert sorted(row.node for row in labels) == list(range(-1, size))
    assert len({row.label for row in labels}) == 1
    assert sum(pair_counts) < 30 * size


def test_nodes_sharing_a_primary_bucket_pair_with_all_others_in_a_sliced_secondary_bucket(
    spark, monkeypatch
):
    # Nodes below 40 have primary bucket 0, and half of them are also in bucket 1. Every third node is in component 0.
    monkeypatch.setattr(linking, "SLICE_MEMBERS", 4)
    buckets = [range(40), range(20, 50)]
    rows = [
        (bucket, node, 0, node if node % 3 else 0)
        for bucket, nodes in enumerate(buckets)
        for node in nodes
    ]
    members = spark.createDataFrame(
        rows, "bucket long, node long, traits int, label long"
    )
    assigned_members = linking._with_primary_buckets(
        linking._filter_multi_component_buckets(members)
    )
    candidate_pairs = linking._pairs_across_groups(
        assigned_members, lambda left, right: left == right
    ).collect()
    expected = {
        (a, b) for nodes in buckets for a, b in combinations(nodes, 2) if a % 3 or b % 3
    }
    assert sorted(map(tuple, candidate_pairs)) == sorted(expected)
