"""Tests comparing graph algorithms and network queries with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from unittest import mock

import pytest

from tests import tables
from tests.comparison import rows_by_key, sorted_rows, sql_records
from vouchlens.operators.frames import literal_rows
from vouchlens.operators.graph import (
    components,
    connected_components,
    strong_components,
)
from vouchlens.plans import network
from vouchlens.sources.schema import REFERRALS


def reachable(edges) -> dict[str, set[str]]:
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    reachable_from = {}
    for node in {endpoint for edge in edges for endpoint in edge}:
        visited, frontier = {node}, {node}
        while frontier:
            frontier = (
                set().union(*(successors[current] for current in frontier)) - visited
            )
            visited |= frontier
        reachable_from[node] = visited
    return reachable_from


def strongly_connected_groups(edges) -> dict[str, set[str]]:
    reachable_from = reachable(edges)
    groups = {
        node: {target for target in targets if node in reachable_from[target]}
        for node, targets in reachable_from.items()
    }
    return {node: group for node, group in groups.items() if len(group) > 1}


def component_rows(edges) -> list[tuple]:
    return sorted(
        (node, min(group), len(group))
        for node, group in strongly_connected_groups(edges).items()
    )


def symmetrize_edges(edges) -> list[tuple]:
    return [*edges, *((target, source) for source, target in edges)]


def find_root(parents: dict, node: str) -> tuple:
    for depth in range(1, len(parents) + 1):
        node = parents[node]
        if node not in parents:
            return node, depth
    return None, None


def path(prefix: str, length: int, closed: bool = False) -> list[tuple]:
    return [
        (
            f"{prefix}{n:04}",
            f"{prefix}{(n + 1) % (length if closed else length + 1):04}",
        )
        for n in range(length)
    ]


def create_edges_df(spark, edges):
    return literal_rows(spark, edges, "src string, dst string")


def edge_case_graph() -> list[tuple]:
    """Build a graph with a long path, a long cycle, chained cycles, a hub, self-loops, duplicates and sparse random edges."""
    rng = random.Random(5)
    random_edges = [
        (f"t{rng.randrange(80)}", f"t{rng.randrange(80)}") for _ in range(110)
    ]
    chained_cycles = [
        edge
        for n in range(6)
        for edge in [*path(f"r{n}-", 3, closed=True), (f"r{n}-0000", f"r{n + 1}-0001")]
    ]
    hub_edges = [("hub", f"h{n}") for n in range(100)] + [("h7", "hub")] * 2
    return [
        *path("p", 150),
        *path("c", 200, closed=True),
        *chained_cycles,
        *hub_edges,
        *random_edges,
        ("self", "self"),
    ]


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def referrals_between_distinct_users(data_dir) -> list[dict]:
    rows = sql_records("typed_referrals", data_dir)
    return [
        row
        for row in rows
        if row["referrer_id"] and row["referee_id"] not in (None, row["referrer_id"])
    ]


def test_connected_components(spark):
    edges = edge_case_graph()
    assert sorted_rows(
        connected_components(create_edges_df(spark, edges))
    ) == component_rows(symmetrize_edges(edges))


def test_strong_components(spark):
    edges = edge_case_graph()
    assert sorted_rows(
        strong_components(create_edges_df(spark, edges))
    ) == component_rows(edges)


def test_pruning_long_chains_preserves_strong_components(spark):
    edges = []
    for n in range(30):
        edges += [
            *path(f"in{n}-", 40),
            *path(f"circle{n}-", 2 + n % 3, closed=True),
            *path(f"out{n}-", 40),
        ]
        edges += [
            (f"in{n}-0040", f"circle{n}-0000"),
            (f"circle{n}-0001", f"out{n}-0000"),
        ]
    with mock.patch.object(
        components, "_without_tails", wraps=components._without_tails
    ) as prune_spy:
        assert sorted_rows(
            strong_components(create_edges_df(spark, edges))
        ) == component_rows(edges)
    assert prune_spy.called


def test_referrer_rings(spark, data_dir):
    referrals = [
        row for row in sql_records("typed_referrals", data_dir) if row["referrer_id"]
    ]
    edges = {
        (left["referrer_id"], right["referrer_id"])
        for left in referrals
        for right in referrals
        if any(
            left[column] and left[column] == right[column]
            for column in ("transaction_id", "referee_phone")
        )
    }
    assert sorted_rows(network.referrer_rings(spark, data_dir)) == sorted(
        (
            member,
            min(ring),
            len(ring),
            sum(row["referrer_id"] in ring for row in referrals),
        )
        for member, ring in strongly_connected_groups(edges).items()
    )


def test_communities_separate_rings_linked_by_placeholder_phone_and_bulk_account(
    spark, tmp_path
):
    rows = []
    for ring in range(12):
        for index in range(4):
            member = f"ring{ring}-{index}"
            neighbour = f"ring{ring}-{(index + 1) % 4}"
            rows += [
                tables.referral(
                    f"{member}a", referrer_id=member, referee_phone=f"phone-of-{ring}"
                ),
                tables.referral(
                    f"{member}b",
                    referrer_id=member,
                    transaction_id=f"payment-of-{ring}",
                ),
                tables.referral(f"{member}c", referrer_id=member, referee_id=neighbour),
                tables.referral(f"{member}d", referrer_id=member, referee_phone="0000"),
                tables.referral(
                    f"{member}e", referrer_id="bulk", referee_id=f"guest-{member}d"
                ),
            ]
    rows += [tables.referral(f"bulk{n}", referrer_id="bulk") for n in range(200)]
    data_dir = tables.write_tables(tmp_path, {REFERRALS: rows})
    assert {
        row.ring_size for row in network.referrer_rings(spark, data_dir).collect()
    } == {48}

    nodes = rows_by_key(network.referral_communities(spark, data_dir), "node_id")
    for ring in range(12):
        node_ids = [
            *(f"ring{ring}-{index}" for index in range(4)),
            f"phone-of-{ring}",
            f"guest-ring{ring}-0a",
        ]
        assert len({nodes[node_id]["community_id"] for node_id in node_ids}) == 1
        assert nodes[node_ids[0]]["member_count"] == 4
    assert nodes["bulk"]["member_count"] == 1
    assert (nodes["0000"]["shared_by"], nodes["0000"]["bridged_communities"]) == (
        48,
        12,
    )


def test_each_ring_forms_one_community_regardless_of_size(spark, tmp_path):
    ring_sizes = {
        "a": 4,
        "b": 5,
        "c": 9,
        "d": 12,
        "e": 30,
        **{f"loner{n}": 1 for n in range(10)},
    }
    rows = [tables.referral(f"bulk{n}", referrer_id="bulk") for n in range(500)]
    for ring, size in ring_sizes.items():
        shared_fields = {
            "transaction_id": ring,
            **({"referee_phone": ring, "referee_id": ring} if size > 5 else {}),
        }
        for member in (f"{ring}-{index}" for index in range(size)):
            rows += [
                tables.referral(f"{member}a", referrer_id=member, **shared_fields),
                tables.referral(f"{member}b", referrer_id=member, referee_phone="0000"),
                tables.referral(
                    f"{member}c", referrer_id="bulk", referee_id=f"guest-{member}b"
                ),
            ]
    nodes_df = network.referral_communities(
        spark, tables.write_tables(tmp_path, {REFERRALS: rows})
    )
    members = nodes_df.filter("node_type = 'member'").collect()
    member_counts = Counter(
        (row.node_id.partition("-")[0], row.community_id, row.member_count)
        for row in members
    )
    assert sorted(
        (ring, size, count) for (ring, _, size), count in member_counts.items()
    ) == sorted((ring, size, size) for ring, size in {**ring_sizes, "bulk": 1}.items())


def test_communities_assign_every_node_once_and_are_deterministic(
    spark, session_with, odd_dir
):
    referrals = sql_records("typed_referrals", odd_dir)
    id_columns = {
        "member": "referrer_id",
        "referee": "referee_id",
        "phone": "referee_phone",
        "payment": "transaction_id",
    }
    ids_by_type = {
        node_type: {row[column] for row in referrals} - {None}
        for node_type, column in id_columns.items()
    }
    ids_by_type["referee"] -= ids_by_type["member"]
    result = sorted_rows(network.referral_communities(spark, odd_dir))
    assert [row[:2] for row in result] == sorted(
        (node_type, node_id)
        for node_type in ids_by_type
        for node_id in ids_by_type[node_type]
    )
    assert result == sorted_rows(
        network.referral_communities(
            session_with({"spark.sql.shuffle.partitions": 3}), odd_dir
        )
    )
