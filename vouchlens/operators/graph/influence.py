"""Influence propagation along graph edges, damped at each hop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.operators.frames import alias_columns, union_all
from vouchlens.operators.lookup import matched
from vouchlens.sources.scratch import Workspace, materialize

# Iterations between checkpoints. Higher values make plans slow to optimize; lower values cost more writes.
_CHECKPOINT_INTERVAL = 6


def accumulate_influence(
    edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Return `node`, `in_degree` and `influence` for every node with an incoming edge.

    Every node starts at 1. In each iteration, every `src` splits its influence equally among its distinct `dst`
    nodes, and a node's new influence is 1 plus `damping` times the sum of its incoming contributions.

    One-hop and two-hop contributions are constant, so they are computed once. Only longer paths are iterated,
    using the edges whose `src` has an incoming edge, which are usually a small fraction of the graph.
    """
    if iterations < 2:
        raise ValueError("At least two iterations are needed.")
    distinct_edges = edges.select("src", "dst").distinct()
    weights = distinct_edges.groupBy("src").agg((damping / F.count("*")).alias("share"))
    with Workspace(edges.sparkSession) as workspace:
        weighted_edges = workspace.store(matched(distinct_edges, weights, "src")).frame
        edges_by_dst = weighted_edges.groupBy(F.col("dst").alias("node"))
        direct = materialize(
            edges_by_dst.agg(
                *alias_columns(in_degree=F.count("*"), gain=F.sum("share"))
            )
        ).frame
        propagation_edges = workspace.store(
            matched(weighted_edges, direct.drop("in_degree"), {"src": "node"})
        ).frame
        indirect = _compute_indirect_influence(
            workspace, propagation_edges, iterations - 2
        )
    totals = alias_columns(in_degree=F.sum("in_degree"), influence=1 + F.sum("gain"))
    return union_all([direct, indirect]).groupBy("node").agg(*totals)


def _compute_indirect_influence(
    workspace: Workspace, propagation_edges: DataFrame, iterations: int
) -> DataFrame:
    """Sum each node's contributions over two or more hops. Each edge has its `share` and its source's direct `gain`."""
    contribution_exprs = ("dst AS node", "share * gain AS gain")
    two_hop_gains = propagation_edges.selectExpr(*contribution_exprs)
    weighted_edges = propagation_edges.drop("gain")
    checkpoint = workspace.store(
        two_hop_gains.groupBy("node").agg(F.sum("gain").alias("gain"))
    )
    for completed in range(0, iterations, _CHECKPOINT_INTERVAL):
        gains = checkpoint.frame
        for _ in range(min(_CHECKPOINT_INTERVAL, iterations - completed)):
            propagated_gains = matched(
                weighted_edges, gains, {"src": "node"}
            ).selectExpr(*contribution_exprs)
            gains = (
                two_hop_gains.union(propagated_gains)
                .groupBy("node")
                .agg(F.sum("gain").alias("gain"))
            )
        checkpoint = workspace.store(gains, replacing=checkpoint)
    return workspace.keep(checkpoint)
