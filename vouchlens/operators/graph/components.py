"""Connected and strongly connected components, exact for paths of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.operators.frames import explode_rows, alias_columns, union_all
from vouchlens.operators.graph.ancestry import trace_roots
from vouchlens.operators.lookup import having_match, lacking_match, lookup, matched
from vouchlens.sources.scratch import MaterializedTable, Workspace, materialize

# Once a graph has at most this many edges, its tables are written as a single file instead of one per partition.
SMALL_GRAPH_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `component` (its smallest node) and `size` for components of two or more nodes.

    Edges are treated as undirected.
    """
    with Workspace(edges.sparkSession) as workspace:
        return _name_components(
            label_components(workspace, workspace.store(_to_simple_graph(edges)))
        )


def label_components(workspace: Workspace, edges: MaterializedTable) -> DataFrame:
    """Return each `node` with its component's representative node as `label`. The result is stored in the workspace.

    Each iteration contracts the graph: every node is relabelled with the lowest-ranked of itself and its
    neighbours, and self-loops are dropped. The first iterations share a seed, which collapses any star or clique.
    Later iterations each use a new seed, so even a long path halves per iteration.
    """
    remaining, label_maps = edges, []
    while remaining.rows:
        seed = max(len(label_maps) - 2, 0)
        min_rank = F.min(F.least(_rank("src", seed), _rank("dst", seed)))
        label_map = (
            _add_reverse_edges(remaining.frame)
            .groupBy(F.col("src").alias("node"))
            .agg(min_rank["node"].alias("label"))
        )
        label_maps.append(workspace.store(_repartition_if_small(label_map, remaining)))
        relabelled = _join_endpoint_labels(
            remaining.frame, label_maps[-1].frame
        ).selectExpr("src_label AS src", "dst_label AS dst")
        superseded = None if remaining is edges else remaining
        remaining = workspace.store(
            _repartition_if_small(_to_simple_graph(relabelled), remaining),
            replacing=superseded,
        )

    labels = label_maps.pop().frame if label_maps else _empty_labels(edges.frame)
    for label_map in reversed(label_maps):
        joined = lookup(
            label_map.frame,
            labels.withColumnRenamed("label", "later"),
            {"label": "node"},
        )
        labels = joined.selectExpr("node", "coalesce(later, label) AS label")
    return (
        workspace.store(_repartition_if_small(labels, edges)).frame
        if label_maps
        else labels
    )


def strong_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `component` (its smallest node) and `size` for strongly connected components of two or more nodes.

    Each node is labelled with the lowest-ranked node that reaches it and the lowest-ranked node that it reaches.
    If the labels match, that node's component is resolved. All members of any other component share both labels, so
    edges between differently labelled nodes are dropped and the remaining graph is processed again with new ranks.
    """
    with Workspace(edges.sparkSession) as workspace:
        remaining = _trim_edges(
            workspace,
            workspace.store(edges.filter("src != dst").select("src", "dst").distinct()),
        )
        resolved = [_empty_labels(edges)]
        while remaining.rows:
            reachability = _propagate_best_labels(
                workspace, remaining.frame, seed=len(resolved)
            )
            resolved.append(
                reachability.filter("upstream = downstream").selectExpr(
                    "node", "upstream AS label"
                )
            )
            unresolved = reachability.filter("upstream != downstream").selectExpr(
                "node", "(upstream, downstream) AS label"
            )
            internal_edges = (
                _join_endpoint_labels(remaining.frame, unresolved)
                .filter("src_label = dst_label")
                .select("src", "dst")
            )
            rows_before = remaining.rows
            remaining = _trim_edges(
                workspace, workspace.store(internal_edges, replacing=remaining)
            )
            if 2 * remaining.rows > rows_before:
                remaining = workspace.store(
                    _without_tails(remaining.frame), replacing=remaining
                )
        return _name_components(union_all(resolved))


def _trim_edges(workspace: Workspace, edges: MaterializedTable) -> MaterializedTable:
    """Drop edges that leave a source node or enter a sink node, repeating while a pass removes at least half."""
    while edges.rows:
        with_predecessor = having_match(edges.frame, edges.frame, {"src": "dst"})
        rows_before = edges.rows
        edges = workspace.store(
            having_match(with_predecessor, edges.frame, {"dst": "src"}), replacing=edges
        )
        if 2 * edges.rows > rows_before:
            break
    return edges


def _without_tails(edges: DataFrame) -> DataFrame:
    """Drop chains of in-degree-1 nodes that start at a source node. `_trim_edges` would need one pass per node."""
    in_degrees = edges.groupBy("dst").agg(
        *alias_columns(ways=F.count("*"), before=F.min("src"))
    )
    roots = trace_roots(
        in_degrees.filter("ways = 1").selectExpr("dst AS src", "before AS dst")
    )
    tail_nodes = lacking_match(roots.filter("root IS NOT NULL"), edges, {"root": "dst"})
    return lacking_match(edges, tail_nodes, {"dst": "node"})


def _propagate_best_labels(
    workspace: Workspace, edges: DataFrame, seed: int
) -> DataFrame:
    """Return the lowest-ranked nodes `upstream` and `downstream` of each `node`, including the node itself.

    Labels propagate in both directions at once. Each node reads the labels of its neighbours and of the node that
    is its current label (pointer jumping), so long paths don't need one iteration per edge.
    """
    bidirectional_edges = _add_reverse_edges(edges)
    nodes = bidirectional_edges.select(
        F.col("src").alias("node"), F.explode(F.lit([True, False])).alias("is_forward")
    )
    self_labels = nodes.withColumn("label", _rank("node", seed))
    neighbour_labels = bidirectional_edges.select(
        F.col("dst").alias("node"), "is_forward", _rank("src", seed).alias("label")
    )
    state = workspace.store(
        union_all([self_labels, neighbour_labels])
        .groupBy("node", "is_forward")
        .agg(F.min("label").alias("label"))
    )
    while state.metrics.get("changed", True):
        labels = state.frame.select("node", "is_forward", "label")
        shortcut_edges = labels.selectExpr(
            "label.node AS src", "node AS dst", "is_forward"
        )
        messages = matched(
            union_all([bidirectional_edges, shortcut_edges]),
            labels,
            {"src": "node", "is_forward": "is_forward"},
        )
        candidates = union_all(
            [
                messages.selectExpr("dst AS node", "is_forward", "label"),
                labels.withColumn("held", F.col("label")),
            ]
        )
        updated_labels = candidates.groupBy("node", "is_forward").agg(
            *alias_columns(
                label=F.min("label"), is_changed=F.min("label") != F.min("held")
            )
        )
        state = workspace.store(
            updated_labels, replacing=state, changed=F.count_if("is_changed")
        )
    return state.frame.groupBy("node").agg(
        F.expr("min(label.node) FILTER (WHERE is_forward) AS upstream"),
        F.expr("min(label.node) FILTER (WHERE NOT is_forward) AS downstream"),
    )


def _rank(node: str, seed: int) -> Column:
    """Return a deterministic pseudorandom sort key for nodes, with no ties."""
    return F.struct(
        F.xxhash64(node, F.lit(seed)).alias("draw"), F.col(node).alias("node")
    )


def _repartition_if_small(frame: DataFrame, edges: MaterializedTable) -> DataFrame:
    # Coalescing would compute all partitions in one task, which holds their memory until it finishes.
    return frame.repartition(1) if edges.rows <= SMALL_GRAPH_EDGES else frame


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    src, dst = F.col("src"), F.col("dst")
    return edges.select(
        explode_rows(
            [
                {"src": src, "dst": dst, "is_forward": F.lit(True)},
                {"src": dst, "dst": src, "is_forward": F.lit(False)},
            ]
        )
    )


def _join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `src_label` and `dst_label`, keeping only edges whose endpoints are both labelled."""
    for endpoint in ("src", "dst"):
        edges = matched(
            edges,
            labels.withColumnRenamed("label", f"{endpoint}_label"),
            {endpoint: "node"},
        )
    return edges


def _empty_labels(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("src AS node", "src AS label").filter("false")


def _name_components(labels: DataFrame) -> DataFrame:
    node_labels = materialize(labels).frame
    components = node_labels.groupBy("label").agg(
        *alias_columns(component=F.min("node"), size=F.count("*"))
    )
    return matched(node_labels, components.filter("size > 1"), "label").drop("label")
