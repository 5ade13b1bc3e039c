"""Community detection on a bipartite graph of holders and the items they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.operators.frames import alias_columns, union_all
from vouchlens.operators.lookup import (
    transform_matching_rows,
    lacking_match,
    lookup,
    matched,
    prefilter_by_keys,
)
from vouchlens.sources.scratch import Workspace, materialize

# Weights are scaled to fixed-point integers so that results don't depend on summation order.
_WEIGHT_SCALE = 2**20


def bipartite_communities(
    edges: DataFrame, inertia: float, popular_factor: int = 10
) -> DataFrame:
    """Merge holders into communities, given distinct edges of `holder`, `item` and the holder's `mass` (at least 1).

    An edge is normally weighted by the number of other holders of its item. An item is popular if its degree exceeds
    `popular_factor` times the median item degree. Such an item may be a placeholder, so its edges get the reciprocal
    weight instead. However, if the holders sharing two popular items make up at least half of the rarer item's
    holders, the co-occurrence is significant and the pair is weighted like an ordinary item. Every weight is divided
    by the holder's mass, and no edge is dropped.

    At each level, every item that spans communities is assigned to the one with its highest edge weight. A community
    then merges into the target whose items it has the highest total weight to, provided that weight beats `inertia`
    times its own mass and the target proposes no merge itself. Communities therefore stay connected, and larger ones
    need more edges to merge. Unlike modularity optimization, this doesn't merge more as the rest of the graph grows.

    Returns `node`, `is_holder`, `label` and, for items, the `holder_count` and `label_count` of their neighbours.
    """
    edges = materialize(edges).frame
    with Workspace(edges.sparkSession) as workspace:
        # Most items have a single holder. They count towards the median, but their ids don't need to be stored.
        counts = (
            edges.groupBy("item")
            .count()
            .selectExpr("IF(count > 1, item, NULL) AS item", "count")
        )
        degrees = workspace.store(counts, median=F.median("count"))
        shared_items = workspace.keep(degrees).filter("count > 1")
        shared_edges = materialize(
            matched(
                prefilter_by_keys(edges, shared_items, "item"), shared_items, "item"
            )
        ).frame
        weighted = workspace.store(
            _add_edge_weights(
                shared_edges, popular_factor * (degrees.metrics["median"] or 0)
            )
        ).frame
        labels = _merge_communities(workspace, weighted, inertia)

    def add_labels(df: DataFrame) -> DataFrame:
        return lookup(df, labels, "holder").withColumn(
            "label", F.coalesce("label", "holder")
        )

    holders = add_labels(edges.select("holder").distinct()).selectExpr(
        "holder AS node", "true AS is_holder", "label"
    )
    items = (
        add_labels(shared_edges)
        .groupBy("item", "label")
        .agg(
            *alias_columns(
                weight=F.expr(f"sum(ceil({_WEIGHT_SCALE} / mass))"),
                holders=F.count("*"),
            )
        )
        .groupBy(*alias_columns(node=F.col("item"), is_holder=F.lit(False)))
        .agg(
            *alias_columns(
                label=_max_weight_label("label"),
                holder_count=F.sum("holders"),
                label_count=F.count("*"),
            )
        )
    )
    unshared = transform_matching_rows(
        edges, shared_items, "item", lambda df: lacking_match(df, shared_items, "item")
    )
    unshared_items = add_labels(unshared).selectExpr(
        "item AS node",
        "false AS is_holder",
        "label",
        "1L AS holder_count",
        "1L AS label_count",
    )
    return union_all([holders, items, unshared_items])


def _add_edge_weights(edges: DataFrame, popularity_threshold: float) -> DataFrame:
    """Add a `weight` to each edge based on its item's `count`. The output `item` is an array of one or two items."""
    is_popular = F.col("count") > popularity_threshold
    num_peers = F.col("count") - 1
    popular = edges.filter(is_popular)
    rarest = popular.groupBy("holder").agg(
        F.min(F.struct("count", "item")).alias("rarest")
    )
    pairs = matched(popular.drop("count"), rarest, "holder").filter(
        "item != rarest.item"
    )
    significant_pairs = (
        pairs.groupBy("rarest", "item").count().filter("2 * count >= rarest.count")
    )
    item_edges = edges.withColumns(
        {
            "item": F.array("item"),
            "pull": F.when(is_popular, 1 / num_peers).otherwise(num_peers),
        }
    )
    pair_edges = matched(pairs, significant_pairs, ["rarest", "item"])
    pair_edges = pair_edges.withColumns(
        {"item": F.array("rarest.item", "item"), "pull": num_peers}
    )
    return union_all([item_edges, pair_edges]).selectExpr(
        "holder", "item", "mass", f"ceil({_WEIGHT_SCALE} * pull / mass) AS weight"
    )


def _merge_communities(
    workspace: Workspace, edges: DataFrame, inertia: float
) -> DataFrame:
    """Merge communities over the weighted edges until convergence, and return the `label` of each `holder`."""
    singletons = edges.selectExpr(
        "holder",
        "holder AS label",
        f"ceil({inertia * _WEIGHT_SCALE}D * mass) AS inertia",
    )
    holders = workspace.store(singletons.distinct())
    community_edges = edges.selectExpr("holder AS label", "item", "weight")
    boundary = None
    proposals = None
    # Every merge reduces the number of communities, so the loop terminates.
    while holders.metrics.get("moved", True):
        boundary = workspace.store(
            _find_boundary_edges(community_edges), replacing=boundary
        )
        proposals = workspace.store(
            _propose_merges(boundary.frame, holders.frame), replacing=proposals
        )
        merges = lacking_match(proposals.frame, proposals.frame, {"target": "label"})
        holders = workspace.store(
            _apply_merges(holders.frame, merges),
            replacing=holders,
            moved=F.count("target"),
        )
        community_edges = (
            _apply_merges(boundary.frame, merges)
            .groupBy("label", "item")
            .agg(F.max("weight").alias("weight"))
        )
    return workspace.keep(holders).select("holder", "label")


def _find_boundary_edges(edges: DataFrame) -> DataFrame:
    """Return the edges of items that span communities, with each item's highest-weight community as `target`.

    Communities never split, so an item internal to one can be dropped from all later levels too.
    """
    item_targets = edges.groupBy("item").agg(
        *alias_columns(target=_max_weight_label("label"), sides=F.count("*"))
    )
    return matched(edges, item_targets.filter("sides > 1").drop("sides"), "item")


def _propose_merges(boundary_edges: DataFrame, holders: DataFrame) -> DataFrame:
    """Return each community's `label` and highest-weight merge `target`, where that weight beats its inertia."""
    outgoing_edges = boundary_edges.filter("label != target").select(
        "label", "target", "weight"
    )
    return (
        outgoing_edges.union(holders.select("label", "label", "inertia"))
        .groupBy("label", "target")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("label")
        .agg(_max_weight_label("target").alias("target"))
        .filter("label != target")
    )


def _apply_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel the rows of merged communities. `target` holds the new label, or null if the row is unchanged."""
    return lookup(df.drop("target"), merges, "label").withColumn(
        "label", F.coalesce("target", "label")
    )


def _max_weight_label(label_col: str) -> Column:
    """Aggregate to the label with the highest `weight`, breaking ties by hash so sorted ids don't form merge chains."""
    return F.min_by(
        label_col, F.struct(-F.col("weight"), F.xxhash64(label_col), label_col)
    )
