"""Build connected components from candidate buckets without comparing all pairs in each bucket.

Each bucket member is first compared only with the bucket's most central member, which connects a cluster of
duplicates with one comparison per member. One edge is enough to join a component, so in large buckets, nodes outside
the largest component are then compared with progressively larger samples of members until they join it. Finally, all
members still in different components are compared, unless cheap bounds rule out a link. Similar nodes share many
buckets, so those with the same primary bucket are compared only there. The resulting components are identical to
those from an all-pairs comparison of every bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.functions.logic import coalesce_zero
from vouchlens.llm.corpus import bloom_prefilter
from vouchlens.operators.frames import alias_columns
from vouchlens.operators.graph.components import label_components
from vouchlens.operators.lookup import lookup, matched
from vouchlens.sources.scratch import MaterializedTable, Workspace

# Buckets are salted into slices of about this many members, so that their comparisons can be spread across tasks.
SLICE_MEMBERS = 256

# An edit can exclude a near duplicate from any given bucket, so each node has several primary buckets.
MAX_PRIMARY_BUCKETS = 8

# Approximate initial sample size for nodes outside a bucket's largest component, and its growth factor per round.
INITIAL_CANDIDATES = 32
CANDIDATE_GROWTH_FACTOR = 16

# Sampling is only worthwhile in buckets with more than this many members per sampled candidate.
MEMBERS_PER_CANDIDATE = 8


def find_shared_buckets(
    workspace: Workspace, items: DataFrame, distinct: bool = False
) -> DataFrame:
    """Return `bucket`, `node`, `traits` and `company` for each member of a bucket with multiple members.

    `items` is a materialized table with one row per `node`, holding its features (`traits`) and array of `buckets`.
    Most buckets are singletons, so they are filtered out using narrow rows of two longs. `company` is the total size of
    a node's shared buckets. If `distinct` is set, buckets with identical members are deduplicated, which requires that
    no node lists the same bucket twice.
    """
    keyed_items = items.withColumn("handle", F.xxhash64("node"))
    memberships = keyed_items.select(F.explode("buckets").alias("bucket"), "handle")
    buckets = (
        memberships.groupBy("bucket")
        .agg(*alias_columns(count=F.count("*"), members=F.bit_xor("handle")))
        .filter("count > 1")
    )
    if distinct:
        buckets = buckets.groupBy("count", "members").agg(
            F.min("bucket").alias("bucket")
        )
    sizes = workspace.store(buckets.select("bucket", "count"))
    shared = workspace.store(
        matched(bloom_prefilter(memberships, sizes, "bucket"), sizes.frame, "bucket"),
        replacing=sizes,
    )
    centrality = shared.frame.groupBy("handle").agg(F.sum("count").alias("company"))
    nodes = keyed_items.drop("buckets").join(centrality, "handle")
    members = matched(shared.frame, nodes, "handle").select(
        "bucket", "node", "traits", "company"
    )
    return workspace.store(members, replacing=shared).frame


def linked_groups(
    workspace: Workspace,
    members: DataFrame,
    may_link: Callable[[Column, Column], Column],
    confirm: Callable[[DataFrame], DataFrame],
    sharpen: Callable[[DataFrame], DataFrame] | None = None,
    may_link_refined: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Return each linked `node` with its component `label`. The result is only valid while the workspace is open.

    `may_link` is a prefilter on two nodes' `traits` and must have no false negatives. `confirm` filters candidate
    pairs (`src`, `dst`) to true matches. `sharpen` takes the unresolved nodes with their `label` and returns `node`
    with refined `traits` that prune more cross-component pairs, omitting nodes that cannot have such a link.
    `may_link_refined` is the prefilter for the refined traits, needed if `may_link` doesn't support them.
    """
    may_link_refined = may_link_refined or may_link

    def verify_pairs(pairs: DataFrame) -> MaterializedTable:
        candidates = workspace.store(pairs.distinct())
        return (
            workspace.store(confirm(candidates.frame), replacing=candidates)
            if candidates.rows
            else candidates
        )

    def store_unresolved(
        df: DataFrame, replacing: MaterializedTable
    ) -> MaterializedTable:
        return workspace.store(df, replacing, widest=coalesce_zero(F.max("size")))

    centres = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node", "traits")).alias("centre")
    )
    candidate_centre = F.when(
        may_link(F.col("centre.traits"), F.col("traits")), F.col("centre.node")
    )
    with_centres = matched(members, centres, "bucket").filter("node != centre.node")
    non_centres = workspace.store(
        with_centres.select("bucket", "node", "traits", candidate_centre.alias("hub"))
    )
    centre_pairs = non_centres.frame.filter("hub IS NOT NULL").selectExpr(
        "hub AS src", "node AS dst"
    )
    labels = label_components(workspace, verify_pairs(centre_pairs))

    unresolved = store_unresolved(
        _filter_multi_component_buckets(_with_labels(non_centres.frame, labels)),
        replacing=non_centres,
    )
    if not unresolved.rows:
        return labels
    if sharpen:
        unresolved_df = unresolved.frame
        refined_features = sharpen(
            unresolved_df.select("node", "traits", "label").distinct()
        )
        unresolved = store_unresolved(
            matched(unresolved_df.drop("traits"), refined_features, "node"),
            replacing=unresolved,
        )

    sample_size = INITIAL_CANDIDATES
    while unresolved.metrics["widest"] > sample_size * MEMBERS_PER_CANDIDATE:
        new_edges = verify_pairs(
            _sample_candidate_pairs(unresolved.frame, may_link_refined, sample_size)
        )
        if new_edges.rows:
            labels = _merge_components(workspace, labels, new_edges)
            unresolved = store_unresolved(
                _filter_multi_component_buckets(_with_labels(unresolved.frame, labels)),
                replacing=unresolved,
            )
        sample_size *= CANDIDATE_GROWTH_FACTOR

    with_primaries = workspace.store(
        _with_primary_buckets(unresolved.frame), replacing=unresolved
    )
    new_edges = verify_pairs(
        _pairs_across_groups(with_primaries.frame, may_link_refined)
    )
    return _merge_components(workspace, labels, new_edges) if new_edges.rows else labels


def _with_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = lookup(members.select("bucket", "node", "traits"), labels, "node")
    return labelled.withColumn("label", F.coalesce("label", "node"))


def _merge_components(
    workspace: Workspace, labels: DataFrame, new_edges: MaterializedTable
) -> DataFrame:
    """Return the labels after merging components along `new_edges`, contracting each component to a single node."""
    edges = new_edges.frame
    for side in ("src", "dst"):
        edges = (
            lookup(edges, labels, {side: "node"})
            .withColumn(side, F.coalesce("label", side))
            .drop("label")
        )
    merged_labels = label_components(
        workspace, workspace.store(edges.distinct(), replacing=new_edges)
    )
    label_updates = lookup(
        labels, merged_labels.withColumnRenamed("label", "later"), {"label": "node"}
    )
    relabelled = label_updates.selectExpr("node", "coalesce(later, label) AS label")
    return workspace.store(relabelled.unionByName(merged_labels).distinct()).frame


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding bucket `size`, `largest_size` and `in_largest`."""
    component_sizes = members.groupBy("bucket", "label").count()
    buckets = component_sizes.groupBy("bucket").agg(
        *alias_columns(
            groups=F.count("*"),
            size=F.sum("count"),
            largest=F.max(F.struct("count", "label")),
        )
    )
    unresolved = matched(members, buckets.filter("groups > 1"), "bucket")
    return unresolved.selectExpr(
        *members.columns,
        "size",
        "largest.count AS largest_size",
        "label = largest.label AS in_largest",
    )


def _sample_candidate_pairs(
    members: DataFrame, may_link: Callable[[Column, Column], Column], sample_size: int
) -> DataFrame:
    """Pair each node with about `sample_size` members of the biggest bucket where it is outside the largest component."""
    large_buckets = members.filter(F.col("size") > sample_size * MEMBERS_PER_CANDIDATE)
    largest_bucket = F.max(F.struct("size", "bucket", "label", "traits")).alias(
        "widest"
    )
    probes = (
        large_buckets.filter("NOT in_largest")
        .groupBy("node")
        .agg(largest_bucket)
        .select("node", "widest.*")
    )
    sampled = large_buckets.filter(
        F.pmod(F.xxhash64("node", F.lit(sample_size)), F.col("size")) < sample_size
    )
    candidates = matched(
        probes,
        sampled.select("bucket", F.struct("node", "label", "traits").alias("partner")),
        "bucket",
    )
    pairs = candidates.filter(
        F.expr("label != partner.label")
        & may_link(F.col("traits"), F.col("partner.traits"))
    )
    return pairs.selectExpr(
        "least(node, partner.node) AS src", "greatest(node, partner.node) AS dst"
    )


def _with_primary_buckets(members: DataFrame) -> DataFrame:
    """Add each node's primary (largest) buckets as `homes`, and the first of them as `home`.

    Sizes are rounded down to a power of two so that similar nodes tend to choose the same buckets.
    """
    by_size = F.sort_array(F.collect_list(F.struct(-F.floor(F.log2("size")), "bucket")))
    primary_buckets = members.groupBy("node").agg(
        F.slice(by_size, 1, MAX_PRIMARY_BUCKETS)["bucket"].alias("homes")
    )
    return matched(members, primary_buckets, "node").withColumn(
        "home", F.get("homes", 0)
    )


def _pairs_across_groups(
    members: DataFrame, may_link: Callable[[Column, Column], Column]
) -> DataFrame:
    """Generate cross-component candidate pairs within each bucket using a salted self-join.

    A bucket's largest component appears on only one side of the join, so its members are never paired with each other.
    Pairs are also skipped within the largest cohort of members that share another bucket as `home`, since they are
    compared there. That cohort gets its own slices, with negative numbers. Nodes with primary buckets in common are
    paired only in the first of them.
    """
    cohort_sizes = members.filter("home != bucket").groupBy("bucket", "home").count()
    largest_cohorts = cohort_sizes.groupBy("bucket").agg(
        F.expr("max((count, home)) AS party")
    )
    members = lookup(members, largest_cohorts, "bucket")
    in_cohort = F.expr("home <=> party.home")
    cohort_size = coalesce_zero("party.count")
    node_hash = F.xxhash64("node")
    cohort_slices, slices = (
        F.floor(count / SLICE_MEMBERS) + 1
        for count in (cohort_size, F.col("size") - cohort_size)
    )
    probe_slices = F.sequence(
        F.when(in_cohort, 0).otherwise(-cohort_slices), slices - 1
    )
    assigned_slice = F.when(in_cohort, -1 - F.pmod(node_hash, cohort_slices)).otherwise(
        F.pmod(node_hash, slices)
    )
    probes = members.filter("NOT in_largest").withColumn(
        "slice", F.explode(probe_slices)
    )
    salted_members = members.withColumn("slice", assigned_slice)
    is_candidate = F.expr(
        "a.bucket = b.bucket AND a.slice = b.slice AND (a.home != b.home OR a.home = a.bucket)"
        " AND a.label != b.label AND (b.in_largest OR a.node < b.node)"
    )
    is_first_shared_bucket = F.expr(
        "coalesce(get(array_intersect(a.homes, b.homes), 0) = a.bucket, true)"
    )
    join_condition = (
        is_candidate
        & may_link(F.col("a.traits"), F.col("b.traits"))
        & is_first_shared_bucket
    )
    pairs = probes.alias("a").join(salted_members.alias("b"), join_condition)
    return pairs.selectExpr(
        "least(a.node, b.node) AS src", "greatest(a.node, b.node) AS dst"
    )


def with_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `src_text` and `dst_text` from a table with one `text` per `node`."""
    for side in ("src", "dst"):
        pairs = matched(
            pairs, texts.selectExpr("node", f"text AS {side}_text"), {side: "node"}
        )
    return pairs
