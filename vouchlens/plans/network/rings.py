"""Detect rings and communities of members whose referrals share identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.logic import coalesce_zero
from vouchlens.operators.frames import alias_columns, unpivot_as_strings, union_all
from vouchlens.operators.graph import bipartite_communities, connected_components
from vouchlens.operators.lookup import lookup, matched
from vouchlens.plans.referrals import load_referrals
from vouchlens.sources.scratch import materialize

# Maps each referral column that identifies a graph node to its node type. Referrers and referees
# share the "person" type, so someone who appears in both roles is a single node.
NODE_KINDS = {
    "referrer_id": "person",
    "referee_id": "person",
    "referee_phone": "phone",
    "transaction_id": "payment",
}


def referrer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of members linked by a shared payment or referee phone."""
    referrals = load_referrals(spark, data_dir).filter("referrer_id IS NOT NULL")
    identifiers = unpivot_as_strings(
        referrals, ["transaction_id", "referee_phone"], keep=["referrer_id"]
    ).dropna()
    # Linking each referrer to the minimum referrer ID per value gives the same components as linking all pairs.
    id_ranges = identifiers.groupBy("column_name", "value").agg(
        *alias_columns(dst=F.min("referrer_id"), last=F.max("referrer_id"))
    )
    edges = matched(
        identifiers, id_ranges.filter("dst != last"), ["column_name", "value"]
    )
    members = connected_components(edges.selectExpr("referrer_id AS src", "dst")).toDF(
        "referrer_id", "ring_id", "ring_size"
    )
    referral_counts = matched(
        members, referrals.groupBy("referrer_id").count(), "referrer_id"
    )
    return matched(
        members,
        referral_counts.groupBy("ring_id").agg(F.sum("count").alias("ring_referrals")),
        "ring_id",
    )


def referral_communities(
    spark: SparkSession, data_dir: str, inertia: float = 0.4, bulk_threshold: int = 50
) -> DataFrame:
    """Assign every member, referee, phone and payment to a densely connected community.

    One placeholder phone or bulk account can merge thousands of unrelated members into a single ring. Here, the
    weight of an unusually common value is divided among its users, unless they share other values too, and members
    with more than `bulk_threshold` referrals are down-weighted. Such hubs therefore don't merge communities, while
    a real ring of any size stays intact. A higher `inertia` gives smaller, denser communities.

    `community_size` counts a community's nodes and `member_count` its members. `shared_by` counts a node's users,
    and `bridged_communities` counts the communities they belong to; a high value indicates a placeholder.
    """
    nodes = [F.concat(F.lit(f"{kind}:"), name) for name, kind in NODE_KINDS.items()]
    referrals = load_referrals(spark, data_dir)
    # The holder is the referrer, falling back to the referral's next non-null node. It is also included in its own
    # items, which connects members who refer each other.
    holder_items = referrals.select(
        *alias_columns(holder=F.coalesce(*nodes), items=F.array(*nodes))
    )
    bulk_holders = (
        holder_items.groupBy("holder")
        .agg((F.count("*") / bulk_threshold).alias("mass"))
        .filter("mass > 1")
    )
    edges = (
        holder_items.select("holder", F.explode("items").alias("item"))
        .dropna()
        .distinct()
    )
    weighted_edges = lookup(edges, materialize(bulk_holders).frame, "holder").fillna(
        1.0, ["mass"]
    )

    # Every member is already a holder, so the union adds no new nodes.
    members = referrals.select(
        *alias_columns(node=nodes[0], is_member=F.lit(True))
    ).dropna()
    assignments = (
        union_all([bipartite_communities(weighted_edges, inertia), members])
        .groupBy("node")
        .agg(
            *alias_columns(
                community_id=F.max_by("label", "is_holder"),
                shared_by=coalesce_zero(F.max("holder_count")),
                bridged_communities=coalesce_zero(F.max("label_count")),
                is_member=F.count("is_member") > 0,
            )
        )
    )
    assignments = materialize(assignments).frame
    community_sizes = assignments.groupBy("community_id").agg(
        *alias_columns(
            community_size=F.count("*"), member_count=F.count_if("is_member")
        )
    )
    kind, node_id = (F.split("node", ":", 2)[index] for index in (0, 1))
    node_type = (
        F.when(F.col("is_member"), "member")
        .when(kind == "person", "referee")
        .otherwise(kind)
    )
    return matched(assignments, community_sizes, "community_id").select(
        *alias_columns(node_type=node_type, node_id=node_id),
        "community_id",
        "community_size",
        "member_count",
        "shared_by",
        "bridged_communities",
    )
