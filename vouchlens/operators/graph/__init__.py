"""Graph algorithms over edge DataFrames with `src` and `dst` columns.

Each iteration runs a few joins and aggregations and is written to the shared checkpoint directory. Only counts
are collected to the driver, and no adjacency list is ever built in one place, so high-degree nodes are safe.
"""

from vouchlens.operators.graph.communities import bipartite_communities
from vouchlens.operators.graph.components import connected_components, strong_components
from vouchlens.operators.graph.influence import accumulate_influence

__all__ = [
    "accumulate_influence",
    "bipartite_communities",
    "connected_components",
    "strong_components",
]
