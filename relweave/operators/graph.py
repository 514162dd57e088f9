"""Connected components by alternating large-star and small-star steps.

Every node learns the smallest node reachable from it. Both steps rewrite the
edge list only: a node's larger neighbours are linked to the smallest node it
knows (large star), then its smaller neighbours are (small star). The edges of
a component collapse into one star around its smallest node, and a chain of n
links needs about log(n) rounds instead of n.

A round is two aggregates and two joins on node ids. The number of edges never
grows, no neighbour list is collected anywhere, and each round is staged, so a
lost executor replays at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relweave.session import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or not larger) neighbours to the smallest node among it and its neighbours."""
    links = edges if not large else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = links.join(lowest, "a")
    if large:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component``: for each node of an edge list, the smallest node reachable from it.

    Null ends and self-links are ignored; a node without a link to another
    node is not in the result. Nodes can be of any integer type.
    """
    pairs = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"),
                         (F.col(left) != F.col(right)).alias("differ")).filter("differ").drop("differ").distinct()
    pairs = materialize(pairs)
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        pairs = materialize(_star(_star(pairs, large=True), large=False))


def min_label_components(edges: DataFrame, member: str, group: str) -> DataFrame:
    """``member, component``: the smallest member reachable through any chain of shared groups.

    A group of n members costs n links (each member to the group's smallest),
    not n * n pairs.
    """
    pairs = materialize(edges.select(F.col(member).alias("m"), F.col(group).alias("g")).distinct())
    hubs = pairs.groupBy("g").agg(F.min("m").alias("hub"))
    found = connected_components(pairs.join(hubs, "g"), "m", "hub")
    return (pairs.select("m").distinct().join(found, F.col("m") == F.col("node"), "left")
            .select(F.col("m").alias(member), F.coalesce("component", "m").alias("component")))
