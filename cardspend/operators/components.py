"""Connected components by star contraction.

Every round rewires each node to the smallest node it can see: first all larger neighbours of a
node are attached to its smallest neighbour, then all smaller ones are. Edges keep the components
they span, chains shorten geometrically, and the graph ends as one star per component around its
smallest node. A chain of a thousand links takes about ten rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.settings import materialize


def _attach_larger(edges: DataFrame) -> DataFrame:
    """Attach the larger neighbours of every node to the smallest node it sees, itself included."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("low"))
    return (
        both.where("v > u")
        .join(low, "u")
        .select(F.col("v").alias("u"), F.least("low", "u").alias("v"))
        .distinct()
    )


def _attach_smaller(edges: DataFrame) -> DataFrame:
    """Attach every node and its smaller neighbours to the smallest of them. Edges have u > v."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return low.select("u", F.col("low").alias("v")).union(moved).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Nodes of the undirected edges ``(a, b)`` as ``node`` with ``component``, the smallest node
    reachable.

    Nodes whose only edges lead to themselves or to null are not returned. Each round's edges are
    stored in the shared checkpoint folder, so a lost executor never replays earlier rounds.
    """
    u, v = F.col(a), F.col(b)
    stars = materialize(
        edges.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct()
    )
    # Equal counts and checksums of two rounds mean that nothing moved.
    state = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = stars.agg(state).first()[0]
    while before[0]:
        stars = materialize(_attach_smaller(_attach_larger(stars)))
        after = stars.agg(state).first()[0]
        if after == before:
            break
        before = after
    centres = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(centres)


def hub_components(edges: DataFrame, member: str, hub: str) -> DataFrame:
    """Members of a bipartite membership graph with ``component``, their smallest linked member.

    Members are linked when they share a hub, and components follow links transitively. Each hub
    links its members to the smallest one, so no pairs within a hub are made. Rows with a null
    hub link nothing.
    """
    low = edges.where(F.col(hub).isNotNull()).groupBy(hub).agg(F.min(member).alias("low"))
    links = edges.join(low, hub).select(F.col(member).alias("m"), "low")
    found = connected_components(links, "m", "low")
    members = edges.select(F.col(member)).where(F.col(member).isNotNull()).distinct()
    return members.join(found, F.col(member) == F.col("node"), "left").select(
        member, F.coalesce("component", member).alias("component")
    )
