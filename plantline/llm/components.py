"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.session import shared_checkpoint_dir


def _with_minimum(pairs: DataFrame) -> DataFrame:
    """Pairs (u, v) with ``m``, the smallest of u and its neighbours in ``pairs``."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges point downwards."""
    seen = _with_minimum(edges)
    moved = seen.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(seen.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row per node of ``edges``: ``node`` and ``component``, its component's smallest node.

    Edges have no direction; repeated edges and loops change nothing, and edges with a null end
    are ignored.  A node with very many edges costs no more than its edges: its minimum is
    combined before the shuffle, and the join back to its edges is one-sided, so adaptive
    execution may split it.  Every round is checkpointed, and rounds end when nothing changes.
    """
    shared_checkpoint_dir(edges.sparkSession)
    u, v = F.col(left), F.col(right)
    stars = (edges.where(u.isNotNull() & v.isNotNull())
             .select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct().checkpoint())
    nodes = stars.select(F.col("u").alias("node")).union(stars.select("v")).distinct()
    links, before = stars.where("u != v"), None
    while True:
        # the fingerprint does not depend on row order; equal ones mean that a round changed nothing
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = _small_star(_large_star(links)).distinct().checkpoint()
    return nodes.join(links.select(F.col("u").alias("node"), F.col("v").alias("m")), "node", "left").select(
        "node", F.coalesce("m", "node").alias("component"))
