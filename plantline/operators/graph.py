"""Graph analytics on process maps (stations as nodes, transitions as edges).

All operators take an ``edges`` DataFrame (src, dst, weight) and a ``nodes``
DataFrame (node).  ``by`` names columns of both that tell graphs apart: all
graphs are then ranked in one job, each as if it stood alone.  Whole-graph
quantities are computed as matrix jobs on (row, col, value) tables without
zeros, each round a join and a grouped sum or min, so the number of rounds is
logarithmic in the node count:

* PageRank: the sum over all damped walks, whose length doubles every round.
* Closeness: all-pairs shortest paths by min-plus squaring.
* Betweenness: shortest-path counts by hop doubling (paths of exactly h hops
  combine over tight intermediate nodes), then
  sum over pairs of sigma(s,v) sigma(v,t) / sigma(s,t) for tight (s, v, t).

Every round is checkpointed to the session's checkpoint folder.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.session import shared_checkpoint_dir

REL_TOL = 1e-12


def _cp(df: DataFrame) -> DataFrame:
    shared_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _in_graphs(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``graph``, which tells the graph of a row."""
    return table.withColumn("graph", F.struct(*by) if by else F.lit(0))


def _named(by: Sequence[str]) -> list[Column]:
    """The columns that result rows begin with: what tells graphs apart, and the station."""
    return [*[F.col(f"graph.{c}").alias(c) for c in by], F.col("node").alias("station_key")]


def _sized(nodes: DataFrame) -> DataFrame:
    """Add ``n``, the number of nodes in the graph."""
    return nodes.join(nodes.groupBy("graph").agg(F.count(F.lit(1)).alias("n")), "graph")


def _largest(nodes: DataFrame) -> int:
    """Nodes of the largest graph, at least 2."""
    return max(nodes.groupBy("graph").count().agg(F.max("count")).first()[0] or 0, 2)


def node_degrees(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """In/out degree (distinct neighbours), weighted flows and degree centrality."""
    n = nodes.agg(F.count(F.lit(1)).alias("__n"))
    out_d = edges.groupBy(F.col("src").alias("node")).agg(
        F.countDistinct("dst").alias("out_degree"), F.sum("weight").alias("out_flow"))
    in_d = edges.groupBy(F.col("dst").alias("node")).agg(
        F.countDistinct("src").alias("in_degree"), F.sum("weight").alias("in_flow"))
    out = nodes.join(in_d, "node", "left").join(out_d, "node", "left").crossJoin(F.broadcast(n))
    deg = F.coalesce("in_degree", F.lit(0)) + F.coalesce("out_degree", F.lit(0))
    return out.select(
        F.col("node").alias("station_key"),
        F.coalesce("in_degree", F.lit(0)).cast("int").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("int").alias("out_degree"),
        F.coalesce("in_flow", F.lit(0)).cast("long").alias("in_flow"),
        F.coalesce("out_flow", F.lit(0)).cast("long").alias("out_flow"),
        F.when(F.col("__n") > 1, deg / (F.col("__n") - 1)).otherwise(F.lit(0.0)).alias("degree_centrality"))


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, rounds: int = 8, by: Sequence[str] = ()) -> DataFrame:
    """Weighted PageRank; dangling mass and teleport spread evenly over all nodes.

    What is spread evenly only scales the ranks, so they are proportional to the number of damped
    walks that end at a node: x = 1 + M 1 + M M 1 + ..., with M the damped transition shares.
    After each round x counts twice as many steps; 8 rounds leave out a share of 0.85**256.
    """
    edges, nodes = _in_graphs(edges, by), _in_graphs(nodes, by)
    given = edges.groupBy("graph", "src").agg(F.sum("weight").alias("given"))
    shares = edges.join(given, ["graph", "src"]).groupBy("graph", F.col("dst").alias("i"), F.col("src").alias("j")).agg(
        F.sum(F.lit(damping) * F.col("weight") / F.col("given")).alias("v"))
    # rows without j hold x, the others M
    walks = _cp(shares.unionByName(nodes.select("graph", F.col("node").alias("i"), F.lit(None).cast("string").alias("j"),
                                                F.lit(1.0).alias("v"))))
    for _ in range(rounds):
        longer = (walks.where("j is not null").select("graph", "i", F.col("j").alias("k"), F.col("v").alias("a"))
                  .join(walks.select("graph", F.col("i").alias("k"), "j", F.col("v").alias("b")), ["graph", "k"])
                  .select("graph", "i", "j", (F.col("a") * F.col("b")).alias("v")))
        walks = _cp(longer.unionByName(walks.where("j is null")).groupBy("graph", "i", "j").agg(F.sum("v").alias("v")))
    ends = walks.where("j is null").select("graph", F.col("i").alias("node"), "v")
    return ends.join(ends.groupBy("graph").agg(F.sum("v").alias("total")), "graph").select(
        *_named(by), (F.col("v") / F.col("total")).alias("pagerank"))


def edge_lengths(edges: DataFrame) -> DataFrame:
    """Length 1 / ln(1 + max(count, 1)) per directed edge (self-loops dropped)."""
    length = F.lit(1.0) / F.log1p(F.greatest(F.col("weight").cast("double"), F.lit(1.0)))
    return edges.where(F.col("src") != F.col("dst")).groupBy("graph", F.col("src").alias("i"), F.col("dst").alias("j")).agg(
        F.min(length).alias("d"))


def all_pairs_shortest(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(graph, i, j, d) shortest directed distances for reachable pairs, i != j."""
    d = _cp(edge_lengths(edges))
    for _ in range(math.ceil(math.log2(_largest(nodes)))):
        two = (d.select("graph", "i", F.col("j").alias("k"), F.col("d").alias("a"))
               .join(d.select("graph", F.col("i").alias("k"), "j", F.col("d").alias("b")), ["graph", "k"])
               .where(F.col("i") != F.col("j"))
               .select("graph", "i", "j", (F.col("a") + F.col("b")).alias("d")))
        d = _cp(d.unionByName(two).groupBy("graph", "i", "j").agg(F.min("d").alias("d")))
    return d


def closeness(edges: DataFrame, nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Incoming closeness: (r / S) * (r / (n - 1)) over the r nodes that reach each node."""
    edges, nodes = _in_graphs(edges, by), _in_graphs(nodes, by)
    return _closeness(nodes, all_pairs_shortest(edges, nodes), by)


def _closeness(nodes: DataFrame, dist: DataFrame, by: Sequence[str]) -> DataFrame:
    inc = dist.groupBy("graph", F.col("j").alias("node")).agg(F.count(F.lit(1)).alias("r"), F.sum("d").alias("s"))
    value = F.when((F.col("r") > 0) & (F.col("n") > 1), (F.col("r") / F.col("s")) * (F.col("r") / (F.col("n") - 1)))
    return _sized(nodes).join(inc, ["graph", "node"], "left").select(
        *_named(by), F.coalesce(value, F.lit(0.0)).alias("closeness"))


def _tight(total: Column, parts: Column) -> Column:
    return F.abs(parts - total) <= F.lit(REL_TOL) * F.greatest(F.lit(1.0), F.abs(total))


def _combine(a: DataFrame, b: DataFrame, dist: DataFrame) -> DataFrame:
    """Counts of shortest paths s -> t splitting at k into an a-part and a b-part."""
    return (a.select("graph", "s", F.col("t").alias("k"), F.col("c").alias("ca"), F.col("d").alias("da"))
            .join(b.select("graph", F.col("s").alias("k"), "t", F.col("c").alias("cb"), F.col("d").alias("db")), ["graph", "k"])
            .join(dist.select("graph", F.col("i").alias("s"), F.col("j").alias("t"), F.col("d").alias("dst")), ["graph", "s", "t"])
            .where(_tight(F.col("dst"), F.col("da") + F.col("db")))
            .groupBy("graph", "s", "t").agg(F.sum(F.col("ca") * F.col("cb")).alias("c"), F.first("dst").alias("d")))


def shortest_path_counts(edges: DataFrame, nodes: DataFrame, dist: DataFrame) -> DataFrame:
    """(graph, s, t, c, d): number of shortest s -> t paths, by hop doubling."""
    n = _largest(nodes)
    lengths = edge_lengths(edges).withColumnRenamed("d", "w")
    p = _cp(lengths.join(dist, ["graph", "i", "j"]).where(_tight(F.col("d"), F.col("w")))
            .select("graph", F.col("i").alias("s"), F.col("j").alias("t"), F.lit(1.0).alias("c"), "d"))
    counted, hops = p, 1
    while hops < n - 1:
        longer = _combine(p, counted, dist)
        counted = _cp(counted.unionByName(longer).groupBy("graph", "s", "t").agg(F.sum("c").alias("c"), F.first("d").alias("d")))
        p = _cp(_combine(p, p, dist))
        hops *= 2
    return counted


def betweenness(edges: DataFrame, nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of shortest paths through each node, normalised by (n - 1)(n - 2)."""
    edges, nodes = _in_graphs(edges, by), _in_graphs(nodes, by)
    return _betweenness(edges, nodes, all_pairs_shortest(edges, nodes), by)


def _betweenness(edges: DataFrame, nodes: DataFrame, dist: DataFrame, by: Sequence[str]) -> DataFrame:
    sigma = shortest_path_counts(edges, nodes, dist)
    via = (sigma.select("graph", "s", F.col("t").alias("v"), F.col("c").alias("c1"), F.col("d").alias("d1"))
           .join(sigma.select("graph", F.col("s").alias("v"), "t", F.col("c").alias("c2"), F.col("d").alias("d2")), ["graph", "v"])
           .where(F.col("s") != F.col("t"))
           .join(sigma.select("graph", "s", "t", F.col("c").alias("c12"), F.col("d").alias("d12")), ["graph", "s", "t"])
           .where(_tight(F.col("d12"), F.col("d1") + F.col("d2")))
           .groupBy("graph", F.col("v").alias("node")).agg(F.sum(F.col("c1") * F.col("c2") / F.col("c12")).alias("through")))
    value = F.when(F.col("n") >= 3, F.col("through") / ((F.col("n") - 1) * (F.col("n") - 2)))
    return _sized(nodes).join(via, ["graph", "node"], "left").select(
        *_named(by), F.coalesce(value, F.lit(0.0)).alias("betweenness"))


def node_roles(edges: DataFrame, nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """PageRank, closeness and betweenness of every node in one table; the shortest paths are found once."""
    inner_edges, inner_nodes = _in_graphs(edges, by), _in_graphs(nodes, by)
    dist = all_pairs_shortest(inner_edges, inner_nodes)
    key = [*by, "station_key"]
    return pagerank(edges, nodes, by=by).join(_closeness(inner_nodes, dist, by), key).join(
        _betweenness(inner_edges, inner_nodes, dist, by), key)
