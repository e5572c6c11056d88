"""Ready-to-run graph rankings of the process map.  Each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators import graph, ingest, process
from plantline.plans.plant_reports import _plant, route_table, transitions_table
from plantline.session import shared_checkpoint_dir
from plantline.sources.plant import Plant


def process_graph(p: Plant) -> tuple[DataFrame, DataFrame]:
    """Edges (src, dst, weight = transition count) and every station of the date columns."""
    edges = p.memo("graph_edges", lambda: process.process_map(transitions_table(p)).select(
        F.col("from_station").alias("src"), F.col("to_station").alias("dst"),
        F.col("count").alias("weight")), shared=True)
    nodes = ingest.stations_of(p).select(F.col("station_key").alias("node"))
    return edges, nodes


def node_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.node_degrees(*process_graph(_plant(spark, base_dir)))


def pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.pagerank(*process_graph(_plant(spark, base_dir)))


def closeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.closeness(*process_graph(_plant(spark, base_dir)))


def betweenness(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.betweenness(*process_graph(_plant(spark, base_dir)))


def station_roles_by_period(spark: SparkSession, base_dir: str, length: float = 100.0) -> DataFrame:
    """How stations' roles in the material flow shift: the process map of every production period, ranked.

    A product belongs to the period of ``length`` time units in which it starts; one without a start
    belongs to none.  Each period has all stations and the transitions of its products alone.
    Returns one row per period and station, with the products that visit it.
    """
    p = _plant(spark, base_dir)
    start = F.col("start_time")
    started = route_table(p).where(~F.isnan(start) & (F.abs(start) != F.lit(float("inf")))).select(
        "id", F.floor(start / F.lit(length)).alias("period"))
    edges = transitions_table(p).join(started, "id").groupBy(
        "period", F.col("from_station").alias("src"), F.col("to_station").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))
    stations = F.array(*[F.lit(f"L{line}_S{station}") for line, station in ingest.plant_stations(p)])
    nodes = started.select("period").distinct().select("period", F.explode(stations).alias("node"))
    visits = ingest.visits_of(p).join(started, "id").groupBy("period", "station_key").agg(F.count(F.lit(1)).alias("products"))
    shared_checkpoint_dir(spark)
    ranked = graph.node_roles(edges.checkpoint(), nodes.checkpoint(), by=["period"])
    return ranked.join(visits, ["period", "station_key"], "left").select(
        "period", "station_key", F.coalesce("products", F.lit(0)).alias("products"), "pagerank", "closeness", "betweenness")
