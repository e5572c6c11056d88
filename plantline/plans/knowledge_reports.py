"""The plant's knowledge graph as a job: what is linked to failures, how strongly, and along which routes."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions.stats import minmax_scaled
from plantline.operators import explain, graph, ingest, risk
from plantline.plans import plant_reports
from plantline.plans.graph_reports import process_graph
from plantline.plans.insight_reports import drivers_table, process_map_of
from plantline.plans.jobs import job_folder, write_tables
from plantline.plans.plant_reports import _plant
from plantline.session import shared_checkpoint_dir

FAILURE = "failure:Response_1"


def node(kind: str, name: str) -> Column:
    return F.concat(F.lit(f"{kind}:"), F.col(name))


def scored_nodes(features: DataFrame, stations: DataFrame) -> DataFrame:
    """All nodes with evidence and score: features, stations, lines and the failure itself.

    ``features`` has column and evidence, ``stations`` the result of :func:`plantline.operators.risk.critical_nodes`.
    """
    # one row per feature column, which the plant layout bounds
    scaled = minmax_scaled(features, ["evidence"], bounded=True)
    line = F.concat(F.lit("line:"), F.substring_index("station_key", "_", 1))
    own = stations.select("station_key", F.col("products").cast("double").alias("evidence"), F.col("critical_score").alias("score"))
    columns = ["evidence", "score"]
    return (scaled.select(node("feature", "column").alias("node_id"), F.lit("feature").alias("node_type"), "evidence",
                          (100 * F.col("mm_evidence")).alias("score"))
            .unionByName(own.select(node("station", "station_key").alias("node_id"), F.lit("station").alias("node_type"), *columns))
            .unionByName(own.groupBy(line.alias("node_id")).agg(F.sum("evidence").alias("evidence"), F.max("score").alias("score"))
                         .select("node_id", F.lit("line").alias("node_type"), *columns))
            .unionByName(features.sparkSession.createDataFrame(
                [(FAILURE, "failure", 1.0, 100.0)], "node_id string, node_type string, evidence double, score double")))


def links(features: DataFrame, process_map: DataFrame) -> DataFrame:
    """Edges (source, target, kind, weight): what contains what, what drives failures, and how products move."""
    line = F.concat(F.lit("line:"), F.substring_index("station_key", "_", 1))
    station, feature, one = node("station", "station_key"), node("feature", "column"), F.lit(1.0)
    parts = [(features.select("station_key").distinct(), line, station, "has_station", one),
             (features, station, feature, "has_feature", one),
             (features.where("evidence > 0"), feature, F.lit(FAILURE), "drives", F.col("evidence")),
             (process_map, node("station", "from_station"), node("station", "to_station"), "moves_to", F.col("count").cast("double"))]
    edges = [table.select(source.alias("source"), target.alias("target"), F.lit(kind).alias("kind"), weight.alias("weight"))
             for table, source, target, kind, weight in parts]
    return edges[0].unionByName(edges[1]).unionByName(edges[2]).unionByName(edges[3])


def knowledge_graph_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link failure, lines, stations and features in one typed graph and score every node.

    A feature's evidence is what the failure model in use owes to it, a station's the products it sees.
    Writes nodes, edges, the ranked critical stations and the likely failure routes; returns the nodes.
    """
    p = _plant(spark, base_dir)
    shared_checkpoint_dir(spark)
    evidence = explain.feature_evidence(drivers_table(p)).select("column", "evidence")
    features = ingest.catalog_of(p).select("column", "station_key").distinct().join(evidence, "column", "left").select(
        "column", "station_key", F.coalesce("evidence", F.lit(0.0)).alias("evidence")).checkpoint()
    edges, nodes = process_graph(p)
    roles, necks = graph.node_roles(edges, nodes), plant_reports.bottleneck_table(p).checkpoint()
    by_station = features.groupBy("station_key").agg(F.sum("evidence").alias("shap"))
    critical = risk.critical_nodes(
        by_station, *[roles.select("station_key", c) for c in ("pagerank", "betweenness", "closeness")],
        graph.node_degrees(edges, nodes), necks, necks, by_station).checkpoint()
    moves = process_map_of(p)
    out = job_folder(spark, "knowledge_graph", base_dir, out_dir)
    write_tables(spark, {"nodes": scored_nodes(features, critical), "edges": links(features, moves), "critical_stations": critical,
                         "failure_routes": risk.propagation_routes(risk.edge_risk(moves, critical), critical)}, out)
    return spark.read.parquet(os.path.join(out, "nodes"))
