"""Ready-to-run explanation, station-risk and mart queries.  Each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.operators import explain, graph, ingest, process, risk
from plantline.plans import diagnostic_reports, graph_reports, plant_reports as R, service_reports, training_reports
from plantline.plans.plant_reports import _plant
from plantline.sources.plant import Plant


def drivers_table(p: Plant) -> DataFrame:
    """What drives the failure model in use, from its recorded attributions."""
    return p.memo("drivers", lambda: explain.top_drivers(p.table("feature_attributions")), shared=True)


def top_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return drivers_table(_plant(spark, base_dir))


def station_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return explain.station_drivers(drivers_table(_plant(spark, base_dir)))


def action_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return explain.action_plan(explain.station_drivers(drivers_table(_plant(spark, base_dir))))


def feature_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return explain.feature_evidence(drivers_table(_plant(spark, base_dir)))


def critical_table(p: Plant) -> DataFrame:
    def build():
        edges, nodes = graph_reports.process_graph(p)
        return risk.critical_nodes(
            ingest.stations_of(p), graph.pagerank(edges, nodes), graph.betweenness(edges, nodes),
            graph.closeness(edges, nodes), graph.node_degrees(edges, nodes), R.bottleneck_table(p),
            R.station_rates_table(p), explain.station_attribution(drivers_table(p)))
    return p.memo("critical", build, shared=True)


def process_map_of(p: Plant) -> DataFrame:
    return p.memo("pmap", lambda: process.process_map(R.transitions_table(p)), shared=True)


def propagated_table(p: Plant) -> DataFrame:
    return p.memo("propagated", lambda: risk.risk_propagation(critical_table(p), process_map_of(p)), shared=True)


def critical_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return critical_table(_plant(spark, base_dir))


def edge_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return risk.edge_risk(process_map_of(p), critical_table(p))


def risk_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    return propagated_table(_plant(spark, base_dir))


def route_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return risk.route_exposure(ingest.visits_of(p), ingest.products_of(p), propagated_table(p))


def trajectory_features(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return risk.trajectory_features(ingest.visits_of(p), ingest.products_of(p), propagated_table(p))


def route_candidates(p: Plant) -> DataFrame:
    return p.memo("route_candidates", lambda: risk.propagation_routes(
        risk.edge_risk(process_map_of(p), critical_table(p)), critical_table(p)), shared=True)


def propagation_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beam-searched high-risk station paths of 4 to 6 stations from the 15 most critical stations."""
    return route_candidates(_plant(spark, base_dir))


def diverse_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 50 top routes whose station sets overlap earlier kept routes by less than 0.75 Jaccard."""
    return risk.diverse_routes(route_candidates(_plant(spark, base_dir)))


def knowledge_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes and edges of the plant knowledge graph in one table (element = node or edge)."""
    p = _plant(spark, base_dir)
    nodes, edges = risk.knowledge_graph(ingest.stations_of(p), critical_table(p),
                                        explain.feature_evidence(drivers_table(p)), process_map_of(p),
                                        ingest.catalog_of(p))
    return (nodes.select(F.lit("node").alias("element"), F.col("node_id").alias("src"),
                         F.lit(None).cast("string").alias("dst"), F.col("node_type").alias("type"),
                         F.col("score").alias("value"))
            .unionByName(edges.select(F.lit("edge").alias("element"), "src", "dst",
                                      F.col("edge_type").alias("type"), F.col("weight").alias("value"))))


def station_dossier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's model drivers outer-joined to its failure, dwell, wait and bottleneck metrics."""
    p = _plant(spark, base_dir)
    drivers = explain.station_drivers(drivers_table(p)).groupBy("station_key").agg(
        F.sum("total_attribution").alias("attribution"),
        F.max_by("top_driver", F.col("total_attribution")).alias("top_driver"))
    dwell = R.dwell_table(p).where(F.col("split") == "train").select("station_key", "dwell_mean", "dwell_p90")
    waits = R.waits_table(p).where(F.col("split") == "train").select("station_key", "mean_wait", "p90_wait")
    neck = R.bottleneck_table(p).select("station_key", F.col("score").alias("bottleneck_score"),
                                        F.col("rank").alias("bottleneck_rank"))
    rates = R.station_rates_table(p).select("station_key", "products", "failure_rate", "lift")
    return (drivers.join(rates, "station_key", "full").join(dwell, "station_key", "full")
            .join(waits, "station_key", "full").join(neck, "station_key", "full"))


def ranked_views(spark: SparkSession, base_dir: str, limit: int = 10, lines: list[int] | None = None) -> DataFrame:
    """Named top lists: bottlenecks, critical nodes, critical routes, models, drivers, station rates."""
    p = _plant(spark, base_dir)
    line_of = F.regexp_extract("key", r"^L(\d+)_", 1).try_cast("int")
    views = {
        "top_bottlenecks": R.bottleneck_table(p).select(F.col("station_key").alias("key"), F.col("score").alias("value")),
        "critical_nodes": critical_table(p).select(F.col("station_key").alias("key"),
                                                   F.col("critical_score").alias("value")),
        "critical_routes": R.critical_paths(spark, base_dir).select(F.col("route").alias("key"),
                                                                     F.col("score").alias("value")),
        "models": service_reports.model_leaderboard(spark, base_dir).select(F.col("model").alias("key"),
                                                                             F.col("mcc").alias("value")),
        "drivers": drivers_table(p).select(F.col("feature").alias("key"), F.col("mean_abs").alias("value")),
        "station_failure_rates": R.station_rates_table(p).select(F.col("station_key").alias("key"),
                                                                 F.col("failure_rate").alias("value")),
    }
    out = None
    for name, df in views.items():
        d = df.withColumn("line", line_of)
        if lines is not None:
            d = d.where(F.col("line").isin(*lines))
        d = d.orderBy(F.col("value").desc(), F.col("key")).limit(limit)
        part = d.select(F.lit(name).alias("view"), "key", "value", "line")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("rank", F.row_number().over(
        Window.partitionBy("view").orderBy(F.col("value").desc(), F.col("key"))).cast("int"))


def prediction_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of validation and test products by one model, beside the four diagnostic scores.

    Neither the model nor the diagnostics have seen these products' labels.
    """
    p = _plant(spark, base_dir)
    _model, held_out, _metrics, _features = training_reports._fit(p, "logistic")
    version = service_reports.matrix_model(p).version
    valid = held_out.select("id", F.lit("validation").alias("part"), F.lit(version).alias("model"), F.col("score").alias("probability"))
    test = service_reports.test_scores(p).select("id", F.lit("test").alias("part"), F.col("model_version").alias("model"), "probability")
    return valid.unionByName(test).join(diagnostic_reports.diagnostic_table(p).drop("split"), "id", "left")
