"""Ready-to-run scoring, reporting and leaderboard queries.  Each takes ``(spark, base_dir)``."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions.stats import safe_div
from plantline.operators import evaluation, ingest, monitoring, process, reporting
from plantline.plans import plant_reports as R, training_reports
from plantline.plans.jobs import job_folder
from plantline.plans.model_reports import scaled_matrix_of
from plantline.plans.plant_reports import _plant
from plantline.sources.plant import ID_COLUMN, Plant
from plantline.sources.service import read_model_runs
from plantline.streaming import scoring


def matrix_model(p: Plant) -> scoring.ServingModel:
    """The logistic model over the model matrix, with the threshold of best MCC on validation products."""
    def build() -> scoring.ServingModel:
        model, _scores, metrics, features = training_reports._fit(p, "logistic")
        best = metrics.first()["threshold"]
        return scoring.ServingModel("matrix-logistic", tuple(features), float(model.intercept),
                                    tuple(model.coefficients.toArray().tolist()), 0.5 if best is None else float(best))
    return p.memo("matrix_model", build)


def test_scores(p: Plant) -> DataFrame:
    def build() -> DataFrame:
        model = matrix_model(p)
        scaled = scaled_matrix_of(p)
        test = scaled.rows.where(F.col("split") == "test").withColumnRenamed("id", ID_COLUMN)
        return reporting.batch_score(test, replace(model, features=tuple(scaled.columns)))
    return p.memo("test_scores", build, shared=True)


def batch_score(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores every test product; writes the Id,Response export and the number and share of alerts."""
    scored = test_scores(_plant(spark, base_dir))
    out = job_folder(spark, "batch_score", base_dir, out_dir)
    alerts = reporting.export_predictions(scored, os.path.join(out, "export"))
    alerts.write.mode("overwrite").parquet(os.path.join(out, "alerts"))
    return scored


def _score_view(p: Plant) -> DataFrame:
    return test_scores(p).select("id", F.lit("test").alias("split"), F.col("probability").alias("score"))


def risk_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return reporting.risk_bands(_score_view(p), matrix_model(p).threshold)


def risk_queue(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    p = _plant(spark, base_dir)
    return reporting.risk_queue(_score_view(p), matrix_model(p).threshold, k, "test")


def business_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Costing of test scores per line segment under three review scenarios."""
    p = _plant(spark, base_dir)
    scored = test_scores(p)
    lines = (ingest.visits_of(p).where(F.col("split") == "test").select("id", "line").distinct())
    per_line = reporting.scored_segments(scored.join(lines, "id"), "line") \
        .withColumn("segment", F.concat(F.lit("line "), F.col("segment")))
    total = reporting.scored_segments(scored.withColumn("__all", F.lit("all")), "__all")
    return reporting.business_impact(per_line.unionByName(total), reporting.scenario_table(spark))


def station_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    rates = R.station_rates_table(_plant(spark, base_dir))
    return reporting.station_heatmap(rates, "failure_rate").unionByName(
        reporting.station_heatmap(rates, "lift"))


def line_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    lr = R.line_failure_rates(spark, base_dir)
    return reporting.line_scorecard(lr, R.station_rates_table(p), R.bottleneck_table(p))


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.model_leaderboard(read_model_runs(spark, os.path.join(base_dir, "model_runs.parquet")))


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten production and nine executive KPIs as (metric, value, unit, context)."""
    p = _plant(spark, base_dir)
    prods = ingest.products_of(p)
    lab = prods.where((F.col("split") == "train") & F.col("response").isNotNull())
    routes = R.route_table(p)
    flows = R.flows_table(p)
    rates = R.station_rates_table(p)
    neck = R.bottleneck_table(p)
    pmap = process.process_map(R.transitions_table(p))
    scored = test_scores(p)
    drift = monitoring.drift_psi(p.wide("train", "numeric"), p.wide("test", "numeric"))
    crit = R.critical_paths(spark, base_dir)
    k = reporting.kpi
    production = [
        k(prods.agg(F.count(F.lit(1)).alias("v")), "products", F.col("v"), "count", "both splits"),
        k(lab.agg(F.count(F.lit(1)).alias("v")), "labelled_products", F.col("v"), "count", "train split"),
        k(lab.agg(F.sum("response").alias("v")), "failures", F.col("v"), "count", "train split"),
        k(lab.agg((F.avg("response") * 100).alias("v")), "failure_rate", F.col("v"), "%", "train split"),
        k(rates.agg(F.count(F.lit(1)).alias("v")), "stations", F.col("v"), "count", "train columns"),
        k(routes.agg(F.avg("cycle_time").alias("v")), "mean_cycle_time", F.col("v"), "time", "products with a visit"),
        k(routes.agg(F.avg("processing_time").alias("v")), "mean_processing_time", F.col("v"), "time", "all products"),
        k(flows.agg(F.avg("wait").alias("v")), "mean_wait", F.col("v"), "time", "time-ordered transitions"),
        k(flows.agg(F.avg("efficiency").alias("v")), "throughput_efficiency", F.col("v"), "share", "all products"),
        k(pmap.agg(F.count(F.lit(1)).alias("v")), "process_edges", F.col("v"), "count", "process map"),
    ]
    executive = [
        k(scored.agg(F.sum("alert").alias("v")), "alerts", F.col("v"), "count", "test products"),
        k(scored.agg((F.avg("alert") * 100).alias("v")), "alert_rate", F.col("v"), "%", "test products"),
        k(scored.agg(F.avg("probability").alias("v")), "mean_risk", F.col("v"), "probability", "test products"),
        k(rates.agg(F.max("lift").alias("v")), "max_station_lift", F.col("v"), "ratio", "train split"),
        k(neck.agg(F.max("score").alias("v")), "top_bottleneck_score", F.col("v"), "score", "0-100"),
        k(crit.agg(F.max("score").alias("v")), "top_critical_path_score", F.col("v"), "score", "0-100"),
        k(crit.agg(F.count(F.lit(1)).alias("v")), "routes", F.col("v"), "count", "time-ordered routes"),
        k(drift.agg(F.count(F.when(F.col("investigate"), 1)).alias("v")), "drifting_features",
          F.col("v"), "count", "psi > 0.20"),
        k(routes.agg(safe_div(F.count(F.when(F.col("station_count") == 0, 1)), F.count(F.lit(1))).alias("v")),
          "products_without_visit", F.col("v"), "share", "both splits"),
    ]
    return reporting.kpi_rows(*production, *executive)


def evaluation_scores_from(scores: DataFrame) -> DataFrame:
    """Column check for a scores table (model, id, score, response)."""
    return scores.select("model", "id", F.col("score").cast("double").alias("score"),
                         F.col("response").cast("int").alias("response"))
