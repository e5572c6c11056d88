"""Ready-to-run reports for feature selection, production order, scoring
requests and monitoring.  Each takes ``(spark, base_dir)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators import ingest, monitoring, ordering, routes, selection
from plantline.plans.plant_reports import _plant, route_table
from plantline.session import stored_columns
from plantline.sources.plant import Plant
from plantline.sources.service import read_scoring_requests
from plantline.streaming import scoring

SPLIT_SEED = 42


def labelled_products(p: Plant) -> DataFrame:
    return ingest.products_of(p).where((F.col("split") == "train") & F.col("response").isNotNull()) \
        .select("id", "response")


def folds_of(p: Plant) -> DataFrame:
    return p.memo("folds", lambda: selection.stratified_split(labelled_products(p), 0.8, SPLIT_SEED),
                  shared=True)


def training_fold(p: Plant) -> DataFrame:
    return folds_of(p).where(F.col("fold") == "train").select("id", "response")


# -- selection ----------------------------------------------------------------

def numeric_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.numeric_signal(_plant(spark, base_dir).wide("train", "numeric"))


def select_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.select_numeric(numeric_signal(spark, base_dir))


def categorical_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return selection.categorical_signal(p.wide("train", "numeric"), p.wide("train", "categorical"))


def learned_levels(p: Plant) -> DataFrame:
    def build():
        chosen = selection.categorical_signal(p.wide("train", "numeric"), p.wide("train", "categorical"))
        return selection.learn_levels(p.wide("train", "numeric"), p.wide("train", "categorical"), chosen)
    return p.memo("levels", build, shared=True)


def learn_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return learned_levels(_plant(spark, base_dir))


def encode_categoricals(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    plan = selection.encoding_plan(learned_levels(p))
    both = p.wide("train", "categorical").unionByName(p.wide("test", "categorical"))
    return selection.encode_categoricals(both, plan)


def downsample_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.downsample_negatives(labelled_products(_plant(spark, base_dir)))


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.stratified_split(labelled_products(_plant(spark, base_dir)), 0.8, SPLIT_SEED)


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.class_weights(labelled_products(_plant(spark, base_dir)))


def matrix_of(p: Plant) -> selection.FeatureRows:
    """The model matrix of every product with its ``fold``, selections fitted on the training fold."""
    def build() -> selection.FeatureRows:
        from plantline.plans.family_reports import product_families
        products = ingest.products_of(p).join(folds_of(p).select("id", "fold"), "id", "left")
        matrix = selected_matrix(p, products, training_fold(p), product_families(p))
        return selection.FeatureRows(stored_columns(matrix.rows), matrix.features)
    return p.memo("matrix", build)


def scaled_matrix_of(p: Plant) -> selection.FeatureRows:
    """The model matrix, imputed and scaled with statistics of the training fold."""
    return p.memo("scaled", lambda: selection.impute_and_scale(matrix_of(p), F.col("fold") == "train"))


def selected_matrix(p: Plant, products: DataFrame, learn: DataFrame, families: DataFrame | None) -> selection.FeatureRows:
    """The model matrix of ``products``; columns and levels are chosen by the products in ``learn`` alone."""
    train = p.wide("train", "numeric"), p.wide("train", "categorical")
    numeric = train[0].unionByName(p.wide("test", "numeric"), allowMissingColumns=True)
    signal = selection.numeric_signal(train[0], learn)
    chosen_rows = selection.select_numeric(signal).join(signal, "column").collect()
    chosen = [r["column"] for r in sorted(chosen_rows, key=lambda r: r["rank"])]
    flags = [r["column"] for r in chosen_rows if (1.0 - (r["present_rate"] or 0.0)) > 0.05]
    levels = selection.learn_levels(*train, selection.categorical_signal(*train, training_ids=learn), training_ids=learn)
    route_features = routes.route_features(route_table(p), ingest.visits_of(p))
    return selection.model_matrix(products, numeric, chosen, sorted(flags), route_features, families,
                                  train[1].unionByName(p.wide("test", "categorical")), selection.encoding_plan(levels))


def model_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return matrix_of(_plant(spark, base_dir)).long("id", "split")


def impute_and_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return scaled_matrix_of(_plant(spark, base_dir)).long("id")


# -- production order -----------------------------------------------------------

def timing_of(p: Plant) -> DataFrame:
    return route_table(p).select("id", "start_time", "end_time")


def neighbor_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return ordering.neighbor_deltas(ordering.production_positions(timing_of(p)))


def neighbor_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return ordering.neighbor_failures(ordering.production_positions(timing_of(p)), labelled_products(p))


def failure_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return ordering.failure_distance(timing_of(p), labelled_products(p))


def failure_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return ordering.failure_window_counts(timing_of(p), labelled_products(p))


# -- requests and monitoring -------------------------------------------------------

def requests_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_scoring_requests(spark, os.path.join(base_dir, "scoring_requests.parquet"))


def validate_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request with its verdict; rejected ones are also written to the job's quarantine table."""
    from plantline.plans.jobs import job_folder
    requests = requests_of(spark, base_dir)
    monitoring.quarantine(monitoring.validate_requests(requests)).write.mode("overwrite").parquet(
        os.path.join(job_folder(spark, "validate_contract", base_dir, None), "quarantine"))
    return monitoring.validate_contract(requests)


def drift_psi(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return monitoring.drift_psi(p.wide("train", "numeric"), p.wide("test", "numeric"))


def request_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    validated = monitoring.validate_requests(requests_of(spark, base_dir))
    return monitoring.request_feature_drift(validated, p.wide("train", "numeric"))


def split_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    folds = selection.stratified_split(labelled_products(p), seed=SPLIT_SEED,
                                       folds=[("train", 0.7), ("validation", 0.85), ("holdout", 1.0)])
    parts = {name: folds.where(F.col("fold") == name).select("id", "response")
             for name in ("train", "validation", "holdout")}
    return monitoring.split_manifest(parts, SPLIT_SEED)


def _stream_run(spark: SparkSession, base_dir: str) -> str:
    source = os.path.join(base_dir, "scoring_requests.parquet")
    return scoring.run_request_stream(spark, source, scoring.serving_model_for(spark, base_dir),
                                      scoring.stream_folder(spark, "request-scoring", source))


def request_scoring_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _stream_run(spark, base_dir)
    return scoring.read_results(spark, out).select(*scoring.RESULT_COLUMNS)


def audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.read_audit(spark, _stream_run(spark, base_dir))
