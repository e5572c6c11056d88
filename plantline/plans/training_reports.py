"""Ready-to-run model fits, importances and anomaly scores.  Each takes ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators import failure, ingest, isolation, models, selection
from plantline.plans.model_reports import folds_of, labelled_products, scaled_matrix_of, training_fold
from plantline.plans.plant_reports import _plant
from plantline.session import stored_columns
from plantline.sources.plant import ID_COLUMN, Plant


def product_vectors(p: Plant) -> DataFrame:
    """``id``, ``split``, ``response``, ``fold`` and the scaled feature vector of every product."""
    return p.memo("vectors", lambda: stored_columns(scaled_matrix_of(p).vectors("id", "split", "response", "fold")))


def model_data(p: Plant) -> tuple[DataFrame, list[str]]:
    """Assembled training data (vectors, labels, weights, folds) and the feature order."""
    def build() -> tuple[DataFrame, list[str]]:
        labelled = product_vectors(p).where(F.col("fold").isNotNull()).select("id", "response", "fold", "features")
        return models.weighted(labelled, folds_of(p)), list(scaled_matrix_of(p).features)
    return p.memo("model_data", build)


def _fit(p: Plant, kind: str, **params):
    key = f"fit_{kind}"
    if key not in p._cache:
        data, feats = model_data(p)
        p._cache[key] = models.fit_and_evaluate(data, kind, **params) + (feats,)
    return p._cache[key]


def train_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fit(_plant(spark, base_dir), "logistic")[2]


def train_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fit(_plant(spark, base_dir), "forest")[2]


def train_boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fit(_plant(spark, base_dir), "boosted")[2]


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    model, _scores, _metrics, feats = _fit(p, "forest")
    return models.feature_importance(model, feats, spark)


def reconstruction_table(p: Plant, learn: DataFrame, n_features: int = 120, save_to: str | None = None) -> DataFrame:
    """``id`` and ``score``: what a linear model of the passing products in ``learn`` (id, response) cannot rebuild.

    Features are those that go with failure most, then those that vary most, among the same products.
    """
    ids = learn.select(F.col("id").alias(ID_COLUMN))
    train = p.wide("train", "numeric").join(ids, ID_COLUMN, "left_semi")
    corr = failure.target_correlations(train).where(F.col("r").isNotNull())
    chosen = [r["column"] for r in corr.orderBy(F.abs("r").desc(), F.col("column")).limit(n_features).collect()]
    rest = [c for c in train.columns if c not in chosen and c not in (ID_COLUMN, "Response")]
    if len(chosen) < n_features and rest:
        var = train.select(*[F.var_pop(F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.col(c)))
                             .alias(c) for c in rest]).first().asDict()
        chosen += sorted(rest, key=lambda c: (-(var[c] or 0.0), c))[: n_features - len(chosen)]
    numeric = p.wide("train", "numeric").unionByName(p.wide("test", "numeric"), allowMissingColumns=True)
    passing = learn.where(F.col("response") == 0).select("id", F.lit(True).alias("passing"))
    products = ingest.products_of(p).select("id").join(passing, "id", "left")
    matrix = selection.model_matrix(products, numeric, chosen, [], None, None, None, [])
    matrix = selection.FeatureRows(stored_columns(matrix.rows), matrix.features)
    scaled = selection.impute_and_scale(matrix, F.col("passing"))
    by_name = scaled.rows.withColumnsRenamed(dict(zip(scaled.columns, scaled.features)))
    return models.reconstruction_scores(by_name, scaled.features, F.col("passing"), save_to=save_to)


def reconstruction_scores(spark: SparkSession, base_dir: str, n_features: int = 120) -> DataFrame:
    """Residual of a 16-component linear model fitted on passing training products."""
    p = _plant(spark, base_dir)
    scores = reconstruction_table(p, labelled_products(p), n_features)
    return ingest.products_of(p).select("id", "split").join(scores, "id")


def isolation_table(p: Plant, learn: DataFrame, trees: int = 260, sample_size: int = 256, seed: int = 42,
                    save_to: str | None = None) -> DataFrame:
    """``id``, ``path_length`` and ``score`` by a forest grown on the passing products in ``learn`` (id, response).

    Infinities are nulled, medians imputed and features z-scored with statistics of the same products.
    """
    train, test = p.wide("train", "numeric"), p.wide("test", "numeric")
    feats = [c for c in train.columns if c not in (ID_COLUMN, "Response") and c in test.columns]
    both = (train.select(F.col(ID_COLUMN).alias("id"), *feats)
            .unionByName(test.select(F.col(ID_COLUMN).alias("id"), *feats)))
    passing = both.join(learn.where(F.col("response") == 0).select("id"), "id", "left_semi")
    scaled = isolation.clean_and_scale(both, feats, passing)
    forest = isolation.fit_forest(scaled.join(passing.select("id"), "id", "left_semi"), feats, trees, sample_size, seed)
    if save_to:
        forest.withColumn("feature_name", F.get(F.array(*[F.lit(f) for f in feats]), F.col("feature"))).write.mode(
            "overwrite").parquet(save_to)
    return isolation.score(scaled, feats, forest, sample_size)


def isolation_scores(spark: SparkSession, base_dir: str, trees: int = 260, sample_size: int = 256,
                     seed: int = 42) -> DataFrame:
    """Isolation-forest score of every product over all numeric features; higher is stranger."""
    p = _plant(spark, base_dir)
    scores = isolation_table(p, labelled_products(p), trees, sample_size, seed)
    return ingest.products_of(p).select("id", "split").join(scores, "id")


# -- tuning, family, stacked and grid experiments ------------------------------

def all_product_vectors(p: Plant) -> DataFrame:
    """Scaled feature vector of every product (labelled or not), in the model feature order."""
    return product_vectors(p).select("id", "features")


def graph_feature_data(p: Plant) -> tuple[DataFrame, int]:
    """Model data with route-risk exposure and trajectory features appended to the vector."""
    from pyspark.ml.feature import VectorAssembler
    from plantline.plans import insight_reports
    data, feats = model_data(p)
    expo = insight_reports.route_exposure(p.spark, p.base_dir).drop("split")
    traj = insight_reports.trajectory_features(p.spark, p.base_dir).drop("split")
    extra = [c for c in expo.columns if c != "id"] + [c for c in traj.columns if c != "id"]
    joined = (data.withColumnRenamed("features", "__base").join(expo, "id", "left").join(traj, "id", "left")
              .fillna(0.0, subset=extra))
    out = p.memo("graph_feature_data", lambda: VectorAssembler(
        inputCols=["__base", *extra], outputCol="features", handleInvalid="keep")
        .transform(joined).drop("__base", *extra), shared=True)
    return out, len(feats) + len(extra)


def tune_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four boosted-tree configurations on two feature sets (model matrix, and with route-risk
    features), each stopped early on the validation fold; the best by validation MCC is flagged."""
    from plantline.operators import experiments
    p = _plant(spark, base_dir)

    def build():
        data, feats = model_data(p)
        return experiments.tune_boosted({"matrix": (data, len(feats)),
                                         "matrix_with_route_risk": graph_feature_data(p)})
    return p.memo("tuning", build, shared=True)


def global_validation_scores(p: Plant) -> DataFrame:
    _m, scores, _metrics, _f = _fit(p, "boosted")
    return scores.select("id", "score")


def family_models(spark: SparkSession, base_dir: str, min_rows: int = 2500, min_failures: int = 20) -> DataFrame:
    """Per k-means product family: its own boosted model when large enough, else the global score."""
    from plantline.operators import experiments
    from plantline.plans.family_reports import product_families
    p = _plant(spark, base_dir)
    data, _feats = model_data(p)
    return experiments.family_models(data, product_families(p), global_validation_scores(p),
                                     min_rows=min_rows, min_failures=min_failures)


def order_feature_table(p: Plant) -> DataFrame:
    """Per product: neighbour labels and failure counts in three production orders, and the
    time to the previous, next and nearest failure.  Only labels of the training fold count."""
    from plantline.operators import ordering
    from plantline.plans import model_reports
    timing, fold = model_reports.timing_of(p), training_fold(p)
    nf = ordering.neighbor_failures(ordering.production_positions(timing), fold)
    value_cols = [c for c in nf.columns if c not in ("ordering", "id")]
    wide = nf.groupBy("id").pivot("ordering", list(ordering.ORDERINGS)).agg(
        *[F.first(c).alias(c) for c in value_cols])
    dist = ordering.failure_distance(timing, fold)
    return (wide.join(dist.select("id", *[c for c in dist.columns if c not in ("id", "t")]), "id", "left")
            .join(timing.select("id", "start_time", "end_time"), "id", "left"))


def stacked_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted second stage on the logistic base probability plus production-order features.

    Base probabilities of training products come from models that have not seen them.
    """
    from plantline.operators import experiments
    p = _plant(spark, base_dir)
    base = p.memo("base_probability", lambda: experiments.cross_fitted_scores(model_data(p)[0], all_product_vectors(p)), shared=True)
    order = order_feature_table(p)
    feats = [c for c in order.columns if c != "id"]
    order = p.memo("order_features", lambda: order.select(
        "id", *[F.col(c).cast("double").alias(c) for c in feats]), shared=True)
    return experiments.stacked_model(base, order, folds_of(p), rounds=60, rate=0.1, depth=5, min_leaf=3)


def grid_base(p: Plant) -> tuple[DataFrame, list[str], list[str]]:
    """Labelled products with every numeric column (non-finite values null) and route timing columns."""
    from plantline.plans.model_reports import labelled_products
    from plantline.plans.plant_reports import route_table
    train = p.wide("train", "numeric")
    numeric = [c for c in train.columns if c not in (ID_COLUMN, "Response")]
    finite = [F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.col(c)).alias(c) for c in numeric]
    route = route_table(p).select("id", "start_time", "end_time", "cycle_time", "processing_time",
                                  F.col("station_count").cast("double").alias("station_count"),
                                  F.col("line_count").cast("double").alias("line_count"))
    other = ["start_time", "end_time", "cycle_time", "processing_time", "station_count", "line_count"]
    base = p.memo("grid_base", lambda: labelled_products(p).join(
        train.select(F.col(ID_COLUMN).alias("id"), *finite), "id").join(route, "id", "left"), shared=True)
    return base, numeric, other


def experiment_grid(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    shares=None, gates=None, grid_models=None, parallelism: int = 8) -> DataFrame:
    """Train shares x present-rate gates x models; resumes from the run log and refits the winner.

    The run log lives in the job folder (by default under the session's
    checkpoint folder), so a stopped grid picks up where it stopped.
    """
    from plantline.operators import experiments
    from plantline.plans.jobs import job_folder
    p = _plant(spark, base_dir)
    base, numeric, other = grid_base(p)
    log_dir = os.path.join(job_folder(spark, "experiment_grid", base_dir, out_dir), "runs")
    return experiments.run_grid(
        spark, base, lambda fold: selection.numeric_signal(p.wide("train", "numeric"), fold), numeric, other,
        log_dir, shares=shares or experiments.GRID_SHARES, gates=gates or experiments.GRID_GATES,
        grid_models=grid_models or experiments.GRID_MODELS, parallelism=parallelism)
