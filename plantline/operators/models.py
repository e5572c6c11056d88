"""Failure models on the model matrix: MLlib fits, held-out evaluation and
feature importances.

The model matrix, one row per product, is imputed and scaled with training
statistics, assembled to vectors and fitted with a class-balanced weight column.  Evaluation reuses the evaluation operators on
the held-out fold, so thresholds and metrics are the same as everywhere else.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.operators import evaluation, selection
from plantline.session import shared_checkpoint_dir


def weighted(data: DataFrame, labels: DataFrame) -> DataFrame:
    """``data`` with label and the balanced weight of its ``response`` among ``labels`` (id, response)."""
    w = selection.class_weights(labels).select("response", "weight")
    return data.join(F.broadcast(w), "response").withColumn("label", F.col("response").cast("double"))


def make_estimator(kind: str, **params):
    common = dict(featuresCol="features", labelCol="label", weightCol="weight")
    if kind == "logistic":
        return LogisticRegression(maxIter=params.get("max_iter", 200), regParam=params.get("reg", 0.01),
                                  elasticNetParam=0.0, **common)
    if kind == "forest":
        return RandomForestClassifier(numTrees=params.get("trees", 80), maxDepth=params.get("depth", 14),
                                      minInstancesPerNode=params.get("min_leaf", 10),
                                      seed=params.get("seed", 42), **common)
    if kind == "boosted":
        extra = {}
        if params.get("validation_col"):
            extra["validationIndicatorCol"] = params["validation_col"]
        return GBTClassifier(maxIter=params.get("rounds", 220), stepSize=params.get("rate", 0.05),
                             maxDepth=params.get("depth", 4), seed=params.get("seed", 42),
                             minInstancesPerNode=params.get("min_leaf", 1),
                             subsamplingRate=params.get("subsample", 1.0),
                             featureSubsetStrategy=str(params.get("colsample", "all")), **extra, **common)
    if kind == "linear_svc":
        return LinearSVC(maxIter=params.get("max_iter", 100), regParam=params.get("reg", 0.01), **common)
    raise ValueError(f"unknown model kind {kind}")


def positive_score(predictions: DataFrame) -> F.Column:
    """Score of the failure class: the probability when the model has one, else the raw margin."""
    if "probability" in predictions.columns:
        return vector_to_array("probability")[1]
    return vector_to_array("rawPrediction")[1]


def evaluate(scored: DataFrame) -> DataFrame:
    """Best-MCC threshold metrics and ranking metrics of (model, id, score, response) rows."""
    best = evaluation.best_threshold(scored)
    rank = evaluation.ranking_metrics(scored)
    return best.join(rank, "model").select("model", "threshold", "mcc", "precision", "recall",
                                           "pr_auc", "roc_auc")


def fit_and_evaluate(data: DataFrame, kind: str, name: str | None = None, **params):
    """Fit on fold 'train', score fold 'validation'; return (model, scores, metrics row)."""
    name = name or kind
    train = data.where(F.col("fold") == "train")
    valid = data.where(F.col("fold") == "validation")
    t0 = time.time()
    model = make_estimator(kind, **params).fit(train)
    fit_seconds = time.time() - t0
    out = model.transform(valid)
    scored = out.select(F.lit(name).alias("model"), "id", positive_score(out).alias("score"), "response")
    shared_checkpoint_dir(data.sparkSession)
    scored = scored.checkpoint()
    best = evaluation.best_threshold(scored)
    rank = evaluation.ranking_metrics(scored)
    sizes = data.groupBy().agg(F.count(F.when(F.col("fold") == "train", 1)).alias("n_train"),
                               F.count(F.when(F.col("fold") == "validation", 1)).alias("n_validation"))
    metrics = (best.join(rank, "model").crossJoin(sizes)
               .select("model", "n_train", "n_validation", "threshold", "mcc", "precision", "recall",
                       "pr_auc", "roc_auc", F.lit(round(fit_seconds, 3)).alias("fit_seconds")))
    return model, scored, metrics


def feature_importance(model, features: Sequence[str], spark) -> DataFrame:
    """Importance share and rank of each feature with a non-zero importance.

    Trees report MLlib's impurity-based importances; linear models report
    absolute coefficients.
    """
    if hasattr(model, "featureImportances"):
        values = model.featureImportances.toArray().tolist()
    else:
        values = [abs(v) for v in model.coefficients.toArray().tolist()]
    rows = [(f, float(v)) for f, v in zip(features, values) if v != 0.0]
    df = spark.createDataFrame(rows, "feature string, importance double")
    total = df.agg(F.sum("importance").alias("__t"))
    # one row per model feature: bounded by the selected feature list
    ranked = df.crossJoin(F.broadcast(total)).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc())).cast("int"))
    return ranked.select("feature", "importance", (F.col("importance") / F.col("__t")).alias("share"), "rank")


def reconstruction_scores(scaled_wide: DataFrame, features: Sequence[str], fit_on: Column,
                          k: int = 16, save_to: str | None = None) -> DataFrame:
    """Mean squared residual after projecting each product onto the top-``k`` principal subspace.

    The subspace is fitted on the rows where ``fit_on`` holds (centred); for orthonormal
    components V the residual is |x - m|^2 - |V'(x - m)|^2.  With ``save_to`` the fitted steps are
    saved there, inputs by name.
    """
    columns = VectorAssembler(inputCols=list(features), outputCol="raw", handleInvalid="keep")
    centre = StandardScaler(inputCol="raw", outputCol="x", withMean=True, withStd=False)
    steps = Pipeline(stages=[columns, centre, PCA(k=min(k, len(features)), inputCol="x", outputCol="z")]).fit(
        scaled_wide.where(fit_on))
    if save_to:
        steps.write().overwrite().save(save_to)
    out = steps.transform(scaled_wide)

    def sq(c):
        return F.aggregate(vector_to_array(c), F.lit(0.0), lambda acc, v: acc + v * v)

    return out.select("id", ((sq("x") - sq("z")) / F.lit(float(len(features)))).alias("score"))
