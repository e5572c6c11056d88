"""Model evaluation over a ``scores`` table (model, id, score, response).

Every operator groups by model, so one job evaluates many models.  Threshold
searches bucket rows by candidate thresholds and accumulate per-bucket
counts (a handful of buckets per model); ranking metrics accumulate counts
over distinct scores with a distributed ordered scan, so no model's scores
ever sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product as grid_product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.stats import global_row_number, safe_div
from plantline.operators.ordering import ordered_scan


def _d(c) -> Column:
    return c.cast("double")


def mcc_expr(tp, fp, tn, fn) -> Column:
    den = F.sqrt(_d(tp + fp) * _d(tp + fn) * _d(tn + fp) * _d(tn + fn))
    return F.coalesce(F.try_divide(_d(tp) * _d(tn) - _d(fp) * _d(fn), den), F.lit(0.0))


def _metrics(tp, fp, tn, fn):
    prec = F.coalesce(safe_div(tp, tp + fp), F.lit(0.0))
    rec = F.coalesce(safe_div(tp, tp + fn), F.lit(0.0))
    f1 = F.coalesce(safe_div(2 * prec * rec, prec + rec), F.lit(0.0))
    return prec, rec, f1, mcc_expr(tp, fp, tn, fn)


def classification_metrics(scores: DataFrame, threshold: float) -> DataFrame:
    """Confusion counts, precision, recall, F1 and MCC per model at score >= threshold."""
    pred = F.coalesce(F.col("score") >= F.lit(threshold), F.lit(False))
    y = F.col("response") == 1
    c = scores.groupBy("model").agg(
        F.count(F.when(pred & y, 1)).alias("tp"), F.count(F.when(pred & ~y, 1)).alias("fp"),
        F.count(F.when(~pred & ~y, 1)).alias("tn"), F.count(F.when(~pred & y, 1)).alias("fn"))
    prec, rec, f1, mcc = _metrics(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    return c.select("model", "tp", "fp", "tn", "fn", prec.alias("precision"), rec.alias("recall"),
                    f1.alias("f1"), mcc.alias("mcc"))


def quantile_levels(top: float = 0.995, steps: int = 80, start: float = 0.50) -> list[float]:
    return [start + i * (top - start) / (steps - 1) for i in range(steps)]


def threshold_sweep(scores: DataFrame, candidates: DataFrame) -> DataFrame:
    """Metrics at every candidate threshold: (model, threshold, tp, fp, tn, fn, alerts, mcc, ...).

    ``candidates`` holds (model, thresholds array, sorted ascending).  Each
    score row falls in the bucket of the largest candidate not above it;
    counts per bucket are accumulated from the top bucket down.
    """
    joined = scores.join(F.broadcast(candidates), "model")
    bucket = F.when(F.col("score").isNull(), F.lit(0)).otherwise(
        F.size(F.filter("thresholds", lambda c: c <= F.col("score"))))
    per = joined.groupBy("model", bucket.alias("bucket")).agg(
        F.count(F.when(F.col("response") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("response") != 1, 1)).alias("neg"))
    tot = per.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    grid = candidates.select("model", F.posexplode("thresholds").alias("j", "threshold")) \
        .withColumn("bucket", F.col("j") + 1)
    # bounded window: at most one row per candidate threshold of one model
    w = Window.partitionBy("model").orderBy(F.col("bucket").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    cum = (grid.join(per, ["model", "bucket"], "left").fillna(0, ["pos", "neg"])
           .withColumn("tp", F.sum("pos").over(w)).withColumn("fp", F.sum("neg").over(w))
           .join(tot, "model"))
    tp, fp = F.col("tp"), F.col("fp")
    tn, fn = F.col("N") - fp, F.col("P") - tp
    prec, rec, f1, mcc = _metrics(tp, fp, tn, fn)
    return cum.select("model", "threshold", "tp", "fp", tn.alias("tn"), fn.alias("fn"),
                      (tp + fp).alias("alerts"), prec.alias("precision"), rec.alias("recall"),
                      f1.alias("f1"), mcc.alias("mcc"))


def quantile_candidates(scores: DataFrame, levels: Sequence[float]) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in levels])
    return (scores.where(F.col("score").isNotNull()).groupBy("model")
            .agg(F.array_sort(F.array_distinct(F.percentile("score", qs))).alias("thresholds")))


def best_threshold(scores: DataFrame, top: float = 0.995, steps: int = 80) -> DataFrame:
    """Quantile candidate with the best MCC per model (ties: lowest threshold)."""
    sweep = threshold_sweep(scores, quantile_candidates(scores, quantile_levels(top, steps)))
    w = Window.partitionBy("model").orderBy(F.col("mcc").desc(), F.col("threshold").asc())
    return (sweep.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
            .select("model", "threshold", "mcc", "precision", "recall",
                    F.col("alerts").cast("long").alias("alerts")))


def _within_model_cumulative(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Cumulative sum of ``value`` within each model along ``order`` (distributed)."""
    scanned = ordered_scan(df, [F.col("model").asc(), *order], value, "sum", "__g")
    totals = df.groupBy("model").agg(F.sum(value).alias("__t"))
    offs = totals.select("model", F.coalesce(F.sum("__t").over(
        Window.orderBy("model").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    return scanned.join(F.broadcast(offs), "model").withColumn(name, F.col("__g") - F.col("__off")) \
        .drop("__g", "__off")


def counts_above(scores: DataFrame) -> DataFrame:
    """Per model and distinct score: failures (``pos``) and passes (``neg``) with it, with at least it
    (``cum_pos``, ``cum_neg``), and of the whole model (``P``, ``N``).  Null scores do not count."""
    per = scores.where(F.col("score").isNotNull()).groupBy("model", "score").agg(
        F.count(F.when(F.col("response") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("response") != 1, 1)).alias("neg"))
    cp = _within_model_cumulative(per, [F.col("score").desc()], "pos", "cum_pos")
    cn = _within_model_cumulative(per.select("model", "score", "neg"), [F.col("score").desc()],
                                  "neg", "cum_neg").select("model", "score", "cum_neg")
    tot = per.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cp.join(cn, ["model", "score"]).join(tot, "model")


def ranking_metrics(scores: DataFrame) -> DataFrame:
    """Step-wise average precision (ties together) and ROC AUC (ties count 1/2) per model."""
    return ranking_from_counts(scores, counts_above(scores))


def ranking_from_counts(scores: DataFrame, out: DataFrame) -> DataFrame:
    """:func:`ranking_metrics` of ``scores``, given their :func:`counts_above`."""
    ap_term = safe_div(F.col("pos"), F.col("P")) * safe_div(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
    auc_term = F.col("pos") * (F.col("N") - F.col("cum_neg") + F.lit(0.5) * F.col("neg"))
    agg = out.groupBy("model", "P", "N").agg(F.sum(ap_term).alias("__ap"), F.sum(auc_term).alias("__auc"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    rows = scores.groupBy("model").agg(F.count(F.lit(1)).alias("rows"),
                                       F.count(F.when(F.col("response") == 1, 1)).alias("positives"))
    return (rows.join(agg, "model", "left")
            .select("model", F.when(ok, F.col("__ap")).alias("pr_auc"),
                    F.when(ok, F.col("__auc") / (_d(F.col("P")) * _d(F.col("N")))).alias("roc_auc"),
                    "positives", "rows"))


def prevalence_threshold(scores: DataFrame) -> DataFrame:
    """The (1 - failure rate) quantile of each model's training scores.

    The per-model rate is a fitted parameter (one number per model), read
    back to build each model's exact quantile.
    """
    rates = (scores.groupBy("model")
             .agg(safe_div(F.count(F.when(F.col("response") == 1, 1)), F.count(F.lit(1))).alias("rate"))
             .collect())
    parts = []
    for r in rates:
        q = min(max(1.0 - (r["rate"] or 0.0), 0.0), 1.0)
        parts.append(scores.where((F.col("model") == r["model"]) & F.col("score").isNotNull())
                     .agg(F.percentile("score", F.lit(q)).alias("threshold"))
                     .select(F.lit(r["model"]).alias("model"), F.lit(r["rate"]).cast("double").alias("rate"),
                             "threshold"))
    if not parts:
        return scores.sparkSession.createDataFrame([], "model string, rate double, threshold double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_alerts(scores: DataFrame, share: float = 0.01) -> DataFrame:
    """Add ``alert``, whether a row is among its model's top ``k`` = max(1, ceil(share * rows)), and the model's ``fails``."""
    ranked = global_row_number(scores, [F.col("model").asc(), F.col("score").desc_nulls_last(),
                                        F.col("id").asc()], "__g")
    sizes = scores.groupBy("model").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count(F.when(F.col("response") == 1, 1)).alias("fails"))
    offs = sizes.select("model", "fails", F.greatest(F.lit(1), F.ceil(F.col("rows") * F.lit(share))).cast("long").alias("k"),
                        F.coalesce(F.sum("rows").over(Window.orderBy("model").rowsBetween(Window.unboundedPreceding, -1)),
                                   F.lit(0)).alias("__off"))
    return ranked.join(F.broadcast(offs), "model").withColumn(
        "alert", F.col("__g") - F.col("__off") < F.col("k")).drop("__g", "__off")


def precision_recall_at_k(scores: DataFrame, share: float = 0.01) -> DataFrame:
    """Precision and recall among each model's top max(1, ceil(share * rows)) rows."""
    return hits_at_k(with_alerts(scores, share))


def hits_at_k(alerts: DataFrame) -> DataFrame:
    """:func:`precision_recall_at_k`, given the rows of :func:`with_alerts`."""
    hits = alerts.where("alert").groupBy("model", "k", "fails").agg(F.count(F.when(F.col("response") == 1, 1)).alias("hits"))
    return hits.select("model", "k", "hits", (F.col("hits") / F.col("k")).alias("precision_at_k"),
                       F.coalesce(safe_div(F.col("hits"), F.col("fails")), F.lit(0.0)).alias("recall_at_k"))


BLEND_STEPS = (0.0, 0.15, 0.3, 0.5, 0.7, 0.85, 1.0)


def weight_grid(models: Sequence[str], steps: Sequence[float] = BLEND_STEPS) -> list[tuple[float, ...]]:
    """Every weight vector over ``models`` from ``steps`` summing to 1, in lexicographic order."""
    return [w for w in grid_product(steps, repeat=len(models)) if abs(sum(w) - 1.0) <= 1e-9]


def blend_scores(scores: DataFrame, models: Sequence[str], top: float = 0.995,
                 steps: int = 80) -> DataFrame:
    """Best-threshold MCC of every convex blend of clipped, rescaled model scores."""
    models = sorted(models)
    bounds = (scores.groupBy("model").agg(
        F.percentile("score", F.lit(0.01)).alias("lo"), F.percentile("score", F.lit(0.99)).alias("hi")))
    clipped = (scores.join(F.broadcast(bounds), "model")
               .withColumn("c", F.least(F.greatest("score", "lo"), "hi")))
    scaled = clipped.withColumn("s", F.when(F.col("hi") > F.col("lo"),
                                            (F.col("c") - F.col("lo")) / (F.col("hi") - F.col("lo")))
                                .otherwise(F.lit(0.0)))
    wide = scaled.groupBy("id").pivot("model", models).agg(F.first("s")) \
        .join(scores.select("id", "response").dropDuplicates(["id"]), "id")
    grid = weight_grid(models)
    vecs = F.array(*[F.struct(F.lit(i).alias("v"), *[F.lit(x).alias(m) for m, x in zip(models, w)])
                     for i, w in enumerate(grid)])
    blended = wide.select("id", "response", F.explode(vecs).alias("w"), *[F.col(m) for m in models])
    score = sum((F.col(f"w.{m}") * F.coalesce(F.col(m), F.lit(0.0)) for m in models), F.lit(0.0))
    long = blended.select(F.col("w.v").cast("string").alias("model"), "id", "response", score.alias("score"))
    best = best_threshold(long, top, steps)
    spark = scores.sparkSession
    wdf = spark.createDataFrame(
        [(str(i), {m: float(x) for m, x in zip(models, w)}, i) for i, w in enumerate(grid)],
        "model string, weights map<string,double>, ord int")
    out = wdf.join(best, "model")
    top_w = Window.orderBy(F.col("mcc").desc(), F.col("ord").asc())
    return out.withColumn("__r", F.row_number().over(top_w)).select(
        "weights", "mcc", "threshold", (F.col("__r") == 1).alias("best"))


def model_leaderboard(runs: DataFrame, baseline: str = "logistic", include_leaky: bool = False) -> DataFrame:
    """Best completed run per model, ranked by (MCC, PR-AUC), with the gain over the baseline."""
    kept = runs.where((F.col("status") == "completed") & F.col("mcc").isNotNull())
    if not include_leaky:
        kept = kept.where(F.col("feature_set") != "order_features")
    # the run log is a bounded experiment grid, so a global window is fine here
    ranked = kept.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("mcc").desc(), F.col("pr_auc").desc_nulls_last(), F.col("run_id").asc()))
        .cast("int"))
    best = (ranked.groupBy("model").agg(F.min_by(F.struct("run_id", "mcc", "pr_auc", "fit_seconds", "rank"),
                                                 F.col("rank")).alias("b"))
            .select("model", "b.*"))
    base = best.where(F.col("model") == baseline).select(F.col("mcc").alias("__base"))
    return best.crossJoin(F.broadcast(base.unionByName(
        best.sparkSession.createDataFrame([(None,)], "__base double")).agg(F.max("__base").alias("__base")))) \
        .select("model", "run_id", "mcc", "pr_auc", "fit_seconds", "rank",
                (F.col("mcc") - F.col("__base")).alias("gain"))


__all__ = ["classification_metrics", "best_threshold", "threshold_sweep", "ranking_metrics",
           "prevalence_threshold", "precision_recall_at_k", "blend_scores", "weight_grid",
           "model_leaderboard", "mcc_expr"]
