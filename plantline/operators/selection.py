"""Feature selection, categorical encoding, sampling and the model matrix.

Signals are grouped aggregates per column over the long cell table; the
chosen column and level lists are small fitted parameters (tens to hundreds
of names) and are the only things brought back to the driver.  Samples and
splits rank rows by a seeded hash with a distributed global row number, so
they are exact, deterministic and independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.stats import attach_scalars, global_row_number, safe_div, small_row_number
from plantline.operators.failure import numeric_cells_with_label
from plantline.operators.ingest import wide_to_cells
from plantline.sources.plant import ID_COLUMN, LABEL_COLUMN, feature_columns

MISSING_LEVEL = "__MISSING__"


def labelled_rows(train_numeric: DataFrame, training_ids: DataFrame | None = None) -> DataFrame:
    lab = train_numeric.where(F.col(LABEL_COLUMN).isNotNull())
    if training_ids is not None:
        lab = lab.join(training_ids.select(F.col("id").alias(ID_COLUMN)), ID_COLUMN, "left_semi")
    return lab


def numeric_signal(train_numeric: DataFrame, training_ids: DataFrame | None = None) -> DataFrame:
    """Per numeric column: present rate, Pearson r on present rows, failure-rate gap."""
    lab = labelled_rows(train_numeric, training_ids)
    totals = lab.agg(F.count(F.lit(1)).alias("__rows"), F.sum(F.col(LABEL_COLUMN).cast("double")).alias("__fails"))
    cells = numeric_cells_with_label(lab).withColumn("y", F.col("response").cast("double"))
    stats = cells.groupBy("column").agg(
        F.count(F.lit(1)).alias("present"), F.sum("y").alias("fail_present"),
        F.try_divide(F.covar_pop("value", "y"), F.stddev_pop("value") * F.stddev_pop("y")).alias("__r"),
        (F.max("value") > F.min("value")).alias("__varies"))
    names = train_numeric.sparkSession.createDataFrame(
        [(f.column,) for f in feature_columns(train_numeric)], "column string")
    out = attach_scalars(F.broadcast(names).join(stats, "column", "left"), totals)
    present = F.coalesce("present", F.lit(0))
    missing = F.col("__rows") - present
    rate_p = safe_div(F.col("fail_present"), present)
    rate_m = safe_div(F.col("__fails") - F.coalesce("fail_present", F.lit(0.0)), missing)
    gap = F.coalesce(F.abs(rate_p - rate_m), F.lit(0.0))
    return out.select("column", safe_div(present, F.col("__rows")).alias("present_rate"),
                      F.when(F.col("__varies"), F.col("__r")).alias("r"),
                      rate_p.alias("rate_present"), rate_m.alias("rate_missing"), gap.alias("gap"))


def select_numeric(signal: DataFrame, gate: float = 0.005, k: int = 80) -> DataFrame:
    """Columns above the present-rate gate, top ``k`` by max(|r|, gap)."""
    kept = (signal.where(F.col("present_rate") >= gate)
            .withColumn("signal", F.greatest(F.coalesce(F.abs("r"), F.lit(0.0)), F.col("gap"))))
    ranked = small_row_number(kept, [F.col("signal").desc(), F.col("column").asc()])
    return ranked.where(F.col("rank") <= k).select("column", "signal", "rank")


def _categorical_long(labels: DataFrame, train_categorical: DataFrame) -> DataFrame:
    cells = wide_to_cells(train_categorical, "categorical", "train").select("id", "column", "level")
    return cells.dropDuplicates(["id", "column", "level"]).join(labels, "id")


def categorical_signal(train_numeric: DataFrame, train_categorical: DataFrame, k: int = 20,
                       min_values: int = 200, rate_range: tuple[float, float] = (0.0001, 0.9999),
                       training_ids: DataFrame | None = None) -> DataFrame:
    """Top ``k`` categorical columns by the failure-rate gap between present and missing rows."""
    lab = labelled_rows(train_numeric, training_ids)
    labels = (lab.select(F.col(ID_COLUMN).alias("id"), F.col(LABEL_COLUMN).cast("double").alias("y"))
              .groupBy("id").agg(F.max("y").alias("y")))
    totals = labels.agg(F.count(F.lit(1)).alias("__rows"), F.sum("y").alias("__fails"))
    present_ids = _categorical_long(labels, train_categorical).select("id", "column", "y") \
        .dropDuplicates(["id", "column"])
    stats = present_ids.groupBy("column").agg(F.count(F.lit(1)).alias("values"),
                                              F.sum("y").alias("fp"))
    names = train_categorical.sparkSession.createDataFrame(
        [(f.column,) for f in feature_columns(train_categorical)], "column string")
    out = attach_scalars(F.broadcast(names).join(stats, "column", "left"), totals)
    values = F.coalesce("values", F.lit(0)).cast("long")
    rate_p = safe_div(F.col("fp"), values)
    rate_m = safe_div(F.col("__fails") - F.coalesce("fp", F.lit(0.0)), F.col("__rows") - values)
    out = out.select("column", values.alias("values"),
                     safe_div(values, F.col("__rows")).alias("present_rate"),
                     F.coalesce(F.abs(rate_p - rate_m), F.lit(0.0)).alias("gap"))
    lo, hi = rate_range
    strict = (F.col("values") >= min_values) & F.col("present_rate").between(lo, hi)
    loose = F.col("values") >= min_values
    n_strict = out.agg(F.count(F.when(strict, 1)).alias("__ns"))
    out = attach_scalars(out, n_strict).where(F.when(F.col("__ns") >= k, strict).otherwise(loose))
    ranked = small_row_number(out, [F.col("gap").desc(), F.col("column").asc()])
    return ranked.where(F.col("rank") <= k).select("column", "values", "present_rate", "gap", "rank")


def learn_levels(train_numeric: DataFrame, train_categorical: DataFrame, columns: DataFrame,
                 top: int = 12, min_count: int = 50, training_ids: DataFrame | None = None) -> DataFrame:
    """Up to ``top`` indicative levels per chosen column, the missing marker included."""
    lab = labelled_rows(train_numeric, training_ids)
    labels = (lab.select(F.col(ID_COLUMN).alias("id"), F.col(LABEL_COLUMN).cast("double").alias("y"))
              .groupBy("id").agg(F.max("y").alias("y")))
    totals = labels.agg(F.count(F.lit(1)).alias("__rows"), F.sum("y").alias("__fails"))
    chosen = F.broadcast(columns.select("column"))
    long = _categorical_long(labels, train_categorical).join(chosen, "column", "left_semi")
    per_level = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("count"),
                                                    F.sum("y").alias("fails"))
    present = long.select("id", "column", "y").dropDuplicates(["id", "column"]).groupBy("column").agg(
        F.count(F.lit(1)).alias("__present"), F.sum("y").alias("__pf"))
    miss = attach_scalars(chosen.join(present, "column", "left"), totals).select(
        "column", F.lit(MISSING_LEVEL).alias("level"),
        (F.col("__rows") - F.coalesce("__present", F.lit(0))).alias("count"),
        (F.col("__fails") - F.coalesce("__pf", F.lit(0.0))).alias("fails")).where(F.col("count") > 0)
    levels = per_level.unionByName(miss).withColumn(
        "failure_rate", safe_div(F.col("fails"), F.col("count")))
    w = Window.partitionBy("column").orderBy(F.col("failure_rate").desc(), F.col("count").desc(),
                                             F.col("level").asc())
    ranked = levels.withColumn("rank", F.row_number().over(w).cast("int"))
    return (ranked.where((F.col("rank") <= top) & (F.col("count") >= min_count))
            .select("column", "level", F.col("count").cast("long").alias("count"),
                    "failure_rate", "rank"))


def level_feature_name(column: str, level: str) -> str:
    return f"{column}__eq_{level.replace(' ', '_').replace('/', '_')}"


def encoding_plan(levels: DataFrame) -> list[tuple[str, str | None, str]]:
    """(column, level or None for the missing flag, feature name), from learned levels.

    The plan is a fitted parameter as small as the chosen levels, so it is
    collected once to build column expressions.
    """
    rows = levels.select("column", "level").orderBy("column", "level").collect()
    cols = sorted({r["column"] for r in rows})
    plan = [(c, None, f"{c}__is_missing") for c in cols]
    plan += [(r["column"], r["level"], level_feature_name(r["column"], r["level"]))
             for r in rows if r["level"] != MISSING_LEVEL]
    return plan


def encode_categoricals(categorical: DataFrame, plan: list[tuple[str, str | None, str]]) -> DataFrame:
    """Long one-hot flags per (id, feature) including zeros; other levels give all zeros.

    Repeated records of a product are merged before its flags become rows: each flag is a bit of some
    numbers per record.  A flag that differs between them gives a row for either value.
    """
    if not plan:
        return categorical.sparkSession.createDataFrame([], "id bigint, feature string, value int")
    width, places = 60, {}
    for i, (_column, _level, name) in enumerate(plan):
        places.setdefault(name, []).append(i)
    flags = [F.col(column).isNull() if level is None else F.col(column) == F.lit(level) for column, level, _name in plan]
    bits = [F.when(flag, F.lit(1 << i % width)).otherwise(F.lit(0)).cast("long") for i, flag in enumerate(flags)]
    words = [reduce(Column.bitwiseOR, bits[i:i + width]).alias(f"w{i // width}") for i in range(0, len(bits), width)]
    merged = categorical.select(F.col(ID_COLUMN).alias("id"), *words).groupBy("id").agg(
        *[F.bit_and(f"w{i}").alias(f"all{i}") for i in range(len(words))],
        *[F.bit_or(f"w{i}").alias(f"any{i}") for i in range(len(words))])

    def flag_of(kind: str, at: list[int], pick) -> Column:
        found = [F.getbit(f"{kind}{i // width}", F.lit(i % width)).cast("int") for i in at]
        return found[0] if len(found) == 1 else pick(*found)

    rows = [F.struct(F.lit(name).alias("feature"), flag_of("all", at, F.least).alias("low"),
                     flag_of("any", at, F.greatest).alias("high")) for name, at in places.items()]
    return (merged.select("id", F.inline(F.array(*rows)))
            .select("id", "feature", F.explode(F.sequence("low", "high")).alias("value")))


def hash_rank(df: DataFrame, seed: int, key: str = "id", name: str = "__r",
              by: Sequence[str] = ()) -> DataFrame:
    """0-based rank of rows by a seeded hash of ``key`` (ties by key), distributed."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return global_row_number(df.withColumn("__h", h), [*(F.col(b) for b in by), F.col("__h"),
                                                       F.col(key)], name).drop("__h")


def downsample_negatives(labelled: DataFrame, max_passes: int = 220_000, seed: int = 42,
                         passes_only: bool = False) -> DataFrame:
    """All failures plus exactly min(max_passes, passes) uniformly drawn passes."""
    passes = hash_rank(labelled.where(F.col("response") == 0), seed).where(F.col("__r") < max_passes)
    kept = passes.select("id", "response")
    if passes_only:
        return kept
    return labelled.where(F.col("response") == 1).select("id", "response").unionByName(kept)


def stratified_split(labelled: DataFrame, train_share: float = 0.8, seed: int = 42,
                     folds: Sequence[tuple[str, float]] | None = None) -> DataFrame:
    """Label-stratified folds; within each label the first fold gets round(share * n) rows.

    ``folds`` gives (name, cumulative share) pairs for more than two folds.
    """
    folds = list(folds or [("train", train_share), ("validation", 1.0)])
    ranked = hash_rank(labelled.select("id", "response"), seed, by=["response"])
    n = labelled.groupBy("response").agg(F.count(F.lit(1)).alias("__n"))
    # rank within the label: subtract the global offset of the label block
    offs = ranked.groupBy("response").agg(F.min("__r").alias("__o"))
    ranked = (ranked.join(F.broadcast(offs), "response").join(F.broadcast(n), "response")
              .withColumn("__k", F.col("__r") - F.col("__o")))
    fold = F.lit(folds[-1][0])
    for name, cum in reversed(folds[:-1]):
        fold = F.when(F.col("__k") < F.round(F.col("__n") * F.lit(cum)), F.lit(name)).otherwise(fold)
    return ranked.select("id", F.col("response").cast("int").alias("response"), fold.alias("fold"))


def class_weights(labelled: DataFrame) -> DataFrame:
    """Balanced weight n / (2 n_class) per label and the negative-to-positive ratio."""
    counts = labelled.groupBy("response").agg(F.count(F.lit(1)).alias("n_class"))
    tot = labelled.agg(F.count(F.lit(1)).alias("__n"),
                       F.count(F.when(F.col("response") == 1, 1)).alias("__pos"),
                       F.count(F.when(F.col("response") == 0, 1)).alias("__neg"))
    out = attach_scalars(counts, tot)
    return out.select(F.col("response").cast("int").alias("response"), "n_class",
                      (F.col("__n") / (F.lit(2.0) * F.col("n_class"))).alias("weight"),
                      safe_div(F.col("__neg"), F.col("__pos")).alias("scale_pos"))


@dataclass(frozen=True)
class FeatureRows:
    """One row per product: its own columns, ``id`` among them, and ``features[i]`` in column ``x{i}``.

    Features stay columns until a result needs them as rows, so a product is shuffled and stored as one
    row.  Columns have plain names because feature names hold category levels, thus any character.
    """

    rows: DataFrame
    features: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f"x{i}" for i in range(len(self.features))]

    def long(self, *keep: str) -> DataFrame:
        """The columns ``keep``, ``feature`` and ``value``, one row per product and feature."""
        cells = [F.struct(F.lit(name).alias("feature"), F.col(c).alias("value"))
                 for name, c in zip(self.features, self.columns)]
        return self.rows.select(*keep, F.inline(F.array(*cells)))

    def vectors(self, *keep: str) -> DataFrame:
        """The columns ``keep`` and the vector ``features``."""
        return VectorAssembler(inputCols=self.columns, outputCol="features", handleInvalid="keep").transform(
            self.rows).select(*keep, "features")


def _finite(column: str) -> Column:
    return F.when(~F.isnan(column) & (F.abs(column) != F.lit(math.inf)), F.col(column))


def imputed_statistics(rows: DataFrame, columns: Sequence[str]) -> list[tuple[float, float, float]]:
    """Exact median of each column's finite values, 0 without any, and mean and population deviation with it in all gaps.

    Equal values are counted before they are shuffled, and only counts of distinct values are sorted.  All
    three figures follow from these counts, so the rows are read once.
    """
    counts = (rows.select(F.posexplode(F.array(*[_finite(c) for c in columns])).alias("at", "value"))
              .where(F.col("value").isNotNull()).groupBy("at", "value").agg(F.count(F.lit(1)).alias("n")))
    upto = F.sum("n").over(Window.partitionBy("at").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("total") - 1
    # the mean of equal values is that value, without a rounding error that would pass for a deviation
    mean = F.when(F.min("value") == F.max("value"), F.min("value")).otherwise(F.sum(F.col("value") * F.col("n")) / F.sum("n"))
    off = F.col("value") - F.col("mean")
    found = (counts.withColumn("upto", upto)
             .join(F.broadcast(counts.groupBy("at").agg(F.sum("n").alias("total"), mean.alias("mean"))), "at").groupBy("at").agg(
        F.min(F.when(F.col("upto") * 2 > middle, F.col("value"))).alias("low"),
        F.min(F.when((F.col("upto") - 1) * 2 >= middle, F.col("value"))).alias("high"),
        F.first("total").alias("total"), F.first("mean").alias("mean"), F.sum(off * off * F.col("n")).alias("squares")).collect())
    n_rows, statistics = rows.count(), [(0.0, 0.0, 0.0)] * len(columns)
    for r in found:
        median, gaps = r["low"] * 0.5 + r["high"] * 0.5, (n_rows - r["total"]) / n_rows
        apart = median - r["mean"]
        spread = r["squares"] / n_rows + apart * apart * gaps * (1 - gaps)
        statistics[r["at"]] = median, r["mean"] + apart * gaps, math.sqrt(spread)
    return statistics


def impute_and_scale(matrix: FeatureRows, training: Column) -> FeatureRows:
    """Training-median imputation and z-scores from the statistics of the rows where ``training`` holds."""
    fitted = imputed_statistics(matrix.rows.where(training), matrix.columns)
    scaled = {c: (F.coalesce(_finite(c), F.lit(median)) - F.lit(mean)) / F.lit(std or 1.0)
              for c, (median, mean, std) in zip(matrix.columns, fitted)}
    return FeatureRows(matrix.rows.withColumns(scaled), matrix.features)


def model_matrix(products: DataFrame, numeric: DataFrame, chosen_numeric: list[str],
                 missing_flags: list[str], route_feats: DataFrame | None,
                 families: DataFrame | None, categorical: DataFrame | None,
                 plan: list[tuple[str, str | None, str]]) -> FeatureRows:
    """Model matrix of every product: the columns of ``products`` and its features, by name.

    Side inputs are joined on id as narrow per-product rows.  A product absent
    from a side input gets nulls for that side's features.
    """
    num = numeric.select(F.col(ID_COLUMN).alias("id"), *[F.col(c) for c in chosen_numeric]) \
        .dropDuplicates(["id"])
    wide = products.join(num, "id", "left")
    exprs: list[tuple[str, Column]] = [(c, _finite(c)) for c in chosen_numeric]
    exprs += [(f"{c}__missing", F.when(_finite(c).isNull(), 1.0).otherwise(0.0)) for c in missing_flags]
    if route_feats is not None:
        rcols = [c for c in route_feats.columns if c not in ("id", "split", "response")]
        rf = route_feats.select("id", *[F.col(c).alias(f"__rf_{c}") for c in rcols])
        wide = wide.join(rf, "id", "left")
        exprs += [(c, F.col(f"__rf_{c}")) for c in rcols]
    if families is not None:
        wide = wide.join(families.select("id", F.col("family").alias("__family")), "id", "left")
        exprs.append(("family", F.col("__family")))
    if categorical is not None and plan:
        cat_cols = sorted({c for c, _l, _n in plan})
        cat = categorical.select(F.col(ID_COLUMN).alias("id"), F.lit(True).alias("__has_cat"),
                                 *[F.col(c).alias(f"__c_{c}") for c in cat_cols]).dropDuplicates(["id"])
        wide = wide.join(cat, "id", "left")
        for col, level, name in plan:
            cell = F.col(f"__c_{col}")
            flag = (F.when(cell.isNull(), 1.0).otherwise(0.0) if level is None
                    else F.when(cell == F.lit(level), 1.0).otherwise(0.0))
            exprs.append((name, F.when(F.col("__has_cat"), flag)))
    exprs.sort(key=lambda e: e[0])
    return FeatureRows(wide.select(*products.columns, *[e.cast("double").alias(f"x{i}") for i, (_, e) in enumerate(exprs)]),
                       tuple(name for name, _ in exprs))
