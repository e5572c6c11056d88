"""Failure analysis: rates and lifts by line, station, route, time bin and level.

Rates divide by labelled products (train split with a non-null label).  The
plant-wide baseline is a one-row global aggregate attached by broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.functions.stats import attach_scalars, div_or, safe_div, small_row_number
from plantline.operators.ingest import VISITS_CTE, wide_to_cells
from plantline.sources.plant import ID_COLUMN, LABEL_COLUMN, feature_columns


def labelled(products: DataFrame) -> DataFrame:
    return products.where((F.col("split") == "train") & F.col("response").isNotNull())


def overall_rate(products: DataFrame) -> DataFrame:
    """One row: labelled products, failures and the product-level failure rate."""
    lab = labelled(products)
    return lab.agg(F.count(F.lit(1)).alias("__labelled"),
                   F.coalesce(F.sum("response"), F.lit(0)).cast("long").alias("__failed")) \
        .withColumn("__overall", safe_div(F.col("__failed"), F.col("__labelled")))


def line_failure_rates(products: DataFrame, visits: DataFrame) -> DataFrame:
    """Products, failures, rate and lift per line; a product counts once per line."""
    lab_visits = visits.where((F.col("split") == "train") & F.col("response").isNotNull())
    per_line = (lab_visits.select("id", "line", "response").dropDuplicates(["id", "line"])
                .groupBy("line").agg(F.count(F.lit(1)).alias("products"),
                                     F.sum("response").cast("long").alias("failures")))
    out = attach_scalars(per_line, overall_rate(products))
    rate = safe_div(F.col("failures"), F.col("products"))
    return out.select(F.col("line").cast("int").alias("line"), "products", "failures",
                      rate.alias("failure_rate"),
                      safe_div(rate, F.col("__overall")).alias("lift"))


def station_failure_rates(products: DataFrame, visits: DataFrame, catalog: DataFrame,
                          keep_overall: bool = False) -> DataFrame:
    """Per station of the train tables: labelled visitors, failures, rate, lift, feature count."""
    train_cols = ("numeric", "categorical", "date")
    stations = (catalog.where(F.col("dataset").isin(*train_cols))
                .groupBy("line", "station", "station_key")
                .agg(F.countDistinct("column").cast("int").alias("feature_count")))
    lab_visits = visits.where((F.col("split") == "train") & F.col("response").isNotNull())
    per = lab_visits.groupBy("station_key").agg(
        F.count(F.lit(1)).alias("products"), F.sum("response").cast("long").alias("failures"))
    out = attach_scalars(F.broadcast(stations).join(per, "station_key", "left"),
                         overall_rate(products))
    products_c = F.coalesce("products", F.lit(0)).cast("long")
    rate = div_or(F.col("failures"), products_c, 0.0)
    cols = [F.col("line").cast("int").alias("line"), F.col("station").cast("int").alias("station"),
            "station_key", products_c.alias("products"),
            F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
            rate.alias("failure_rate"), safe_div(rate, F.col("__overall")).alias("lift"),
            "feature_count"]
    if keep_overall:
        cols.append(F.col("__overall").alias("overall_rate"))
    return out.select(*cols)


def high_risk_stations(station_rates: DataFrame, min_products: int = 1000) -> DataFrame:
    """Stations above the plant rate with enough volume, ranked by excess x log10(volume)."""
    excess = F.lit(100.0) * (F.col("failure_rate") - F.col("overall_rate"))
    kept = (station_rates.where(F.col("products") >= min_products)
            .withColumn("excess_pct", excess).where(F.col("excess_pct") > 0)
            .withColumn("risk_score", F.col("excess_pct") * F.log10(F.col("products"))))
    ranked = small_row_number(kept, [F.col("risk_score").desc(), F.col("station_key").asc()])
    return ranked.select("station_key", "products", "failure_rate", "excess_pct", "risk_score", "rank")


def top_flow_paths(routes: DataFrame, top_n: int = 50) -> DataFrame:
    """Commonest plant-order routes of labelled products, with failure rate."""
    lab = routes.where((F.col("split") == "train") & F.col("response").isNotNull())
    route = F.when(F.size("stations") > 0, F.array_join("stations", " > ")) \
        .otherwise(F.lit("no_station_detected"))
    counts = (lab.groupBy(route.alias("route"))
              .agg(F.count(F.lit(1)).alias("products"), F.sum("response").cast("long").alias("failures")))
    top = counts.orderBy(F.col("products").desc(), F.col("route").asc()).limit(top_n)
    ranked = small_row_number(top, [F.col("products").desc(), F.col("route").asc()])
    return ranked.select("rank", "route", "products", "failures",
                         safe_div(F.col("failures"), F.col("products")).alias("failure_rate"))


def quantile_bins(df: DataFrame, value: str, bins: int, group: str | None = None) -> DataFrame:
    """Equal-frequency, right-closed bins of ``value``; the first bin holds its lower edge.

    Equal values have one bin, with both edges at their value.
    Edges are exact linear-interpolation quantiles with repeats dropped; the
    edge array is a global aggregate of ``bins + 1`` numbers, broadcast to rows.
    """
    qs = [k / bins for k in range(bins + 1)]
    keys = [group] if group else []
    edges = (df.groupBy(*keys).agg(F.percentile(F.col(value), F.array(*[F.lit(q) for q in qs]))
                                   .alias("__edges"))
             .withColumn("__edges", F.array_distinct(F.array_sort("__edges"))))
    joined = (df.join(F.broadcast(edges), keys) if keys else attach_scalars(df, edges))
    v = F.col(value)
    idx = F.greatest(F.lit(1), F.size(F.filter("__edges", lambda e: e < v)))
    return (joined.withColumn("bin", idx.cast("int"))
            .withColumn("lo", F.element_at("__edges", F.col("bin")))
            .withColumn("hi", F.coalesce(F.try_element_at("__edges", F.col("bin") + 1), F.col("lo")))
            .drop("__edges"))


def failure_by_time_bin(routes: DataFrame, bins: int = 20) -> DataFrame:
    """Failure rate over equal-frequency bins of start time and processing time."""
    lab = routes.where((F.col("split") == "train") & F.col("response").isNotNull())
    long = lab.select("response", F.explode(F.array(
        F.struct(F.lit("start_time").alias("metric"), F.col("start_time").alias("v")),
        F.struct(F.lit("processing_time").alias("metric"), F.col("processing_time").alias("v")),
    )).alias("m")).select("response", F.col("m.metric").alias("metric"), F.col("m.v").alias("v")) \
        .where(F.col("v").isNotNull())
    binned = quantile_bins(long, "v", bins, group="metric")
    return (binned.groupBy("metric", "bin", "lo", "hi")
            .agg(F.count(F.lit(1)).alias("products"), F.sum("response").cast("long").alias("failures"),
                 F.avg("v").alias("mean_value"))
            .select("metric", "bin", "lo", "hi", "products", "failures",
                    safe_div(F.col("failures"), F.col("products")).alias("failure_rate"), "mean_value"))


def numeric_cells_with_label(train_numeric: DataFrame) -> DataFrame:
    """Finite numeric cells of labelled rows with the row's own label: (column, value, response).

    Every stored row counts, also one that repeats an id.
    """
    cells = F.inline(F.array(*[F.struct(F.lit(f.column).alias("column"), F.col(f.column).cast("double").alias("value"))
                               for f in feature_columns(train_numeric)]))
    return (train_numeric.where(F.col(LABEL_COLUMN).isNotNull()).select(F.col(LABEL_COLUMN).alias("response"), cells)
            .where(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != F.lit(float("inf")))))


def target_correlations(train_numeric: DataFrame, min_values: int = 50, keep: int = 150) -> DataFrame:
    """Pairwise-complete Pearson r of every numeric column with the label."""
    cols = [f.column for f in feature_columns(train_numeric)]
    cells = numeric_cells_with_label(train_numeric)
    stats = cells.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.try_divide(F.covar_pop("value", F.col("response").cast("double")),
                     F.stddev_pop("value") * F.stddev_pop(F.col("response").cast("double")))
        .alias("__r"),
        F.min("value").alias("__vlo"), F.max("value").alias("__vhi"),
        F.min("response").alias("__ylo"), F.max("response").alias("__yhi"))
    all_cols = F.broadcast(stats.sparkSession.createDataFrame([(c,) for c in cols], "column string"))
    out = all_cols.join(stats, "column", "left")
    valid = ((F.col("n") >= min_values) & (F.col("__vhi") > F.col("__vlo"))
             & (F.col("__yhi") > F.col("__ylo")) & ~F.isnan(F.col("__r")))
    r = F.when(valid, F.col("__r"))
    out = out.select("column", F.coalesce("n", F.lit(0)).cast("long").alias("n"), r.alias("r"))
    ranked = small_row_number(out, [F.abs("r").desc_nulls_last(), F.col("column").asc()])
    return ranked.withColumn("keep", (F.col("rank") <= keep) & F.col("r").isNotNull()) \
        .select("column", "n", "r", "rank", "keep")


DISTRIBUTION_METRICS = ("station_count", "line_count", "start_time", "end_time", "cycle_time",
                        "processing_time", "completeness_pct")


def class_distributions(flow: DataFrame, metrics: Sequence[str] = DISTRIBUTION_METRICS) -> DataFrame:
    """Count, mean, median, sample std, p10 and p90 of each metric per label."""
    lab = flow.where((F.col("split") == "train") & F.col("response").isNotNull())
    long = lab.select("response", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics
    ])).alias("m")).select(F.col("m.metric").alias("metric"), "response", F.col("m.v").alias("v"))
    return (long.where(F.col("v").isNotNull()).groupBy("metric", "response").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"),
        F.percentile("v", F.lit(0.5)).alias("median"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("v")).alias("std"),
        F.percentile("v", F.lit(0.1)).alias("p10"), F.percentile("v", F.lit(0.9)).alias("p90"))
        .select("metric", F.col("response").cast("int").alias("response"), "count", "mean",
                "median", "std", "p10", "p90"))


def categorical_cells(train_categorical: DataFrame) -> DataFrame:
    """Distinct (id, column, level, station_key) cells of a categorical table."""
    cells = wide_to_cells(train_categorical, "categorical", "train")
    return (cells.select("id", "column", "level",
                         F.concat(F.lit("L"), F.col("line"), F.lit("_S"), F.col("station"))
                         .alias("station_key"))
            .dropDuplicates(["id", "column", "level"]))


def categorical_screen(train_categorical: DataFrame, max_columns: int = 30,
                       priority_stations: Sequence[str] = (), min_values: int = 1000) -> DataFrame:
    """Pick up to ``max_columns`` categorical columns, half from priority stations."""
    cells = categorical_cells(train_categorical)
    stats = (cells.groupBy("column", "station_key")
             .agg(F.count(F.lit(1)).alias("values"), F.countDistinct("level").alias("levels"))
             .where((F.col("values") >= min_values) & (F.col("levels") > 1))
             .withColumn("priority", F.col("station_key").isin(*priority_stations)
                         if priority_stations else F.lit(False)))
    half = max_columns // 2
    prio = small_row_number(stats.where("priority"), [F.col("values").desc(), F.col("column").asc()],
                            "__o").where(F.col("__o") <= half)
    rest = stats.join(prio.select("column"), "column", "left_anti")
    n_prio = prio.agg(F.count(F.lit(1)).alias("__np"))
    rest = small_row_number(rest, [F.col("values").desc(), F.col("column").asc()], "__o")
    rest = attach_scalars(rest, n_prio).where(F.col("__o") <= F.lit(max_columns) - F.col("__np")) \
        .withColumn("__o", F.col("__o") + F.col("__np")).drop("__np")
    picked = prio.unionByName(rest)
    return picked.select("column", F.col("values").cast("long").alias("values"),
                         F.col("levels").cast("long").alias("levels"), "priority",
                         F.col("__o").cast("int").alias("pick"))


def category_lift(train_numeric: DataFrame, train_categorical: DataFrame,
                  min_products: int = 1000) -> DataFrame:
    """Failure rate, lift and phi of every (column, level) carried by enough labelled products."""
    labels = (train_numeric.select(F.col(ID_COLUMN).alias("id"), F.col(LABEL_COLUMN).alias("response"))
              .where(F.col("response").isNotNull())
              .groupBy("id").agg(F.max("response").alias("response")))
    base = labels.agg(F.count(F.lit(1)).alias("__n"),
                      F.sum("response").cast("double").alias("__f"))
    # there is a label per product, too many to collect for a broadcast; records meet them where they lie by id
    cells = categorical_cells(train_categorical.repartition(ID_COLUMN)).join(labels.hint("merge"), "id")
    per = (cells.groupBy("column", "level")
           .agg(F.count(F.lit(1)).alias("products"), F.sum("response").cast("long").alias("failures"))
           .where(F.col("products") >= min_products))
    out = attach_scalars(per, base)
    px = F.col("products") / F.col("__n")
    py = F.col("__f") / F.col("__n")
    pxy = F.col("failures") / F.col("__n")
    den = F.sqrt(px * (F.lit(1.0) - px) * py * (F.lit(1.0) - py))
    rate = safe_div(F.col("failures"), F.col("products"))
    return out.select("column", "level", "products", "failures", rate.alias("failure_rate"),
                      safe_div(rate, py).alias("lift"),
                      F.when(den > 0, (pxy - px * py) / den).alias("phi"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests.


_LABELLED_VISITS = VISITS_CTE + """,
lab AS (SELECT * FROM products WHERE split = 'train' AND response IS NOT NULL),
overall AS (SELECT sum(response)::DOUBLE / count(*) AS rate FROM lab)"""

LINE_FAILURE_RATES_SQL = "WITH " + _LABELLED_VISITS + """,
per_line AS (
  SELECT line, count(*) AS products, sum(response) AS failures
  FROM (SELECT DISTINCT id, line, response FROM visits
        WHERE split = 'train' AND response IS NOT NULL)
  GROUP BY line
)
SELECT line, products, CAST(failures AS BIGINT) AS failures,
       failures::DOUBLE / products AS failure_rate,
       (failures::DOUBLE / products) / nullif((SELECT rate FROM overall), 0) AS lift
FROM per_line"""

STATION_FAILURE_RATES_SQL = "WITH " + _LABELLED_VISITS + """,
names AS (
  SELECT name FROM (DESCRIBE train_numeric) d(name, t, n, k, df, e)
  UNION ALL SELECT name FROM (DESCRIBE train_categorical) d(name, t, n, k, df, e)
  UNION ALL SELECT name FROM (DESCRIBE train_date) d(name, t, n, k, df, e)
),
stations AS (
  SELECT CAST(regexp_extract(name, '^L([0-9]+)_', 1) AS INTEGER) AS line,
         CAST(regexp_extract(name, '_S([0-9]+)_', 1) AS INTEGER) AS station,
         count(DISTINCT name) AS feature_count
  FROM names WHERE regexp_full_match(name, 'L[0-9]+_S[0-9]+_[FD][0-9]+')
  GROUP BY 1, 2
),
per AS (
  SELECT line, station, count(*) AS products, sum(response) AS failures
  FROM visits WHERE split = 'train' AND response IS NOT NULL GROUP BY 1, 2
)
SELECT s.line, s.station, 'L' || s.line || '_S' || s.station AS station_key,
       coalesce(p.products, 0) AS products, CAST(coalesce(p.failures, 0) AS BIGINT) AS failures,
       coalesce(p.failures::DOUBLE / nullif(p.products, 0), 0) AS failure_rate,
       coalesce(p.failures::DOUBLE / nullif(p.products, 0), 0)
         / nullif((SELECT rate FROM overall), 0) AS lift,
       CAST(s.feature_count AS INTEGER) AS feature_count
FROM stations s LEFT JOIN per p USING (line, station)"""
