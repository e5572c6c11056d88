"""Process mining: time-ordered transitions, edge and station statistics,
bottleneck scores, route variants, critical paths and throughput efficiency.

Stations are walked in time order (t_start, then line and station to break
ties).  Volumes cover both splits; failure shares divide by labelled
products only.  Every quantile is the true statistic over all rows (linear
interpolation), independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.operators.ingest import VISITS_CTE
from plantline.session import shared_checkpoint_dir
from plantline.functions.stats import (
    attach_scalars, div_or, global_dense_rank, minmax_scaled, safe_div, small_dense_rank,
)

NO_PATH = "NO_RECORDED_PATH"


def _is_labelled():
    return (F.col("split") == "train") & F.col("response").isNotNull()


def transitions(visits: DataFrame) -> DataFrame:
    """Directly-follows pairs per product in time order with the clamped wait."""
    w = Window.partitionBy("id").orderBy("t_start", "line", "station")
    nxt = (visits
           .withColumn("seq", F.row_number().over(w))
           .withColumn("to_station", F.lead("station_key").over(w))
           .withColumn("next_start", F.lead("t_start").over(w)))
    return (nxt.where(F.col("to_station").isNotNull())
            .select("id", "split", "response", F.col("seq").cast("int").alias("seq"),
                    F.col("station_key").alias("from_station"), "to_station",
                    F.greatest(F.col("next_start") - F.col("t_end"), F.lit(0.0)).alias("wait")))


def transition_stats(trans: DataFrame) -> DataFrame:
    """Per (split, from, to): count and waiting-time statistics, failures among labelled."""
    lab = _is_labelled()
    return trans.groupBy("split", "from_station", "to_station").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("wait").alias("wait_sum"), F.avg("wait").alias("wait_mean"),
        F.percentile("wait", F.lit(0.5)).alias("wait_median"),
        F.percentile("wait", F.lit(0.9)).alias("wait_p90"),
        F.max("wait").alias("wait_max"),
        F.count(F.when(F.col("wait") > 0, 1)).alias("positive_waits"),
        F.count(F.when(lab, 1)).alias("labelled"),
        F.count(F.when(lab & (F.col("response") == 1), 1)).alias("failures"))


def process_map(trans: DataFrame) -> DataFrame:
    """Edges over both splits: volume, pooled mean wait, positive-wait rate, failure %."""
    lab = _is_labelled()
    agg = trans.groupBy("from_station", "to_station").agg(
        F.count(F.lit(1)).alias("count"), F.sum("wait").alias("__wait"),
        F.count(F.when(F.col("wait") > 0, 1)).alias("__pos"),
        F.count(F.when(lab, 1)).alias("__lab"),
        F.count(F.when(lab & (F.col("response") == 1), 1)).alias("__fail"))
    return agg.select(
        "from_station", "to_station", "count",
        (F.col("__wait") / F.col("count")).alias("mean_wait"),
        (F.col("__pos") / F.col("count")).alias("positive_wait_rate"),
        safe_div(F.col("__fail") * 100.0, F.col("__lab")).alias("failure_pct"))


def station_dwell(visits: DataFrame) -> DataFrame:
    """Per (split, station): visiting products, dwell statistics and failures."""
    lab = _is_labelled()
    return visits.groupBy("split", "station_key").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("dwell").alias("dwell_sum"), F.avg("dwell").alias("dwell_mean"),
        F.percentile("dwell", F.lit(0.5)).alias("dwell_median"),
        F.percentile("dwell", F.lit(0.9)).alias("dwell_p90"),
        F.count(F.when(lab, 1)).alias("labelled"),
        F.count(F.when(lab & (F.col("response") == 1), 1)).alias("failures"))


def station_waits(tstats: DataFrame, dwell: DataFrame) -> DataFrame:
    """Inbound waits per (split, station): unweighted means over inbound edges, plus pooled mean."""
    inbound = tstats.groupBy("split", F.col("to_station").alias("station_key")).agg(
        F.sum("count").alias("inbound"), F.sum("positive_waits").alias("positive_waits"),
        F.avg("wait_mean").alias("mean_wait"), F.avg("wait_median").alias("median_wait"),
        F.avg("wait_p90").alias("p90_wait"), F.sum("wait_sum").alias("__total"))
    out = dwell.select("split", "station_key").join(inbound, ["split", "station_key"], "left")
    inb = F.coalesce("inbound", F.lit(0)).cast("long")
    return out.select(
        "split", "station_key", inb.alias("inbound"),
        F.coalesce("positive_waits", F.lit(0)).cast("long").alias("positive_waits"),
        F.coalesce("mean_wait", F.lit(0.0)).alias("mean_wait"),
        F.coalesce("median_wait", F.lit(0.0)).alias("median_wait"),
        F.coalesce("p90_wait", F.lit(0.0)).alias("p90_wait"),
        div_or(F.col("__total"), inb).alias("pooled_mean_wait"),
        div_or(F.col("positive_waits"), inb).alias("positive_rate"))


BOTTLENECK_WEIGHTS = {"log_p90_wait": 0.30, "log_mean_wait": 0.20, "positive_rate": 0.15,
                      "log_dwell_p90": 0.15, "log_products": 0.10, "lift": 0.10}


def bottleneck_scores(waits: DataFrame, dwell: DataFrame) -> DataFrame:
    """Composite bottleneck score (0-100) and dense rank of every station."""
    w = waits.groupBy("station_key").agg(
        F.avg("p90_wait").alias("p90_wait"), F.avg("mean_wait").alias("mean_wait"),
        F.avg("positive_rate").alias("positive_rate"))
    d = dwell.groupBy("station_key").agg(
        F.avg("dwell_p90").alias("dwell_p90"), F.avg("products").alias("products"),
        F.sum(F.when(F.col("split") == "train", F.col("failures"))).alias("__fail"),
        F.sum(F.when(F.col("split") == "train", F.col("labelled"))).alias("__lab"))
    base = dwell.where(F.col("split") == "train").agg(
        safe_div(F.sum("failures"), F.sum("labelled")).alias("__base"))
    s = attach_scalars(d.join(w, "station_key", "left"), base)
    rate = safe_div(F.col("__fail"), F.col("__lab"))
    s = s.withColumn("lift", safe_div(rate, F.col("__base")))
    s = (s.withColumn("log_p90_wait", F.log1p("p90_wait"))
         .withColumn("log_mean_wait", F.log1p("mean_wait"))
         .withColumn("log_dwell_p90", F.log1p("dwell_p90"))
         .withColumn("log_products", F.log1p("products")))
    # one row per station: bounded by the plant layout, so windows suffice
    s = minmax_scaled(s, list(BOTTLENECK_WEIGHTS), bounded=True)
    score = F.lit(100.0) * sum((F.lit(wt) * F.col(f"mm_{c}") for c, wt in BOTTLENECK_WEIGHTS.items()),
                               F.lit(0.0))
    s = s.withColumn("score", score)
    ranked = small_dense_rank(s, [F.col("score").desc()])
    return ranked.select("station_key", "p90_wait", "mean_wait", "positive_rate", "dwell_p90",
                         "products", "lift", "score", "rank")


def product_flows(visits: DataFrame, trans: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: time-ordered route, total wait, productive time, cycle and efficiency."""
    per_v = visits.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("t_start", "line", "station", "station_key")))
        .alias("__visits"),
        F.sum("dwell").alias("productive"),
        (F.max("t_end") - F.min("t_start")).alias("cycle"))
    per_t = trans.groupBy("id").agg(F.sum("wait").alias("wait"),
                                    F.count(F.when(F.col("wait") > 0, 1)).alias("wait_events"))
    out = products.join(per_v, "id", "left").join(per_t, "id", "left")
    wait = F.coalesce("wait", F.lit(0.0))
    prod = F.coalesce("productive", F.lit(0.0))
    route = F.when(F.size("__visits") > 0,
                   F.array_join(F.transform("__visits", lambda v: v["station_key"]), ">")) \
        .otherwise(F.lit(NO_PATH))
    return out.select(
        "id", "split", "response", F.coalesce(route, F.lit(NO_PATH)).alias("route"),
        wait.alias("wait"), prod.alias("productive"), "cycle",
        div_or(prod, prod + wait).alias("efficiency"),
        F.coalesce("wait_events", F.lit(0)).cast("long").alias("wait_events"))


def process_variants(flows: DataFrame) -> DataFrame:
    """Per (split, time-ordered route): volumes, waiting statistics and efficiency."""
    lab = _is_labelled()
    return flows.groupBy("split", "route").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(lab, 1)).alias("labelled"),
        F.count(F.when(lab & (F.col("response") == 1), 1)).alias("failures"),
        F.avg("wait").alias("wait_mean"),
        F.percentile("wait", F.lit(0.5)).alias("wait_median"),
        F.percentile("wait", F.lit(0.9)).alias("wait_p90"),
        F.avg("productive").alias("productive_mean"),
        F.avg("cycle").alias("cycle_mean"),
        F.avg("efficiency").alias("efficiency_mean"))


CRITICAL_PATH_WEIGHTS = {"log_products": 0.25, "log_wait_p90": 0.20, "smoothed_lift": 0.20,
                         "inefficiency": 0.20, "worst_bottleneck": 0.15}


def critical_paths(variants: DataFrame, bottlenecks: DataFrame, prior_weight: float = 500.0,
                   min_products: int = 500, min_labelled: int = 100,
                   damping: float = 0.35) -> DataFrame:
    """Score and rank time-ordered routes; low-support routes are damped."""
    r = variants.groupBy("route").agg(
        F.avg("products").alias("products"), F.avg("wait_p90").alias("wait_p90"),
        F.avg("efficiency_mean").alias("efficiency_mean"),
        F.sum("labelled").cast("long").alias("labelled"),
        F.sum("failures").cast("long").alias("failures"))
    base = variants.agg(safe_div(F.sum("failures"), F.sum("labelled")).alias("__p"))
    stations = (r.select("route", F.explode(F.split("route", ">")).alias("station_key"))
                .join(F.broadcast(bottlenecks.select("station_key", "score")), "station_key")
                .groupBy("route").agg(F.max("score").alias("worst_bottleneck")))
    shared_checkpoint_dir(r.sparkSession)
    r = attach_scalars(r.join(stations, "route", "left"), base).checkpoint(eager=True)
    smoothed = safe_div(F.col("failures") + F.lit(prior_weight) * F.col("__p"),
                        F.col("labelled") + F.lit(prior_weight))
    r = (r.withColumn("smoothed_lift", safe_div(smoothed, F.col("__p")))
         .withColumn("worst_bottleneck", F.coalesce("worst_bottleneck", F.lit(0.0)))
         .withColumn("log_products", F.log1p("products"))
         .withColumn("log_wait_p90", F.log1p("wait_p90"))
         .withColumn("inefficiency", F.lit(1.0) - F.col("efficiency_mean")))
    r = minmax_scaled(r, list(CRITICAL_PATH_WEIGHTS))
    raw = F.lit(100.0) * sum((F.lit(wt) * F.col(f"mm_{c}") for c, wt in CRITICAL_PATH_WEIGHTS.items()),
                             F.lit(0.0))
    supported = (F.col("products") >= min_products) & (F.col("labelled") >= min_labelled)
    r = r.withColumn("score", F.when(supported, raw).otherwise(raw * F.lit(damping))).checkpoint(eager=True)
    ranked = global_dense_rank(r, "score")
    return ranked.select("route", "products", "labelled", "failures", "smoothed_lift",
                         "worst_bottleneck", "score", "rank")


def throughput_efficiency(flows: DataFrame) -> DataFrame:
    """Per split: productive share of time, waiting distribution, wait events, failure %."""
    lab = _is_labelled()
    return flows.groupBy("split").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("efficiency").alias("efficiency_mean"),
        F.percentile("efficiency", F.lit(0.5)).alias("efficiency_median"),
        F.avg("wait").alias("wait_mean"),
        F.percentile("wait", F.lit(0.5)).alias("wait_median"),
        F.percentile("wait", F.lit(0.9)).alias("wait_p90"),
        F.sum("wait_events").cast("long").alias("wait_events"),
        safe_div(F.count(F.when(lab & (F.col("response") == 1), 1)) * 100.0,
                 F.count(F.when(lab, 1))).alias("failure_pct"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests.


TRANSITIONS_CTE = VISITS_CTE + """,
ordered AS (
  SELECT id, split, response, 'L' || line || '_S' || station AS station_key, t_start, t_end,
         row_number() OVER w AS seq,
         lead('L' || line || '_S' || station) OVER w AS to_station,
         lead(t_start) OVER w AS next_start
  FROM visits WINDOW w AS (PARTITION BY id ORDER BY t_start, line, station)
),
trans AS (
  SELECT id, split, response, seq, station_key AS from_station, to_station,
         greatest(next_start - t_end, 0) AS wait
  FROM ordered WHERE to_station IS NOT NULL
)"""

TRANSITIONS_SQL = "WITH " + TRANSITIONS_CTE + """
SELECT id, split, CAST(seq AS INTEGER) AS seq, from_station, to_station, wait FROM trans"""

TRANSITION_STATS_SQL = "WITH " + TRANSITIONS_CTE + """
SELECT split, from_station, to_station, count(*) AS count, sum(wait) AS wait_sum,
       avg(wait) AS wait_mean, quantile_cont(wait, 0.5) AS wait_median,
       quantile_cont(wait, 0.9) AS wait_p90, max(wait) AS wait_max,
       count(*) FILTER (WHERE wait > 0) AS positive_waits,
       count(*) FILTER (WHERE split = 'train' AND response IS NOT NULL) AS labelled,
       count(*) FILTER (WHERE split = 'train' AND response = 1) AS failures
FROM trans GROUP BY 1, 2, 3"""

PROCESS_MAP_SQL = "WITH " + TRANSITIONS_CTE + """
SELECT from_station, to_station, count(*) AS count, sum(wait) / count(*) AS mean_wait,
       count(*) FILTER (WHERE wait > 0)::DOUBLE / count(*) AS positive_wait_rate,
       100.0 * count(*) FILTER (WHERE split = 'train' AND response = 1)
         / nullif(count(*) FILTER (WHERE split = 'train' AND response IS NOT NULL), 0) AS failure_pct
FROM trans GROUP BY 1, 2"""

STATION_DWELL_SQL = "WITH " + VISITS_CTE + """
SELECT split, 'L' || line || '_S' || station AS station_key, count(*) AS products,
       sum(t_end - t_start) AS dwell_sum, avg(t_end - t_start) AS dwell_mean,
       quantile_cont(t_end - t_start, 0.5) AS dwell_median,
       quantile_cont(t_end - t_start, 0.9) AS dwell_p90,
       count(*) FILTER (WHERE split = 'train' AND response IS NOT NULL) AS labelled,
       count(*) FILTER (WHERE split = 'train' AND response = 1) AS failures
FROM visits GROUP BY 1, 2"""

THROUGHPUT_EFFICIENCY_SQL = "WITH " + TRANSITIONS_CTE + """,
pv AS (SELECT id, sum(t_end - t_start) AS productive FROM visits GROUP BY id),
pt AS (SELECT id, sum(wait) AS wait, count(*) FILTER (WHERE wait > 0) AS ev FROM trans GROUP BY id),
flows AS (
  SELECT p.id, p.split, p.response, coalesce(pt.wait, 0) AS wait,
         coalesce(pv.productive, 0) AS productive, coalesce(pt.ev, 0) AS ev
  FROM products p LEFT JOIN pv USING (id) LEFT JOIN pt USING (id)
),
eff AS (SELECT *, coalesce(productive / nullif(productive + wait, 0), 0) AS efficiency FROM flows)
SELECT split, count(*) AS products, avg(efficiency) AS efficiency_mean,
       quantile_cont(efficiency, 0.5) AS efficiency_median, avg(wait) AS wait_mean,
       quantile_cont(wait, 0.5) AS wait_median, quantile_cont(wait, 0.9) AS wait_p90,
       CAST(sum(ev) AS BIGINT) AS wait_events,
       100.0 * count(*) FILTER (WHERE split = 'train' AND response = 1)
         / nullif(count(*) FILTER (WHERE split = 'train' AND response IS NOT NULL), 0) AS failure_pct
FROM eff GROUP BY split"""
