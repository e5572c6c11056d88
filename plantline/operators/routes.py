"""Per-product route and timing features.

These walk stations in plant order (line, then station number), not in time
order.  All of them start from ``station_visits`` and group by product id;
products without any visit come back through a left join from the product
table, so every product appears exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.stats import div_or, safe_div
from plantline.operators.ingest import VISITS_CTE


def route_summary(products: DataFrame, visits: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per product with its plant-order route and timing aggregates.

    ``stations`` supplies the 0-based plant position of each station; it is a
    schema-sized table, so it is broadcast.  Routes are gathered as positions,
    which are small, and get their station names at the end.
    """
    v = visits.join(F.broadcast(stations.select("station_key", "pos")), "station_key")
    agg = (v.groupBy("id").agg(
        F.array_sort(F.collect_set("line")).alias("lines"),
        F.min("station").alias("first_station"),
        F.max("station").alias("last_station"),
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
        F.min("t_start").alias("start_time"),
        F.max("t_end").alias("end_time"),
        F.sum("dwell").alias("processing_time"),
        F.sum("n_obs").alias("observed_date_cells"),
        F.count(F.lit(1)).alias("station_count"),
        F.array_sort(F.collect_list("pos")).alias("__pos"),
    ))
    names = stations.agg(F.array_sort(F.collect_list(F.struct("pos", "station_key")))["station_key"].alias("__names"))
    out = products.join(agg, "id", "left").crossJoin(F.broadcast(names))
    return out.select(
        "id", "split", "response",
        F.coalesce(F.transform("__pos", lambda at: F.get("__names", at)),
                   F.array().cast("array<string>")).alias("stations"),
        F.coalesce("lines", F.array().cast("array<int>")).alias("lines"),
        F.coalesce("station_count", F.lit(0)).cast("int").alias("station_count"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("int").alias("line_count"),
        F.coalesce("first_station", F.lit(-1)).cast("int").alias("first_station"),
        F.coalesce("last_station", F.lit(-1)).cast("int").alias("last_station"),
        "first_pos", "last_pos", "start_time", "end_time",
        (F.col("end_time") - F.col("start_time")).alias("cycle_time"),
        F.coalesce("processing_time", F.lit(0.0)).alias("processing_time"),
        F.coalesce("observed_date_cells", F.lit(0)).cast("long").alias("observed_date_cells"),
        F.coalesce("__pos", F.array().cast("array<int>")).alias("positions"),
    )


def presence_matrix(routes: DataFrame) -> DataFrame:
    """Visited station keys (plant order) and line numbers per product."""
    return routes.select("id", "split", "response", "stations", "lines",
                         "station_count", "line_count")


def flow_summary(routes: DataFrame, date_columns: dict[str, int]) -> DataFrame:
    """First and last station, counts and date-cell completeness per product."""
    possible = F.lit(None).cast("long")
    for split, n in date_columns.items():
        possible = F.when(F.col("split") == split, F.lit(n).cast("long")).otherwise(possible)
    return routes.select(
        "id", "split", "response", "first_station", "last_station", "station_count", "line_count",
        "observed_date_cells", possible.alias("possible_date_cells"),
        div_or(F.col("observed_date_cells") * 100.0, possible).alias("completeness_pct"))


def timing_features(routes: DataFrame) -> DataFrame:
    """Start, end, cycle and total processing time per product."""
    return routes.select("id", "split", "start_time", "end_time", "cycle_time", "processing_time")


def plant_order_gaps(visits: DataFrame) -> DataFrame:
    """Gap between each visit's start and the previous visit's end, in plant order."""
    w = Window.partitionBy("id").orderBy("line", "station")
    return (visits
            .withColumn("gap", F.col("t_start") - F.lag("t_end").over(w))
            .withColumn("prev_line", F.lag("line").over(w)))


def waiting_features(routes: DataFrame, visits: DataFrame) -> DataFrame:
    """Positive plant-order gaps per product and the delay ratio."""
    g = plant_order_gaps(visits)
    pos_gap = F.when(F.col("gap") > 0, F.col("gap"))
    agg = g.groupBy("id").agg(
        F.sum(pos_gap).alias("wait_sum"), F.avg(pos_gap).alias("wait_mean"),
        F.max(pos_gap).alias("wait_max"), F.count(pos_gap).alias("wait_count"))
    out = routes.select("id", "cycle_time").join(agg, "id", "left")
    ws = F.coalesce("wait_sum", F.lit(0.0))
    return out.select(
        "id", ws.alias("wait_sum"),
        F.coalesce("wait_mean", F.lit(0.0)).alias("wait_mean"),
        F.coalesce("wait_max", F.lit(0.0)).alias("wait_max"),
        F.coalesce("wait_count", F.lit(0)).cast("int").alias("wait_count"),
        F.when(F.col("cycle_time") > 0, ws / F.col("cycle_time")).otherwise(F.lit(0.0))
        .alias("delay_ratio"))


def path_complexity(routes: DataFrame, visits: DataFrame) -> DataFrame:
    """Route span, density, line switches and complexity score per product."""
    g = plant_order_gaps(visits)
    switches = (g.groupBy("id").agg(
        F.count(F.when(F.col("prev_line").isNotNull() & (F.col("prev_line") != F.col("line")), 1))
        .alias("line_switches")))
    out = routes.join(switches, "id", "left")
    span = F.when(F.col("station_count") > 0, F.col("last_pos") - F.col("first_pos") + 1).otherwise(0)
    density = F.when(span > 0, F.col("station_count") / span).otherwise(F.lit(0.0))
    sw = F.coalesce("line_switches", F.lit(0))
    return out.select(
        "id", "station_count", "line_count", span.cast("int").alias("span"),
        density.alias("density"), sw.cast("int").alias("line_switches"),
        (F.col("station_count") + 2 * F.col("line_count") + sw + (F.lit(1.0) - density))
        .alias("complexity"))


def line_features(products: DataFrame, visits: DataFrame, line_columns: dict[int, int]) -> DataFrame:
    """One row per (product, line) of the plant with presence, span and completeness.

    Lines come from the schema (a literal array), so each product row is
    expanded locally rather than joined to a line table.
    """
    lines = sorted(line_columns)
    per_line = visits.groupBy("id", "line").agg(
        F.min("t_start").alias("line_start"), F.max("t_end").alias("line_end"),
        F.sum("n_obs").alias("observed_cells"), F.count(F.lit(1)).alias("station_count"))
    grid = products.select("id", F.explode(F.array(*[F.lit(x) for x in lines])).alias("line"))
    out = grid.join(per_line, ["id", "line"], "left")
    ncols = F.lit(None).cast("long")
    for line, n in line_columns.items():
        ncols = F.when(F.col("line") == line, F.lit(n)).otherwise(ncols)
    observed = F.coalesce("observed_cells", F.lit(0)).cast("long")
    return out.select(
        "id", F.col("line").cast("int").alias("line"),
        F.when(F.col("station_count").isNotNull(), 1).otherwise(0).alias("present"),
        "line_start", "line_end", (F.col("line_end") - F.col("line_start")).alias("line_span"),
        observed.alias("observed_cells"),
        F.coalesce("station_count", F.lit(0)).cast("int").alias("station_count"),
        div_or(observed * 100.0, ncols).alias("completeness_pct"))


def signature_column(positions: str, n_stations: int):
    """Upper-case hex of the visited-station bit set, MSB first, padded bytes.

    ``hex`` already writes upper-case digits, so no case mapping is applied.

    Up to 56 stations (7 bytes) the set is one 64-bit mask built by a single
    ``aggregate`` (station position p sets bit ``8 * bytes - 1 - p``); larger
    plants build the hex one byte at a time.
    """
    n_bytes = max(1, (n_stations + 7) // 8)
    if n_bytes <= 7:
        top = 8 * n_bytes - 1
        mask = F.expr(f"aggregate({positions}, 0L, (acc, p) -> acc | shiftleft(1L, {top} - p))")
        return F.lpad(F.hex(mask), 2 * n_bytes, "0")
    parts = []
    def in_byte(b):
        return lambda p: F.floor(p / 8) == F.lit(b)

    for b in range(n_bytes):
        byte = F.aggregate(
            F.filter(F.col(positions), in_byte(b)),
            F.lit(0), lambda acc, p: acc.bitwiseOR(F.pow(F.lit(2), F.lit(7) - (p % 8)).cast("int")))
        parts.append(F.lpad(F.hex(byte), 2, "0"))
    return F.concat(*parts)


def with_signature(routes: DataFrame, n_stations: int) -> DataFrame:
    return routes.withColumn("signature", signature_column("positions", n_stations))


def path_signatures(routes_with_sig: DataFrame) -> DataFrame:
    """Distinct station sets with product counts, failures and failure rate."""
    lab = (F.col("split") == "train") & F.col("response").isNotNull()
    return (routes_with_sig.groupBy("signature").agg(
        F.first("stations").alias("station_keys"),
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(lab, 1)).alias("labelled"),
        F.coalesce(F.sum(F.when(lab, F.col("response"))), F.lit(0)).cast("long").alias("failures"))
        .select("signature", "station_keys", "products", "labelled", "failures",
                safe_div(F.col("failures"), F.col("labelled")).alias("failure_rate")))


def route_features(routes: DataFrame, visits: DataFrame) -> DataFrame:
    """The per-product feature table: timing, waiting and complexity columns on id."""
    timing = timing_features(routes)
    waiting = waiting_features(routes, visits)
    complexity = path_complexity(routes, visits)
    return (routes.select("id", "response")
            .join(timing, "id").join(waiting, "id").join(complexity, "id")
            .select("id", "split", "response", "start_time", "end_time", "cycle_time",
                    "processing_time", "wait_sum", "wait_mean", "wait_max", "wait_count",
                    "delay_ratio", "station_count", "line_count", "span", "density",
                    "line_switches", "complexity"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests.


TIMING_FEATURES_SQL = "WITH " + VISITS_CTE + """,
per AS (SELECT id, min(t_start) AS s, max(t_end) AS e, sum(t_end - t_start) AS d
        FROM visits GROUP BY id)
SELECT p.id, p.split, per.s AS start_time, per.e AS end_time, per.e - per.s AS cycle_time,
       coalesce(per.d, 0) AS processing_time
FROM products p LEFT JOIN per USING (id)"""

WAITING_FEATURES_SQL = "WITH " + VISITS_CTE + """,
g AS (SELECT id, t_start - lag(t_end) OVER (PARTITION BY id ORDER BY line, station) AS gap FROM visits),
agg AS (SELECT id, sum(gap) FILTER (WHERE gap > 0) AS ws, avg(gap) FILTER (WHERE gap > 0) AS wm,
               max(gap) FILTER (WHERE gap > 0) AS wx, count(*) FILTER (WHERE gap > 0) AS wc
        FROM g GROUP BY id),
cyc AS (SELECT id, max(t_end) - min(t_start) AS cycle FROM visits GROUP BY id)
SELECT p.id, coalesce(ws, 0) AS wait_sum, coalesce(wm, 0) AS wait_mean, coalesce(wx, 0) AS wait_max,
       CAST(coalesce(wc, 0) AS INTEGER) AS wait_count,
       CASE WHEN cycle > 0 THEN coalesce(ws, 0) / cycle ELSE 0 END AS delay_ratio
FROM products p LEFT JOIN agg USING (id) LEFT JOIN cyc USING (id)"""
