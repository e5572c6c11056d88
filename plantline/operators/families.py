"""Product families: clustering of station-set routes.

Products are clustered through their distinct routes (station sets), each
weighted by its product count, so the work grows with route diversity, not
with the product count.

* ``kmeans_families`` / ``hierarchical_families`` - MLlib KMeans and
  BisectingKMeans with ``weightCol``.
* ``density_families`` - density clusters within Hamming distance 2.  The
  neighbours of a route are found exactly by an equi-join: every route emits
  the codes of all routes within two bit flips (1 + n + n(n-1)/2 codes for n
  stations) and these are joined to the route set, so there is no all-pairs
  comparison.  Core routes are linked into components by iterative min-label
  propagation, with lineage cut at the session's checkpoint folder.
* ``assign_families`` - nearest centroid by squared distance, computed as
  |x| - 2 x.c + |c|^2 with the dot product joined on station.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.functions.stats import global_dense_rank, global_row_number, safe_div, top_k_per_group
from plantline.session import shared_checkpoint_dir



def presence_vector(positions: str, n_stations: int):
    return array_to_vector(F.transform(
        F.sequence(F.lit(0), F.lit(n_stations - 1)),
        lambda p: F.when(F.array_contains(F.col(positions), p), 1.0).otherwise(0.0)))


def distinct_routes(routes_sig: DataFrame, split: str | None = "train") -> DataFrame:
    """(signature, positions, products) over the chosen split (all splits when None)."""
    src = routes_sig if split is None else routes_sig.where(F.col("split") == split)
    return src.groupBy("signature").agg(F.first("positions").alias("positions"),
                                        F.count(F.lit(1)).alias("products"))


def kmeans_families(routes_sig: DataFrame, n_stations: int, k: int = 8, seed: int = 42) -> DataFrame:
    """k-means on presence vectors of distinct train routes; every product assigned."""
    train = distinct_routes(routes_sig, "train").withColumn(
        "x", presence_vector("positions", n_stations)).withColumn("w", F.col("products").cast("double"))
    model = KMeans(k=k, seed=seed, featuresCol="x", weightCol="w", predictionCol="family").fit(train)
    allr = distinct_routes(routes_sig, None).withColumn("x", presence_vector("positions", n_stations))
    fam = model.transform(allr).select("signature", F.col("family").cast("int").alias("family"))
    return routes_sig.select("id", "split", "signature").join(fam, "signature").select(
        "id", "split", "signature", "family")


def hierarchical_families(routes_sig: DataFrame, n_stations: int, k: int = 8,
                          seed: int = 42) -> DataFrame:
    """An eight-leaf divisive hierarchy (bisecting k-means) of all distinct routes."""
    allr = distinct_routes(routes_sig, None).withColumn(
        "x", presence_vector("positions", n_stations)).withColumn("w", F.col("products").cast("double"))
    model = BisectingKMeans(k=k, seed=seed, featuresCol="x", weightCol="w",
                            predictionCol="family").fit(allr)
    return model.transform(allr).select("signature", "products",
                                        F.col("family").cast("int").alias("family"))


def near_routes(points: DataFrame, n_stations: int) -> DataFrame:
    """Pairs (a, b, wb) of routes that differ in two stations at most, each with itself included.

    Every route states itself and each route one station away; two routes are near exactly when
    they state a common one.
    """
    own = F.array_sort("positions")
    flip = F.explode(F.sequence(F.lit(-1), F.lit(n_stations - 1))).alias("flip")
    stated = points.select("signature", "products", own.alias("own"), flip).select(
        "signature", "products",
        F.when(F.col("flip") < 0, F.col("own"))
        .when(F.array_contains("own", F.col("flip")), F.array_remove("own", F.col("flip")))
        .otherwise(F.array_sort(F.array_append("own", F.col("flip")))).alias("stated"))
    return (stated.select(F.col("signature").alias("a"), "stated")
            .join(stated.select(F.col("signature").alias("b"), F.col("products").alias("wb"), "stated"), "stated")
            .select("a", "b", "wb").distinct())


def density_families(routes_sig: DataFrame, n_stations: int, min_samples: int = 50) -> DataFrame:
    """Density clusters of train routes within Hamming distance 2; noise is -1.

    A route is core when it and its neighbours have ``min_samples`` products or more.
    """
    shared_checkpoint_dir(routes_sig.sparkSession)
    pts = distinct_routes(routes_sig, "train")
    pairs = near_routes(pts, n_stations).checkpoint(eager=True)
    weight = pairs.groupBy("a").agg(F.sum("wb").alias("nw"))
    cores = weight.where(F.col("nw") >= min_samples).select(F.col("a").alias("signature"))
    core_edges = (pairs.join(cores.withColumnRenamed("signature", "a"), "a", "left_semi")
                  .join(cores.withColumnRenamed("signature", "b"), "b", "left_semi")
                  .select("a", "b")).checkpoint(eager=True)
    labels = cores.select("signature", F.col("signature").alias("label")).checkpoint(eager=True)
    while True:
        # one hop of min-label propagation, then pointer jumping (take the label's label)
        hop = (core_edges.join(labels.select(F.col("signature").alias("b"), F.col("label").alias("lb")), "b")
               .groupBy("a").agg(F.min("lb").alias("nl")))
        step = (labels.join(hop.withColumnRenamed("a", "signature"), "signature", "left")
                .select("signature", F.col("label").alias("old"),
                        F.least("label", F.coalesce("nl", "label")).alias("l1")))
        jumped = step.join(labels.select(F.col("signature").alias("l1"), F.col("label").alias("l2")),
                           "l1", "left")
        new = (jumped.select("signature", F.least("l1", F.coalesce("l2", "l1")).alias("label"), "old")
               .withColumn("changed", F.col("label") != F.col("old"))
               .drop("old").checkpoint(eager=True))
        labels = new.drop("changed")
        if new.where("changed").limit(1).count() == 0:
            break
    ids = global_dense_rank(labels.select("label").distinct(), "label", descending=False, name="cid")
    core_fam = labels.join(ids, "label").select("signature", (F.col("cid") - 1).cast("int").alias("family"))
    border = (pairs.join(cores.withColumnRenamed("signature", "a"), "a", "left_anti")
              .join(core_fam.withColumnRenamed("signature", "b"), "b")
              .groupBy("a").agg(F.min("family").alias("family"))
              .withColumnRenamed("a", "signature"))
    fam = core_fam.unionByName(border)
    return (pts.join(fam, "signature", "left")
            .join(cores.withColumn("core", F.lit(True)), "signature", "left")
            .select("signature", F.col("products").cast("long").alias("products"),
                    F.coalesce("core", F.lit(False)).alias("core"),
                    F.coalesce("family", F.lit(-1)).cast("int").alias("family")))


def centroid_tables(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Centroid entries (family, pos, c) and squared norms (family, cc) of families >= 0."""
    fam = members.where(F.col("family") >= 0)
    n_routes = fam.groupBy("family").agg(F.count(F.lit(1)).alias("__n"))
    cent = (fam.select("family", F.explode("positions").alias("pos"))
            .groupBy("family", "pos").agg(F.count(F.lit(1)).alias("__k"))
            .join(n_routes, "family").select("family", "pos", (F.col("__k") / F.col("__n")).alias("c")))
    norm = (cent.groupBy("family").agg(F.sum(F.col("c") * F.col("c")).alias("cc"))
            .unionByName(n_routes.join(cent.select("family").distinct(), "family", "left_anti")
                         .select("family", F.lit(0.0).alias("cc"))))
    return cent, norm


def squared_distances(routes: DataFrame, cent: DataFrame, norm: DataFrame) -> DataFrame:
    """(signature, family, d2) for every family sharing a station with the route.

    A family sharing no station is at |x| + |c|^2; among those only the one
    with the smallest |c|^2 can be nearest, so callers add it as a fallback.
    """
    dots = (routes.select("signature", F.explode("positions").alias("pos"))
            .join(cent, "pos").groupBy("signature", "family").agg(F.sum("c").alias("xc")))
    return (dots.join(norm, "family")
            .join(routes.select("signature", F.size("positions").alias("nx")), "signature")
            .select("signature", "family", (F.col("nx") - 2 * F.col("xc") + F.col("cc")).alias("d2")))


def assign_families(routes_sig: DataFrame, route_families: DataFrame) -> DataFrame:
    """Nearest-centroid family per product; routes missing from the table get -2.

    Squared distance |x - c|^2 = |x| - 2 x.c + |c|^2 for 0/1 vectors x, with
    x.c summed by joining the route's stations to the centroid entries, so no
    route is paired with a centroid it shares nothing with.
    """
    table = route_families.select("signature", "family")
    routes = routes_sig.select("signature", "positions").dropDuplicates(["signature"])
    members = routes.join(table, "signature")
    cent, norm = centroid_tables(members)
    known = routes.join(table.select("signature"), "signature", "left_semi")
    near = squared_distances(known, cent, norm)
    smallest = norm.orderBy(F.col("cc").asc(), F.col("family").asc()).limit(1) \
        .select(F.col("family").alias("__ff"), F.col("cc").alias("__fcc"))
    fallback = (known.select("signature", F.size("positions").alias("nx")).crossJoin(F.broadcast(smallest))
                .select("signature", F.col("__ff").alias("family"), (F.col("nx") + F.col("__fcc")).alias("d2")))
    best = top_k_per_group(near.unionByName(fallback), ["signature"],
                           [F.col("d2").asc(), F.col("family").asc()], 1)
    route_fam = best.select("signature", "family")
    return (routes_sig.select("id", "split", "signature").join(route_fam, "signature", "left")
            .select("id", "split", "signature", F.coalesce("family", F.lit(-2)).cast("int").alias("family")))


def family_profiles(assigned: DataFrame, routes_sig: DataFrame, top: int = 8) -> DataFrame:
    """Size, failure rate, lift, mean route size and top stations per family (labelled products)."""
    lab = (assigned.join(routes_sig.select("id", "response", "stations", "station_count", "line_count"), "id")
           .where((F.col("split") == "train") & F.col("response").isNotNull()))
    base = lab.agg(safe_div(F.sum("response"), F.count(F.lit(1))).alias("__p"))
    per = lab.groupBy("family").agg(
        F.count(F.lit(1)).alias("products"), F.sum("response").cast("long").alias("failures"),
        F.avg("station_count").alias("mean_stations"), F.avg("line_count").alias("mean_lines"))
    share = (lab.select("family", F.posexplode("stations").alias("__o", "station"))
             .groupBy("family", "station").agg(F.count(F.lit(1)).alias("__c")))
    order_key = F.struct(F.regexp_extract("station", r"^L(\d+)_", 1).cast("int"),
                         F.regexp_extract("station", r"_S(\d+)$", 1).cast("int"))
    ranked = top_k_per_group(share.withColumn("__k", order_key), ["family"],
                             [F.col("__c").desc(), F.col("__k").asc()], top, "__r")
    tops = ranked.groupBy("family").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("__r", "station"))), lambda s: s["station"])
        .alias("top_stations"))
    out = per.join(tops, "family", "left").crossJoin(F.broadcast(base))
    rate = safe_div(F.col("failures"), F.col("products"))
    return out.select(F.col("family").cast("int").alias("family"), "products", "failures",
                      rate.alias("failure_rate"), safe_div(rate, F.col("__p")).alias("lift"),
                      "mean_stations", "mean_lines",
                      F.coalesce("top_stations", F.array().cast("array<string>")).alias("top_stations"))


def silhouette(labelled: DataFrame, sample_size: int = 25_000, seed: int = 42) -> DataFrame:
    """One row with the mean silhouette of up to ``sample_size`` uniformly drawn products of ``labelled``.

    ``labelled`` has ``id``, ``positions`` (the stations visited) and ``family``.  Distances are Euclidean
    on 0/1 presence vectors, to all other products; noise counts as a family.  A product alone in its
    family, or a single family, gives 0.  Products on one route are the same distance from all others, so
    only distinct routes are compared: those of the sample, which are broadcast, with all routes.
    """
    spark = labelled.sparkSession
    routes = labelled.groupBy(F.array_sort("positions").alias("positions"), "family").agg(F.count(F.lit(1)).alias("n"))
    drawn = global_row_number(labelled.withColumn("__h", F.xxhash64(F.lit(seed), F.col("id"))),
                              [F.col("__h"), F.col("id")], "__r").where(F.col("__r") < sample_size)
    asked = drawn.groupBy(F.array_sort("positions").alias("positions"), "family").agg(F.count(F.lit(1)).alias("n")).collect()
    width = (labelled.agg(F.max(F.array_max("positions"))).first()[0] or 0) + 1

    def presence(routes: list[list[int]]) -> np.ndarray:
        marks = np.zeros((len(routes), width), np.float32)
        marks[np.repeat(np.arange(len(routes)), [len(r) for r in routes]), [s for r in routes for s in r]] = 1
        return marks

    known = spark.sparkContext.broadcast(presence([r["positions"] for r in asked]))

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        mine = known.value
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                marks, weight, family = presence(part["positions"].to_pylist()), part["n"].to_numpy(), part["family"].to_numpy()
                differing = mine.sum(axis=1)[:, None] + marks.sum(axis=1) - 2 * mine @ marks.T
                apart = np.sqrt(np.maximum(differing, 0)) * weight
                for f in np.unique(family):
                    total[f] = total.get(f, 0) + apart[:, family == f].sum(axis=1, dtype=float)
        for f, sums in total.items():
            yield pa.record_batch({"asked": np.arange(len(sums)), "family": np.full(len(sums), f, np.int64), "total": sums})

    sizes = routes.groupBy(F.col("family").cast("long").alias("family")).agg(F.sum("n").alias("size"))
    own = spark.createDataFrame([(i, r["family"], r["n"]) for i, r in enumerate(asked)], "asked long, own long, n long")
    far = routes.select("positions", "family", "n").mapInArrow(distances, "asked long, family long, total double").groupBy(
        "asked", "family").agg(F.sum("total").alias("total")).join(F.broadcast(sizes), "family").join(F.broadcast(own), "asked")
    at_home = F.col("family") == F.col("own")
    each = far.groupBy("asked", "n").agg(F.max(F.when(at_home, safe_div(F.col("total"), F.col("size") - 1))).alias("a"),
                                         F.min(F.when(~at_home, F.col("total") / F.col("size"))).alias("b"))
    value = F.coalesce(safe_div(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0))
    return each.agg(safe_div(F.sum(value * F.col("n")), F.sum("n")).alias("silhouette"))


def cluster_diagnostics(labelled_routes: dict[str, DataFrame], sample_size: int = 25_000,
                        seed: int = 42) -> DataFrame:
    """Clusters, noise, products, routes and the Euclidean silhouette per labelling method.

    Each input has (id, signature, positions, family).
    """
    out = None
    for method, df in labelled_routes.items():
        stats = df.agg(F.countDistinct(F.when(F.col("family") >= 0, F.col("family"))).cast("int")
                       .alias("clusters"),
                       F.count(F.when(F.col("family") == -1, 1)).alias("noise_products"),
                       F.count(F.lit(1)).alias("products"),
                       F.countDistinct("signature").alias("routes"))
        part = stats.crossJoin(silhouette(df, sample_size, seed)).select(
            F.lit(method).alias("method"), "clusters", "noise_products", "products", "routes", "silhouette")
        out = part if out is None else out.unionByName(part)
    return out
