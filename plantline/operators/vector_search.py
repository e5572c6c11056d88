"""Exact nearest neighbours by cosine similarity, for every vector of a table among all others.

Vectors are dealt to the nearest of a few pivots.  How near a vector's own surroundings come, and how
far a pivot's vectors spread, tell which pivots can hold a neighbour at all; only those are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.session import shared_checkpoint_dir

#: Similarities are compared after rounding to this many decimals.
DECIMALS = 6
#: Queries that are compared with a whole block at a time.
AT_ONCE = 256


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of a batch at length 1, those of equal size together; all zeros have no direction and are left out."""
    for batch in batches:
        sizes = pc.list_value_length(batch["x"]).to_numpy()
        for n in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == n))
            x = matrix(rows["x"])
            # by the largest element first, so that no square overflows, and multiples of a vector become equal
            largest = np.abs(x).max(axis=1)
            x = x[largest > 0] / largest[largest > 0, None]
            x /= np.sqrt((x * x).sum(axis=1))[:, None]
            ends = np.arange(len(x) + 1, dtype=np.int32) * n
            yield pa.record_batch({"vec_id": rows["vec_id"].filter(pa.array(largest > 0)), "n": pa.array(np.full(len(x), n, np.int32)),
                                   "x": pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel()))})


def unit_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id``, ``n`` elements and ``x``, the vector scaled to length 1; vectors without a direction are left out."""
    whole = F.forall(embedding, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), F.lit(False)))
    return vectors.where(F.col(vec_id).isNotNull() & (F.size(embedding) > 0) & whole).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("x")).mapInArrow(
        scaled, "vec_id long, n int, x array<double>")


def nearest_neighbors(vectors: DataFrame, k: int = 4, vec_id: str = "vec_id", embedding: str = "embedding",
                      pivots: int = 16, block: int = 8192) -> DataFrame:
    """The ``k`` most similar other vectors of every vector: ``vec_id``, ``rank``, ``neighbor_id``, ``similarity``.

    Ranked by similarity, rounded to six decimals, then by smaller id.  Only vectors of equal length are
    compared.  A vector that is null, empty or all zeros, or holds a null, NaN or infinite element, is
    neither searched for nor found.  Ids must be distinct.

    Equal directions have equal neighbours, so each is searched once, and only its first ``k + 1`` ids can
    be anyone's neighbours.  A pivot's vectors are searched in blocks of about ``block``, each by as many
    queries at a time; no task holds more, however many vectors lie close together.
    """
    spark = vectors.sparkSession
    shared_checkpoint_dir(spark)
    known = unit_vectors(vectors, vec_id, embedding)
    members = known.join(known.groupBy("x").agg(F.min("vec_id").alias("first_id")), "x").checkpoint()
    place = F.row_number().over(Window.partitionBy("first_id").orderBy("vec_id"))
    ids = members.select("first_id", "vec_id").withColumn("place", place).where(F.col("place") <= k + 1).groupBy("first_id").agg(
        F.array_sort(F.collect_list("vec_id")).alias("ids"))
    distinct = members.where("vec_id = first_id").select("first_id", "n", "x").join(ids, "first_id")

    # a fixed number of pivots for each length of vectors
    draw = F.row_number().over(Window.partitionBy("n").orderBy(F.xxhash64("first_id"), "first_id"))
    chosen: dict[int, list] = {}
    for row in distinct.select("n", "x", draw.alias("draw")).where(F.col("draw") <= pivots).orderBy("n", "draw").collect():
        chosen.setdefault(row["n"], []).append(row["x"])
    centres = spark.sparkContext.broadcast({n: np.array(x) for n, x in chosen.items()})

    def dealt(batches):
        for batch in batches:
            n = batch["n"].to_numpy()
            cell, angle = np.zeros(len(batch), np.int32), np.zeros(len(batch))
            for length in np.unique(n):
                at = np.flatnonzero(n == length)
                near = matrix(batch["x"].take(pa.array(at))) @ centres.value[length].T
                cell[at], angle[at] = near.argmax(axis=1), np.arccos(np.clip(near.max(axis=1), -1, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(angle)], [*batch.schema.names, "cell", "angle"])

    held = distinct.mapInArrow(dealt, "first_id long, n int, x array<double>, ids array<long>, cell int, angle double").checkpoint()
    # one row per pivot: its blocks, and the widest angle at which one of its vectors lies
    cells = held.groupBy("n", "cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.max("angle").alias("spread"))
    spread = {(r["n"], r["cell"]): r["spread"] for r in cells.collect()}
    blocked = held.join(F.broadcast(cells.drop("spread")), ["n", "cell"]).withColumn(
        "block", F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")).drop("blocks", "angle")

    def reach(group: pa.Table) -> pa.Table:
        """For each vector, the pivots that may hold one of its best ``k + 1``, judged by those of its own block."""
        x, n = matrix(group["x"]), group["n"][0].as_py()
        owners = np.repeat(np.arange(len(x)), [len(i) for i in group["ids"].to_pylist()])
        least = np.full(len(x), -2.0)
        if len(owners) > k:
            for low in range(0, len(x), AT_ONCE):
                near = (x[low:low + AT_ONCE] @ x.T)[:, owners]
                least[low:low + AT_ONCE] = np.partition(near, -k - 1, axis=1)[:, -k - 1]
        of = centres.value[n]
        wide = np.array([spread.get((n, c), -np.inf) for c in range(len(of))])
        # a pivot's vectors are no nearer than its own angle less its spread
        nearest = np.cos(np.maximum(0, np.arccos(np.clip(x @ of.T, -1, 1)) - wide))
        query, cell = np.nonzero((nearest >= least[:, None] - 2 * 10.0**-DECIMALS) & (wide >= 0))
        return pa.table({"first_id": group["first_id"].take(pa.array(query)), "n": pa.array(np.full(len(query), n, np.int32)),
                         "x": group["x"].combine_chunks().take(pa.array(query)), "cell": pa.array(cell.astype(np.int32))})

    queries = blocked.groupBy("n", "cell", "block").applyInArrow(reach, "first_id long, n int, x array<double>, cell int").checkpoint()
    # as many parts of queries as keep a part about as large as a block
    parts = cells.join(queries.groupBy("n", "cell").agg(F.ceil(F.count("*") / block).cast("int").alias("parts")), ["n", "cell"])
    parts = F.broadcast(parts.select("n", "cell", "blocks", "parts"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    asked = queries.join(parts, ["n", "cell"]).select(
        "first_id", "x", "n", "cell", every, F.pmod(F.xxhash64("first_id", F.lit(1)), F.col("parts")).cast("int").alias("part"))
    found = blocked.join(parts.drop("blocks"), ["n", "cell"]).select(
        "ids", "x", "n", "cell", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        """Each query's best ``k + 1`` ids of one block."""
        empty = pa.table({"first_id": pa.array([], pa.int64()), "neighbor_id": pa.array([], pa.int64()),
                          "similarity": pa.array([], pa.float64())})
        if not len(left) or not len(right):
            return empty
        queries, vectors, found = matrix(left["x"]), matrix(right["x"]).T, [empty]
        ids = right["ids"].combine_chunks().flatten().to_numpy()
        by_id = np.argsort(ids, kind="stable")
        owners = np.repeat(np.arange(len(right)), [len(i) for i in right["ids"].to_pylist()])[by_id]
        for low in range(0, len(queries), AT_ONCE):
            similar = np.round(np.clip(queries[low:low + AT_ONCE] @ vectors, -1, 1), DECIMALS)[:, owners]
            top = np.argsort(-similar, axis=1, kind="stable")[:, :k + 1]
            found.append(pa.table({
                "first_id": pa.array(np.repeat(left["first_id"].to_numpy()[low:low + AT_ONCE], top.shape[1])),
                "neighbor_id": pa.array(ids[by_id][top.ravel()]),
                "similarity": pa.array(np.take_along_axis(similar, top, axis=1).ravel())}))
        return pa.concat_tables(found)

    key = ["n", "cell", "block", "part"]
    hits = asked.groupBy(*key).cogroup(found.groupBy(*key)).applyInArrow(
        best, "first_id long, neighbor_id long, similarity double")
    order = [F.desc("similarity"), F.asc("neighbor_id")]
    top = hits.withColumn("place", F.row_number().over(Window.partitionBy("first_id").orderBy(*order))).where(
        F.col("place") <= k + 1).groupBy("first_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "neighbor_id", "similarity"))).alias("hits"))
    others = F.slice(F.filter("hits", lambda h: h["neighbor_id"] != F.col("vec_id")), 1, k)
    return members.select("vec_id", "first_id").join(top, "first_id").select("vec_id", F.posexplode(others).alias("at", "hit")).select(
        "vec_id", (F.col("at") + 1).alias("rank"), "hit.neighbor_id", "hit.similarity")
