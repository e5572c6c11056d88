"""Exact nearest vectors by inner product, with blocks of candidates skipped by their best possible score."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score long"


def best_of_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray,
                  k: int, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of every query: positions of queries and vectors, and scores.

    ``vectors`` are ordered by id and cut into blocks.  A block's largest and smallest value of each
    component bound what any of its vectors can score.  Each query visits the blocks by falling
    bound and stops once the next bound is below its k-th score; an equal one is still visited, as a
    smaller id wins a tie.  A query's own id is no candidate.
    """
    n, starts = len(vectors), np.arange(0, len(vectors), block)
    bound = (np.maximum(queries, 0) @ np.maximum.reduceat(vectors, starts).T
             + np.minimum(queries, 0) @ np.minimum.reduceat(vectors, starts).T)
    order = np.argsort(-bound, axis=1, kind="stable")
    none = np.iinfo(np.int64).min
    # score and position in one number: higher score first, then the smaller position
    best = np.full((len(queries), k), none, dtype=np.int64)
    for visit in range(len(starts)):
        at = order[:, visit]
        kth = best.min(axis=1)
        open_ = (kth == none) | (bound[np.arange(len(queries)), at] >= kth // n)
        if not open_.any():
            break
        for b in np.unique(at[open_]):
            rows, low = np.flatnonzero(open_ & (at == b)), starts[b]
            scores = (queries[rows] @ vectors[low:low + block].T).astype(np.int64)
            keys = scores * n + (n - 1 - np.arange(low, low + scores.shape[1]))
            keys[query_ids[rows][:, None] == vec_ids[None, low:low + block]] = none
            both = np.concatenate([best[rows], keys], axis=1)
            best[rows] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
    query, column = np.nonzero(best != none)
    key = best[query, column]
    return query, n - 1 - key % n, key // n


def best_of_wide(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`best_of_shard`, for components of any size: exact, one query at a time, and without bounds."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    fits = len(vectors) and queries.shape[1] * int(np.abs(vectors).max(initial=0)) * int(np.abs(queries).max(initial=0)) < 2**63
    for i, query in enumerate(queries):
        if fits:
            scores = vectors @ query
        else:
            scores = np.clip(vectors.astype(object) @ query.astype(object), -(2**63 - 1), 2**63 - 1).astype(np.int64)
        order = np.lexsort((vec_ids, -scores))
        order = order[vec_ids[order] != query_ids[i]][:k]
        found.append((np.full(len(order), i), order, scores[order]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def best_pairs(asks: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, block: int) -> pa.Table:
    """At least the ``k`` best of ``rows`` for each of ``asks``; the few with huge components are scored apart."""
    width = max(1, rows.shape[1])
    # below this, inner products are exact as doubles and fit in one number with a position
    usual = math.isqrt(min(2**53, 2**62 // max(1, len(rows))) // width)
    wide_asks, wide_rows = (np.abs(m).max(axis=1, initial=0) > usual for m in (asks, rows))
    parts = []
    for some_asks, some_rows, wide in ((~wide_asks, ~wide_rows, False), (wide_asks, ~wide_rows, True),
                                       (np.ones(len(asks), bool), wide_rows, True)):
        q, v = np.flatnonzero(some_asks), np.flatnonzero(some_rows)
        if len(q) and len(v):
            query, at, scores = (best_of_wide(asks[q], query_ids[q], rows[v], ids[v], k) if wide else
                                 best_of_shard(asks[q].astype(np.float64), query_ids[q], rows[v].astype(np.float64), ids[v], k, block))
            parts.append(pa.table({"query_id": query_ids[q][query], "vec_id": ids[v][at], "score": scores}))
    return pa.concat_tables(parts)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = 512,
                       shard_rows: int = 8192, query_rows: int = 2048) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``vector``, an array of whole numbers.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id, a query's own id is left out, and
    there are fewer rows if there are fewer candidates.  Null ids and null vectors take no part.
    Vectors meet only those of their own length, empty ones each other with a score of 0.  A score
    beyond 64 bits counts as the nearest number that fits.

    Candidates are dealt to shards of about ``shard_rows`` and queries to groups of about
    ``query_rows``; a task scores one group against one shard (:func:`best_of_shard`) and hands on
    ``k`` rows per query, which one window per query merges.
    """
    shared = vectors.where("vec_id is not null and vector is not null")
    asked = queries.where("vec_id is not null and vector is not null")
    shards = max(1, -(-shared.count() // shard_rows))
    groups = max(1, -(-asked.count() // query_rows))

    def dealt(rows: DataFrame, own: int, other: int, asks: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        return rows.select((mine if asks else every).alias("group"), (every if asks else mine).alias("shard"),
                           F.size("vector").alias("width"), "vec_id", F.col("vector").cast("array<long>").alias("vector"))

    def score(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.int64())})

        def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            ids = table["vec_id"].to_numpy()
            flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            by_id = np.argsort(ids, kind="stable")
            return ids[by_id], flat.reshape(len(ids), key[2].as_py())[by_id]

        (query_ids, asks), (ids, rows) = matrix(left), matrix(right)
        return best_pairs(asks, query_ids, rows, ids, k, block)

    task = ["group", "shard", "width"]
    found = (dealt(asked, groups, shards, True).groupBy(*task)
             .cogroup(dealt(shared, shards, groups, False).groupBy(*task)).applyInArrow(score, RESULT))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_number_vectors(embeddings: DataFrame, steps: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``, the components as floor(steps x value).

    ``vector`` is null where the embedding is null or holds a null, infinite or undefined component.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    # the condition guards the conversion, which has no whole number for such components
    whole = F.when(sound, F.transform("embedding", lambda x: F.floor(x.cast("double") * steps)))
    return embeddings.select("vec_id", whole.alias("vector"))
