"""Production-order features: neighbour deltas and labels, failure distances
and failure counts in time windows.

Global order never runs in one task:

* positions come from a distributed global row number;
* row-offset windows (up to ``reach`` rows) run per fixed-size position
  block, with ``reach`` overlap rows copied from each adjacent block;
* as-of lookups (latest failure before, next failure after, failures up to a
  time) are ordered scans: local windows inside range partitions plus a
  carry-in from the partitions before, taken from a table as small as the
  partition count.

Labels come only from a given training id set, so validation labels never
reach a feature; a product is never its own neighbour or its own failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.stats import global_row_number
from plantline.session import shared_checkpoint_dir

ORDERINGS = ("id", "start", "end")
OFFSETS = (-2, -1, 1, 2)
WINDOW_WIDTHS = (0.02, 0.05, 0.10, 0.50)


def production_positions(timing: DataFrame) -> DataFrame:
    """(ordering, id, pos, start_time, end_time) for the three production orders."""
    parts = []
    for name, keys in (("id", [F.col("id").asc()]),
                       ("start", [F.col("start_time").asc_nulls_last(), F.col("id").asc()]),
                       ("end", [F.col("end_time").asc_nulls_last(), F.col("id").asc()])):
        ranked = global_row_number(timing.select("id", "start_time", "end_time"), keys, "pos")
        parts.append(ranked.withColumn("ordering", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def blocked_with_overlap(df: DataFrame, reach: int, block: int) -> DataFrame:
    """Assign ``__block = pos // block`` and copy ``reach`` boundary rows to each neighbour block."""
    b = F.floor(F.col("pos") / F.lit(block)).cast("long")
    r = F.col("pos") % F.lit(block)
    home = df.withColumn("__block", b).withColumn("__ghost", F.lit(False))
    ahead = (df.where(r >= F.lit(block - reach))
             .withColumn("__block", b + 1).withColumn("__ghost", F.lit(True)))
    behind = (df.where((r < F.lit(reach)) & (F.col("pos") >= F.lit(block)))
              .withColumn("__block", b - 1).withColumn("__ghost", F.lit(True)))
    return home.unionByName(ahead).unionByName(behind)


def neighbor_deltas(positions: DataFrame, block: int = 100_000) -> DataFrame:
    """Start and end differences to the products 1 and 2 places before and after."""
    reach = max(abs(o) for o in OFFSETS)
    blk = blocked_with_overlap(positions, reach, max(block, 2 * reach))
    w = Window.partitionBy("ordering", "__block").orderBy("pos")
    lagged = blk.select(
        "ordering", "id", "pos", "__ghost", "start_time", "end_time",
        *[(F.lag if off < 0 else F.lead)(c, abs(off)).over(w).alias(f"__{c}_{i}")
          for i, off in enumerate(OFFSETS) for c in ("start_time", "end_time")])
    cols = [F.struct(F.lit(off).alias("offset"),
                     (F.col("start_time") - F.col(f"__start_time_{i}")).alias("delta_start"),
                     (F.col("end_time") - F.col(f"__end_time_{i}")).alias("delta_end"))
            for i, off in enumerate(OFFSETS)]
    out = lagged.where(~F.col("__ghost")).select("ordering", "id", "pos", F.explode(F.array(*cols)).alias("d"))
    return out.select("ordering", "id", F.col("pos").cast("long").alias("pos"),
                      F.col("d.offset").cast("int").alias("offset"), "d.delta_start", "d.delta_end")


def neighbor_failures(positions: DataFrame, training_labels: DataFrame, block: int = 100_000) -> DataFrame:
    """Neighbour labels at +-1, +-2 and failure counts in the previous/next 5 and 20 products."""
    reach = 20
    lab = positions.join(training_labels.select("id", F.col("response").alias("__y")), "id", "left") \
        .withColumn("__y", F.coalesce(F.col("__y"), F.lit(0)).cast("int"))
    blk = blocked_with_overlap(lab, reach, max(block, 2 * reach))
    w = Window.partitionBy("ordering", "__block").orderBy("pos")

    def frame(a, b):
        return F.coalesce(F.sum("__y").over(w.rowsBetween(a, b)), F.lit(0)).cast("int")

    out = blk.select(
        "ordering", "id", "__ghost",
        F.coalesce(F.lag("__y", 2).over(w), F.lit(0)).cast("int").alias("lab_m2"),
        F.coalesce(F.lag("__y", 1).over(w), F.lit(0)).cast("int").alias("lab_m1"),
        F.coalesce(F.lead("__y", 1).over(w), F.lit(0)).cast("int").alias("lab_p1"),
        F.coalesce(F.lead("__y", 2).over(w), F.lit(0)).cast("int").alias("lab_p2"),
        frame(-5, -1).alias("prev5"), frame(1, 5).alias("next5"),
        frame(-20, -1).alias("prev20"), frame(1, 20).alias("next20"))
    return out.where(~F.col("__ghost")).drop("__ghost")


def ordered_scan(df: DataFrame, order: Sequence[Column], value: str, how: str, name: str,
                 partitions: int | None = None) -> DataFrame:
    """Running ``sum``/``max``/``min`` of ``value`` over a global order, current row included.

    Rows are range-partitioned on the order; each partition scans locally and
    adds the carry of all earlier partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[how]
    ranged = df.repartitionByRange(n, *order).withColumn("__p", F.spark_partition_id())
    local_w = Window.partitionBy("__p").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # saved once so that both readers see the same partition ids
    shared_checkpoint_dir(spark)
    local = ranged.withColumn("__loc", agg(value).over(local_w)).checkpoint(eager=True)
    totals = local.groupBy("__p").agg(agg(value).alias("__tot"))
    carry = totals.select("__p", agg("__tot").over(
        Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    out = local.join(F.broadcast(carry), "__p", "left")
    if how == "sum":
        combined = F.coalesce("__carry", F.lit(0)) + F.coalesce("__loc", F.lit(0))
    elif how == "max":
        combined = F.greatest("__carry", "__loc")
    else:
        combined = F.least("__carry", "__loc")
    return out.withColumn(name, combined).drop("__p", "__loc", "__carry")


def failure_starts(timing: DataFrame, training_labels: DataFrame) -> DataFrame:
    """(id, t) start times of training products that failed."""
    return (timing.join(training_labels.where(F.col("response") == 1).select("id"), "id")
            .where(F.col("start_time").isNotNull())
            .select("id", F.col("start_time").alias("t")))


def failure_distance(timing: DataFrame, training_labels: DataFrame,
                     include_self: bool = False) -> DataFrame:
    """Time since the previous failure start and to the next one; nearest of the two."""
    fails = failure_starts(timing, training_labels)
    prods = timing.where(F.col("start_time").isNotNull()).select("id", F.col("start_time").alias("t"))
    # tie order at equal t: 0 = failure counted "before", 1 = query, 2 = failure counted "after"
    events_prev = (prods.select("id", "t", F.lit(1).alias("k"), F.lit(None).cast("double").alias("f"))
                   .unionByName(fails.select("id", "t", F.lit(2).alias("k"), F.col("t").alias("f"))))
    prev = ordered_scan(events_prev, [F.col("t").asc(), F.col("k").asc(), F.col("id").asc()],
                        "f", "max", "prev_fail").where(F.col("k") == 1).select("id", "t", "prev_fail")
    events_ge = (prods.select("id", "t", F.lit(1).alias("k"), F.lit(None).cast("double").alias("f"))
                 .unionByName(fails.select("id", "t", F.lit(2).alias("k"), F.col("t").alias("f"))))
    next_ge = ordered_scan(events_ge, [F.col("t").desc(), F.col("k").desc(), F.col("id").desc()],
                           "f", "min", "next_ge").where(F.col("k") == 1).select("id", "next_ge")
    events_gt = (prods.select("id", "t", F.lit(1).alias("k"), F.lit(None).cast("double").alias("f"))
                 .unionByName(fails.select("id", "t", F.lit(0).alias("k"), F.col("t").alias("f"))))
    next_gt = ordered_scan(events_gt, [F.col("t").desc(), F.col("k").desc(), F.col("id").desc()],
                           "f", "min", "next_gt").where(F.col("k") == 1).select("id", "next_gt")
    same_t = fails.groupBy("t").agg(F.count(F.lit(1)).alias("__n_at_t"))
    own = fails.select("id", F.lit(True).alias("__is_fail"))
    out = (prev.join(next_ge, "id").join(next_gt, "id").join(own, "id", "left")
           .join(same_t, "t", "left"))
    skip_self = (F.lit(not include_self) & F.coalesce("__is_fail", F.lit(False))
                 & (F.coalesce("__n_at_t", F.lit(0)) < 2))
    nxt = F.when(skip_self, F.col("next_gt")).otherwise(F.col("next_ge"))
    res = out.select("id", (F.col("t") - F.col("prev_fail")).alias("since_prev"),
                     (nxt - F.col("t")).alias("to_next"))
    res = res.withColumn("nearest", F.least("since_prev", "to_next"))
    nulls = timing.where(F.col("start_time").isNull()).select(
        "id", *[F.lit(None).cast("double").alias(c) for c in ("since_prev", "to_next", "nearest")])
    return res.unionByName(nulls)


def failure_window_counts(timing: DataFrame, training_labels: DataFrame,
                          widths: Sequence[float] = WINDOW_WIDTHS) -> DataFrame:
    """Failure starts within [start - w, start + w] per width, less the product itself."""
    fails = failure_starts(timing, training_labels)
    prods = timing.where(F.col("start_time").isNotNull()).select("id", F.col("start_time").alias("t"))
    queries = []
    for i, w in enumerate(widths):
        queries.append(prods.select("id", (F.col("t") + F.lit(w)).alias("x"), F.lit(2).alias("k"),
                                    F.lit(i).alias("w"), F.lit(1).alias("sign")))
        queries.append(prods.select("id", (F.col("t") - F.lit(w)).alias("x"), F.lit(0).alias("k"),
                                    F.lit(i).alias("w"), F.lit(-1).alias("sign")))
    q = queries[0]
    for x in queries[1:]:
        q = q.unionByName(x)
    ev = (q.withColumn("f", F.lit(0))
          .unionByName(fails.select("id", F.col("t").alias("x"), F.lit(1).alias("k"),
                                    F.lit(-1).alias("w"), F.lit(0).alias("sign"), F.lit(1).alias("f"))))
    scanned = ordered_scan(ev, [F.col("x").asc(), F.col("k").asc(), F.col("id").asc(), F.col("w").asc()],
                           "f", "sum", "cum").where(F.col("k") != 1)
    counts = scanned.groupBy("id").pivot("w", list(range(len(widths)))).agg(
        F.sum(F.col("sign") * F.col("cum")))
    own = fails.select("id", F.lit(1).alias("__self"))
    out = counts.join(own, "id", "left")
    names = [f"w{int(round(w * 100)):03d}" for w in widths]
    res = out.select("id", *[(F.col(str(i)) - F.coalesce("__self", F.lit(0))).cast("int").alias(n)
                             for i, n in enumerate(names)])
    nulls = timing.where(F.col("start_time").isNull()).select(
        "id", *[F.lit(None).cast("int").alias(n) for n in names])
    return res.unionByName(nulls)
