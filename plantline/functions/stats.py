"""Reusable column helpers: guarded rates, min-max composites, quantile bins,
deterministic top-k and distributed global ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.session import shared_checkpoint_dir


def safe_div(num, den) -> Column:
    """num / den, null when den is 0 or null (ANSI-safe)."""
    return F.try_divide(num.cast("double") if isinstance(num, Column) else F.lit(num).cast("double"),
                        den.cast("double") if isinstance(den, Column) else F.lit(den).cast("double"))


def div_or(num, den, default: float = 0.0) -> Column:
    return F.coalesce(safe_div(num, den), F.lit(float(default)))


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row), so broadcasting it
    is bounded by construction.
    """
    return df.crossJoin(F.broadcast(one_row))


def minmax_scaled(df: DataFrame, columns: Sequence[str], prefix: str = "mm_",
                  null_as_zero: bool = True, bounded: bool = False) -> DataFrame:
    """Add ``mm_<col>`` = (x - min) / (max - min) over the whole table; 0 if constant.

    Nulls count as 0 when ``null_as_zero`` is set.  For tables whose size is
    fixed by the plant layout (``bounded``) the bounds come from a window over
    the table; otherwise one global aggregate row carries every min and max
    and is broadcast back, so the input should be checkpointed by the caller.
    """
    src = {c: (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if null_as_zero
               else F.col(c).cast("double")) for c in columns}
    if bounded:
        whole = Window.partitionBy()
        out = df.select("*", *[F.min(e).over(whole).alias(f"__lo_{c}") for c, e in src.items()],
                        *[F.max(e).over(whole).alias(f"__hi_{c}") for c, e in src.items()])
    else:
        bounds = df.agg(*[F.min(e).alias(f"__lo_{c}") for c, e in src.items()],
                        *[F.max(e).alias(f"__hi_{c}") for c, e in src.items()])
        out = attach_scalars(df, bounds)
    for c, e in src.items():
        lo, hi = F.col(f"__lo_{c}"), F.col(f"__hi_{c}")
        out = out.withColumn(f"{prefix}{c}",
                             F.when(hi > lo, (e - lo) / (hi - lo)).otherwise(F.lit(0.0)))
    return out.drop(*[f"__lo_{c}" for c in columns], *[f"__hi_{c}" for c in columns])


def small_dense_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Dense rank over a table bounded by the plant layout (stations, lines, models).

    Uses an unpartitioned window, so call it only on tables whose size is a
    property of the schema or the model set, never of the product count.
    """
    return df.withColumn(name, F.dense_rank().over(Window.orderBy(*order)).cast("int"))


def small_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int | None,
                    name: str = "rank") -> DataFrame:
    """Row number within each group by a total order; keep the first ``k``."""
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w).cast("int"))
    return out.where(F.col(name) <= k) if k is not None else out


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "pos",
                      partitions: int | None = None, base: int = 0) -> DataFrame:
    """Distributed 0- or 1-based row number over a total order.

    Range-partition on the sort keys, sort within partitions, number rows
    locally, then add per-partition offsets from a table as small as the
    partition count.  No single task ever holds the whole table.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    # partition ids must mean the same thing to both readers below, so the
    # numbered rows are saved once (adaptive execution may coalesce the range
    # shuffle differently per reader)
    shared_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn("__local", F.col("__mid") - (F.col("__part").cast("long") * F.lit(1 << 33)))
    counts = local.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__off"))
    out = local.join(F.broadcast(offsets), "__part", "left")
    return (out.withColumn(name, (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__local") + F.lit(base))
                           .cast("long"))
            .drop("__part", "__mid", "__local", "__off"))


def linear_quantile_sql(col: str, q: float) -> Column:
    """Exact quantile with linear interpolation (same as DuckDB ``quantile_cont``)."""
    return F.percentile(F.col(col), F.lit(q))


def global_dense_rank(df: DataFrame, value: str, descending: bool = True,
                      name: str = "rank") -> DataFrame:
    """Distributed dense rank of ``value`` (1 = largest when ``descending``).

    Distinct values are numbered with :func:`global_row_number` and joined
    back, so no unpartitioned window is needed however many rows there are.
    """
    vals = df.select(F.col(value).alias("__v")).distinct()
    order = F.col("__v").desc_nulls_last() if descending else F.col("__v").asc_nulls_last()
    numbered = global_row_number(vals, [order], "__r", base=1)
    out = df.join(numbered, df[value].eqNullSafe(numbered["__v"]))
    return out.withColumn(name, F.col("__r").cast("int")).drop("__v", "__r")
