"""Data quality and plant metadata: table profiles, column missingness,
station inventories and completeness.

Missing counts are derived as stored rows minus present cells; empty cells
are never materialised.  Present cells come from one unpivot per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.functions.stats import safe_div, top_k_per_group
from plantline.operators.ingest import wide_to_cells
from plantline.sources.plant import ID_COLUMN, LABEL_COLUMN, feature_columns, table_name


def _present_per_column(df: DataFrame, dataset: str, split: str) -> DataFrame:
    """Present (non-null, non-NaN) cell count per feature column over stored rows."""
    cells = wide_to_cells(df, dataset, split)
    counts = cells.groupBy("column").agg(F.count(F.lit(1)).alias("present"))
    names = df.sparkSession.createDataFrame(
        [(f.column, f.line, f.station, f.station_key) for f in feature_columns(df)],
        "column string, line int, station int, station_key string")
    return F.broadcast(names).join(counts, "column", "left") \
        .withColumn("present", F.coalesce("present", F.lit(0)).cast("long"))


def column_missingness(wide_tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Missing count and share of each feature column; rank and top-ten flag per table."""
    out = None
    for (split, dataset), df in sorted(wide_tables.items()):
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        part = (_present_per_column(df, dataset, split).crossJoin(F.broadcast(rows))
                .select(F.lit(table_name(split, dataset)).alias("dataset"), "column",
                        (F.col("rows") - F.col("present")).alias("missing"), "rows"))
        out = part if out is None else out.unionByName(part)
    out = out.withColumn("missing_pct", F.round(F.coalesce(
        safe_div(F.col("missing") * 100.0, F.col("rows")), F.lit(0.0)), 4))
    ranked = top_k_per_group(out, ["dataset"], [F.col("missing").desc(), F.col("column").asc()], None)
    return ranked.select("dataset", "column", F.col("missing").cast("long").alias("missing"),
                         "missing_pct", "rank", (F.col("rank") <= 10).alias("top10"))


def data_quality_profile(wide_tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows, columns, missing cells and labels of every wide table."""
    out = None
    for (split, dataset), df in sorted(wide_tables.items()):
        has_target = LABEL_COLUMN in df.columns
        n_feat = len([c for c in df.columns if c not in (ID_COLUMN, LABEL_COLUMN)])
        rows = df.agg(F.count(F.lit(1)).alias("rows"),
                      (F.count(F.when(F.col(LABEL_COLUMN).isNull(), 1)) if has_target
                       else F.lit(0)).cast("long").alias("missing_labels"))
        present = wide_to_cells(df, dataset, split).agg(F.count(F.lit(1)).alias("present"))
        cells = F.col("rows") * F.lit(n_feat)
        part = (rows.crossJoin(present).select(
            F.lit(table_name(split, dataset)).alias("dataset"),
            F.col("rows").cast("long").alias("rows"),
            F.lit(len(df.columns)).cast("int").alias("columns"),
            F.lit(n_feat).cast("int").alias("feature_columns"),
            F.lit(ID_COLUMN in df.columns).alias("has_id"),
            F.lit(has_target).alias("has_target"),
            (cells - F.col("present")).cast("long").alias("missing_cells"),
            F.when(cells > 0, F.round((cells - F.col("present")) * 100.0 / cells, 4))
            .otherwise(F.lit(0.0)).alias("missing_pct"),
            "missing_labels"))
        out = part if out is None else out.unionByName(part)
    return out


def station_inventory(catalog: DataFrame) -> DataFrame:
    """Distinct features per station by data type, and per line."""
    def counts(keys):
        return catalog.groupBy(*keys).agg(
            F.countDistinct(F.when(F.col("dataset") == "numeric", F.col("column"))).alias("n"),
            F.countDistinct(F.when(F.col("dataset") == "categorical", F.col("column"))).alias("c"),
            F.countDistinct(F.when(F.col("dataset") == "date", F.col("column"))).alias("d"))
    st = counts(["line", "station_key"]).withColumn("stations", F.lit(1))
    ln = (st.groupBy("line").agg(F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum("d").alias("d"),
                                 F.countDistinct("station_key").alias("stations"))
          .withColumn("station_key", F.lit(None).cast("string")))
    both = st.unionByName(ln)
    return both.select(
        F.col("line").cast("int").alias("line"), "station_key",
        F.col("n").cast("int").alias("numeric_features"),
        F.col("c").cast("int").alias("categorical_features"),
        F.col("d").cast("int").alias("date_features"),
        (F.col("n") + F.col("c") + F.col("d")).cast("int").alias("total"),
        (F.col("n") > 0).alias("has_numeric"), (F.col("c") > 0).alias("has_categorical"),
        (F.col("d") > 0).alias("has_date"), F.col("stations").cast("int").alias("stations"))


def station_completeness(wide_tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Observed share of cells per feature and per (split, data type, station)."""
    out = None
    for (split, dataset), df in sorted(wide_tables.items()):
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        per_col = _present_per_column(df, dataset, split).crossJoin(F.broadcast(rows))
        feat = per_col.select(
            F.lit("feature").alias("level"), F.lit(split).alias("split"),
            F.lit(dataset).alias("data_type"), "station_key", "column",
            F.col("present").alias("observed"), F.col("rows").cast("long").alias("possible"))
        stat = (per_col.groupBy("station_key", "rows")
                .agg(F.sum("present").alias("observed"), F.count(F.lit(1)).alias("ncols"))
                .select(F.lit("station").alias("level"), F.lit(split).alias("split"),
                        F.lit(dataset).alias("data_type"), "station_key",
                        F.lit(None).cast("string").alias("column"),
                        F.col("observed").cast("long").alias("observed"),
                        (F.col("rows") * F.col("ncols")).cast("long").alias("possible")))
        part = feat.unionByName(stat)
        out = part if out is None else out.unionByName(part)
    return out.withColumn("completeness", safe_div(F.col("observed"), F.col("possible")))
