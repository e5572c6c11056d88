"""Ingest: feature catalog, product table, long measurements and station visits.

The wide tables are thousands of sparse columns wide at full size.  Every
operator here turns them into long tables of non-null content exactly once:

* ``measurement_unpivot`` - one row per non-null cell (all three data types);
* ``station_visits`` - one row per visited (product, station), computed
  row-wise from the date columns of each station before anything is shuffled,
  so the shuffle carries visits, not cells.

Products are keyed by id; every later per-product aggregate or window is
partitioned by id so joins with the product table reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline.sources.plant import (
    DATASETS, ID_COLUMN, LABEL_COLUMN, SPLITS, Plant, SchemaError, feature_columns,
    names_frame, parse_feature_name,
)

# ---------------------------------------------------------------------------
# catalog of column names


def catalog_rows(wide_tables: dict[tuple[str, str], DataFrame]) -> list[tuple]:
    rows = set()
    for (_split, dataset), df in wide_tables.items():
        for f in feature_columns(df):
            rows.add((dataset, f.column, f.line, f.station, f.station_key, f.kind, f.feature_id))
    return sorted(rows, key=lambda r: (r[0], r[2], r[3], r[6], r[1]))


def feature_catalog(spark: SparkSession, wide_tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per (dataset, column) of the wide tables' feature columns.

    Built from the table schemas only; the result is as large as the number of
    columns, never the number of rows.
    """
    return names_frame(spark, catalog_rows(wide_tables))


def station_table(spark: SparkSession, wide_tables: dict[tuple[str, str], DataFrame],
                  dataset: str | None = "date") -> DataFrame:
    """Stations named in the chosen dataset's columns, with 0-based plant order ``pos``."""
    keys = sorted({(f.line, f.station) for (_s, d), df in wide_tables.items()
                   if dataset is None or d == dataset for f in feature_columns(df)})
    rows = [(line, st, f"L{line}_S{st}", i) for i, (line, st) in enumerate(keys)]
    schema = T.StructType([
        T.StructField("line", T.IntegerType(), False),
        T.StructField("station", T.IntegerType(), False),
        T.StructField("station_key", T.StringType(), False),
        T.StructField("pos", T.IntegerType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def date_station_groups(date_df: DataFrame) -> dict[tuple[int, int], list[str]]:
    """Map (line, station) to that station's date columns, in plant order."""
    groups: dict[tuple[int, int], list[str]] = {}
    for f in feature_columns(date_df):
        if f.kind == "D":
            groups.setdefault((f.line, f.station), []).append(f.column)
    return dict(sorted(groups.items()))


# ---------------------------------------------------------------------------
# products


def product_labels(train_numeric: DataFrame, test_numeric: DataFrame) -> DataFrame:
    """Every product id with its split and label.

    An id in both tables is a train product; repeated train rows with
    different labels keep the maximum.  One aggregation keyed by id, no join.
    """
    train = train_numeric.select(
        F.col(ID_COLUMN).alias("id"), F.lit(1).alias("is_train"),
        F.col(LABEL_COLUMN).cast("int").alias("response"))
    test = test_numeric.select(
        F.col(ID_COLUMN).alias("id"), F.lit(0).alias("is_train"),
        F.lit(None).cast("int").alias("response"))
    return (train.unionByName(test)
            .groupBy("id")
            .agg(F.max("is_train").alias("is_train"), F.max("response").alias("response"))
            .select("id",
                    F.when(F.col("is_train") == 1, F.lit("train")).otherwise(F.lit("test")).alias("split"),
                    F.when(F.col("is_train") == 1, F.col("response")).alias("response")))


# ---------------------------------------------------------------------------
# long measurements


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _clean_sql(name: str) -> str:
    """Null for NaN so that least/greatest/min/max skip it."""
    return f"nanvl(CAST({_q(name)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def wide_to_cells(df: DataFrame, dataset: str, split: str) -> DataFrame:
    """Unpivot one wide table into one row per non-null, non-NaN cell.

    One ``stack`` generator emits (column, line, station, value, level) per
    cell, with the name parts as literals, so no join or regular expression
    runs per cell; the expression is built as SQL text so that even thousands
    of columns cost one call to plan.
    """
    feats = feature_columns(df)
    if not feats:
        raise SchemaError(f"{split}_{dataset}: no feature columns")
    is_cat = dataset == "categorical"
    parts = []
    for f in feats:
        if is_cat:
            value, level = "CAST(NULL AS DOUBLE)", f"CAST({_q(f.column)} AS STRING)"
        else:
            value, level = f"CAST({_q(f.column)} AS DOUBLE)", "CAST(NULL AS STRING)"
        parts.append(f"{_sql_str(f.column)}, {f.line}, {f.station}, {value}, {level}")
    stack = (f"stack({len(parts)}, {', '.join(parts)}) "
             "AS (column, line, station, value, level)")
    present = "level IS NOT NULL" if is_cat else "value IS NOT NULL AND NOT isnan(value)"
    return (df.selectExpr(f"{_q(ID_COLUMN)} AS id", stack).where(present)
            .selectExpr("id", f"{_sql_str(split)} AS split", "column",
                        f"{_sql_str(dataset)} AS data_type", "CAST(line AS INT) AS line",
                        "CAST(station AS INT) AS station", "value", "level"))


def filled_cells(table: DataFrame, source: str) -> DataFrame:
    """Every non-empty cell of a wide table but its id: ``source``, ``id``, ``column``, and ``value`` or ``level``.

    Text goes to ``level``, numbers to ``value``.  An empty text and NaN are empty cells; infinities and
    repeated records stay.
    """
    text = {f.name for f in table.schema if isinstance(f.dataType, T.StringType)}
    cells = [F.struct(F.lit(c).alias("column"), (F.lit(None) if c in text else F.col(c)).cast("double").alias("value"),
                      (F.col(c) if c in text else F.lit(None)).cast("string").alias("level"))
             for c in table.columns if c != ID_COLUMN]
    return table.select(F.lit(source).alias("source"), F.col(ID_COLUMN).alias("id"), F.inline(F.array(*cells))).where(
        (F.col("value").isNotNull() & ~F.isnan("value")) | (F.col("level") != ""))


def measurement_unpivot(wide_tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Distinct non-null cells of all six tables, tagged with split, type and station.

    Exact repeated rows collapse; disagreeing repeats keep one row per value.
    """
    parts = [wide_to_cells(df, d, s) for (s, d), df in sorted(wide_tables.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["split", "id", "column", "value", "level"])


# ---------------------------------------------------------------------------
# station visits


def station_rows(date_df: DataFrame, split: str) -> DataFrame:
    """Per stored date row and visited station: start, end and cell count.

    Computed row-wise (``least``/``greatest`` over the station's columns), so
    one shuffle row stands for a whole station visit rather than each cell.
    A hash of the full row tags it, so exact repeated rows can be counted once.
    """
    groups = date_station_groups(date_df)
    if not groups:
        raise SchemaError(f"{split}_date: no date columns")
    parts = []
    for (line, st), cols in groups.items():
        cleaned = [_clean_sql(c) for c in cols]
        lo = f"least({', '.join(cleaned)})" if len(cleaned) > 1 else cleaned[0]
        hi = f"greatest({', '.join(cleaned)})" if len(cleaned) > 1 else cleaned[0]
        n = " + ".join(f"CASE WHEN {c} IS NULL THEN 0 ELSE 1 END" for c in cleaned)
        parts.append(f"{_sql_str(f'L{line}_S{st}')}, {line}, {st}, {lo}, {hi}, {n}")
    stack = (f"stack({len(parts)}, {', '.join(parts)}) "
             "AS (station_key, line, station, t_start, t_end, n)")
    # the hash skips nulls, so each column's null flag goes in as well
    row_hash = "xxhash64(" + ", ".join(f"{_q(c)}, {_q(c)} IS NULL" for c in date_df.columns) + ") AS row_hash"
    return (date_df.selectExpr(f"{_q(ID_COLUMN)} AS id", row_hash, stack).where("n > 0")
            .selectExpr("id", "row_hash", "station_key", "CAST(line AS INT) AS line",
                        "CAST(station AS INT) AS station", "t_start", "t_end", "n"))


def station_visits(products: DataFrame, train_date: DataFrame, test_date: DataFrame) -> DataFrame:
    """Per product and visited station: t_start, t_end, dwell, n_obs.

    Only ids of the product table count; repeated identical date rows count once.
    """
    # a product's rows are brought together once; all that follows groups and joins them by id where they are
    rows = station_rows(train_date, "train").unionByName(station_rows(test_date, "test")).repartition("id")
    # one row per distinct stored date row and station (exact copies collapse)
    distinct_rows = (rows.groupBy("id", "row_hash", "line", "station", "station_key")
                     .agg(F.min("t_start").alias("t_start"), F.max("t_end").alias("t_end"),
                          F.max("n").alias("n")))
    visits = (distinct_rows.groupBy("id", "line", "station", "station_key")
              .agg(F.min("t_start").alias("t_start"), F.max("t_end").alias("t_end"),
                   F.sum("n").cast("long").alias("n_obs")))
    return (visits.join(products.select("id", "split", "response"), "id")
            .select("id", "split", "response", "line", "station", "station_key", "t_start", "t_end",
                    (F.col("t_end") - F.col("t_start")).alias("dwell"), "n_obs"))


# ---------------------------------------------------------------------------
# id reconciliation


def id_reconciliation(wide_tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Ids that are duplicated, orphaned or absent across each split's three tables."""
    out = None
    for split in SPLITS:
        base = (wide_tables[(split, "numeric")].groupBy(F.col(ID_COLUMN).alias("id"))
                .agg(F.count(F.lit(1)).alias("base_rows")))
        for dataset in DATASETS:
            counts = (wide_tables[(split, dataset)].groupBy(F.col(ID_COLUMN).alias("id"))
                      .agg(F.count(F.lit(1)).alias("n_rows")))
            joined = counts.join(base, "id", "full")
            issues = F.array_compact(F.array(
                F.when(F.col("n_rows") > 1, F.lit("duplicate")),
                F.when(F.col("n_rows").isNotNull() & F.col("base_rows").isNull(), F.lit("orphan")),
                F.when(F.col("n_rows").isNull() & F.col("base_rows").isNotNull(), F.lit("absent"))))
            part = (joined.select("id", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                                  F.explode(issues).alias("issue"))
                    .select(F.lit(split).alias("split"), F.lit(f"{split}_{dataset}").alias("dataset"),
                            "id", "issue", F.col("n_rows").cast("long").alias("n_rows")))
            out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# cached accessors on the plant context


def products_of(p: Plant) -> DataFrame:
    return p.memo("products", lambda: product_labels(p.wide("train", "numeric"),
                                                     p.wide("test", "numeric")), shared=True)


def catalog_of(p: Plant) -> DataFrame:
    return p.memo("catalog", lambda: feature_catalog(p.spark, p.wide_tables))


def train_catalog_of(p: Plant) -> DataFrame:
    """The catalog of the train tables' columns alone."""
    train = {key: table for key, table in p.wide_tables.items() if key[0] == "train"}
    return p.memo("train_catalog", lambda: feature_catalog(p.spark, train))


def stations_of(p: Plant) -> DataFrame:
    return p.memo("stations", lambda: station_table(p.spark, p.wide_tables, "date"))


def visits_of(p: Plant) -> DataFrame:
    return p.memo("visits", lambda: station_visits(products_of(p), p.wide("train", "date"),
                                                   p.wide("test", "date")), shared=True)


def plant_stations(p: Plant) -> list[tuple[int, int]]:
    """(line, station) pairs named in the date columns of both splits, in plant order."""
    return sorted({(f.line, f.station) for s in SPLITS for f in feature_columns(p.wide(s, "date"))})


def date_columns_per_split(p: Plant) -> dict[str, int]:
    return {s: sum(1 for f in feature_columns(p.wide(s, "date")) if f.kind == "D") for s in SPLITS}


__all__ = [
    "feature_catalog", "station_table", "product_labels", "measurement_unpivot", "wide_to_cells",
    "station_rows", "station_visits", "id_reconciliation", "products_of", "catalog_of",
    "stations_of", "visits_of", "parse_feature_name", "LABEL_COLUMN",
]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) used by the tests.

PRODUCTS_CTE = """
products AS (
  SELECT Id AS id,
         CASE WHEN max(is_train) = 1 THEN 'train' ELSE 'test' END AS split,
         CASE WHEN max(is_train) = 1 THEN max(resp) END AS response
  FROM (SELECT Id, 1 AS is_train, Response AS resp FROM train_numeric
        UNION ALL SELECT Id, 0, NULL FROM test_numeric)
  GROUP BY Id
)"""

VISITS_CTE = PRODUCTS_CTE + """,
date_cells AS (
  SELECT Id AS id, col, t FROM (
    UNPIVOT (SELECT DISTINCT * FROM train_date)
    ON COLUMNS('^L[0-9]+_S[0-9]+_D[0-9]+$') INTO NAME col VALUE t)
  UNION ALL
  SELECT Id AS id, col, t FROM (
    UNPIVOT (SELECT DISTINCT * FROM test_date)
    ON COLUMNS('^L[0-9]+_S[0-9]+_D[0-9]+$') INTO NAME col VALUE t)
),
visits AS (
  SELECT c.id, p.split, p.response,
         CAST(regexp_extract(col, '^L([0-9]+)_', 1) AS INTEGER) AS line,
         CAST(regexp_extract(col, '_S([0-9]+)_', 1) AS INTEGER) AS station,
         min(t) AS t_start, max(t) AS t_end, count(*) AS n_obs
  FROM date_cells c JOIN products p ON c.id = p.id
  WHERE NOT isnan(t)
  GROUP BY c.id, p.split, p.response, line, station
)"""

PRODUCT_LABELS_SQL = "WITH " + PRODUCTS_CTE + "\nSELECT id, split, response FROM products"

STATION_VISITS_SQL = "WITH " + VISITS_CTE + """
SELECT id, split, line, station, 'L' || line || '_S' || station AS station_key,
       t_start, t_end, t_end - t_start AS dwell, n_obs
FROM visits"""
