"""Readers for the six wide product tables and the plant context.

The wide tables are ``{train,test}_{numeric,categorical,date}``: one row per
product keyed by ``Id``; feature columns are named ``L{line}_S{station}_F{n}``
(numeric or categorical) or ``L{line}_S{station}_D{n}`` (relative time);
``train_numeric`` also carries the ``Response`` label.

Column names are discovered from the Parquet footers, checked against the two
name patterns, and then every table is read with a declared schema, so a
mistyped file fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline.session import stored_columns

FEATURE_NAME = re.compile(r"L(\d+)_S(\d+)_([FD])(\d+)")
ID_COLUMN = "Id"
LABEL_COLUMN = "Response"
SPLITS = ("train", "test")
DATASETS = ("numeric", "categorical", "date")


class SchemaError(ValueError):
    """Raised when a wide table carries a column that fits no naming rule."""


@dataclass(frozen=True)
class FeatureName:
    column: str
    line: int
    station: int
    kind: str
    feature_id: int

    @property
    def station_key(self) -> str:
        return f"L{self.line}_S{self.station}"


def parse_feature_name(name: str) -> FeatureName | None:
    """Parse ``L{line}_S{station}_{F|D}{n}``; anything else gives None."""
    m = FEATURE_NAME.fullmatch(name)
    if not m:
        return None
    return FeatureName(name, int(m.group(1)), int(m.group(2)), m.group(3), int(m.group(4)))


def table_name(split: str, dataset: str) -> str:
    return f"{split}_{dataset}"


def wide_schema(columns: list[str], dataset: str, *, labelled: bool) -> T.StructType:
    """Declared schema for a wide table; rejects names fitting neither pattern."""
    bad = [c for c in columns
           if c not in (ID_COLUMN, LABEL_COLUMN) and parse_feature_name(c) is None]
    if bad:
        raise SchemaError(f"{dataset}: columns fit neither name pattern: {bad}")
    if ID_COLUMN not in columns:
        raise SchemaError(f"{dataset}: no {ID_COLUMN} column")
    fields = [T.StructField(ID_COLUMN, T.LongType(), False)]
    for c in columns:
        if c in (ID_COLUMN, LABEL_COLUMN):
            continue
        kind = parse_feature_name(c).kind
        if dataset == "date" and kind != "D":
            raise SchemaError(f"date table holds non-date column {c}")
        if dataset != "date" and kind != "F":
            raise SchemaError(f"{dataset} table holds date column {c}")
        ftype = T.StringType() if dataset == "categorical" else T.DoubleType()
        fields.append(T.StructField(c, ftype, True))
    if labelled:
        if LABEL_COLUMN not in columns:
            raise SchemaError(f"{dataset}: labelled table without {LABEL_COLUMN}")
        fields.append(T.StructField(LABEL_COLUMN, T.IntegerType(), True))
    return T.StructType(fields)


def read_wide_table(spark: SparkSession, path: str, dataset: str, *,
                    labelled: bool = False) -> DataFrame:
    """Read one wide table with a declared schema derived from its header."""
    header = spark.read.parquet(path).columns
    labelled = labelled or LABEL_COLUMN in header
    schema = wide_schema(header, dataset, labelled=labelled)
    return spark.read.schema(schema).parquet(path)


CSV_FORM = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "mode": "FAILFAST",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_wide_csv(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read one wide table from CSV files whose header lines name the columns, in any order.

    The declared schema follows from the header, so the data is read once and no type is guessed.  An
    empty cell is null; every other text of a categorical cell stays as it is.  Such cells may hold line
    breaks, so categorical files are read whole by one task each and should be of moderate size.
    """
    form = spark.read.options(**CSV_FORM)
    header = form.csv(path).columns
    schema = wide_schema(header, dataset, labelled=LABEL_COLUMN in header)
    by_position = T.StructType([schema[c] for c in header])
    return form.options(multiLine=dataset == "categorical", enforceSchema=False).schema(by_position).csv(path)


def feature_columns(df: DataFrame) -> list[FeatureName]:
    """Parsed feature columns of a wide DataFrame, in table order."""
    out = []
    for c in df.columns:
        p = parse_feature_name(c)
        if p is not None:
            out.append(p)
    return out


@dataclass
class Plant:
    """Lazily loaded plant tables under one folder, plus shared derived tables.

    Derived tables (products, visits, ...) are built once per instance; their
    plans stay lazy so Catalyst can prune and push filters into each use.
    """

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return os.path.join(self.base_dir, f"{name}.parquet")

    def wide(self, split: str, dataset: str) -> DataFrame:
        key = ("wide", split, dataset)
        if key not in self._cache:
            self._cache[key] = read_wide_table(
                self.spark, self.path(table_name(split, dataset)), dataset,
                labelled=(split == "train" and dataset == "numeric"))
        return self._cache[key]

    def table(self, name: str) -> DataFrame:
        key = ("table", name)
        if key not in self._cache:
            self._cache[key] = self.spark.read.parquet(self.path(name))
        return self._cache[key]

    materialize_shared: bool = True

    def memo(self, key: str, build, shared: bool = False):
        """Build a derived table once; ``shared`` hub tables are stored by column.

        Hub tables (products, visits, routes, ...) feed many branches of one
        plan.  Storing them in the session's checkpoint folder (a shared file
        system on a cluster) cuts their lineage: later plans scan the columns
        they need instead of re-deriving them from the wide tables, stay
        small to plan, and survive the loss of an executor.
        """
        if key not in self._cache:
            df = build()
            if shared and self.materialize_shared:
                df = stored_columns(df)
            self._cache[key] = df
        return self._cache[key]

    @cached_property
    def wide_tables(self) -> dict[tuple[str, str], DataFrame]:
        return {(s, d): self.wide(s, d) for s in SPLITS for d in DATASETS}


def plant(spark: SparkSession, base_dir: str) -> Plant:
    return Plant(spark, base_dir)


def names_frame(spark: SparkSession, names: list[tuple]) -> DataFrame:
    """Small DataFrame of schema metadata (column names), built from the footers."""
    schema = T.StructType([
        T.StructField("dataset", T.StringType(), False),
        T.StructField("column", T.StringType(), False),
        T.StructField("line", T.IntegerType(), False),
        T.StructField("station", T.IntegerType(), False),
        T.StructField("station_key", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("feature_id", T.IntegerType(), False),
    ])
    return spark.createDataFrame(names, schema)


def lit_str_array(values: list[str]):
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")
