"""Summaries of a model's attributions: top drivers, station drivers, action plans and feature evidence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NAME_RE = r"^L(\d+)_S(\d+)_[FD](\d+)"
TIMING_RE = r"time|duration|wait|delay"
#: Values of one production line, such as line_2_start_time.
LINE_RE = r"^line_(\d+)_"


def raw_column(feature: Column) -> Column:
    """Strip encoding suffixes (__is_missing, __missing, __eq_<level>) from a feature name."""
    return F.regexp_replace(feature, r"__(is_missing|missing|eq_.*)$", "")


def feature_family(feature: Column) -> Column:
    return (F.when(feature.rlike(r"__eq_"), F.lit("categorical_level"))
            .when(feature.rlike(r"__(is_missing|missing)$"), F.lit("missingness"))
            .when(feature.rlike(NAME_RE), F.lit("measurement"))
            .when(feature.rlike(TIMING_RE), F.lit("timing"))
            .otherwise(F.lit("route")))


def driver_type(family: Column) -> Column:
    return (F.when(family == "timing", F.lit("temporal"))
            .when(family == "route", F.lit("cross_station"))
            .when(family == "missingness", F.lit("missingness"))
            .otherwise(F.lit("measurement")))


def top_drivers(shap: DataFrame) -> DataFrame:
    """Mean absolute and signed ``attribution`` per ``feature``, ranked, with its origin; nulls do not count."""
    agg = shap.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs"),
                                      F.avg("attribution").alias("mean_signed"))
    raw = raw_column(F.col("feature"))
    fam = feature_family(F.col("feature"))
    # one row per model feature, so a global window is bounded by the feature list
    ranked = agg.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("mean_abs").desc(), F.col("feature").asc())).cast("int"))
    return ranked.select(
        "feature", "mean_abs", "mean_signed", "rank",
        F.coalesce(F.regexp_extract(raw, NAME_RE, 1).try_cast("int"), F.regexp_extract(raw, LINE_RE, 1).try_cast("int")).alias("line"),
        F.when(raw.rlike(NAME_RE), F.concat(F.lit("L"), F.regexp_extract(raw, NAME_RE, 1), F.lit("_S"),
                                            F.regexp_extract(raw, NAME_RE, 2))).alias("station_key"),
        fam.alias("family"), driver_type(fam).alias("driver_type"),
        F.when(F.col("mean_signed") > 0, F.lit("raises risk")).otherwise(F.lit("lowers risk")).alias("label"))


def station_drivers(drivers: DataFrame) -> DataFrame:
    """Per (line, station, feature family): count, total and mean attribution, top driver."""
    per = drivers.where(F.col("station_key").isNotNull())
    return per.groupBy("line", "station_key", "family").agg(
        F.count(F.lit(1)).alias("features"), F.sum("mean_abs").alias("total_attribution"),
        F.avg("mean_abs").alias("mean_attribution"),
        F.max_by("feature", F.struct("mean_abs", F.col("feature"))).alias("top_driver"))


ACTIONS = {"temporal": "review cycle timing and queueing", "cross_station": "review routing between stations",
           "missingness": "check measurement coverage", "measurement": "tighten measurement limits"}


def action_plan(groups: DataFrame, top: int = 20) -> DataFrame:
    """Top driver groups summed per station, with the main driver and an action class."""
    ranked = groups.withColumn("__r", F.row_number().over(
        Window.orderBy(F.col("total_attribution").desc(), F.col("station_key"), F.col("family"))))
    kept = ranked.where(F.col("__r") <= top)
    per = kept.groupBy("station_key").agg(
        F.sum("total_attribution").alias("attribution"),
        F.max_by(F.struct("family", "top_driver"), F.col("total_attribution")).alias("m"))
    fam = F.col("m.family")
    dtype = driver_type(fam)
    action = F.lit(None).cast("string")
    for k, v in ACTIONS.items():
        action = F.when(dtype == k, F.lit(v)).otherwise(action)
    return per.select("station_key", "attribution", F.col("m.top_driver").alias("main_driver"),
                      dtype.alias("action_class"), action.alias("action"))


def feature_evidence(drivers: DataFrame) -> DataFrame:
    """Attribution summed per raw feature column after stripping encoding suffixes."""
    return (drivers.groupBy(raw_column(F.col("feature")).alias("column"))
            .agg(F.sum("mean_abs").alias("evidence"))
            .withColumn("has_evidence", F.col("evidence") > 0))


def station_attribution(drivers: DataFrame) -> DataFrame:
    """Total attribution per station (the station's share of model evidence)."""
    return drivers.where(F.col("station_key").isNotNull()).groupBy("station_key").agg(
        F.sum("mean_abs").alias("shap"))
