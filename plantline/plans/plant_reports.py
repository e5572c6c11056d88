"""Ready-to-run reports over a folder of plant tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a lazy DataFrame.  They wire the operators together
with their default parameters; callers who need other parameters call the
operators directly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators import failure, ingest, process, quality, routes
from plantline.session import stored_files
from plantline.sources.plant import Plant, feature_columns


_CONTEXTS: dict[tuple, Plant] = {}


def _plant(spark: SparkSession, base_dir: str) -> Plant:
    """The plant context for a folder, shared by the reports of one session.

    Derived hub tables are checkpointed once per session and folder and
    reused by every later report; a change to any table file (its
    modification time) starts a fresh context.
    """
    key = (spark.sparkContext.applicationId, base_dir, tuple(stored_files(spark, base_dir)[1]))
    if key not in _CONTEXTS:
        _CONTEXTS[key] = Plant(spark, base_dir)
    return _CONTEXTS[key]


def route_table(p: Plant) -> DataFrame:
    return p.memo("routes", lambda: routes.route_summary(
        ingest.products_of(p), ingest.visits_of(p), ingest.stations_of(p)), shared=True)


def routes_with_signature(p: Plant) -> DataFrame:
    n_stations = len(ingest.plant_stations(p))
    return p.memo("routes_sig", lambda: routes.with_signature(route_table(p), n_stations))


def flow_table(p: Plant) -> DataFrame:
    return p.memo("flow", lambda: routes.flow_summary(route_table(p), ingest.date_columns_per_split(p))
                  .join(route_table(p).select("id", "start_time", "end_time", "cycle_time",
                                              "processing_time"), "id"))


# -- ingest ------------------------------------------------------------------

def feature_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.catalog_of(_plant(spark, base_dir))


def measurement_unpivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.measurement_unpivot(_plant(spark, base_dir).wide_tables)


def product_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.products_of(_plant(spark, base_dir))


def id_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every id with a problem; orphaned and repeated ones are also written to the job's quarantine table."""
    from plantline.plans.jobs import job_folder
    issues = ingest.id_reconciliation(_plant(spark, base_dir).wide_tables)
    issues.where(F.col("issue") != "absent").write.mode("overwrite").parquet(
        os.path.join(job_folder(spark, "id_reconciliation", base_dir, None), "quarantine"))
    return issues


def station_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.visits_of(_plant(spark, base_dir)).drop("response")


# -- quality -----------------------------------------------------------------

def data_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.data_quality_profile(_plant(spark, base_dir).wide_tables)


def column_missingness(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.column_missingness(_plant(spark, base_dir).wide_tables)


def station_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.station_inventory(ingest.catalog_of(_plant(spark, base_dir)))


def station_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.station_completeness(_plant(spark, base_dir).wide_tables)


# -- route features ------------------------------------------------------------

def presence_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.presence_matrix(route_table(_plant(spark, base_dir)))


def flow_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return routes.flow_summary(route_table(p), ingest.date_columns_per_split(p))


def timing_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.timing_features(route_table(_plant(spark, base_dir)))


def waiting_features(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return routes.waiting_features(route_table(p), ingest.visits_of(p))


def path_complexity(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return routes.path_complexity(route_table(p), ingest.visits_of(p))


def line_features(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    per_line: dict[int, int] = {}
    for split in ("train", "test"):
        for f in feature_columns(p.wide(split, "date")):
            per_line.setdefault(f.line, set()).add(f.column)
    counts = {line: len(cols) for line, cols in per_line.items()}
    return routes.line_features(ingest.products_of(p), ingest.visits_of(p), counts)


def path_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.path_signatures(routes_with_signature(_plant(spark, base_dir)))


# -- failure analysis ------------------------------------------------------------

def line_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return failure.line_failure_rates(ingest.products_of(p), ingest.visits_of(p))


def station_rates_table(p: Plant, keep_overall: bool = False) -> DataFrame:
    return failure.station_failure_rates(ingest.products_of(p), ingest.visits_of(p),
                                         ingest.train_catalog_of(p), keep_overall=keep_overall)


def station_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_rates_table(_plant(spark, base_dir))


def high_risk_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return failure.high_risk_stations(station_rates_table(_plant(spark, base_dir), keep_overall=True))


def top_flow_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return failure.top_flow_paths(route_table(_plant(spark, base_dir)))


def failure_by_time_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    return failure.failure_by_time_bin(route_table(_plant(spark, base_dir)))


def target_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return failure.target_correlations(_plant(spark, base_dir).wide("train", "numeric"))


def class_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    return failure.class_distributions(flow_table(_plant(spark, base_dir)))


def categorical_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    return failure.categorical_screen(_plant(spark, base_dir).wide("train", "categorical"))


def category_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return failure.category_lift(p.wide("train", "numeric"), p.wide("train", "categorical"))





# -- process mining --------------------------------------------------------------

def transitions_table(p: Plant) -> DataFrame:
    return p.memo("transitions", lambda: process.transitions(ingest.visits_of(p)), shared=True)


def transition_stats_table(p: Plant) -> DataFrame:
    return p.memo("tstats", lambda: process.transition_stats(transitions_table(p)))


def dwell_table(p: Plant) -> DataFrame:
    return p.memo("dwell", lambda: process.station_dwell(ingest.visits_of(p)))


def waits_table(p: Plant) -> DataFrame:
    return p.memo("waits", lambda: process.station_waits(transition_stats_table(p), dwell_table(p)))


def bottleneck_table(p: Plant) -> DataFrame:
    return p.memo("bottleneck", lambda: process.bottleneck_scores(waits_table(p), dwell_table(p)))


def flows_table(p: Plant) -> DataFrame:
    return p.memo("flows", lambda: process.product_flows(
        ingest.visits_of(p), transitions_table(p), ingest.products_of(p)), shared=True)


def variants_table(p: Plant) -> DataFrame:
    return p.memo("variants", lambda: process.process_variants(flows_table(p)))


def transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return transitions_table(_plant(spark, base_dir)).drop("response")


def transition_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return transition_stats_table(_plant(spark, base_dir))


def process_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return process.process_map(transitions_table(_plant(spark, base_dir)))


def station_dwell(spark: SparkSession, base_dir: str) -> DataFrame:
    return dwell_table(_plant(spark, base_dir))


def station_waits(spark: SparkSession, base_dir: str) -> DataFrame:
    return waits_table(_plant(spark, base_dir))


def bottleneck_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return bottleneck_table(_plant(spark, base_dir))


def process_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return variants_table(_plant(spark, base_dir))


def critical_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return process.critical_paths(variants_table(p), bottleneck_table(p))


def throughput_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    return process.throughput_efficiency(flows_table(_plant(spark, base_dir)))
