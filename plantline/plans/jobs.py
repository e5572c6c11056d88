"""Batch jobs: run a group of reports and write each result as a table.

Every job writes Parquet tables under an output folder, overwriting what an
earlier run of the same job wrote there, and returns one row per written
table with its row count (counted from the written table).  When no folder
is given, the job writes under the session's checkpoint folder, which on a
cluster is a shared file system.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators import ingest, retrieval, routes
from plantline.plans import family_reports, handbook_reports, plant_reports as R
from plantline.session import shared_checkpoint_dir
from plantline.sources.plant import DATASETS, SPLITS, Plant, SchemaError, read_wide_csv, table_name

Report = Callable[[SparkSession, str], DataFrame]


def job_folder(spark: SparkSession, job: str, base_dir: str, out_dir: str | None) -> str:
    if out_dir:
        return out_dir
    # plants in folders of the same name must not share results
    whole = os.path.normpath(base_dir)
    return os.path.join(shared_checkpoint_dir(spark), "jobs", job,
                        f"{os.path.basename(whole)}-{zlib.crc32(whole.encode()):08x}")


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], out: str,
                 partition_by: dict[str, list[str]] | None = None) -> DataFrame:
    """Overwrite each table under ``out`` and report (table, rows) from the written data."""
    rows = []
    for name, df in tables.items():
        path = os.path.join(out, name)
        writer = df.write.mode("overwrite")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table string, rows bigint")


def run_reports(spark: SparkSession, base_dir: str, reports: dict[str, Report], job: str,
                out_dir: str | None = None) -> DataFrame:
    out = job_folder(spark, job, base_dir, out_dir)
    return write_tables(spark, {name: fn(spark, base_dir) for name, fn in reports.items()}, out)


EXPLORATORY = {
    "line_failure_rates": R.line_failure_rates,
    "station_failure_rates": R.station_failure_rates,
    "high_risk_stations": R.high_risk_stations,
    "top_flow_paths": R.top_flow_paths,
    "failure_by_time_bin": R.failure_by_time_bin,
    "target_correlations": R.target_correlations,
    "class_distributions": R.class_distributions,
    "categorical_screen": R.categorical_screen,
    "category_lift": R.category_lift,
}

PROCESS_MINING = {
    "transition_stats": R.transition_stats,
    "process_map": R.process_map,
    "station_dwell": R.station_dwell,
    "station_waits": R.station_waits,
    "bottleneck_scores": R.bottleneck_scores,
    "process_variants": R.process_variants,
    "critical_paths": R.critical_paths,
    "throughput_efficiency": R.throughput_efficiency,
}


def exploratory_analysis_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Line, station, route, time-bin, correlation, distribution and category reports."""
    return run_reports(spark, base_dir, EXPLORATORY, "exploratory_analysis", out_dir)


def process_mining_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transition, edge, dwell, wait, bottleneck, variant, critical-path and efficiency tables.

    The process-map table doubles as the input of the graph jobs.
    """
    return run_reports(spark, base_dir, PROCESS_MINING, "process_mining", out_dir)


FEATURE_DICTIONARY = [
    ("id", "product id"), ("split", "train or test"), ("response", "failure label (train only)"),
    ("start_time", "earliest visit start"), ("end_time", "latest visit end"),
    ("cycle_time", "end_time - start_time"), ("processing_time", "sum of station dwell times"),
    ("wait_sum", "sum of positive plant-order gaps"), ("wait_mean", "mean positive gap"),
    ("wait_max", "largest positive gap"), ("wait_count", "number of positive gaps"),
    ("delay_ratio", "wait_sum / cycle_time when the cycle is positive"),
    ("station_count", "visited stations"), ("line_count", "visited lines"),
    ("span", "plant positions from first to last visited station"),
    ("density", "station_count / span"), ("line_switches", "consecutive stations on different lines"),
    ("complexity", "station_count + 2 line_count + line_switches + (1 - density)"),
]


def route_feature_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-product timing, waiting and complexity features, written partitioned by split."""
    p = R._plant(spark, base_dir)
    feats = routes.route_features(R.route_table(p), ingest.visits_of(p))
    dup = feats.groupBy("id").count().where(F.col("count") > 1).limit(1).count()
    missing = ingest.products_of(p).join(feats, "id", "left_anti").limit(1).count()
    if dup or missing:
        raise ValueError("feature table must hold every product exactly once")
    out = job_folder(spark, "route_features", base_dir, out_dir)
    feats.write.mode("overwrite").partitionBy("split").parquet(os.path.join(out, "features"))
    spark.createDataFrame(FEATURE_DICTIONARY, "column string, meaning string") \
        .write.mode("overwrite").parquet(os.path.join(out, "feature_dictionary"))
    written = spark.read.parquet(os.path.join(out, "features"))
    return written.groupBy("split").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("station_count") == 0, 1)).alias("no_visit"),
        F.count(F.when(F.col("response") == 1, 1)).alias("failures"))


def plant_data_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and load the six wide tables; write products and long measurements by split."""
    p = Plant(spark, base_dir)
    try:
        tables = p.wide_tables
    except SchemaError as err:
        raise SchemaError(f"rejected input: {err}") from err
    out = job_folder(spark, "plant_ingest", base_dir, out_dir)
    products = ingest.product_labels(p.wide("train", "numeric"), p.wide("test", "numeric"))
    measurements = ingest.measurement_unpivot(tables)
    products.write.mode("overwrite").parquet(os.path.join(out, "products"))
    measurements.write.mode("overwrite").partitionBy("split").parquet(os.path.join(out, "measurements"))
    rows = []
    for name in ("products", "measurements"):
        df = spark.read.parquet(os.path.join(out, name))
        r = df.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("split").alias("s")).first()
        rows.append((name, r["n"], r["s"]))
    return spark.createDataFrame(rows, "table string, rows bigint, split_count int")


def measurements_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """All filled cells of the plant's six wide tables, from a folder with one CSV export of each, named as the table."""
    cells = [ingest.filled_cells(read_wide_csv(spark, os.path.join(folder, table_name(split, dataset)), dataset),
                                 table_name(split, dataset)) for split in SPLITS for dataset in DATASETS]
    return functools.reduce(DataFrame.unionByName, cells)


def handbook_corpus_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, section and chunk unique handbook pages; write chunks and skipped repeats."""
    pages = handbook_reports.pages_of(spark, base_dir)
    kept, skipped = retrieval.unique_pages(pages)
    sections = retrieval.split_sections(retrieval.clean_text(kept))
    chunks = retrieval.word_chunks(sections, kept)
    out = job_folder(spark, "handbook_corpus", base_dir, out_dir)
    chunks.select("page_id", "seq", "chunk", "source", "file", "heading", "text") \
        .write.mode("overwrite").parquet(os.path.join(out, "chunks"))
    skipped.write.mode("overwrite").parquet(os.path.join(out, "skipped_duplicates"))
    written = spark.read.parquet(os.path.join(out, "chunks"))
    if written.limit(1).count() == 0:
        raise ValueError("handbook corpus build produced no searchable chunk")
    per_src = written.groupBy("source").agg(F.count(F.lit(1)).alias("chunks"))
    page_counts = kept.groupBy("source").agg(F.count(F.lit(1)).alias("pages"))
    return page_counts.join(per_src, "source", "left").select(
        "source", "pages", F.coalesce("chunks", F.lit(0)).cast("long").alias("chunks"))


def product_family_discovery(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route signatures, three clusterings, assignment and profiles, written as tables."""
    reports = {
        "path_signatures": R.path_signatures,
        "kmeans_families": family_reports.kmeans_families,
        "density_families": family_reports.density_families,
        "hierarchical_families": family_reports.hierarchical_families,
        "assign_families": family_reports.assign_families,
        "family_profiles": family_reports.family_profiles,
        "cluster_diagnostics": family_reports.cluster_diagnostics,
    }
    return run_reports(spark, base_dir, reports, "product_families", out_dir)


MODEL_KINDS = ("logistic", "forest", "boosted")


def failure_model_training(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Modelling job: select features, build and split the model matrix, fit and compare the
    logistic, forest and boosted models, keep the best by validation MCC with its threshold,
    score every test product and export ``Id,Response`` alerts.

    Writes the selected numeric columns, learned categorical levels, model
    comparison, validation scores and test predictions as tables, and the
    export as CSV; returns one row per written output with its row count.
    """
    from pyspark.ml.functions import vector_to_array
    from plantline.operators import reporting, selection
    from plantline.plans import model_reports, training_reports as TR
    p = R._plant(spark, base_dir)
    out = job_folder(spark, "failure_model_training", base_dir, out_dir)
    signal = selection.numeric_signal(p.wide("train", "numeric"), model_reports.training_fold(p))
    fits = {kind: TR._fit(p, kind) for kind in MODEL_KINDS}
    comparison = None
    for kind, (_model, _scores, metrics, _feats) in fits.items():
        comparison = metrics if comparison is None else comparison.unionByName(metrics)
    best = comparison.orderBy(F.col("mcc").desc_nulls_last(), F.col("pr_auc").desc_nulls_last(),
                              F.col("model")).first()
    chosen_model = fits[best["model"]][0]
    threshold = float(best["threshold"]) if best["threshold"] is not None else 0.5
    vectors = TR.product_vectors(p).where(F.col("split") == "test")
    predicted = chosen_model.transform(vectors).select(
        "id", vector_to_array("probability")[1].alias("probability"))
    predictions = predicted.select(
        "id", "probability", (F.col("probability") >= F.lit(threshold)).cast("int").alias("alert"),
        F.lit(best["model"]).alias("model"), F.lit(threshold).alias("threshold"))
    validation = None
    for _model, scores, _metrics, _feats in fits.values():
        validation = scores if validation is None else validation.unionByName(scores)
    tables = {
        "selected_numeric": selection.select_numeric(signal),
        "learned_levels": model_reports.learned_levels(p),
        "model_comparison": comparison.withColumn("selected", F.col("model") == F.lit(best["model"])),
        "validation_scores": validation,
        "test_predictions": predictions,
    }
    written = write_tables(spark, tables, out)
    saved = spark.read.parquet(os.path.join(out, "test_predictions"))
    export = os.path.join(out, "export")
    reporting.export_predictions(saved, export).collect()
    return written.unionByName(spark.createDataFrame(
        [("export", spark.read.option("header", True).csv(export).count())], "table string, rows bigint"))
