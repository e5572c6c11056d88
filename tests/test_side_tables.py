"""Side tables of the reports, and which labels may reach a feature."""

from __future__ import annotations

import os

from plantline.plans import model_reports, plant_reports, training_reports
from plantline.plans.jobs import job_folder
from plantline.plans.plant_reports import _plant


def test_rejected_requests_are_quarantined(spark, sf001):
    rejected = model_reports.validate_contract(spark, sf001).where("status = 'rejected'")
    written = spark.read.parquet(os.path.join(job_folder(spark, "validate_contract", sf001, None), "quarantine"))
    count = {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert count and {r["reason"]: r["count"] for r in written.groupBy("reason").count().collect()} == count


def test_orphaned_and_repeated_ids_are_quarantined(spark, sf001):
    found = plant_reports.id_reconciliation(spark, sf001).where("issue != 'absent'")
    written = spark.read.parquet(os.path.join(job_folder(spark, "id_reconciliation", sf001, None), "quarantine"))
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, found.collect()))


def test_plants_in_folders_of_one_name_keep_apart(spark):
    assert job_folder(spark, "job", "/a/plant", None) != job_folder(spark, "job", "/b/plant", None)
    assert job_folder(spark, "job", "/a/plant/", None) == job_folder(spark, "job", "/a/plant", None)


def test_order_features_see_labels_of_the_training_fold_only(spark, sf001, monkeypatch):
    p = _plant(spark, sf001)
    monkeypatch.setattr(training_reports, "training_fold",
                        lambda plant: model_reports.labelled_products(plant).where("response = 0"))
    features = training_reports.order_feature_table(p)
    assert features.where("id_prev20 > 0 or id_next20 > 0 or nearest is not null").count() == 0


def test_shared_tables_are_read_by_column(spark, sf001):
    wide = spark.createDataFrame([(1, "a", 2.0), (2, None, None)], "id long, name string, value double")
    stored = _plant(spark, sf001).memo("stored_by_column", lambda: wide, shared=True)
    assert sorted(tuple(r) for r in stored.collect()) == [(1, "a", 2.0), (2, None, None)]
    plan = stored.select("id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint>" in plan
