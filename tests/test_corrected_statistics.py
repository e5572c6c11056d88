"""Repeated ids, constant metrics and absent feature maps."""

from __future__ import annotations

import pytest

from plantline.operators import failure, selection


@pytest.fixture()
def repeated(spark):
    """Made-up products; id 1 is stored twice."""
    rows = [(1, 0.1, None, 0), (1, 0.3, 2.0, 1), (2, 0.4, 1.0, 1), (3, float("inf"), 5.0, 0), (4, 0.2, None, None)]
    return spark.createDataFrame(rows, "Id long, L0_S0_F0 double, L0_S1_F2 double, Response int")


def test_every_stored_row_counts_once(repeated):
    got = {r["column"]: r for r in failure.target_correlations(repeated, min_values=2).collect()}
    assert (got["L0_S0_F0"]["n"], got["L0_S1_F2"]["n"]) == (3, 3)
    # values 0.1, 0.3, 0.4 with labels 0, 1, 1
    assert got["L0_S0_F0"]["r"] == pytest.approx(0.9449, abs=1e-4)
    signal = {r["column"]: r for r in selection.numeric_signal(repeated).collect()}
    assert signal["L0_S0_F0"]["present_rate"] == 0.75
    assert signal["L0_S0_F0"]["gap"] == pytest.approx(2 / 3)


def test_one_bin_for_a_constant_metric(spark):
    rows = [("train", i % 2, 5.0, float(i)) for i in range(6)]
    routes = spark.createDataFrame(rows, "split string, response int, start_time double, processing_time double")
    got = [r for r in failure.failure_by_time_bin(routes, bins=3).collect()]
    assert [(r["bin"], r["lo"], r["hi"], r["products"], r["failures"]) for r in got if r["metric"] == "start_time"] == [
        (1, 5.0, 5.0, 6, 3)]
    assert sorted(r["bin"] for r in got if r["metric"] == "processing_time") == [1, 2, 3]


def test_labels_of_all_products_are_not_collected_for_category_lift(spark):
    numeric = spark.createDataFrame([(i, float(i), int(i < 3)) for i in range(10)], "Id long, L0_S0_F0 double, Response int")
    levels = spark.createDataFrame([(i, "T1" if i % 2 else None) for i in range(10)] + [(1, "T1")], "Id long, L0_S0_F1 string")
    lift = failure.category_lift(numeric, levels, min_products=1)
    assert [(r["level"], r["products"], r["failures"]) for r in lift.collect()] == [("T1", 5, 1)]
    assert "BroadcastHashJoin" not in lift._jdf.queryExecution().executedPlan().toString()
