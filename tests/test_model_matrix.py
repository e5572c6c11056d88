"""The model matrix as columns: exact statistics, any feature name, and models of many features."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from plantline.operators import selection
from plantline.session import stored_columns


def test_scaling_uses_exact_statistics_of_training_rows(spark):
    values = [3.0, None, 1.0, math.inf, 10.0, 1.0, math.nan, 2.5]
    rows = spark.createDataFrame([(i, i != 4, v, None, 7.0) for i, v in enumerate(values)],
                                 "id long, known boolean, x0 double, x1 double, x2 double")
    matrix = selection.FeatureRows(stored_columns(rows), ("a.b", "T1", "t1"))
    got = {(r["id"], r["feature"]): r["value"]
           for r in selection.impute_and_scale(matrix, F.col("known")).long("id").collect()}
    median = statistics.median([3.0, 1.0, 1.0, 2.5])
    filled = [v if v is not None and math.isfinite(v) else median for v in values]
    known = [v for i, v in enumerate(filled) if i != 4]
    for i, v in enumerate(filled):
        assert got[i, "a.b"] == pytest.approx((v - statistics.mean(known)) / statistics.pstdev(known))
        assert got[i, "T1"] == got[i, "t1"] == 0.0


def test_statistics_of_equal_and_of_large_values(spark):
    rows = spark.createDataFrame([(0.1, 1e9 + i % 3, None if i % 2 else float(i)) for i in range(7)], "a double, b double, c double")
    equal, large, gaps = selection.imputed_statistics(rows, ["a", "b", "c"])
    assert equal == (0.1, 0.1, 0.0)
    values = [1e9 + i % 3 for i in range(7)]
    assert large == pytest.approx((statistics.median(values), statistics.mean(values), statistics.pstdev(values)))
    filled = [3.0 if i % 2 else float(i) for i in range(7)]
    assert gaps == pytest.approx((3.0, statistics.mean(filled), statistics.pstdev(filled)))


def test_matrix_keeps_one_stored_row_per_product(spark):
    products = spark.createDataFrame([(1, "train"), (2, "test")], "id long, split string")
    numeric = spark.createDataFrame([(1, 0.5), (1, 0.5), (2, None)], "Id long, L0_S0_F0 double")
    matrix = selection.model_matrix(products, numeric, ["L0_S0_F0"], ["L0_S0_F0"], None, None, None, [])
    assert matrix.rows.count() == 2 and matrix.features == ("L0_S0_F0", "L0_S0_F0__missing")
    assert sorted(map(tuple, matrix.long("id", "split").collect()), key=str) == [
        (1, "train", "L0_S0_F0", 0.5), (1, "train", "L0_S0_F0__missing", 0.0),
        (2, "test", "L0_S0_F0", None), (2, "test", "L0_S0_F0__missing", 1.0)]


def test_flags_of_repeated_records_are_merged_before_they_become_rows(spark):
    levels = [f"T{i}" for i in range(70)]
    plan = [("c", None, "c__is_missing"), *[("c", level, f"c__eq_{level}") for level in levels], ("c", "T 1", "c__eq_T_1"), ("c", "T_1", "c__eq_T_1")]
    records = spark.createDataFrame([(1, "T69"), (1, "T69"), (2, None), (2, "T3"), (3, "T_1"), (4, "other")], "Id long, c string")
    flags = selection.encode_categoricals(records, plan)
    rows = [tuple(r) for r in flags.collect()]
    assert len(rows) == len(set(rows)) == 4 * 72 + 2 + 1
    assert {r for r in rows if r[2]} == {(1, "c__eq_T69", 1), (2, "c__is_missing", 1), (2, "c__eq_T3", 1), (3, "c__eq_T_1", 1)}
    assert {(2, "c__is_missing", 0), (2, "c__eq_T3", 0), (3, "c__eq_T_1", 0)} <= set(rows)
    # nothing is shuffled or grouped once there is a row per flag
    plan_text = flags._jdf.queryExecution().optimizedPlan().toString()
    assert plan_text.index("Generate") < plan_text.index("Aggregate") and plan_text.count("Aggregate") == 1
