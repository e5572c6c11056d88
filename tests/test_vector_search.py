"""Nearest neighbours against all pairs compared one by one."""

from __future__ import annotations

import math

import numpy as np
import pytest

from plantline.operators.vector_search import nearest_neighbors


def expected(rows: list[tuple], k: int) -> set[tuple]:
    good = {i: np.array(v, float) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    result = set()
    for i, v in good.items():
        near = sorted((-round(float(v @ w / np.linalg.norm(v) / np.linalg.norm(w)), 6) + 0.0, j)
                      for j, w in good.items() if j != i and len(v) == len(w))
        result |= {(i, rank + 1, j, -s + 0.0) for rank, (s, j) in enumerate(near[:k])}
    return result


@pytest.mark.parametrize("settings", [{}, {"pivots": 3, "block": 4}, {"k": 2, "pivots": 8, "block": 1}])
def test_equals_brute_force(spark, settings):
    """Clusters, many copies, multiples, two lengths, and vectors without a direction."""
    draw = np.random.default_rng(2)
    rows = [(i, (draw.normal(size=6) * 0.2 + np.eye(6)[i % 4]).tolist()) for i in range(60)]
    rows += [(100 + i, [1.0, 2.0, 0.0, 0.0, 0.0, 1.0]) for i in range(12)] + [(120, [2.0, 4.0, 0.0, 0.0, 0.0, 2.0])]
    rows += [(200, [1.0, 0.0]), (201, [-1.0, 0.0]), (202, [1.0, 1.0]), (210, [3.0])]
    rows += [(300, None), (301, []), (302, [0.0, 0.0]), (303, [math.nan, 1.0]), (304, [math.inf, 1.0]), (305, [None, 1.0])]
    table = spark.createDataFrame([(*r, "a label") for r in rows], "vec_id long, embedding array<double>, rank string")
    got = nearest_neighbors(table, **settings).collect()
    assert {(r["vec_id"], r["rank"], r["neighbor_id"], r["similarity"] + 0.0) for r in got} == expected(rows, settings.get("k", 4))
    assert len({(r["vec_id"], r["rank"]) for r in got}) == len(got)


def test_no_vectors(spark):
    assert nearest_neighbors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).count() == 0
