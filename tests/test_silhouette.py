"""The silhouette of product families, against all pairs of products."""

from __future__ import annotations

import math
import random

import pytest

from plantline.operators import families


def brute(rows: list[tuple]) -> float:
    total = 0.0
    for i, route, family in rows:
        apart: dict[int, list[float]] = {}
        for j, other, its in rows:
            if i != j:
                apart.setdefault(its, []).append(math.sqrt(len(set(route) ^ set(other))))
        means = {f: sum(d) / len(d) for f, d in apart.items()}
        own = means.pop(family, None)
        if own is not None and means and max(own, min(means.values())) > 0:
            total += (min(means.values()) - own) / max(own, min(means.values()))
    return total / len(rows)


def test_equals_all_pairs_and_holds_for_a_sample(spark):
    draw, rows = random.Random(6), []
    for i in range(400):
        family = draw.choice([-1, 0, 0, 0, 1, 1])
        stations = [s for s in range(9) if draw.random() < (0.8 if s % 2 == family else 0.2)]
        rows.append((i, stations, family))
    rows += [(1000, [0, 8], 7), (1001, [], 0)]  # alone in its family, and without a visit
    table = spark.createDataFrame(rows, "id long, positions array<int>, family int")
    want = brute(rows)
    assert families.silhouette(table).first()[0] == pytest.approx(want, abs=1e-6)
    assert families.silhouette(table, sample_size=200).first()[0] == pytest.approx(want, abs=0.06)
    assert families.silhouette(table.where("family = 0")).first()[0] == 0.0
    assert families.silhouette(table.limit(0)).first()[0] is None
