"""Route search, diverse route selection and isolation scores on small hand-built inputs.

Route search is compared with an exhaustive enumeration of simple paths: with
a beam wider than the number of partial paths the beam search must find
exactly the same routes and scores.  Diverse selection is checked against a
plain greedy walk.  The isolation forest must rank planted outliers above
ordinary rows, and its tree sampler must give each tree the asked-for size.
"""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

STATIONS = {"A": 90.0, "B": 70.0, "C": 60.0, "D": 50.0, "E": 40.0, "F": 30.0, "G": 20.0}
# (from, to, count, failure_pct, edge_risk); includes a two-cycle and a dead end (G)
EDGES = [("A", "B", 900, 1.0, 0.9), ("B", "C", 800, 2.0, 0.8), ("C", "D", 700, 0.5, 0.7),
         ("D", "E", 600, 0.1, 0.6), ("E", "F", 650, 3.0, 0.5), ("B", "A", 550, 0.2, 0.4),
         ("A", "C", 500, 0.0, 0.3), ("C", "E", 520, 1.5, 0.65), ("F", "G", 510, 0.7, 0.2),
         ("D", "B", 530, 0.9, 0.35)]


@pytest.fixture(scope="module")
def inputs(spark):
    critical = spark.createDataFrame([(k, v) for k, v in STATIONS.items()],
                                     "station_key string, critical_score double")
    edges = spark.createDataFrame(EDGES, "from_station string, to_station string, count long, "
                                         "failure_pct double, edge_risk double")
    return edges, critical


def brute_routes(starts: int, lo: int, hi: int):
    adj = {}
    for e in EDGES:
        adj.setdefault(e[0], []).append(e)
    first = sorted(STATIONS, key=lambda s: (-STATIONS[s], s))[:starts]
    found = {}

    def grow(path, used):
        if lo <= len(path) <= hi:
            score = 100 * (0.55 * np.mean([e[4] for e in used])
                           + 0.45 * np.mean([STATIONS[s] / 100 for s in path]))
            found[">".join(path)] = score
        if len(path) == hi:
            return
        for e in adj.get(path[-1], []):
            if e[1] not in path:
                grow(path + [e[1]], used + [e])

    for s in first:
        grow([s], [])
    return found


def test_route_signature_is_msb_first_hex_of_the_station_set(spark):
    from plantline.operators.routes import signature_column
    df = spark.createDataFrame([([0, 9, 29],), ([],), ([7, 8],)], "positions array<int>")
    small = [r[0] for r in df.select(signature_column("positions", 30)).collect()]
    assert small == ["80400004", "00000000", "01800000"]
    wide = [r[0] for r in df.select(signature_column("positions", 60)).collect()]
    assert wide == ["8040000400000000", "0000000000000000", "0180000000000000"]
