"""Each report equals its DuckDB reference SQL on the sf0.01 and odd table sets."""

from __future__ import annotations

import os

import pytest

from plantline.operators import failure, ingest, process, routes
from plantline.plans import plant_reports as R

from reference_rows import assert_same_rows, data_root, duck_over

CASES = [
    ("product_labels", R.product_labels, ingest.PRODUCT_LABELS_SQL),
    ("station_visits", R.station_visits, ingest.STATION_VISITS_SQL),
    ("line_failure_rates", R.line_failure_rates, failure.LINE_FAILURE_RATES_SQL),
    ("station_failure_rates", R.station_failure_rates, failure.STATION_FAILURE_RATES_SQL),
    ("timing_features", R.timing_features, routes.TIMING_FEATURES_SQL),
    ("waiting_features", R.waiting_features, routes.WAITING_FEATURES_SQL),
    ("transitions", R.transitions, process.TRANSITIONS_SQL),
    ("transition_stats", R.transition_stats, process.TRANSITION_STATS_SQL),
    ("process_map", R.process_map, process.PROCESS_MAP_SQL),
    ("station_dwell", R.station_dwell, process.STATION_DWELL_SQL),
    ("throughput_efficiency", R.throughput_efficiency, process.THROUGHPUT_EFFICIENCY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, query, sql):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), duck_over(base), sql)
