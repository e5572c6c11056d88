"""Rules of single reports, each on a few rows made up for the test."""

from __future__ import annotations

import random

from plantline.operators import families, ingest


def test_rows_that_differ_in_where_a_time_stands_both_count(spark):
    dates = spark.createDataFrame([(1, 5.0, None), (1, None, 5.0), (1, 5.0, None)], "Id long, L0_S0_D1 double, L0_S0_D2 double")
    products = spark.createDataFrame([(1, "train", 0)], "id long, split string, response int")
    assert ingest.station_visits(products, dates, dates.limit(0)).first()["n_obs"] == 2


def test_visits_move_each_date_row_once(spark):
    dates = spark.createDataFrame([(1, 5.0, 7.0)], "Id long, L0_S0_D1 double, L0_S1_D2 double")
    products = spark.createDataFrame([(1, "train", 0)], "id long, split string, response int").hint("merge")
    plan = ingest.station_visits(products, dates, dates.limit(0))._jdf.queryExecution().executedPlan().toString()
    # one exchange of the date rows, one of the products
    assert plan.count("Exchange hashpartitioning") == 2


def test_density_families_of_many_stations_equal_brute_force(spark):
    draw = random.Random(7)
    routes = set()
    for _ in range(6):
        centre = frozenset(draw.sample(range(90), 12))
        routes |= {centre ^ frozenset(draw.sample(range(90), draw.randrange(3))) for _ in range(6)}
    names = {"-".join(map(str, sorted(r))): r for r in routes}
    weight = {n: draw.randrange(1, 4) for n in names}
    near = {a: {b for b in names if len(names[a] ^ names[b]) <= 2} for a in names}
    cores = {a for a in names if sum(weight[b] for b in near[a]) >= 5}
    rows = [(i, "train", n, sorted(names[n])) for n in names for i in range(weight[n])]
    table = spark.createDataFrame(rows, "id long, split string, signature string, positions array<int>")
    got = {r["signature"]: r for r in families.density_families(table, 90, min_samples=5).collect()}
    assert {n for n in names if got[n]["core"]} == cores
    for a in cores:
        for b in near[a]:
            assert got[b]["family"] == got[a]["family"] or b not in cores and got[b]["family"] >= 0
    assert all(got[n]["family"] == -1 for n in names if not near[n] & cores)


def test_density_families_need_fifty_products(spark):
    routes = {"few": ([0, 1, 2], 49), "enough": ([10, 11, 12], 48), "beside": ([10, 11, 13], 2)}
    rows = [(i, "train", name, positions) for name, (positions, n) in routes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id long, split string, signature string, positions array<int>")
    got = {r["signature"]: (r["core"], r["family"]) for r in families.density_families(table, 20).collect()}
    assert got == {"few": (False, -1), "enough": (True, 0), "beside": (True, 0)}
