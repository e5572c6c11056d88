"""Wide tables from CSV: columns by header, and cells exactly as written."""

from __future__ import annotations

from plantline.operators.ingest import filled_cells
from plantline.sources.plant import read_wide_csv


def cells(df):
    return sorted((r["id"], r["column"], r["value"], r["level"]) for r in filled_cells(df, "t").collect())


def test_categories_stay_as_written(spark, tmp_path):
    (tmp_path / "t.csv").write_text('''L0_S0_F2,Id,L0_S1_F4,L0_S1_F6
T1 ,1,"a,b",
NA,2,"say ""T1""",
"two
lines",3,null,
"",3, T4,
''')
    assert cells(read_wide_csv(spark, str(tmp_path / "t.csv"), "categorical")) == [
        (1, "L0_S0_F2", None, "T1 "), (1, "L0_S1_F4", None, "a,b"), (2, "L0_S0_F2", None, "NA"),
        (2, "L0_S1_F4", None, 'say "T1"'), (3, "L0_S0_F2", None, "two\nlines"), (3, "L0_S1_F4", None, " T4"),
        (3, "L0_S1_F4", None, "null")]


def test_numbers_are_found_by_name(spark, tmp_path):
    (tmp_path / "t.csv").write_text("Response,L0_S0_F0,Id,L3_S2_F9\n1,0.1,7,\n,NaN,8,-Infinity\n1,0.1,7,\n")
    table = read_wide_csv(spark, str(tmp_path / "t.csv"), "numeric")
    assert cells(table) == [(7, "L0_S0_F0", 0.1, None)] * 2 + [(7, "Response", 1.0, None)] * 2 + [
        (8, "L3_S2_F9", float("-inf"), None)]
