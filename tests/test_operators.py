"""Projections, filters, assignments, fills, lags, sampling and delimited text
against plain-Python answers and exact round trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brisa.operators.impute import fill_constant, fill_derived, fill_mode
from brisa.operators.relational import (
    conditional_assign,
    filter_expr,
    sample_rows,
    select_columns,
    select_numeric,
)
from brisa.operators.timeseries import lag_features, moving_average
from brisa.sources.delimited import csv_scan, csv_sink

# Made-up rows; the odd cases are a null segment, null values, a tie for the
# mode and a segment with no values at all.
ROWS = [
    (1, "a", 2.0, 1.0),
    (2, "a", None, 1.0),
    (3, "a", 2.0, None),
    (4, "b", 5.0, 3.0),
    (5, "b", 4.0, 3.0),
    (6, "b", None, None),
    (7, "c", None, 2.0),
    (8, None, None, 4.0),
]
SCHEMA = "id long, seg string, x double, y double"


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_select_columns_and_numeric(frame):
    assert select_columns(frame, ["y", "id"]).columns == ["y", "id"]
    assert select_numeric(frame).columns == ["id", "x", "y"]
    assert select_numeric(frame, exclude=["id"]).columns == ["x", "y"]


def test_filter_expr_text_and_column(frame):
    by_text = sorted(r["id"] for r in filter_expr(frame, "seg = 'a' AND x > 1").collect())
    by_col = sorted(r["id"] for r in filter_expr(frame, (F.col("seg") == "a") & (F.col("x") > 1)).collect())
    want = sorted(i for i, s, x, _ in ROWS if s == "a" and x is not None and x > 1)
    assert by_text == by_col == want


def test_conditional_assign_reads_the_mask_before_writing(frame):
    # The mask tests x, and x is itself assigned: every row is judged on its input.
    out = conditional_assign(frame, F.col("x") >= 4, {"x": F.lit(0.0), "y": F.col("x") * 10})
    got = {r["id"]: (r["x"], r["y"]) for r in out.collect()}
    for i, _, x, y in ROWS:
        hit = x is not None and x >= 4
        assert got[i] == ((0.0, x * 10) if hit else (x, y))


def test_fill_constant_and_derived(frame):
    const = {r["id"]: (r["x"], r["y"]) for r in fill_constant(frame, 0.0, ["x"]).collect()}
    assert all(const[i][0] == (0.0 if x is None else x) and const[i][1] == y for i, _, x, y in ROWS)
    derived = {r["id"]: r["x"] for r in fill_derived(frame, "x", F.col("y") * 2).collect()}
    for i, _, x, y in ROWS:
        assert derived[i] == (x if x is not None else (None if y is None else y * 2))


def brute_mode(values):
    present = [v for v in values if v is not None]
    if not present:
        return None
    return min(present, key=lambda v: (-present.count(v), v))


def test_fill_mode_per_segment(frame):
    out = {r["id"]: (r["x"], r["y"]) for r in fill_mode(frame, ["x", "y"], ["seg"]).collect()}
    segments = {}
    for _, s, x, y in ROWS:
        segments.setdefault(s, []).append((x, y))
    for i, s, x, y in ROWS:
        mx = brute_mode([v[0] for v in segments[s]])
        my = brute_mode([v[1] for v in segments[s]])
        assert out[i] == (x if x is not None else mx, y if y is not None else my), i


def test_moving_average_and_lags(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(9)]
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0]
    rows = [("s", d, v) for d, v in zip(days, values)] + [("t", d, 2 * v) for d, v in zip(days[:4], values[:4])]
    df = spark.createDataFrame(rows, "k string, day date, v double")
    out = lag_features(moving_average(df, "v", [3], by=["k"]), "v", [2], by=["k"])
    got = {(r["k"], r["day"]): r for r in out.collect()}
    series = {"s": values, "t": [2 * v for v in values[:4]]}
    for k, vs in series.items():
        for n, v in enumerate(vs):
            r = got[(k, days[n])]
            want_ma = sum(vs[n - 2 : n + 1]) / 3 if n >= 2 else None
            want_lag = vs[n - 2] if n >= 2 else None
            assert (r["v_rm_3"] is None) == (want_ma is None)
            if want_ma is not None:
                assert r["v_rm_3"] == pytest.approx(want_ma)
            assert r["v_lag_2"] == want_lag


def test_sample_rows_draws_distinct_rows(frame):
    drawn = sample_rows(frame, 3, seed=7).collect()
    assert len(drawn) == 3 and len({r["id"] for r in drawn}) == 3
    assert [r["id"] for r in sample_rows(frame, 3, seed=7).collect()] == [r["id"] for r in drawn]
    assert sample_rows(frame, 100, seed=1).count() == len(ROWS)


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up listing titles with separators, quotes, a line break and padding.
    rows = [
        (1, "Casa, vista mar", 120.5, dt.date(2024, 2, 29)),
        (2, 'Loft "Central"', None, dt.date(2023, 12, 31)),
        (3, "  padded title  ", 99.0, None),
        (4, "linha um\nlinha dois", 0.0, dt.date(2024, 1, 1)),
        (5, None, 1e6, dt.date(2024, 6, 1)),
        (6, "Ação; ünïcode ✓", -3.25, dt.date(2024, 6, 2)),
    ]
    schema = "id long, name string, price double, since date"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    csv_sink(df, path, sep=",", first=["id"])
    back = csv_scan(spark, path, df.schema, sep=",", multiline=True)
    assert back.columns == df.columns
    assert sorted(back.collect()) == sorted(df.collect())
