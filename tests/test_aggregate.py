"""Grouped aggregates, modes, sorts and top-k against plain-Python answers."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from brisa.operators.aggregate import group_aggregate, group_count, group_mean
from brisa.operators.profile import column_mode
from brisa.operators.relational import sort_rows, top_k

# Small rows with the awkward cases: a null key, a group whose values are all
# null, repeated values and a tie for the mode.
ROWS = [
    ("a", "x", 1.0),
    ("a", "x", 3.0),
    ("a", "y", 3.0),
    ("a", None, 10.0),
    ("b", "x", None),
    ("b", "x", None),
    ("c", "z", 2.0),
    ("c", "z", 2.0),
    ("c", "z", 5.0),
    ("c", "z", 5.0),
    (None, "x", 7.0),
    ("d", "y", -1.5),
]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(ROWS, "k string, s string, v double")


def brute(fn):
    groups = {}
    for k, _, v in ROWS:
        if k is None:
            continue
        groups.setdefault(k, []).append(v)
    return {k: fn(vs) for k, vs in groups.items()}


def present(vs):
    return [v for v in vs if v is not None]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_named_aggregates_match_brute_force(frame):
    names = ["count", "size", "sum", "mean", "median", "min", "max", "std", "var", "nunique"]
    got = {r["k"]: r for r in group_aggregate(frame, ["k"], names, ["v"]).collect()}
    want = {
        "count": brute(lambda vs: len(present(vs))),
        "size": brute(len),
        "sum": brute(lambda vs: sum(present(vs))),
        "mean": brute(lambda vs: statistics.fmean(present(vs)) if present(vs) else None),
        "median": brute(lambda vs: statistics.median(present(vs)) if present(vs) else None),
        "min": brute(lambda vs: min(present(vs)) if present(vs) else None),
        "max": brute(lambda vs: max(present(vs)) if present(vs) else None),
        "std": brute(lambda vs: statistics.stdev(present(vs)) if len(present(vs)) > 1 else None),
        "var": brute(lambda vs: statistics.variance(present(vs)) if len(present(vs)) > 1 else None),
        "nunique": brute(lambda vs: len(set(present(vs)))),
    }
    assert set(got) == {"a", "b", "c", "d"}
    for name, per_key in want.items():
        for k, expected in per_key.items():
            value = got[k][f"v_{name}"]
            if name in ("std", "var") and expected is None:
                assert value is None or math.isnan(value)
            else:
                assert close(None if value is None else float(value), expected), (name, k, value, expected)


def test_all_null_group_sums_to_zero(frame):
    got = {r["k"]: r["v"] for r in group_aggregate(frame, ["k"], "sum", ["v"]).collect()}
    assert got["b"] == 0


def test_mapping_and_callable_aggregates(frame):
    out = group_aggregate(frame, ["k", "s"], {"v": ["max", F.sum], "s": "count"})
    assert out.columns == ["k", "s", "v_max", "v_sum", "s_count"]
    rows = {(r[0], r[1]): r for r in out.collect()}
    # Null keys (in either key column) are dropped.
    assert all(k is not None and s is not None for k, s in rows)
    assert rows[("c", "z")]["v_max"] == 5.0
    assert rows[("c", "z")]["v_sum"] == 14.0


def test_group_count_and_mean(frame):
    counts = {r["k"]: r["count"] for r in group_count(frame, ["k"], "v").collect()}
    assert counts == {"a": 4, "b": 0, "c": 4, "d": 1}
    rows = {r["k"]: r["count"] for r in group_count(frame, ["k"], "k").collect()}
    assert rows == {"a": 4, "b": 2, "c": 4, "d": 1}
    means = {r["k"]: r["v"] for r in group_mean(frame, ["k"], ["v"]).collect()}
    assert means["a"] == pytest.approx(17.0 / 4) and means["b"] is None


def test_column_mode_prefers_smallest_on_tie(frame):
    got = {r["k"]: (r["mode"], r["n_mode"]) for r in column_mode(frame, "v", ["k"]).collect()}
    # Group c holds 2.0 twice and 5.0 twice: the smaller wins.
    assert got["c"] == (2.0, 2)
    assert got["a"] == (3.0, 2)
    assert "b" not in got
    strings = column_mode(frame, "s").collect()
    assert [(r["mode"], r["n_mode"]) for r in strings] == [("x", 5)]


def test_sort_and_top_k(frame):
    ordered = [r["v"] for r in sort_rows(frame, ["v"], tie_break=["k", "s"]).collect()]
    assert ordered[:3] == [10.0, 7.0, 5.0]
    assert ordered[-2:] == [None, None]
    top = top_k(frame, "v", 3, tie_break=["k", "s"]).collect()
    assert [(r["k"], r["v"]) for r in top] == [("a", 10.0), (None, 7.0), ("c", 5.0)]


def test_median_alone_globally_and_approx(frame):
    only = {r["k"]: r["v"] for r in group_aggregate(frame, ["k"], "median", ["v"]).collect()}
    want = brute(lambda vs: statistics.median(present(vs)) if present(vs) else None)
    assert only == want
    (row,) = group_aggregate(frame, [], ["median", "count"], ["v"]).collect()
    values = [v for _, _, v in ROWS if v is not None]
    assert row["v_median"] == statistics.median(values) and row["v_count"] == len(values)
    approx = {r["k"]: r["v"] for r in group_aggregate(frame, ["k"], "median", ["v"], approx=True).collect()}
    # The sketch returns a value of the group, here the lower middle one.
    assert approx["c"] in (2.0, 5.0) and approx["b"] is None
