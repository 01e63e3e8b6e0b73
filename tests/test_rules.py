"""Listing repair rules, profiling helpers and joins on small tables."""

import pytest
from pyspark.sql import functions as F

from brisa.functions.numeric import cast_integer
from brisa.functions.text import first_token
from brisa.operators import profile, relational
from brisa.plans.listings import repair_listings
from brisa.plans.sales import collapse_rare

LISTING_ROWS = [
    (1, "Entire home/apt", "A", 4, 0.5, 2.0, 2.0, 100.0),
    (2, "Entire home/apt", "A", 2, 2.5, 3.0, 0.0, None),
    (3, "Entire home/apt", "A", 5, None, None, None, 200.0),
    (4, "Entire home/apt", "B", 3, 1.5, 0.0, None, 400.0),
    (5, "Entire home/apt", "C", 2, 1.0, 2.0, 1.0, None),
    (6, "Private room", "A", 3, None, None, None, 50.0),
    (7, "Private room", None, 1, 0.5, 1.0, 1.0, 90.0),
    (8, "Shared room", "A", 2, 2.0, None, 4.0, 30.0),
    (9, "Shared room", "A", 2, None, 1.0, None, None),
    (10, "Hotel room", "B", 2, 0.0, 1.0, 1.0, None),
    (11, "Hotel room", "B", 5, None, None, None, None),
]
EXPECTED = {
    1: (1, 2, 2, 100), 2: (2, 0, 0, 150), 3: (1, 0, 3, 200), 4: (2, 0, 0, 400), 5: (1, 2, 1, 212.5),
    6: (0, 1, 2, 50), 7: (0, 1, 1, 90), 8: (0, 0, 0, 30), 9: (None, 1, None, 30), 10: (1, 1, 1, None),
    11: (1, 1, 3, None),
}


def test_listing_rules(spark):
    df = spark.createDataFrame(
        LISTING_ROWS,
        "id long, room_type string, neighbourhood string, accommodates long, "
        "bathrooms double, bedrooms double, beds double, price double",
    )
    out = repair_listings(df.repartition(3))
    assert out.columns == df.columns
    got = {r.id: (r.bathrooms, r.bedrooms, r.beds, r.price) for r in out.collect()}
    assert got == EXPECTED


def test_value_shares_exclude_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    got = {r.v: r.share for r in profile.value_shares(df, "v").collect()}
    assert got == {"a": pytest.approx(2 / 3), "b": pytest.approx(1 / 3)}


def test_describe(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = profile.describe(df, "x").collect()[0]
    assert (r.n, r.mean) == (4, 4.0) and r.std == pytest.approx(4.082483, abs=1e-6)
    assert [r.p10, r.p25, r.p50, r.p75, r.p90, r.p95] == pytest.approx([1.3, 1.75, 2.5, 4.75, 7.9, 8.95])


def test_mode_smallest_on_ties(spark):
    df = spark.createDataFrame([("g", 2.0), ("g", 1.0), ("g", 2.0), ("g", 1.0), ("g", None), ("h", None)], "k string, v double")
    got = {r.k: (r.mode_value, r.n_mode) for r in profile.group_modes(df, ["k"], ["v"]).collect()}
    assert got == {"g": (1.0, 2), "h": (None, 0)}


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (5.0,), (10.0,), (None,)], "x double")
    rows = profile.histogram(df, "x", 10).orderBy("bin").collect()
    assert [r.n for r in rows] == [1, 1, 0, 0, 0, 1, 0, 0, 0, 1]
    const = profile.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 10).orderBy("bin").collect()
    assert const[0].bin_lo == 2.5 and const[-1].bin_hi == 3.5 and sum(r.n for r in const) == 2


def test_boxplot_whiskers(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]], "x double")
    r = profile.boxplot_stats(df, "x").collect()[0]
    assert (r.q1, r.median, r.q3) == (3.0, 5.0, 7.0)
    assert (r.lower_whisker, r.upper_whisker, r.n_outliers) == (1.0, 8.0, 1)


def test_first_token_and_cast(spark):
    df = spark.createDataFrame([(" SP ,x", 1.9), ("RJ", -1.9), ("", None), (None, 0.2)], "s string, x double")
    got = [(r.t, r.i) for r in df.select(first_token("s").alias("t"), cast_integer("x").alias("i")).collect()]
    assert got == [(" SP ", 1), ("RJ", -1), ("", None), (None, 0)]


def test_collapse_rare(spark):
    rows = [("a",)] * 24 + [("b",), (None,)]
    out = collapse_rare(spark.createDataFrame(rows, "department string"), "department", "g")
    got = sorted((r.department or "", r.g) for r in out.collect())
    assert got.count(("a", "a")) == 24 and ("b", "Outros") in got and ("", "Outros") in got


def test_patch_update(spark):
    base = spark.createDataFrame([(0, 1.0), (1, 2.0), (2, 3.0)], "k long, v double")
    patch = spark.createDataFrame([(0, None), (1, 9.0), (5, 7.0)], "k long, v double")
    got = sorted(map(tuple, relational.patch_update(base, patch, "k").collect()))
    assert got == [(0, 1.0), (1, 9.0), (2, 3.0)]


def test_null_keys_join_each_other(spark):
    left = spark.createDataFrame([(None, "x"), (1, "y")], "k long, a string")
    right = spark.createDataFrame([(None, "p"), (2, "q")], "k long, a string")
    joined = relational.keyed_join(left, right, "k", "left")
    assert joined.columns == ["k", "a_x", "a_y"]
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted([(None, "x", "p"), (1, "y", None)], key=repr)
    assert [r.a for r in relational.anti_join(left, right, "k").collect()] == ["y"]


def test_empty_and_odd_names(spark):
    df = spark.createDataFrame([], "`preço total` double, `a.b` string")
    assert profile.null_counts(df).count() == 2
    assert [r.missing for r in profile.missing_summary(df).collect()] == [0, 0]
    one = spark.createDataFrame([(1.0, None)], "`preço total` double, `a.b` string")
    assert profile.nullity_patterns(one.withColumn("id", F.lit(1)), "id").collect()[0].pattern == "010"
