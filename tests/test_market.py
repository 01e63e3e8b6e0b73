"""Market jobs against plain versions, and the laws their results keep."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brisa.functions.statistics import chi_squared_tail
from brisa.operators.geo import within_distance
from brisa.operators.ranks import rows_below
from brisa.operators.regression import inflation_factors
from brisa.plans import market

LISTING = "id long, room_type string, neighbourhood string, price double, latitude double, longitude double, accommodates long, minimum_nights long, bathrooms double, bedrooms double, beds double"


@pytest.fixture(scope="module")
def priced(spark):
    """Made-up listings whose prices follow from guests, room type and neighbourhood."""
    random = np.random.default_rng(6)
    rows = []
    for i in range(1500):
        guests, place = int(random.integers(1, 9)), int(random.integers(0, 12))
        room = ["Entire home/apt", "Private room"][i % 2]
        price = round(math.exp(4 + 0.2 * guests + 0.1 * place - 0.5 * (i % 2) + random.normal(0, 0.2)), 2)
        rows.append((i, room, f"N{place}" if i % 50 else None, price if i % 20 else None, -22.9 + random.normal(0, 0.05), -43.2, guests, 2, 1.0, None if i % 7 == 0 else 1.0, 2.0))
    return spark.createDataFrame(rows, LISTING)


def test_chi_squared_tail():
    assert chi_squared_tail(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-10)
    assert chi_squared_tail(18.307038053275146, 10) == pytest.approx(0.05, rel=1e-10)
    for x in (0.5, 4.0, 60.0):  # closed form for two degrees of freedom
        assert chi_squared_tail(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-12)
    assert chi_squared_tail(0, 3) == 1


def test_rows_below(spark):
    random = np.random.default_rng(1)
    x = random.integers(0, 300, 2000)
    df = spark.createDataFrame([("a" if i % 3 else "b", int(v)) for i, v in enumerate(x)] + [("a", None), (None, 1)], "g string, v int")
    for r in rows_below(df, "v", ["g"]).collect():
        own = x[np.arange(2000) % 3 != 0] if r.g == "a" else x[::3]
        assert (r.n_equal, r.n_below) == ((own == r.v).sum(), (own < r.v).sum())


def test_many_listings_at_one_point(spark):
    rows = [(i, "r", None, float(i % 7) if i % 5 else None, 10.0, 179.9999, *[None] * 5) for i in range(300)]
    rows += [(900, "r", None, 50.0, 10.0, -179.9999, *[None] * 5), (901, "s", None, 1.0, 10.0, 179.9999, *[None] * 5), (902, "r", None, 1.0, None, 1.0, *[None] * 5)]
    found = {r.id: r for r in market.nearby_prices(spark.createDataFrame(rows, LISTING)).collect()}
    prices = {r[0]: r[3] for r in rows if r[1] == "r" and r[4] is not None}
    for i, price in prices.items():
        others = [p for j, p in prices.items() if j != i and p is not None]
        assert found[i].n_nearby == len(others) and found[i].median_nearby == np.median(others)
        assert found[i].n_cheaper == (None if price is None else sum(p < price for p in others))
    assert (found[901].n_nearby, found[901].median_nearby, found[902].n_cheaper) == (0, None, 0)


def test_own_price_has_no_part_in_its_estimate(priced):
    found = {r.id: r for r in market.estimated_prices(priced).collect()}
    known = [r for r in found.values() if r.price]
    error = np.mean([abs(math.log(r.price / r.predicted_price)) for r in known])
    middle = np.median([r.price for r in known])
    assert len(found) == 1500 and error < 0.6 * np.mean([abs(math.log(r.price / middle)) for r in known])
    changed = priced.withColumn("price", F.when(F.col("id") == 77, 5000.0).otherwise(F.col("price")))
    again = {r.id: r.predicted_price for r in market.estimated_prices(changed).collect()}
    assert again[77] == pytest.approx(found[77].predicted_price, rel=1e-9)
    assert {r.predicted_price for r in market.estimated_prices(priced.limit(50)).collect()} == {None}


def test_price_differences(priced):
    rows = [r for r in priced.collect() if r.price and r.neighbourhood]
    found = {r.room_type: r for r in market.price_differences(priced).collect()}
    for room, got in found.items():
        own = [(r.neighbourhood, r.price) for r in rows if r.room_type == room]
        prices = np.array([p for _, p in own])
        rank = np.array([(prices < p).sum() + ((prices == p).sum() + 1) / 2 for p in prices])
        n, names = len(own), np.array([g for g, _ in own])
        s = sum(rank[names == g].sum() ** 2 / (names == g).sum() for g in set(names))
        t = np.unique(prices, return_counts=True)[1].astype(float)
        assert got.h == pytest.approx((12 / (n * (n + 1)) * s - 3 * (n + 1)) / (1 - (t**3 - t).sum() / (n**3 - n)), rel=1e-9)
        assert got.differs and got.n_listings == n
    double = {r.room_type: tuple(r) for r in market.price_differences(priced.withColumn("price", 2 * F.col("price"))).collect()}
    assert {k: pytest.approx(tuple(v)[1:]) for k, v in found.items()} == {k: v[1:] for k, v in double.items()}


def test_inflation_factors():
    random = np.random.default_rng(2)
    x = random.normal(0, 1, (500, 5))
    x[:, 1] += x[:, 0]
    x[:, 3] = 2 * x[:, 2] - 1
    x[:, 4] = 7
    centred = x - x.mean(axis=0)
    found = inflation_factors(centred.T @ centred, np.array([False] * 4 + [True]))
    assert found[2:] == [None] * 3
    rest = np.c_[np.ones(500), x[:, [1, 2]]]
    left = x[:, 0] - rest @ np.linalg.lstsq(rest, x[:, 0], rcond=None)[0]
    assert found[0] == pytest.approx(centred[:, 0] @ centred[:, 0] / (left @ left), rel=1e-6)


def test_vif_of_listings(spark, small_dir):
    rows = market.listing_vif(spark, small_dir).collect()
    assert len(rows) == 7 and len({r.n for r in rows}) == 1 and all(r.vif >= 1 for r in rows)


def test_dense_listings_are_counted_where_they_are_found(spark):
    random = np.random.default_rng(9)
    places = np.column_stack([-22.9 + random.normal(0, 0.004, 2500), -43.2 + random.normal(0, 0.004, 2500)])
    prices = random.integers(50, 300, 2500).astype(float)
    rows = [(i, "r", None, None if i % 9 == 0 else float(prices[i]), *map(float, places[i]), *[None] * 5) for i in range(2500)]
    found = {r.id: r for r in market.nearby_prices(spark.createDataFrame(rows, LISTING)).collect()}
    lat, lon = np.radians(places).T
    priced = np.arange(2500) % 9 > 0
    for i in range(0, 2500, 7):
        part = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        others = prices[priced & (2 * 6_371_000 * np.arcsin(np.sqrt(part)) <= 500) & (np.arange(2500) != i)]
        cheaper = (others < prices[i]).sum() if priced[i] else None
        assert (found[i].n_nearby, found[i].median_nearby, found[i].n_cheaper) == (len(others), np.median(others), cheaper)


def test_pairs_within_a_distance_are_no_rows(spark):
    def counted(left, right, pairs):
        assert right["v"].to_pylist() == sorted(right["v"].to_pylist())
        return pa.table({"pairs": [sum(len(near) for _, near in pairs)]})

    # 2,000 places on a line of 2 km, a metre apart: each has up to 1,001 within 500 metres.
    metre = math.degrees(1 / 6_371_000)
    line = spark.range(2000).select(F.lit("a").alias("g"), (F.col("id") * metre).alias("latitude"), F.lit(0.0).alias("longitude"), F.rand(1).alias("v"))
    found = [r.pairs for r in within_distance(line, line, 500.5, ["g"], "v", counted, "pairs long").collect()]
    assert sum(found) == sum(min(i, 500) + min(1999 - i, 500) + 1 for i in range(2000)) and len(found) < 10
