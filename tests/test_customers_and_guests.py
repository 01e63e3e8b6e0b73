"""Customer and review jobs: estimates that a row's own outcome has no part in, and odd rows."""

import datetime as dt
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from brisa.plans import customers, guests, market

PURCHASE = "customer_id long, sold_at timestamp_ntz, price double, source_file string, sheet_row long"
VERSION = "customer_id long, segment string, updated_at timestamp_ntz, source_file string, sheet_row long"


def day(n: int) -> dt.datetime:
    return dt.datetime(2022, 1, 1, 12) + dt.timedelta(days=n)


def test_segment_at_the_sale(spark):
    versions = [
        (1, "A", day(10), "f", 1), (1, "B", day(40), "f", 2), (1, "B", day(45), "f", 3), (1, None, day(70), "f", 4),
        (2, "C", None, "f", 5), (2, "D", day(5), "f", 6), (2, "E", day(5), "f", 7), (None, "X", None, "f", 8),
    ]
    sold = [(1, 0, "A"), (1, 40, "B"), (1, 50, "B"), (1, 75, None), (2, 4, "C"), (2, 5, "E"), (3, 5, None), (None, 5, None)]
    rows = [(c, day(d), 1.0, "p", i) for i, (c, d, _) in enumerate(sold)]
    found = customers.segment_history(spark.createDataFrame(rows + rows[:3], PURCHASE), spark.createDataFrame(versions, VERSION)).collect()
    for month in {r.month for r in found}:
        own = [s for c, d, s in sold if day(d).date().replace(day=1) == month]
        assert {r.segment: r.sales_then for r in found if r.month == month and r.sales_then} == {s: own.count(s) for s in own}
        assert sum(r.sales_now for r in found if r.month == month) == len(own)
    assert {(r.segment, r.sales_now, r.revenue_now) for r in found if r.month == dt.date(2022, 1, 1) and r.sales_now} == {(None, 3, 3.0), ("E", 2, 2.0)}


@pytest.fixture(scope="module")
def habits(spark):
    """Made-up customers: a third buys about every month, the others once or twice."""
    random = np.random.default_rng(4)
    rows = []
    for c in range(1500):
        days = range(int(random.integers(0, 30)), 720, 30) if c % 3 == 0 else random.integers(0, 720, 2)
        rows += [(c, day(int(d)), 5.0, "f", len(rows) + i) for i, d in enumerate(days)]
    return spark.createDataFrame([*rows, (None, day(3), 1.0, "f", -1), (5, None, 1.0, "f", -2), (7, day(719), 1.0, "f", -3)], PURCHASE)


def test_return_chances(habits):
    found = customers.return_chances(habits).collect()
    held = {r.customer_id: r for r in found if r.run == "holdout"}
    bought, chance = np.array([[r.bought, r.probability] for r in held.values()], float).T
    assert np.mean((chance - bought) ** 2) < 0.6 * bought.var() and 0 <= chance.min() and chance.max() <= 1
    assert len(found) - len(held) == 1500 and all(r.bought is None for r in found if r.run == "future")
    # Other sales after the cut-off change what is known afterwards, not the estimate.
    later = habits.where((F.col("sold_at") <= F.lit(day(719 - 90)).cast("timestamp_ntz")) | (F.col("customer_id") == 7))
    again = {r.customer_id: r for r in customers.return_chances(later).collect() if r.run == "holdout"}
    assert {c: pytest.approx(r.probability) for c, r in held.items()} == {c: r.probability for c, r in again.items()}
    assert sum(r.bought for r in again.values()) == 1


def test_no_chances_from_a_short_time(habits):
    short = habits.where(F.col("sold_at") < F.lit(day(200)).cast("timestamp_ntz"))
    assert customers.return_chances(short).count() == customers.return_chances(habits.limit(0)).count() == 0


def test_typical_words_count_once_per_review(spark):
    places = spark.createDataFrame([(1, " São João "), (2, unicodedata.normalize("NFD", "SÃO JOÃO")), (3, "Centro"), (4, " ")], "id long, neighbourhood string")
    # Made-up reviews.
    texts = [(1, 1, "Praia praia, PRAIA!"), (1, 1, "Praia praia, PRAIA!"), (2, 2, unicodedata.normalize("NFD", "praia e pão")), (3, 3, "metrô e"), (4, 3, "12 !"), (5, 4, "nada"), (6, None, "nada"), (7, 1, None)]
    found = guests.typical_words(spark.createDataFrame(texts, "review_id long, listing_id long, comments string"), places).collect()
    assert [(r.neighbourhood, r.rank, r.word, r.reviews, r.share, r.share_elsewhere) for r in sorted(found)] == [
        ("CENTRO", 1, "metrô", 1, 1.0, 0.0), ("CENTRO", 2, "e", 1, 1.0, 0.5), ("SÃO JOÃO", 1, "praia", 2, 1.0, 0.0), ("SÃO JOÃO", 2, "pão", 1, 0.5, 0.0),
    ]


def test_own_rating_has_no_part_in_its_estimate(spark):
    random = np.random.default_rng(8)
    reviews, ratings = [], []
    for listing in range(1200):  # made-up reviews: better listings are praised more often
        rating = float(random.uniform(1, 5))
        ratings.append((listing, rating if listing % 10 else None))
        for _ in range(4):
            mood = "great lovely" if random.random() < rating / 5 else "dirty noisy"
            reviews.append((len(reviews), listing, f"{mood} place w{'abcdefgh'[random.integers(0, 8)]}"))
    reviews += [(-1, 5000, "lovely"), (-2, 5001, "..."), (-3, None, "great")]
    texts = spark.createDataFrame(reviews, "review_id long, listing_id long, comments string")
    summaries = spark.createDataFrame(ratings, "id long, review_scores_rating double")
    found = {r.listing_id: r for r in guests.estimated_ratings(texts, summaries).collect()}
    assert len(found) == 1201 and all(0 <= r.predicted_rating <= 5 for r in found.values())
    rating, estimate = np.array([[r.rating, r.predicted_rating] for r in found.values() if r.rating is not None]).T
    assert np.mean((estimate - rating) ** 2) < 0.6 * rating.var()
    changed = summaries.withColumn("review_scores_rating", F.when(F.col("id") == 77, 0.0).otherwise(F.col("review_scores_rating")))
    again = {r.listing_id: r.predicted_rating for r in guests.estimated_ratings(texts, changed).collect()}
    assert again[77] == pytest.approx(found[77].predicted_rating, rel=1e-9) and again[78] != found[78].predicted_rating
    assert {r.predicted_rating for r in guests.estimated_ratings(texts, summaries.limit(50)).collect()} == {None}


def test_model_table(spark, small_dir):
    from brisa.operators.impute import repair_room_counts
    from brisa.plans.listings import cast_counts, listings
    from brisa.sources.tables import REVIEWS, read_table

    rows, reviews = listings(spark, small_dir), read_table(spark, small_dir, REVIEWS)
    found = {r.id: r for r in market.model_table(rows, reviews).collect()}
    repaired = cast_counts(repair_room_counts(rows)).toPandas().set_index("id")
    repaired["reviews"] = reviews.groupBy("id").agg(F.max("number_of_reviews").alias("n")).toPandas().set_index("id")["n"]
    repaired["reviews"] = repaired["reviews"].fillna(0)
    assert len(found) == len(repaired)
    for c in market.MODEL_ATTRIBUTES:
        x = repaired[c].astype(float)
        low, high = x.quantile(0.25), x.quantile(0.75)
        x = x.clip(low - 1.5 * (high - low), high + 1.5 * (high - low))
        z = ((x - x.mean()) / x.std(ddof=0) if x.std(ddof=0) else 0 * x).fillna(0)
        assert [found[i][f"z_{c}"] for i in z.index] == pytest.approx(z.tolist(), abs=1e-9)
    prices = repaired["price"].where((repaired["price"] > 0) & (repaired["price"] != market.PLACEHOLDER))
    for i in list(repaired.index[:200]):
        others = prices.drop(i)
        near = others[repaired["neighbourhood"].drop(i) == repaired["neighbourhood"][i]]
        expected = near.mean() if near.notna().any() else others.mean()
        assert found[i].neighbourhood_price == pytest.approx(expected)
    assert all(r.is_entire_home + r.is_private_room + r.is_shared_room + r.is_hotel_room == 1 for r in found.values())


def test_model_table_of_few_listings(spark):
    schema = "id long, room_type string, neighbourhood string, price double, accommodates long, minimum_nights long, bathrooms double, bedrooms double, beds double"
    one = spark.createDataFrame([(1, None, None, 10.0, None, 2, None, None, None)], schema)
    none = spark.createDataFrame([], "id long, number_of_reviews long")
    (row,) = market.model_table(one, none).collect()
    assert row.neighbourhood_price is None and row.z_beds == row.z_reviews == 0 and row.is_hotel_room == 0
    assert market.model_table(one.limit(0), none).count() == 0


def test_rating_model_stores_reviews_and_words_but_not_each_listings_words(spark, monkeypatch):
    # Made-up reviews of 150 listings, each with 20 of 60 words.
    letters = "abcdefghijklmnopqrst"
    reviews = [(i, i % 150, " ".join(f"{c}{'xyz'[i % 3]}" for c in letters)) for i in range(450)]
    ratings = [(i, float(1 + i % 5)) for i in range(150)]
    stored = {}

    def counted(df, label, write=guests.written):
        table = write(df, label)
        stored[label] = table.count()
        return table

    monkeypatch.setattr(guests, "written", counted)
    found = guests.estimated_ratings(
        spark.createDataFrame(reviews, "review_id long, listing_id long, comments string"), spark.createDataFrame(ratings, "id long, review_scores_rating double")
    )
    assert found.count() == 150 and stored and max(stored.values()) <= 450
