"""Jobs about the rental market: prices by place, price estimates, and who offers what."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.names import with_one_spelling
from brisa.functions.statistics import chi_squared_tail
from brisa.operators.geo import within_distance
from brisa.operators.impute import ENTIRE_HOME, HOTEL_ROOM, PRIVATE_ROOM, SHARED_ROOM, repair_room_counts
from brisa.operators.profile import quartile_fences
from brisa.operators.ranks import rows_below
from brisa.operators.regression import cross_products, inflation_factors
from brisa.operators.relational import attach_groups, with_scalars
from brisa.plans.listings import cast_counts, listings
from brisa.session import ship_with_tasks
from brisa.sources.tables import GUEST_REVIEWS, LISTINGS, REVIEWS, read_table, written

ship_with_tasks(__name__)

SPOT = ["room_type", "latitude", "longitude"]
#: Stands for "no price" in the listing export.
PLACEHOLDER = 99999
VIF_ATTRIBUTES = ("accommodates", "bathrooms", "bedrooms", "beds", "minimum_nights", "latitude", "longitude")


def prices_around(places: pa.Table, priced: pa.Table, pairs: Iterator[tuple[int, np.ndarray]]) -> pa.Table:
    """Per place and price: the number of listings around, their median price and how many
    are cheaper.  ``priced`` ascends by price, and ``n`` listings share a row of it.  The
    listing that asks is not counted."""
    price, n, own = priced["price"].to_numpy(), priced["n"].to_numpy(), places["price"].to_numpy()
    below = np.searchsorted(price, own)
    counts, medians = np.zeros((2, len(own)), np.int64), np.full(len(own), np.nan)
    for row, near in pairs:
        upto = np.append(0, np.cumsum(n[near]))
        cheaper = upto[np.searchsorted(near, below[row])]
        asking = own[row] == own[row]
        total = upto[-1] - asking
        counts[:, row] = total, cheaper
        if total:
            # The listing itself stands right after what is cheaper, and is passed over.
            middle = np.array([(total - 1) // 2, total // 2])
            middle += asking & (middle >= cheaper)
            medians[row] = price[near[np.searchsorted(upto, middle, side="right") - 1]].mean()
    found = places.select([*SPOT, "price"])
    for name, values in (("n_nearby", counts[0]), ("median_nearby", medians), ("n_cheaper", counts[1])):
        found = found.append_column(name, pa.array(values, from_pandas=True))
    return found


def nearby_prices(rows: DataFrame, metres: float = 500) -> DataFrame:
    """Each listing with the prices of the same room type within ``metres``.

    Listings at one point with one price are a single row until the end, so many of them
    cost no more than one."""
    located = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("room_type").isNotNull())
    places = located.groupBy(*SPOT, "price").agg(F.count(F.lit(1)).alias("n"))
    returns = "room_type string, latitude double, longitude double, price double, n_nearby bigint, median_nearby double, n_cheaper bigint"
    around = within_distance(places.drop("n"), places.where(F.col("price").isNotNull()), metres, ["room_type"], "price", prices_around, returns)
    around = around.withColumnsRenamed({c: f"__{c}" for c in (*SPOT, "price")})
    same = F.col("price").eqNullSafe(F.col("__price"))
    for c in SPOT:
        same = same & (F.col(c) == F.col(f"__{c}"))
    return rows.join(around, same, "left").select(
        "id", "price", F.coalesce("n_nearby", F.lit(0)).alias("n_nearby"), "median_nearby",
        F.when(F.col("price").isNotNull(), F.coalesce("n_cheaper", F.lit(0))).alias("n_cheaper"),
    )


def nearby_listing_prices(spark: SparkSession, folder: str) -> DataFrame:
    return nearby_prices(listings(spark, folder))


FOLDS = 5


def price_attributes() -> list[Column]:
    """What an estimate looks at, besides the neighbourhood.  Missing values are 0 and marked."""
    known = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    out = [F.lit(1.0), F.log1p(F.greatest(known("accommodates"), F.lit(0.0))), F.log1p(F.greatest(known("minimum_nights"), F.lit(0.0)))]
    for c in ("bathrooms", "bedrooms", "beds", "latitude", "longitude"):
        centre = F.col(f"__mean_{c}")
        out += [F.coalesce(F.col(c) - centre, F.lit(0.0)), F.col(c).isNull().cast("double")]
    return out + [F.col("room_type").eqNullSafe(t).cast("double") for t in ("Private room", "Shared room", "Hotel room")]


def estimated_prices(rows: DataFrame) -> DataFrame:
    """``id, price, predicted_price``: a price for every listing that its own price has no
    part in.

    Listings are dealt to ``FOLDS`` groups.  A linear model of the logarithm of the price
    is fitted for each group on all others, from cross-products that one pass adds up.  What
    a neighbourhood costs beyond the model is the mean error there, again over the other
    groups, drawn towards 0 where few listings tell."""
    means = rows.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(f"__mean_{c}") for c in ("bathrooms", "bedrooms", "beds", "latitude", "longitude")])
    x = price_attributes()
    size = len(x)
    learnable = (F.col("price") > 0) & (F.col("price") != PLACEHOLDER)
    table = rows.withColumns({c: means.select(c).scalar() for c in means.columns}).select(
        "id", "price", "neighbourhood", F.when(learnable, F.log("price")).alias("__y"),
        F.array(*x).alias("__x"), F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("__fold"),
    )
    table = written(table, "price-attributes")
    known = table.where(F.col("__y").isNotNull())
    sums = cross_products(known, F.concat("__x", F.array("__y")), size + 1, F.col("__fold"), FOLDS)
    if sums[:, 0, 0].sum() < 100:
        return table.select("id", "price", F.lit(None).cast("double").alias("predicted_price"))
    others = sums.sum(axis=0) - sums
    weights = [np.linalg.solve(o[:size, :size] + 1e-3 * np.eye(size), o[:size, size]).tolist() for o in others]

    def product(values: Column, fold: Column) -> Column:
        own = F.get(F.array(*[F.array(*map(F.lit, w)) for w in weights]), fold)
        return F.aggregate(F.zip_with(values, own, lambda a, b: a * b), F.lit(0.0), lambda total, p: total + p)

    parts = known.where(F.col("neighbourhood").isNotNull()).groupBy("neighbourhood", "__fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum("__y").alias("y"), *[F.sum(F.get("__x", F.lit(i))).alias(f"x{i}") for i in range(size)]
    )
    measures = ["n", "y", *[f"x{i}" for i in range(size)]]
    every = parts.groupBy("neighbourhood").agg(*[F.sum(m).alias(m) for m in measures]).withColumn("__fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))))
    own = parts.withColumnsRenamed({m: f"own_{m}" for m in measures})
    rest = {m: F.col(m) - F.coalesce(F.col(f"own_{m}"), F.lit(0)) for m in measures}
    beyond = every.join(own, ["neighbourhood", "__fold"], "left").withColumns(rest)
    error = (F.col("y") - product(F.array(*measures[2:]), F.col("__fold"))) / (F.col("n") + 5)
    beyond = beyond.select("neighbourhood", "__fold", error.alias("__beyond"))
    estimate = product(F.col("__x"), F.col("__fold")) + F.coalesce("__beyond", F.lit(0.0))
    bounded = F.greatest(F.least(estimate, F.lit(50.0)), F.lit(-50.0))
    return table.join(beyond, ["neighbourhood", "__fold"], "left").select("id", "price", F.exp(bounded).alias("predicted_price"))


def listing_price_model(spark: SparkSession, folder: str) -> DataFrame:
    return estimated_prices(listings(spark, folder))


def price_differences(rows: DataFrame, least: int = 5) -> DataFrame:
    """Kruskal-Wallis test per room type: whether prices differ between neighbourhoods
    with at least ``least`` priced listings.  Equal prices share their mean rank."""

    @F.arrow_udf("double")
    def tail(value: pa.Array, freedom: pa.Array) -> pa.Array:
        return pa.array([chi_squared_tail(v, f) for v, f in zip(value.to_pylist(), freedom.to_pylist())], pa.float64())

    priced = rows.where(F.col("price").isNotNull() & F.col("neighbourhood").isNotNull() & F.col("room_type").isNotNull())
    cells = priced.groupBy("room_type", "neighbourhood", "price").agg(F.count(F.lit(1)).alias("c"))
    groups = cells.groupBy("room_type", "neighbourhood").agg(F.sum("c").alias("size")).where(F.col("size") >= least)
    kept = priced.join(groups.select("room_type", "neighbourhood"), ["room_type", "neighbourhood"])
    ranks = written(rows_below(kept, "price", ["room_type"]), "price-ranks")
    middle = F.col("n_below") + (F.col("n_equal") + 1) / 2
    sums = (
        cells.join(groups, ["room_type", "neighbourhood"]).join(ranks, ["room_type", "price"])
        .groupBy("room_type", "neighbourhood", "size").agg(F.sum(F.col("c") * middle).alias("r"))
    )
    between = sums.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum("size").alias("n_listings"), F.sum(F.col("r") * F.col("r") / F.col("size")).alias("s")
    )
    t = F.col("n_equal").cast("double")
    ties = ranks.groupBy("room_type").agg(F.sum(t * t * t - t).alias("ties"), F.count(F.lit(1)).alias("prices"))
    n = F.col("n_listings").cast("double")
    h = (12 / (n * (n + 1)) * F.col("s") - 3 * (n + 1)) / (1 - F.col("ties") / (n * n * n - n))
    tested = between.join(ties, "room_type").where("n_groups > 1 AND prices > 1").withColumn("h", h)
    tested = tested.withColumn("p_value", tail(F.col("h"), (F.col("n_groups") - 1).cast("int")))
    return tested.select("room_type", "n_groups", "n_listings", "h", "p_value", (F.col("p_value") < 0.05).alias("differs"))


def neighbourhood_price_test(spark: SparkSession, folder: str) -> DataFrame:
    return price_differences(listings(spark, folder))


def attribute_inflation(rows: DataFrame) -> DataFrame:
    """Variance inflation factor of each numeric attribute of repaired listings, over
    those that have all of them."""
    repaired = cast_counts(repair_room_counts(rows)).select(*[F.col(c).cast("double").alias(c) for c in VIF_ATTRIBUTES]).dropna()
    repaired = written(repaired, "attributes")
    stats = repaired.agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in VIF_ATTRIBUTES],
        *[(F.coalesce(F.min(c) == F.max(c), F.lit(True))).alias(f"constant_{c}") for c in VIF_ATTRIBUTES],
    ).first()
    centred = F.array(*[F.col(c) - F.lit(stats[f"mean_{c}"] or 0.0) for c in VIF_ATTRIBUTES])
    products = cross_products(repaired, centred, len(VIF_ATTRIBUTES))[0]
    factors = inflation_factors(products, np.array([stats[f"constant_{c}"] for c in VIF_ATTRIBUTES]))
    return rows.sparkSession.createDataFrame([(c, stats["n"], f) for c, f in zip(VIF_ATTRIBUTES, factors)], "column_name string, n bigint, vif double")


def listing_vif(spark: SparkSession, folder: str) -> DataFrame:
    return attribute_inflation(listings(spark, folder))


MODEL_ATTRIBUTES = ("accommodates", "minimum_nights", "bathrooms", "bedrooms", "beds", "reviews")
ROOM_FLAGS = {"is_entire_home": ENTIRE_HOME, "is_private_room": PRIVATE_ROOM, "is_shared_room": SHARED_ROOM, "is_hotel_room": HOTEL_ROOM}


def model_table(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Repaired listings as numbers that a price model can learn from: attributes moved to
    the fences of their quartiles where they lie beyond, then standardised; a flag per room
    type; and the mean price of the other listings in the neighbourhood, or of all others
    where it has none.  A listing's own price is in no column but ``price``."""
    counts = reviews.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("number_of_reviews").alias("reviews"))
    repaired = cast_counts(repair_room_counts(rows)).drop("reviews").join(counts, "id", "left").fillna(0, ["reviews"])
    table = written(repaired.select("id", "price", "neighbourhood", "room_type", *[F.col(c).cast("double").alias(c) for c in MODEL_ATTRIBUTES]), "model-attributes")

    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in MODEL_ATTRIBUTES])
    fences = quartile_fences(table.select(F.inline(pairs)), "value", ["attribute"]).select("attribute", "lower_fence", "upper_fence")
    limits = {attribute: bounds for attribute, *bounds in fences.collect()}
    bounded = {c: F.when(F.col(c).isNotNull(), F.least(F.greatest(c, F.lit(low)), F.lit(high))) for c, (low, high) in limits.items()}
    table = table.withColumns(bounded)

    counted = (F.col("price") > 0) & (F.col("price") != PLACEHOLDER)
    sums = [F.count_if(counted).alias("__n"), F.coalesce(F.sum(F.when(counted, F.col("price"))), F.lit(0.0)).alias("__s")]
    moments = [m(c).alias(f"__{name}_{c}") for c in MODEL_ATTRIBUTES for name, m in (("mean", F.avg), ("sd", F.stddev_pop))]
    near = table.where(F.col("neighbourhood").isNotNull()).groupBy("neighbourhood").agg(*sums).withColumnsRenamed({"__n": "__near_n", "__s": "__near_s"})
    joined = with_scalars(attach_groups(table, near, ["neighbourhood"]), table.agg(*sums, *moments))
    own = F.coalesce(counted, F.lit(False))
    others = lambda n, s: F.when(F.col(n) > own.cast("int"), (F.col(s) - F.when(own, F.col("price")).otherwise(0.0)) / (F.col(n) - own.cast("int")))
    z = lambda c: F.when(F.col(f"__sd_{c}") > 0, (F.col(c) - F.col(f"__mean_{c}")) / F.col(f"__sd_{c}"))
    return joined.select(
        "id", "price", *[F.coalesce(z(c), F.lit(0.0)).alias(f"z_{c}") for c in MODEL_ATTRIBUTES],
        *[F.col("room_type").eqNullSafe(room).cast("int").alias(flag) for flag, room in ROOM_FLAGS.items()],
        F.coalesce(others("__near_n", "__near_s"), others("__n", "__s")).alias("neighbourhood_price"),
    )


def listing_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table for model training, saved."""
    return written(model_table(listings(spark, folder), read_table(spark, folder, REVIEWS)), "listing-model-table")


def listing_review_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that only one of the two listing exports knows, with their number of rows."""
    counts = [
        read_table(spark, folder, name).where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias(f"n{i}"))
        for i, name in enumerate((LISTINGS, REVIEWS))
    ]
    only = counts[0].join(counts[1], "id", "full").where(F.col("n0").isNull() | F.col("n1").isNull())
    missing = F.when(F.col("n0").isNull(), LISTINGS).otherwise(REVIEWS)
    return only.select("id", missing.alias("missing_from"), F.coalesce("n0", "n1").alias("n_rows"))


def unreviewed_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with every review export that shows them without a single review."""
    silent = read_table(spark, folder, REVIEWS).where("number_of_reviews = 0").select("id", "snapshot_at")
    rows = listings(spark, folder).select("id", "host_id", "name", "neighbourhood", "room_type", "price", "scraped_at")
    return rows.join(silent, "id")


def host_shares(rows: DataFrame) -> DataFrame:
    """Per neighbourhood: its listings and hosts, and how concentrated they are.

    Listings are counted per neighbourhood and host first; a host's total over all
    neighbourhoods comes from these counts."""
    named = with_one_spelling(rows.select("neighbourhood", "host_id"), "neighbourhood", "place")
    counts = written(named.groupBy("place", "host_id").agg(F.count(F.lit(1)).alias("c")), "host-listings")
    multi = counts.groupBy("host_id").agg((F.sum("c") > 1).alias("multi"))
    n = F.sum("c")
    return counts.join(multi, "host_id").groupBy("place").agg(
        n.alias("listings"), F.count(F.lit(1)).alias("hosts"), (F.max("c") / n).alias("top_host_share"),
        (F.sum(F.when(F.col("multi"), F.col("c")).otherwise(0)) / n).alias("multi_host_share"),
        (F.sum(F.col("c").cast("double") * F.col("c")) / (n * n)).alias("hhi"),
    ).withColumnRenamed("place", "neighbourhood")


def host_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return host_shares(listings(spark, folder))


def listing_income_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Nights booked and income of the last year, from guests' reviews: every second stay
    leaves one, a stay lasts three nights or the listing's minimum, and a listing is booked
    70 % of the year at most."""
    reviews = read_table(spark, folder, GUEST_REVIEWS).select("review_id", "listing_id", "reviewed_on")
    latest = reviews.agg(F.max("reviewed_on")).scalar()
    year = reviews.where(F.date_diff(latest, "reviewed_on") < 365).dropDuplicates(["review_id"])
    counts = year.groupBy(F.col("listing_id").alias("id")).agg(F.count(F.lit(1)).alias("reviews"))
    rows = listings(spark, folder).select("id", "price", "minimum_nights").join(counts, "id", "left").fillna(0, ["reviews"])
    stay = F.greatest(F.lit(3), F.coalesce("minimum_nights", F.lit(3)))
    nights = F.least(F.lit(2.0) * F.col("reviews") * stay, F.lit(255.5))
    return rows.select("id", "reviews", nights.alias("nights"), F.when(F.col("price") != PLACEHOLDER, nights * F.col("price")).alias("income"))
