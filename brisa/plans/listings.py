"""Jobs over the rental listings and their review summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.operators import profile, relational
from brisa.operators.impute import ENTIRE_HOME, ROOM_COUNTS, fill_group_mean, repair_room_counts
from brisa.sources.delimited import csv_scan
from brisa.sources.tables import LISTINGS, REVIEWS, read_table

PRICE_LEVELS = (("room_type", "neighbourhood"), ("room_type",))
REPAIRED = ("bathrooms", "bedrooms", "beds", "price")
SCALED = ("accommodates", "bathrooms", "bedrooms", "beds", "price")
CLEAN_COLUMNS = [
    "id", "host_id", "neighbourhood", "room_type", "accommodates", "bathrooms", "bedrooms", "beds",
    "price", "number_of_reviews", "review_scores_rating",
]


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTINGS)


def repair_listings(df: DataFrame) -> DataFrame:
    """Room-count rules per room type, then null prices from the mean of
    (room type, neighbourhood) and, failing that, of the room type."""
    return fill_group_mean(repair_room_counts(df), "price", PRICE_LEVELS)


def cast_counts(df: DataFrame) -> DataFrame:
    """Room counts as integers (truncating), nulls kept."""
    return df.withColumns({c: F.col(c).cast("long") for c in ROOM_COUNTS})


def clean_listings_frame(listing_rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Repaired listings with integer counts, joined to their review rows
    (one row per listing and review row with the same id)."""
    repaired = cast_counts(repair_listings(listing_rows))
    r = reviews.select("id", "number_of_reviews", "review_scores_rating")
    return repaired.join(r, "id", "inner").select(*CLEAN_COLUMNS)


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    return clean_listings_frame(listings(spark, folder), read_table(spark, folder, REVIEWS))


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """One review summary per listing id: the newest export, ties broken by
    the larger review count and then the higher rating (nulls lose)."""
    newest = F.max_by(
        F.struct("number_of_reviews", "review_scores_rating"),
        F.struct("snapshot_at", "number_of_reviews", "review_scores_rating"),
    )
    picked = reviews.where(F.col("id").isNotNull()).groupBy("id").agg(newest.alias("__r"))
    return picked.select("id", "__r.number_of_reviews", "__r.review_scores_rating")


def listing_reviews_by_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Review activity per neighbourhood after the listing repair.

    Every repaired listing is kept (left join) and meets at most one review
    summary, its newest export, so a listing exported twice counts once.  Per
    neighbourhood: listings, listings with at least one review, total reviews,
    mean rating and mean (repaired) price.  Both sides shuffle on the listing
    id; the per-neighbourhood aggregate combines map-side, so the two largest
    neighbourhoods add no hot task."""
    repaired = repair_listings(listings(spark, folder)).where(F.col("neighbourhood").isNotNull())
    summary = latest_reviews(read_table(spark, folder, REVIEWS))
    joined = repaired.select("id", "neighbourhood", "price").join(summary, "id", "left")
    return joined.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if(F.col("number_of_reviews") > 0).alias("n_reviewed"),
        F.coalesce(F.sum("number_of_reviews"), F.lit(0)).alias("total_reviews"),
        F.avg("review_scores_rating").alias("mean_rating"),
        F.avg("price").alias("mean_price"),
    )


def clean_listings_files(
    spark: SparkSession, listings_path: str, reviews_path: str, out_path: str, sep: str = ","
) -> DataFrame:
    """The listing repair as a file job: read both delimited exports (header
    row, null tokens), repair, join, and write the result as parquet."""
    from brisa.sources.schemas import LISTING_SCHEMA, REVIEW_SCHEMA

    rows = csv_scan(spark, listings_path, LISTING_SCHEMA, sep=sep)
    reviews = csv_scan(spark, reviews_path, REVIEW_SCHEMA, sep=sep)
    out = clean_listings_frame(rows, reviews)
    out.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per room type and repaired column: nulls before, nulls after and the
    number of cells the repair changed, in one aggregate."""
    raw = listings(spark, folder)
    carried = raw.withColumns({f"__raw_{c}": F.col(c) for c in REPAIRED})
    repaired = repair_listings(carried)
    agg = repaired.where(F.col("room_type").isNotNull()).groupBy("room_type").agg(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(F.col(f"__raw_{c}").isNull()).alias("nulls_before"),
                F.count_if(F.col(c).isNull()).alias("nulls_after"),
                F.count_if(~F.col(c).eqNullSafe(F.col(f"__raw_{c}"))).alias("n_changed"),
            ).alias(c)
            for c in REPAIRED
        ]
    )
    return agg.select("room_type", F.explode(F.array(*[F.col(c) for c in REPAIRED])).alias("s")).select(
        "room_type", "s.column_name", "s.nulls_before", "s.nulls_after", "s.n_changed"
    )


def room_count_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent raw bathrooms, bedrooms and beds per room type."""
    df = listings(spark, folder).where(F.col("room_type").isNotNull())
    return profile.group_modes(df, ["room_type"], list(ROOM_COUNTS))


def listings_per_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(listings(spark, folder), "neighbourhood", "n_listings")


def mean_price_by_neighbourhood_room(spark: SparkSession, folder: str) -> DataFrame:
    df = listings(spark, folder).where(F.col("neighbourhood").isNotNull() & F.col("room_type").isNotNull())
    return df.groupBy("neighbourhood", "room_type").agg(
        F.avg("price").alias("mean_price"), F.count("price").alias("n_priced")
    )


def price_per_guest(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of price / accommodates per (neighbourhood, room type)."""
    df = listings(spark, folder).where(F.col("neighbourhood").isNotNull() & F.col("room_type").isNotNull())
    ratio = F.when(F.col("accommodates") > 0, F.col("price") / F.col("accommodates"))
    return df.groupBy("neighbourhood", "room_type").agg(
        F.avg(ratio).alias("mean_price_per_guest"), F.count(F.lit(1)).alias("n_listings")
    )


def distinct_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_values(listings(spark, folder), "neighbourhood")


def listing_price_boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    df = listings(spark, folder).where(F.col("room_type").isNotNull())
    return profile.boxplot_stats(df, "price", ["room_type"])


def listing_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Listings priced outside the 1.5 IQR fences of their room type."""
    df = listings(spark, folder).where(F.col("room_type").isNotNull() & F.col("price").isNotNull())
    fences = profile.quartile_fences(df, "price", ["room_type"]).select("room_type", "lower_fence", "upper_fence")
    joined = relational.attach_groups(df.select("id", "room_type", "price"), fences, ["room_type"], "inner")
    return joined.where(
        (F.col("price") < F.col("lower_fence")) | (F.col("price") > F.col("upper_fence"))
    ).select("id", "room_type", "price", "lower_fence", "upper_fence")


def listings_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return relational.rows_with_nulls(listings(spark, folder))


def missing_summary_listings(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_summary(listings(spark, folder))


def nullity_patterns_listings(spark: SparkSession, folder: str) -> DataFrame:
    return profile.nullity_patterns(listings(spark, folder), "id")


def sample_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Three listings drawn at random without replacement."""
    return relational.sample_rows(listings(spark, folder), 3)


def large_entire_homes(spark: SparkSession, folder: str) -> DataFrame:
    """Entire homes for exactly eleven guests."""
    df = relational.filter_equals(listings(spark, folder), "room_type", ENTIRE_HOME)
    return relational.filter_equals(df, "accommodates", 11)


def standard_scale_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of the numeric listing columns within each room type
    (population deviation; 0 for a constant column)."""
    from brisa.operators.transforms import standard_scale

    df = listings(spark, folder).where(F.col("room_type").isNotNull())
    scaled = standard_scale(df, list(SCALED), by=["room_type"], prefix="z_")
    return scaled.select("id", "room_type", *[f"z_{c}" for c in SCALED])


CATEGORY_NUMERIC = (
    "accommodates", "bathrooms", "bedrooms", "beds", "price", "minimum_nights", "latitude", "longitude",
)


def yeo_johnson_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Each numeric listing column Yeo-Johnson transformed with its own
    maximum-likelihood lambda and standardised; one row per listing and column."""
    from brisa.operators.transforms import power_transform, unpivot_numeric

    long = unpivot_numeric(listings(spark, folder), ["id"], list(SCALED))
    out = power_transform(long, ["column_name"], "value")
    return out.select("id", "column_name", "value", "transformed", "lambda")


def _category_transformed(spark: SparkSession, folder: str) -> DataFrame:
    from brisa.operators.transforms import power_transform, unpivot_numeric

    df = listings(spark, folder).where(F.col("room_type").isNotNull())
    long = unpivot_numeric(df, ["room_type"], list(CATEGORY_NUMERIC)).where(F.col("value").isNotNull())
    return power_transform(long, ["room_type", "column_name"], "value")


def category_boxplots(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics per room type and numeric column of the values
    transformed with a lambda fitted on that room type alone."""
    t = _category_transformed(spark, folder)
    by = ["room_type", "column_name"]
    stats = profile.boxplot_stats(t, "transformed", by)
    lam = t.groupBy(*by).agg(F.first("lambda").alias("lambda"))
    return stats.join(lam, by).select(
        *by, "lambda", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


def category_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin histogram per room type and numeric column of the transformed values."""
    t = _category_transformed(spark, folder)
    return profile.histogram(t, "transformed", 10, by=["room_type", "column_name"])
