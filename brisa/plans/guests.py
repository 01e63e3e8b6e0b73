"""Jobs over what guests write in their reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.functions.names import composed, with_one_spelling
from brisa.operators.relational import attach_groups
from brisa.plans.listings import listings
from brisa.sources.tables import GUEST_REVIEWS, REVIEWS, read_table, written


def review_words(reviews: DataFrame) -> DataFrame:
    """``listing_id, words``: the distinct words of every review that has one, in composed
    Unicode form and lower case.  A review delivered twice counts once."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(composed(F.col("comments"))), F.lit(r"(\p{L}+)")))
    once = reviews.where(F.col("comments").isNotNull()).repartition("review_id").dropDuplicates(["review_id"])
    return once.select("listing_id", words.alias("words")).where(F.size("words") > 0)


def typical_words(reviews: DataFrame, places: DataFrame, top: int = 20) -> DataFrame:
    """Per neighbourhood, the ``top`` words that the largest surplus of its reviews has over
    all others' reviews, by the z-score of two shares.

    Reviews are counted per neighbourhood and word first; everything after works on these
    counts."""
    named = with_one_spelling(places.select("id", "neighbourhood"), "neighbourhood", "place").where(F.col("place").isNotNull())
    located = review_words(reviews).join(named.select(F.col("id").alias("listing_id"), "place"), "listing_id").select("place", "words")
    # The empty word stands for the review itself.
    counts = located.select("place", F.explode(F.array_append("words", F.lit(""))).alias("word")).groupBy("place", "word").agg(F.count(F.lit(1)).alias("a"))
    counts = written(counts, "word-counts")
    sizes = counts.where("word = ''").select("place", F.col("a").alias("n"))
    everywhere = counts.groupBy("word").agg(F.sum("a").alias("ab"))
    all_reviews = everywhere.where("word = ''").select("ab").scalar()
    a, b, n, m = F.col("a"), F.col("ab") - F.col("a"), F.col("n"), F.col("all") - F.col("n")
    p = F.col("ab") / F.col("all")
    known = counts.where("word != ''").join(everywhere, "word").join(sizes, "place").withColumn("all", all_reviews)
    compared = known.where((F.col("ab") < F.col("all")) & (m > 0)).select(
        "place", "word", a.alias("reviews"), (a / n).alias("share"), (b / m).alias("share_elsewhere"),
        ((a / n - b / m) / F.sqrt(p * (1 - p) * (1 / n + 1 / m))).alias("z"),
    )
    best = Window.partitionBy("place").orderBy(F.desc("z"), "word")
    ranked = compared.where("z > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select(F.col("place").alias("neighbourhood"), "rank", "word", "reviews", "share", "share_elsewhere", "z")


def neighbourhood_review_words(spark: SparkSession, folder: str) -> DataFrame:
    return typical_words(read_table(spark, folder, GUEST_REVIEWS), listings(spark, folder))


#: Groups that listings are dealt to: one to weigh words, one to set the scale, one to estimate.
PARTS = (0, 1, 2)


def estimated_ratings(reviews: DataFrame, summaries: DataFrame, least: int = 100) -> DataFrame:
    """``listing_id, rating, predicted_rating``: a rating for every listing from the words of
    its reviews, which its own rating has no part in.

    A word weighs as much as the share of a listing's reviews that have it varies with the
    rating.  A listing's score is the sum over its words.  Words are weighed on one part of
    the listings, and a line from scores to ratings is fitted on a second part; both then
    estimate the third.  The two ways to do that for each part are averaged.  Fewer than
    ``least`` rated listings give no estimates."""
    words = written(review_words(reviews).where(F.col("listing_id").isNotNull()), "review-words")
    ratings = summaries.groupBy(F.col("id").alias("listing_id")).agg(F.avg("review_scores_rating").alias("rating"))
    part = F.pmod(F.xxhash64("listing_id"), F.lit(len(PARTS))).cast("int").alias("part")
    rated = words.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n")).join(ratings, "listing_id", "left").select("listing_id", "n", "rating", part)
    rated = written(rated, "rated-listings")
    within = lambda p, c: F.when(F.col("part") == p, F.col(c))
    means = rated.agg(F.count("rating"), *[F.avg(within(p, "rating")) for p in PARTS]).first()
    if means[0] < least:
        return rated.select("listing_id", "rating", F.lit(None).cast("double").alias("predicted_rating"))

    # A share is a sum over reviews, so they are added up without a table of every listing's words.
    known = written(words.join(rated, "listing_id"), "rated-words")
    said = known.select("listing_id", "part", "rating", (1 / F.col("n")).alias("share"), F.explode("words").alias("word"))
    above = lambda p: F.coalesce(F.sum(F.col("share") * (within(p, "rating") - F.lit(means[1 + p]))), F.lit(0.0))
    weights = written(said.groupBy("word").agg(*[above(p).alias(f"w{p}") for p in PARTS]), "word-weights")
    scores = attach_groups(said, weights, ["word"]).groupBy("listing_id", "part", "rating").agg(*[F.sum(F.col("share") * F.col(f"w{p}")).alias(f"s{p}") for p in PARTS])
    scores = written(scores, "word-scores")

    ways = [(weighed, fitted) for weighed in PARTS for fitted in PARTS if weighed != fitted]
    known = scores.where(F.col("rating").isNotNull())
    fits = known.agg(*[
        F.struct(F.avg(within(f, "rating")), F.avg(within(f, f"s{w}")), F.covar_pop(within(f, f"s{w}"), within(f, "rating")), F.var_pop(within(f, f"s{w}")))
        for w, f in ways
    ]).first()

    def estimate(p: int) -> Column:
        lines = []
        for (weighed, fitted), (rating, score, together, spread) in zip(ways, fits):
            if p not in (weighed, fitted):
                slope = max(0.0, together / spread) if spread else 0.0
                lines.append(F.lit(rating) + slope * (F.col(f"s{weighed}") - F.lit(score)))
        return (lines[0] + lines[1]) / 2

    found = F.coalesce(*[F.when(F.col("part") == p, estimate(p)) for p in PARTS])
    return scores.select("listing_id", "rating", F.least(F.greatest(found, F.lit(0.0)), F.lit(5.0)).alias("predicted_rating"))


def review_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    return estimated_ratings(read_table(spark, folder, GUEST_REVIEWS), read_table(spark, folder, REVIEWS))
