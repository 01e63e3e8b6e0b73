"""Approximate and heavy-hitter summaries with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.sources.tables import LISTINGS, PURCHASES, read_table

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.9)
FREQUENT_SHARE = 0.01


def approx_daily_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying customers per sale day, from a HyperLogLog++ sketch per
    day (sketches merge map-side, so a busy day never gathers its ids)."""
    p = read_table(spark, folder, PURCHASES).where(F.col("sold_at").isNotNull())
    return p.groupBy(F.to_date("sold_at").alias("day")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("distinct_customers")
    )


def approx_price_quantiles_by_room(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and 90th percentile of price per room type from a
    bounded-size quantile sketch (rank error at most n / 10000)."""
    df = read_table(spark, folder, LISTINGS).where(F.col("room_type").isNotNull() & F.col("price").isNotNull())
    agg = df.groupBy("room_type").agg(
        F.count("price").alias("n"),
        F.percentile_approx("price", list(QUANTILES), QUANTILE_ACCURACY).alias("__q"),
    )
    names = ["p25", "p50", "p75", "p90"]
    return agg.select("room_type", "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])


def frequent_values(df: DataFrame, col: str, min_share: float, count_name: str = "n_rows") -> DataFrame:
    """Values carried by at least ``min_share`` of all rows, with exact counts.

    Counting is a hash aggregate combined map-side, so a value holding a
    third of the rows costs one partial count per partition; the total is a
    scalar subquery (one partial count per task, then one value)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col(count_name) >= total * min_share).select(col, count_name)


def approx_frequent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with at least one percent of all purchase rows."""
    return frequent_values(read_table(spark, folder, PURCHASES), "customer_id", FREQUENT_SHARE)
