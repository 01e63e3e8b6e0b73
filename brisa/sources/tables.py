"""Reading the named parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from brisa.session import fresh_path

PURCHASES = "purchases"
BUYERS = "buyers"
LISTINGS = "rental_listings"
REVIEWS = "listing_reviews"
FEED_LINES = "listing_feed_lines"
GUEST_REVIEWS = "guest_reviews"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Missing means null: floating NaN values become null so that counts,
    comparisons and casts treat them as missing."""
    fixes = {
        f.name: F.when(F.isnan(F.col(f"`{f.name}`")), F.lit(None).cast(f.dataType)).otherwise(
            F.col(f"`{f.name}`")
        )
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType))
    }
    return df.withColumns(fixes) if fixes else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder, with NaN turned into null."""
    return nan_to_null(spark.read.parquet(table_path(folder, name)))


def written(df: DataFrame, label: str) -> DataFrame:
    """Save a result as a table in the session's work folder and read it from there."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
