"""Diagnostics and distribution reports of daily revenue series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.text import first_token, fixed_channel
from brisa.operators import diagnostics, profile
from brisa.operators.timeseries import resample_daily, seasonal_decompose
from brisa.operators.transforms import power_transform
from brisa.sources.tables import PURCHASES, read_table

ACF_LAGS = 13
PACF_LAGS = 7
WEEK = 7
ADF_MIN_DAYS = 60


def daily_revenue(spark: SparkSession, folder: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Daily revenue ``(*by, day, price)`` of the purchases, empty days as 0."""
    p = read_table(spark, folder, PURCHASES)
    if "channel_fixed" in by:
        p = p.withColumn("channel_fixed", fixed_channel("channel"))
    if "state_code" in by:
        p = p.withColumn("state_code", first_token("state"))
    return resample_daily(p, "sold_at", "price", by=by, out_col="price")


def lag_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.lag_correlation(daily_revenue(spark, folder), "price", ACF_LAGS)


def acf_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.acf(daily_revenue(spark, folder), "price", ACF_LAGS)


def acf_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    by = ("channel_fixed",)
    return diagnostics.acf(daily_revenue(spark, folder, by), "price", ACF_LAGS, by=by)


def pacf_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.pacf(daily_revenue(spark, folder), "price", PACF_LAGS)


def seasonal_decompose_daily(spark: SparkSession, folder: str) -> DataFrame:
    out = seasonal_decompose(daily_revenue(spark, folder), "price", WEEK)
    return out.select("day", "observed", "trend", "seasonal", "resid")


def adf_test_daily(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.adf_test(daily_revenue(spark, folder), "price")


def adf_by_state(spark: SparkSession, folder: str) -> DataFrame:
    by = ("state_code",)
    return diagnostics.adf_test(daily_revenue(spark, folder, by), "price", by=by, min_obs=ADF_MIN_DAYS)


def describe_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of daily revenue; the series has one row per day,
    so its percentiles are taken in one aggregate."""
    return profile.describe(daily_revenue(spark, folder), "price", small_groups=True)


def daily_revenue_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.histogram(daily_revenue(spark, folder), "price", 10, count_name="n_days")


def box_cox_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Box-Cox of the days with positive revenue (zero days cannot be
    transformed), standardised, with the maximum-likelihood lambda."""
    positive = daily_revenue(spark, folder).where(F.col("price") > 0)
    out = power_transform(positive, [], "price", method="box-cox")
    return out.select("day", "price", "transformed", "lambda")
