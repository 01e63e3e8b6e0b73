"""Daily resampling, windows, calendar and diagnostics on small series."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from brisa.functions.calendar import add_holiday_flag, holiday_table
from brisa.operators.timeseries import moving_average, resample_daily, seasonal_decompose

SERIES = [10, 20, 0, 40, 30, 60, 20, 50, 40, 70]


def series_df(spark, values, start=dt.date(2020, 1, 1), key=None):
    rows = [(start + dt.timedelta(days=i), float(v) if v is not None else None) for i, v in enumerate(values)]
    if key is None:
        return spark.createDataFrame(rows, "day date, price double")
    return spark.createDataFrame([(key, *r) for r in rows], "k string, day date, price double")


def col(df, name, order="day"):
    return [r[0] for r in df.orderBy(order).select(name).collect()]


def approx(a, b, tol=1e-6):
    return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) < tol) for x, y in zip(a, b))


def test_moving_average_size_3(spark):
    out = moving_average(series_df(spark, SERIES), "price", 3)
    want = [None, None, 10, 20, 23.333333, 43.333333, 36.666667, 43.333333, 36.666667, 53.333333]
    assert approx(col(out, "price_rm_3"), want)


def test_moving_average_needs_full_frame(spark):
    out = moving_average(series_df(spark, [1, 2, None, 4, 5, 6]), "price", 2)
    assert approx(col(out, "price_rm_2"), [None, 1.5, None, None, 4.5, 5.5])


def test_resample_daily_fills_zero_and_drops_undated(spark):
    rows = [
        (dt.datetime(2020, 1, 1, 10), 1.0),
        (dt.datetime(2020, 1, 3, 9), None),
        (dt.datetime(2020, 1, 4, 8), 2.0),
        (None, 9.0),
    ]
    df = spark.createDataFrame(rows, "sold_at timestamp_ntz, price double")
    out = resample_daily(df, "sold_at", "price")
    assert col(out, "price") == [1.0, 0.0, 0.0, 2.0]


def test_resample_by_series_keeps_each_range(spark):
    rows = [("a", dt.datetime(2020, 1, 1), 1.0), ("a", dt.datetime(2020, 1, 3), 2.0), ("b", dt.datetime(2020, 1, 5), 3.0),
            (None, dt.datetime(2020, 1, 2), 5.0)]
    df = spark.createDataFrame(rows, "k string, sold_at timestamp_ntz, price double")
    out = resample_daily(df, "sold_at", "price", by=["k"])
    got = sorted((r.k, r.day.day, r.price) for r in out.collect())
    assert got == [("a", 1, 1.0), ("a", 2, 0.0), ("a", 3, 2.0), ("b", 5, 3.0)]


def test_holidays(spark):
    days = [dt.date(2000, 4, 21), dt.date(2019, 4, 19), dt.date(2023, 4, 7), dt.date(2023, 4, 9),
            dt.date(2024, 11, 20), dt.date(2023, 11, 20), dt.date(2023, 12, 25), dt.date(2023, 12, 26)]
    df = spark.createDataFrame([(d,) for d in days], "day date")
    flags = dict((r.day, r.is_holiday) for r in add_holiday_flag(df).collect())
    assert [flags[d] for d in days] == [True, True, True, False, True, False, True, False]
    table = holiday_table(spark, 2000, 2000)
    assert table.count() == 8
    joined = dict((r.day, r.is_holiday) for r in add_holiday_flag(df, holidays=table).collect())
    assert joined[dt.date(2000, 4, 21)] and not joined[dt.date(2019, 4, 19)]


def test_decompose_period_3(spark):
    out = seasonal_decompose(series_df(spark, SERIES), "price", 3)
    want = [None, 10, 20, 23.333333, 43.333333, 36.666667, 43.333333, 36.666667, 53.333333, None]
    assert approx(col(out, "trend"), want)
    seasonal = col(out, "seasonal")
    assert approx(seasonal[:3], [-2.222222, 4.444444, -2.222222])
    parts = out.select((F.col("trend") + F.col("seasonal") + F.col("resid") - F.col("observed")).alias("d"))
    assert all(r.d is None or abs(r.d) < 1e-9 for r in parts.collect())


def ols_tau(y, p):
    """t-statistic of the lagged level in dy ~ 1 + y[t-1] + p lagged diffs."""
    import pandas as pd

    s = pd.Series(y)
    d = s.diff()
    frame = pd.DataFrame({"dy": d, "lvl": s.shift(1)})
    for j in range(1, p + 1):
        frame[f"l{j}"] = d.shift(j)
    frame = frame.dropna()
    x = np.column_stack([np.ones(len(frame)), frame.drop(columns="dy").to_numpy()])
    beta, *_ = np.linalg.lstsq(x, frame["dy"].to_numpy(), rcond=None)
    resid = frame["dy"].to_numpy() - x @ beta
    sigma2 = resid @ resid / (len(frame) - x.shape[1])
    cov = sigma2 * np.linalg.inv(x.T @ x)
    return beta[1] / np.sqrt(cov[1, 1]), len(frame)
