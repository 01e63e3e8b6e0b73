"""The forecast of trend and seasons on made-up series."""

import datetime as dt

import numpy as np

from brisa.operators.seasonal import forecast_series


def series(spark, days, seed=1, cut=None):
    random, day = np.random.default_rng(seed), np.arange(days)
    value = (1000 + day) * (1 + 0.3 * np.sin(2 * np.pi * day / 365.25)) * np.where(day % 7 == 6, 0.5, 1) * random.normal(1, 0.1, days)
    if cut:
        value[cut:] = 1.0
    return spark.createDataFrame([(dt.date(2020, 1, 1) + dt.timedelta(int(d)), float(v)) for d, v in zip(day, value)], "day date, price double")


def test_beats_the_mean_and_uses_no_later_days(spark):
    rows = forecast_series(series(spark, 1400)).collect()
    held = sorted((r for r in rows if r.part == "holdout"), key=lambda r: r.day)
    future = sorted((r for r in rows if r.part == "future"), key=lambda r: r.day)
    error = lambda name: np.mean([(r[name] - r.actual) ** 2 for r in held]) ** 0.5
    assert len(held) == len(future) == 60 and error("forecast") < 0.55 * error("baseline")
    assert future[0].day == held[-1].day + dt.timedelta(1) and all(r.actual is None and np.isfinite(r.forecast) for r in future)
    other = [r for r in forecast_series(series(spark, 1400, cut=1340)).collect() if r.part == "holdout"]
    assert sorted((r.day, r.forecast) for r in other) == [(r.day, r.forecast) for r in held]


def test_short_series(spark):
    assert forecast_series(series(spark, 119)).count() == 0
    assert forecast_series(series(spark, 120)).count() == 120
