"""A daily series' trend and seasons, fitted by least squares and carried on.

A series has one row per day, so a task holds one whole.  What the model may use is
chosen on the series itself: each way to model it forecasts earlier stretches from the days
before them, and the one with the smallest error is taken.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.session import ship_with_tasks

ship_with_tasks(__name__)

YEAR = 365.25
#: Days before the end of a series at which forecasts are tried out, in horizons.
TRIALS = (1, 2, 3, 4, 5, 6)


def season_columns(day: np.ndarray, trend: bool, waves: int) -> np.ndarray:
    """Weekday, yearly waves and, if wanted, the trend of days since 1970."""
    columns = [(day % 7 == d).astype(float) for d in range(7)]
    angle = 2 * np.pi * day / YEAR
    columns += [f(k * angle) for k in range(1, waves + 1) for f in (np.sin, np.cos)]
    return np.stack([*columns, (day - 15_000) / YEAR] if trend else columns, axis=1)


def carried_on(day: np.ndarray, value: np.ndarray, ahead: np.ndarray, trend: bool, waves: int, logs: bool, recent: bool) -> np.ndarray:
    """Forecast for the days ``ahead``.  ``logs`` lets trend and seasons multiply, and
    ``recent`` moves the forecast by what the last eight weeks were off."""
    known = season_columns(day, trend, waves)
    y = np.log1p(np.maximum(value, 0)) if logs else value
    weights = np.linalg.solve(known.T @ known + 1e-3 * np.eye(known.shape[1]), known.T @ y)
    fitted, out = known @ weights, season_columns(ahead, trend, waves) @ weights
    if logs:
        top = y.max() + 1
        fitted, out = np.expm1(np.minimum(fitted, top)), np.expm1(np.minimum(out, top))
        share = value.sum() / fitted.sum() if fitted.sum() > 0 else 1.0
        fitted, out = fitted * share, out * share
    return out + (value - fitted)[-56:].mean() if recent else out


def seasonal_forecast(day: np.ndarray, value: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Forecast by the model that did best on earlier stretches as long as ``ahead``."""
    ways = [dict(trend=t, waves=w, logs=l, recent=r) for t, w, l, r in product((False, True), (0, 2, 4), (False, True), (False, True))]
    horizon = len(ahead)
    cuts = [len(day) - k * horizon for k in TRIALS if len(day) - k * horizon >= horizon]
    error = np.zeros(len(ways))
    for cut in cuts:
        for i, way in enumerate(ways):
            # Waves need a year and a half to be told from a trend.
            off = carried_on(day[:cut], value[:cut], day[cut : cut + horizon], **way) - value[cut : cut + horizon]
            error[i] += np.inf if way["waves"] and cut < 1.5 * YEAR else (off**2).mean()
    if not np.isfinite(error).any():
        error = np.array([float(w["waves"] > 0) for w in ways])
    return carried_on(day, value, ahead, **ways[int(np.argmin(error))])


def forecast_series(series: DataFrame, horizon: int = 60) -> DataFrame:
    """``part, day, actual, baseline, forecast`` for one daily series (``day, price``):
    its last ``horizon`` days forecast from those before ('holdout'), and the days after it
    from all ('future').  ``baseline`` is the mean of the days a part was fitted to.  A
    series shorter than two horizons gives no rows."""

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        day, value = (pd.to_datetime(rows["day"]) - pd.Timestamp(0)).dt.days.to_numpy(), rows["price"].to_numpy(float)
        part, actual = rows["part"].iloc[0], np.full(horizon, np.nan)
        if len(day) < 2 * horizon:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in ("part", "day", "actual", "baseline", "forecast")})
        if part == "holdout":
            day, value, actual = day[:-horizon], value[:-horizon], value[-horizon:]
        ahead = day[-1] + 1 + np.arange(horizon)
        dates = (pd.Timestamp(0) + pd.to_timedelta(ahead, unit="D")).date
        return pd.DataFrame({"part": part, "day": dates, "actual": actual, "baseline": value.mean(), "forecast": seasonal_forecast(day, value, ahead)})

    parts = series.select("day", F.col("price").cast("double"), F.explode(F.array(F.lit("holdout"), F.lit("future"))).alias("part"))
    found = parts.groupBy("part").applyInPandas(forecast, "part string, day date, actual double, baseline double, forecast double")
    return found.withColumn("actual", F.nanvl("actual", F.lit(None).cast("double")))
