"""Daily resampling, moving averages, lags and classical decomposition.

A series is the rows of ``(*by, day, value)``; ``by`` names the series keys and
may be empty for one series.  Windows are partitioned by ``by``, so many series
run in parallel; a single series runs in one task, which is fine because it is
applied after daily aggregation (one row per day, bounded by the date span).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sizes(sizes: int | Sequence[int]) -> list[int]:
    return [sizes] if isinstance(sizes, int) else list(sizes)


def series_window(by: Sequence[str], order_col: str) -> Window:
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return w.orderBy(order_col)


def resample_daily(
    df: DataFrame,
    ts_col: str,
    value_col: str,
    by: Sequence[str] = (),
    out_col: str | None = None,
    day_col: str = "day",
) -> DataFrame:
    """Daily sums from each series' first to last date, empty days as 0.

    Rows with no timestamp (or a null series key) are dropped; a day whose
    values are all null sums to 0.  The raw rows are aggregated first (partial
    aggregation before the shuffle), so only one row per series and day moves;
    the date spine is generated from each series' min and max date.
    """
    out_col = out_col or value_col
    by = list(by)
    keep = F.col(ts_col).isNotNull()
    for b in by:
        keep = keep & F.col(b).isNotNull()
    daily = (
        df.where(keep)
        .groupBy(*by, F.to_date(F.col(ts_col)).alias(day_col))
        .agg(F.sum(value_col).alias(out_col))
    )
    return fill_missing_days(daily, out_col, by, day_col)


def fill_missing_days(
    daily: DataFrame, value_col: str, by: Sequence[str] = (), day_col: str = "day", fill: float = 0.0
) -> DataFrame:
    """Insert the days missing between each series' consecutive dates with ``fill``.

    Each daily row looks at the next date of its series and emits itself plus
    the empty days before it, so the spine needs no second pass over the input
    and the output stays partitioned and sorted by ``(by, day)`` for the
    feature windows that follow.
    """
    by = list(by)
    w = series_window(by, day_col)
    nxt = F.lead(F.col(day_col)).over(w)
    stepped = daily.select(
        *by,
        F.col(day_col).alias("__d"),
        F.col(value_col).alias("__v"),
        F.coalesce(F.date_sub(nxt, 1), F.col(day_col)).alias("__last"),
    )
    return stepped.select(
        *by,
        F.posexplode(F.sequence("__d", "__last")).alias("__pos", day_col),
        "__v",
    ).select(
        *by,
        day_col,
        F.when(F.col("__pos") == 0, F.coalesce(F.col("__v"), F.lit(fill)))
        .otherwise(F.lit(fill))
        .cast("double")
        .alias(value_col),
    )


def moving_average_columns(
    value_col: str,
    sizes: int | Sequence[int],
    by: Sequence[str] = (),
    order_col: str = "day",
    include_current: bool = True,
) -> dict[str, Column]:
    """``{value}_rm_{k}``: mean of this row and the previous k-1 rows, null
    unless all k values are present (``include_current=False`` shifts the frame
    back one row so the feature does not contain the current value)."""
    out = {}
    base = series_window(by, order_col)
    for k in _sizes(sizes):
        end = 0 if include_current else -1
        w = base.rowsBetween(end - k + 1, end)
        v = F.col(value_col)
        out[f"{value_col}_rm_{k}"] = F.when(F.count(v).over(w) == k, F.avg(v).over(w))
    return out


def lag_columns(
    value_col: str, lags: int | Sequence[int], by: Sequence[str] = (), order_col: str = "day"
) -> dict[str, Column]:
    """``{value}_lag_{k}``: the value k rows earlier in the series, null at the start."""
    w = series_window(by, order_col)
    return {f"{value_col}_lag_{k}": F.lag(F.col(value_col), k).over(w) for k in _sizes(lags)}


def moving_average(
    df: DataFrame,
    value_col: str,
    sizes: int | Sequence[int],
    by: Sequence[str] = (),
    order_col: str = "day",
    include_current: bool = True,
) -> DataFrame:
    return df.withColumns(moving_average_columns(value_col, sizes, by, order_col, include_current))


def lag_features(
    df: DataFrame, value_col: str, lags: int | Sequence[int], by: Sequence[str] = (), order_col: str = "day"
) -> DataFrame:
    return df.withColumns(lag_columns(value_col, lags, by, order_col))


def window_features(
    df: DataFrame,
    value_col: str,
    sizes: Sequence[int] = (2, 3, 5, 7),
    lags: Sequence[int] = (2, 3, 5, 7),
    by: Sequence[str] = (),
    order_col: str = "day",
) -> DataFrame:
    """Moving averages and lags added in one projection, so they share one
    window operator and one exchange."""
    cols = moving_average_columns(value_col, sizes, by, order_col)
    cols.update(lag_columns(value_col, lags, by, order_col))
    return df.withColumns(cols)


def seasonal_decompose(
    df: DataFrame,
    value_col: str,
    period: int,
    by: Sequence[str] = (),
    order_col: str = "day",
) -> DataFrame:
    """Classical additive decomposition: ``observed = trend + seasonal + resid``.

    trend: centred moving mean of ``period`` points (odd period), or of
    ``period + 1`` points with half weight on both ends (even period); null
    where the frame is incomplete.  seasonal: mean of ``observed - trend`` per
    phase (position mod period), shifted so the phase means sum to zero.
    """
    by = list(by)
    w = series_window(by, order_col)
    half = period // 2
    y = F.col(value_col)
    if period % 2 == 1:
        frame = w.rowsBetween(-half, half)
        trend = F.when(F.count(y).over(frame) == period, F.avg(y).over(frame))
    else:
        frame = w.rowsBetween(-half, half)
        inner = w.rowsBetween(-half + 1, half - 1)
        ends = F.lag(y, half).over(w) + F.lead(y, half).over(w)
        inner_sum = F.sum(y).over(inner) if half > 1 else F.lit(0.0)
        full = F.count(y).over(frame) == period + 1
        trend = F.when(full, (inner_sum + ends / 2) / period)
        if half == 1:
            trend = F.when(full, (y + ends / 2) / period)
    staged = df.withColumns(
        {
            "observed": y,
            "trend": trend,
            "__phase": (F.row_number().over(w) - 1) % period,
        }
    )
    phase_means = staged.groupBy(*by, "__phase").agg(
        F.avg(F.col("observed") - F.col("trend")).alias("__pm")
    )
    centre = Window.partitionBy(*by) if by else Window.partitionBy()
    seasonal = phase_means.withColumn("seasonal", F.col("__pm") - F.avg("__pm").over(centre)).drop("__pm")
    out = staged.join(seasonal, [*by, "__phase"], "left")
    return out.withColumn("resid", F.col("observed") - F.col("trend") - F.col("seasonal")).drop("__phase")
