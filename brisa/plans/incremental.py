"""Incremental refresh of the daily revenue table.

The table keeps two versioned parts under one folder: per-day totals (sum of
price and row count, one small row per day) and the feature table built from
them.  A load of new purchase rows is aggregated per day and added to the
totals once (the load id is recorded with the version, so a rerun after a
stop never counts it twice); then only the days it touched, the days whose
moving windows and lags reach them, and new days are rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.calendar import add_calendar_parts, add_holiday_flag
from brisa.operators.merge import VersionedTable
from brisa.operators.timeseries import fill_missing_days, window_features
from brisa.plans.sales import DAILY_COLUMNS, FEATURE_SIZES
from brisa.session import fresh_path
from brisa.sources.tables import PURCHASES, read_table

REACH = max(FEATURE_SIZES)
CUTOFF = dt.datetime(2023, 7, 1)


def day_totals(purchases: DataFrame) -> DataFrame:
    """Per sale day: revenue (0 when all prices are null) and row count."""
    dated = purchases.where(F.col("sold_at").isNotNull())
    return dated.groupBy(F.to_date("sold_at").alias("day")).agg(
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"), F.count(F.lit(1)).alias("n_rows")
    )


def features_from_totals(totals: DataFrame) -> DataFrame:
    """The daily table (spine, windows, calendar, holidays) from day totals."""
    daily = fill_missing_days(totals.select("day", F.col("revenue").alias("price")), "price")
    feats = window_features(daily, "price", FEATURE_SIZES, FEATURE_SIZES)
    return add_holiday_flag(add_calendar_parts(feats)).select(*DAILY_COLUMNS)


class DailyTable:
    """The incrementally maintained daily revenue table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.totals = VersionedTable(spark, f"{path}/totals")
        self.features = VersionedTable(spark, f"{path}/daily")

    def build(self, purchases: DataFrame, load_id: str) -> None:
        """First build from a set of purchase rows."""
        if not self.totals.applied(load_id):
            self.totals.commit(day_totals(purchases), load_id)
        if not self.features.applied(load_id):
            self.features.commit(features_from_totals(self.totals.read()), load_id)

    def apply(self, new_rows: DataFrame, load_id: str) -> None:
        """Add a load of purchase rows (possibly for old days) and rewrite the
        affected days only."""
        inc = day_totals(new_rows)
        if not self.totals.applied(load_id):
            merged = (
                self.totals.read()
                .unionByName(inc)
                .groupBy("day")
                .agg(F.sum("revenue").alias("revenue"), F.sum("n_rows").alias("n_rows"))
            )
            self.totals.commit(merged, load_id)
        if self.features.applied(load_id):
            return
        current = self.features.read()
        rebuilt = features_from_totals(self.totals.read())
        # Days that only now lie inside the range count as touched as well.
        fresh_days = rebuilt.select("day").join(current.select("day"), "day", "left_anti")
        affected = inc.select("day").unionByName(fresh_days).select(
            F.explode(F.sequence(F.col("day"), F.date_add("day", REACH))).alias("day")
        ).distinct()
        changed = rebuilt.join(affected, "day", "left_semi")
        kept = current.join(changed.select("day"), "day", "left_anti")
        self.features.commit(kept.unionByName(changed), load_id)

    def read(self) -> DataFrame:
        return self.features.read()


def daily_sales_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily table from rows loaded before the cut-off, then apply
    the rows loaded at or after it as an increment; equals a full rebuild."""
    purchases = read_table(spark, folder, PURCHASES)
    cutoff = F.lit(CUTOFF).cast("timestamp_ntz")
    table = DailyTable(spark, fresh_path(spark, "daily-incremental"))
    table.build(purchases.where(F.col("loaded_at") < cutoff), "load-initial")
    table.apply(purchases.where(F.col("loaded_at") >= cutoff), f"load-{CUTOFF:%Y%m%d}")
    return table.read()
