"""Exact ranks over whole tables without gathering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brisa.operators.relational import q
from brisa.sources.tables import written


def rows_below(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct non-null value of ``col`` (within each ``by`` group): ``n_equal``
    rows that have it and ``n_below`` rows with a smaller one.

    Distinct values are dealt to ranges in order.  Each range adds up its own values,
    and the ranges' totals, a row each, say how many rows lie before a range.  Rows with
    a null ``by`` column are left out."""
    by = list(by)
    known = q(col).isNotNull()
    for b in by:
        known = known & q(b).isNotNull()
    counts = df.where(known).groupBy(*[q(b).alias(b) for b in by], q(col).alias(col)).agg(F.count(F.lit(1)).alias("n_equal"))
    ranged = written(counts.repartitionByRange(*by, col).withColumn("__range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*by, "__range").orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*by, "__range").agg(F.sum("n_equal").alias("__n"))
    totals = totals.select(*by, "__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    summed = ranged.withColumn("__inside", F.coalesce(F.sum("n_equal").over(inside), F.lit(0)))
    return summed.join(totals, [*by, "__range"]).select(*by, col, "n_equal", (F.col("__before") + F.col("__inside")).alias("n_below"))
