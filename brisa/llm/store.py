"""Intermediate tables in the shared work folder, small fixed tables and bounded samples."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.session import fresh_path


#: Lets Spark delete a finished query's shuffle files at once.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Lets Spark filter a table of any size by the keys that a join will find, before it is moved.
RUNTIME_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
}


def saved(df: DataFrame, label: str, settings: dict[str, str] = {}) -> DataFrame:
    """Write a table once to the shared work folder and read it from there, so
    that later steps neither recompute it nor depend on the executors that did.
    What was shuffled to make it is deleted once it is written.  ``settings`` of the
    session hold while it is written."""
    spark = df.sparkSession
    path, settings = fresh_path(spark, label), {SHUFFLE_CLEANUP: "true"} | settings
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def fixed_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of a few rows that the code itself lists."""
    cells = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(cells))


def piece_of(text: Column, id: Column, chars: int) -> Column:
    """``chars`` characters of a text, or all if it has fewer, from a place that its id decides."""
    return F.substring(text, F.pmod(F.xxhash64(F.lit(19), id.cast("string")), F.greatest(F.length(text) - chars + 1, F.lit(1))).cast("int") + 1, F.lit(chars))


def thinned(df: DataFrame, id: str, rows: int, label: str | None = None) -> DataFrame:
    """About ``rows`` rows to fit a model on, or about that many for each value of
    ``label``: those whose id hashes below a threshold.  The sample spreads over
    the whole table, is the same in every run, and its size does not grow with the
    table.  Rows without an id or a label are left out."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(17), F.col(id).cast("string")), 11) / F.lit(2.0**53)
    df = df.filter(F.col(id).isNotNull())
    if label is None:
        return df.filter(place < rows / max(1, df.count()))
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).count().collect()
    chosen = [(F.col(label) == F.lit(value)) & (place < rows / n) for value, n in counts]
    return df.filter(reduce(lambda a, b: a | b, chosen, F.lit(False)))
