"""Streaming jobs over purchase rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.text import fixed_channel
from brisa.operators.merge import VersionedTable
from brisa.sources.tables import BUYERS, PURCHASES, read_table
from brisa.streaming.common import StreamPaths, run_until_caught_up, table_stream

LATE_AFTER_DAYS = 3


def upsert_batch(table: VersionedTable, key: str):
    """foreachBatch writer: replace the rows of the keys present in the batch.

    The batch carries complete running values per key, so applying a batch
    twice (a replay after a restart) gives the same table; the batch id is
    recorded with the version and replays are skipped outright."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if table.applied(tag):
            return
        if table.exists():
            current = table.read()
            keep = current.join(batch.select(key), key, "left_anti")
            merged = keep.unionByName(batch)
        else:
            merged = batch
        table.commit(merged, tag)

    return write


def daily_revenue_stream(purchases: DataFrame) -> DataFrame:
    """Running revenue and row count per sale day.

    No row with a sale date is ever dropped as late, whatever the arrival
    order: the state is one small row per calendar day, bounded by the date
    range rather than by the number of rows."""
    dated = purchases.where(F.col("sold_at").isNotNull())
    return dated.groupBy(F.to_date("sold_at").alias("day")).agg(
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def run_daily_revenue(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> DataFrame:
    table = VersionedTable(spark, paths.sink)
    q = (
        daily_revenue_stream(stream)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch(table, "day"))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return table.read()


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "daily-revenue")
    return run_daily_revenue(spark, table_stream(spark, folder, PURCHASES), paths)


def late_rows(purchases: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows loaded after midnight starting the third day after the sale date,
    with the lateness in hours (stateless, so arrival order does not matter)."""
    cutoff = F.to_timestamp_ntz(F.date_format(F.date_add(F.to_date("sold_at"), after_days), "yyyy-MM-dd"))
    # The difference of two local times, whatever the session's time zone.
    seconds = (F.col("loaded_at") - F.col("sold_at")).cast("interval second").cast("decimal(20,6)").cast("double")
    return purchases.where(F.col("sold_at").isNotNull() & (F.col("loaded_at") > cutoff)).withColumn(
        "lateness_hours", seconds / F.lit(3600.0)
    )


def append_to_files(df: DataFrame, paths: StreamPaths) -> None:
    """Exactly-once parquet file sink: the sink's own log records committed
    batches, so a replay after a restart writes nothing twice."""
    q = (
        df.writeStream.format("parquet")
        .option("path", paths.sink)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)


def stream_late_purchases(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "late-purchases")
    append_to_files(late_rows(table_stream(spark, folder, PURCHASES)), paths)
    return spark.read.parquet(paths.sink)


def dedup_stream(purchases: DataFrame) -> DataFrame:
    """One row per distinct full row, in whatever order the files arrive.  Every
    distinct row is remembered, spread over the shuffle partitions: a watermark
    would forget them sooner, but also drop the rows of files that land late."""
    return purchases.dropDuplicates()


def stream_purchase_dedup(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "purchase-dedup")
    append_to_files(dedup_stream(table_stream(spark, folder, PURCHASES)), paths)
    return spark.read.parquet(paths.sink)


def channel_counts_stream(purchases: DataFrame) -> DataFrame:
    """Running row count per corrected channel (state: one row per channel)."""
    keyed = purchases.select(fixed_channel("channel").alias("channel")).where(F.col("channel").isNotNull())
    return keyed.groupBy("channel").agg(F.count(F.lit(1)).alias("n_rows"))


def stream_channel_counts(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "channel-counts")
    table = VersionedTable(spark, paths.sink)
    q = (
        channel_counts_stream(table_stream(spark, folder, PURCHASES))
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch(table, "channel"))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return table.read()


def unregistered_stream(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Stream-static anti join: purchases whose customer_id no buyer row has
    (a null id matches a null buyer id)."""
    keys = buyers.select(F.col("customer_id").alias("__k")).distinct()
    flagged = purchases.join(keys, purchases["customer_id"].eqNullSafe(F.col("__k")), "left_anti")
    return flagged.select("purchase_id", "customer_id", "sold_at", "price", "source_file", "sheet_row")


def stream_unregistered_purchases(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "unregistered")
    buyers = read_table(spark, folder, BUYERS)
    append_to_files(unregistered_stream(table_stream(spark, folder, PURCHASES), buyers), paths)
    return spark.read.parquet(paths.sink)
