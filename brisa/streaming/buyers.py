"""Streaming merge of customer record versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brisa.operators.merge import VersionedTable
from brisa.sources.tables import BUYERS
from brisa.streaming.common import StreamPaths, run_until_caught_up, table_stream

VERSION_ORDER = ["updated_at", "source_file", "sheet_row"]


def merge_versions(table: VersionedTable):
    """foreachBatch writer keeping the latest version per customer id; an
    older version arriving later leaves the newer one in place, and a
    replayed batch id is skipped."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge_latest(batch, "customer_id", VERSION_ORDER, tag=f"batch-{batch_id}")

    return write


def run_buyer_upsert(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> DataFrame:
    table = VersionedTable(spark, paths.sink)
    q = (
        stream.writeStream.foreachBatch(merge_versions(table))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return table.read()


def stream_buyer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "buyer-upsert")
    return run_buyer_upsert(spark, table_stream(spark, folder, BUYERS), paths)
