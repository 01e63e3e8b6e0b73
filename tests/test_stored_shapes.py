"""Streams over tables stored as one file or as part files, and series that do not vary."""

import numpy as np
import pytest
from brisa.plans.incremental import DailyTable, features_from_totals, day_totals
from brisa.session import fresh_path
from brisa.sources.tables import PURCHASES, read_table
from brisa.streaming import purchases as streams


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def folder_table(spark, tiny_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("parts")
    read_table(spark, tiny_dir, PURCHASES).repartition(3).write.parquet(f"{folder}/purchases.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [streams.stream_channel_counts, streams.stream_late_purchases, streams.stream_purchase_dedup])
def test_streams_read_whole_tables(spark, tiny_dir, folder_table, job):
    assert rows(job(spark, tiny_dir)) == rows(job(spark, folder_table))


def test_dedup_keeps_every_distinct_row(spark, tiny_dir, folder_table):
    assert streams.stream_purchase_dedup(spark, folder_table).count() == read_table(spark, tiny_dir, PURCHASES).distinct().count()


def test_lateness_ignores_the_time_zone(spark):
    df = spark.sql("SELECT timestamp_ntz'2018-11-03 12:00:00' AS sold_at, timestamp_ntz'2018-11-12 12:00:00' AS loaded_at")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert streams.late_rows(df).first().lateness_hours == 216.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_refresh_with_rows_before_the_range(spark):
    sale = "SELECT timestamp_ntz'{} 10:00:00' AS sold_at, {} AS price"
    first = spark.sql(" UNION ALL ".join(sale.format(f"2020-02-{d:02d}", f"{d}.0D") for d in range(1, 20)))
    late = spark.sql(sale.format("2020-01-10", "5.0D"))
    table = DailyTable(spark, fresh_path(spark, "refresh-test"))
    table.build(first, "a")
    table.apply(late, "b")
    assert rows(table.read()) == rows(features_from_totals(day_totals(first.union(late))))
