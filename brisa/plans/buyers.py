"""Jobs over the customer (buyers) table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brisa.operators import profile
from brisa.operators.dedup import keep_first, keep_latest, later_duplicates
from brisa.session import fresh_path
from brisa.sources.delimited import through_file
from brisa.sources.tables import BUYERS, read_table

FILE_ORDER = ["source_file", "sheet_row"]
VERSION_ORDER = ["updated_at", "source_file", "sheet_row"]
RECORD_COLUMNS = ["customer_id", "segment", "balance", "state", "signup_at", "updated_at"]


def dedup_buyers_export(spark: SparkSession, folder: str) -> DataFrame:
    """First row per customer_id (null is one value) in file order, saved as
    comma-separated text with a header."""
    customers = keep_first(read_table(spark, folder, BUYERS), "customer_id", FILE_ORDER)
    return through_file(customers, fresh_path(spark, "customers"))


def later_duplicate_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the keep-first de-duplication removes."""
    return later_duplicates(read_table(spark, folder, BUYERS), "customer_id", FILE_ORDER)


def duplicate_buyer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five most repeated customer records (position columns ignored)."""
    return profile.duplicate_row_report(read_table(spark, folder, BUYERS), RECORD_COLUMNS, 5)


def latest_versions(buyers: DataFrame) -> DataFrame:
    """Newest version per non-null customer_id (updated_at, then file order)."""
    return keep_latest(buyers, "customer_id", VERSION_ORDER)


def buyer_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Latest customer record per id, merged into a versioned customer table
    under the work folder; the merged table is returned."""
    from brisa.operators.merge import VersionedTable

    table = VersionedTable(spark, fresh_path(spark, "customers"))
    table.merge_latest(read_table(spark, folder, BUYERS), "customer_id", VERSION_ORDER)
    return table.read()
