"""Declared schemas of the raw tables, for reading text exports and workbooks."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

_TYPES = {
    "BIGINT": LongType(), "DOUBLE": DoubleType(), "STRING": StringType(),
    "TIMESTAMP_NTZ": TimestampNTZType(), "DATE": DateType(),
}


def _schema(ddl: str) -> StructType:
    """A flat schema from ``name TYPE, ...`` text (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

PURCHASE_SCHEMA = _schema(
    "purchase_id BIGINT, customer_id BIGINT, sold_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, "
    "channel STRING, brand STRING, department STRING, state STRING, price DOUBLE, "
    "price_with_freight DOUBLE, source_file STRING, sheet_row BIGINT"
)
BUYER_SCHEMA = _schema(
    "customer_id BIGINT, segment STRING, balance DOUBLE, state STRING, signup_at TIMESTAMP_NTZ, "
    "updated_at TIMESTAMP_NTZ, source_file STRING, sheet_row BIGINT"
)
LISTING_SCHEMA = _schema(
    "id BIGINT, host_id BIGINT, name STRING, neighbourhood STRING, room_type STRING, "
    "accommodates BIGINT, bathrooms DOUBLE, bedrooms DOUBLE, beds DOUBLE, price DOUBLE, "
    "minimum_nights BIGINT, latitude DOUBLE, longitude DOUBLE, scraped_at TIMESTAMP_NTZ"
)
REVIEW_SCHEMA = _schema(
    "id BIGINT, number_of_reviews BIGINT, review_scores_rating DOUBLE, last_review DATE, "
    "snapshot_at TIMESTAMP_NTZ"
)
FEED_LINE_SCHEMA = _schema("file_name STRING, line_no BIGINT, line STRING")
FEED_RECORD_SCHEMA = _schema(
    "file_name STRING, line_no BIGINT, id BIGINT, name STRING, neighbourhood STRING, "
    "room_type STRING, accommodates BIGINT, bathrooms DOUBLE, bedrooms DOUBLE, beds DOUBLE, "
    "price DOUBLE, scraped_at TIMESTAMP_NTZ"
)
