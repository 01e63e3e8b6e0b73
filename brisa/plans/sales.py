"""Jobs over the purchase (sales) table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.calendar import add_calendar_parts, add_holiday_flag
from brisa.functions.numeric import difference
from brisa.functions.text import first_token, fixed_channel
from brisa.operators import profile, relational
from brisa.operators.dedup import keep_first
from brisa.operators.timeseries import resample_daily, window_features
from brisa.session import fresh_path
from brisa.sources.delimited import through_file
from brisa.sources.schemas import PURCHASE_SCHEMA
from brisa.sources.tables import BUYERS, PURCHASES, nan_to_null, read_table, table_path, written

FEATURE_SIZES = (2, 3, 5, 7)

DAILY_COLUMNS = [
    "day", "price",
    "price_rm_2", "price_rm_3", "price_rm_5", "price_rm_7",
    "price_lag_2", "price_lag_3", "price_lag_5", "price_lag_7",
    "day_of_month", "month", "day_of_week", "is_holiday",
]


def daily_revenue(purchases: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Daily revenue series: ``(*by, day, price)`` with empty days as 0."""
    return resample_daily(purchases, "sold_at", "price", by=by, out_col="price")


def daily_sales_frame(purchases: DataFrame) -> DataFrame:
    """Daily revenue with 2/3/5/7-day moving means and lags, calendar parts and
    the national holiday flag, one row per date from the first to the last sale."""
    daily = daily_revenue(purchases)
    feats = window_features(daily, "price", FEATURE_SIZES, FEATURE_SIZES)
    out = add_holiday_flag(add_calendar_parts(feats))
    return out.select(*DAILY_COLUMNS)


def daily_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast-ready daily revenue table of a data folder, saved as
    comma-separated text: day first, nulls empty.  It has one row per day, so it
    is one file."""
    purchases = nan_to_null(spark.read.schema(PURCHASE_SCHEMA).parquet(table_path(folder, PURCHASES)))
    daily = daily_sales_frame(purchases).orderBy("day")
    return through_file(daily, fresh_path(spark, "daily-sales"), first=["day"], single_file=True)


# ---------------------------------------------------------------------------
# Row-level clean-up and checks


PURCHASE_COLUMNS = [
    "purchase_id", "customer_id", "sold_at", "loaded_at", "channel", "brand", "department",
    "state", "price", "price_with_freight", "source_file", "sheet_row",
]
FILE_ORDER = ["source_file", "sheet_row"]
OTHER_DEPARTMENTS = "Outros"
RARE_SHARE = 0.04


def common_values(df: DataFrame, col: str, min_share: float = RARE_SHARE) -> DataFrame:
    """Values whose share of the non-null rows is strictly above ``min_share``.

    At most ``1 / min_share`` values can qualify, so the result is small by
    construction and safe to broadcast."""
    shares = profile.value_shares(df, col)
    return shares.where(F.col("share") > min_share).select(F.col(col).alias("__common"))


def collapse_rare(df: DataFrame, col: str, out: str, other: str = OTHER_DEPARTMENTS,
                  min_share: float = RARE_SHARE) -> DataFrame:
    """New column keeping values with share above ``min_share``; the rest,
    nulls included, become ``other``."""
    common = common_values(df, col, min_share)
    joined = df.join(F.broadcast(common), F.col(col) == F.col("__common"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__common"), F.lit(other))).drop("__common")


def enrich_frame(purchases: DataFrame) -> DataFrame:
    """Every purchase row plus state_code, freight, channel_fixed and
    department_group (rare departments collapsed to ``Outros``)."""
    base = purchases.withColumns(
        {
            "state_code": first_token("state"),
            "freight": difference("price_with_freight", "price"),
            "channel_fixed": fixed_channel("channel"),
        }
    )
    out = collapse_rare(base, "department", "department_group")
    return out.select(*PURCHASE_COLUMNS, "state_code", "freight", "channel_fixed", "department_group")


def enrich_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched purchases, saved as a table."""
    return written(enrich_frame(read_table(spark, folder, PURCHASES)), "enriched-purchases")


def purchase_checks() -> list[tuple[str, Column]]:
    """The named row checks a purchase must pass to feed the revenue series."""
    return [
        ("missing_sold_at", F.col("sold_at").isNull()),
        ("missing_price", F.col("price").isNull()),
        ("negative_price", F.col("price") < 0),
        ("freight_below_price", F.col("price_with_freight") < F.col("price")),
    ]


def failed_checks(purchases: DataFrame) -> DataFrame:
    """One row per (purchase row, failed check): purchase_id, source_file,
    sheet_row and check_name."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in purchase_checks()])
    flagged = purchases.select(
        "purchase_id", "source_file", "sheet_row",
        F.filter(names, lambda x: x.isNotNull()).alias("__failed"),
    )
    return flagged.select(
        "purchase_id", "source_file", "sheet_row", F.explode("__failed").alias("check_name")
    )


def passing_rows(purchases: DataFrame) -> DataFrame:
    """The purchase rows that pass every check, unchanged."""
    ok = F.lit(True)
    for _, cond in purchase_checks():
        ok = ok & ~F.coalesce(cond, F.lit(False))
    return purchases.where(ok)


def validate_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The failed checks; see :func:`checked_purchases`."""
    return checked_purchases(read_table(spark, folder, PURCHASES))[0]


def checked_purchases(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The failed checks, saved as a quarantine table, and the passing rows, saved unchanged."""
    return written(failed_checks(purchases), "quarantined-purchases"), written(passing_rows(purchases), "passed-purchases")


def purchase_group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and price statistics per (state_code, channel_fixed)."""
    p = read_table(spark, folder, PURCHASES)
    keyed = p.select(
        first_token("state").alias("state_code"), fixed_channel("channel").alias("channel_fixed"), "price"
    ).where(F.col("state_code").isNotNull() & F.col("channel_fixed").isNotNull())
    return keyed.groupBy("state_code", "channel_fixed").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("price").alias("n_priced"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def head_purchases(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first rows in file order (top-k: each partition keeps its first n)."""
    p = read_table(spark, folder, PURCHASES)
    return p.orderBy(*FILE_ORDER).limit(n)


def null_counts_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_counts(read_table(spark, folder, PURCHASES))


def table_info_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_info(read_table(spark, folder, PURCHASES))


def channel_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw channel value (case and spaces kept), most frequent first."""
    p = read_table(spark, folder, PURCHASES)
    return profile.value_counts(p, "channel", "n_rows").select("channel", "n_rows")


def department_shares(spark: SparkSession, folder: str) -> DataFrame:
    p = read_table(spark, folder, PURCHASES)
    return profile.value_shares(p, "department", "n_rows", "share")


def repeated_purchase_ids(spark: SparkSession, folder: str) -> DataFrame:
    return profile.repeated_keys(read_table(spark, folder, PURCHASES), "purchase_id", "n_rows")


# ---------------------------------------------------------------------------
# Purchases against the customer table

def unregistered_frame(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Purchases whose customer_id is in no buyer row (null matches null)."""
    return relational.anti_join(purchases, buyers, "customer_id", match_nulls=True)


def unregistered_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return unregistered_frame(read_table(spark, folder, PURCHASES), read_table(spark, folder, BUYERS))


def unregistered_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of purchase rows and revenue whose customer is not registered."""
    p = read_table(spark, folder, PURCHASES)
    keys = read_table(spark, folder, BUYERS).select(F.col("customer_id").alias("__k")).distinct()
    marked = p.join(keys.withColumn("__hit", F.lit(True)), p["customer_id"].eqNullSafe(F.col("__k")), "left")
    unreg = F.col("__hit").isNull()
    agg = marked.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(unreg).alias("n_unregistered"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(unreg, F.col("price"))), F.lit(0.0)).alias("unregistered_revenue"),
    )
    return agg.select(
        "n_rows",
        "n_unregistered",
        F.try_divide(F.col("n_unregistered") * 100.0, F.col("n_rows")).alias("pct_rows"),
        "revenue",
        "unregistered_revenue",
        F.when(F.col("revenue") != 0, F.col("unregistered_revenue") * 100.0 / F.col("revenue")).alias("pct_revenue"),
    )


def first_customer_rows(buyers: DataFrame) -> DataFrame:
    """The customer table reduced to the first row per customer_id in file order."""
    return keep_first(buyers, "customer_id", FILE_ORDER)


def purchases_with_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with its customer's segment, balance and state (left join,
    null id matching the null customer row)."""
    p = read_table(spark, folder, PURCHASES)
    c = first_customer_rows(read_table(spark, folder, BUYERS)).select(
        F.col("customer_id").alias("__cid"), "segment", "balance", F.col("state").alias("customer_state")
    )
    joined = p.join(c, p["customer_id"].eqNullSafe(F.col("__cid")), "left")
    return joined.select(
        "purchase_id", "customer_id", "sold_at", "channel", "department", "price", "source_file",
        "sheet_row", "segment", "balance", "customer_state",
    )


# ---------------------------------------------------------------------------
# Many series at once

def daily_sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table per corrected channel (one series per channel)."""
    p = read_table(spark, folder, PURCHASES).withColumn("channel_fixed", fixed_channel("channel"))
    by = ("channel_fixed",)
    daily = resample_daily(p, "sold_at", "price", by=by, out_col="price")
    feats = window_features(daily, "price", FEATURE_SIZES, FEATURE_SIZES, by=by)
    out = add_holiday_flag(feats.withColumn("day_of_week", F.weekday("day")))
    return out.select(
        "channel_fixed", "day", "price",
        *[f"price_rm_{k}" for k in FEATURE_SIZES], *[f"price_lag_{k}" for k in FEATURE_SIZES],
        "day_of_week", "is_holiday",
    )


def daily_sales_by_department_group(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table per department group, many series at once.

    Departments with more than 4% of the rows keep their name and the rest,
    null included, form ``Outros`` (the short list of common departments is
    broadcast).  Each group is one series over its own date span with the
    2/3/5/7-day moving means and lags, the weekday and the holiday flag.
    Raw rows are summed per group and day before the shuffle, so a group that
    holds most sales still sends one row per day."""
    p = collapse_rare(read_table(spark, folder, PURCHASES), "department", "department_group")
    by = ("department_group",)
    daily = resample_daily(p, "sold_at", "price", by=by, out_col="price")
    feats = window_features(daily, "price", FEATURE_SIZES, FEATURE_SIZES, by=by)
    out = add_holiday_flag(feats.withColumn("day_of_week", F.weekday("day")))
    return out.select(
        "department_group", "day", "price",
        *[f"price_rm_{k}" for k in FEATURE_SIZES], *[f"price_lag_{k}" for k in FEATURE_SIZES],
        "day_of_week", "is_holiday",
    )


def daily_sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per state code with the 7-day moving mean and lag."""
    p = read_table(spark, folder, PURCHASES).withColumn("state_code", first_token("state"))
    by = ("state_code",)
    daily = resample_daily(p, "sold_at", "price", by=by, out_col="price")
    return window_features(daily, "price", (7,), (7,), by=by).select(
        "state_code", "day", "price", "price_rm_7", "price_lag_7"
    )
