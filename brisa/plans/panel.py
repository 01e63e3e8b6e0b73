"""The monthly management panel of the shop's sales, and a watch over daily revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.functions.names import with_one_spelling
from brisa.functions.text import first_token, replace_values
from brisa.operators.relational import with_scalars
from brisa.plans.sales import FILE_ORDER, first_customer_rows
from brisa.sources.tables import BUYERS, PURCHASES, read_table, written

DIMENSIONS = ("brand", "channel", "state", "department", "segment")


def panel_rows(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Dated purchase rows with the one spelling of every dimension's value."""
    rows = purchases.where(F.col("sold_at").isNotNull()).select(
        F.to_date(F.trunc("sold_at", "month")).alias("month"), "purchase_id", "customer_id", *FILE_ORDER, "price",
        (F.col("price_with_freight") - F.col("price")).alias("freight"), "brand", "channel", first_token("state").alias("state"), "department",
    )
    for name in ("brand", "channel", "state", "department"):
        rows = with_one_spelling(rows, name, name)
    rows = rows.withColumn("channel", replace_values("channel", {"MOBIL": "MOBILE"}))
    firsts = first_customer_rows(buyers.select("customer_id", "segment", *FILE_ORDER)).where(F.col("customer_id").isNotNull())
    return rows.join(with_one_spelling(firsts.select("customer_id", "segment"), "segment", "segment"), "customer_id", "left")


def entry(dimension: str, value: Column, **measures: Column) -> Column:
    return F.struct(F.lit(dimension).alias("dimension"), value.cast("string").alias("value"), *[m.alias(name) for name, m in measures.items()])


def different(rows: str, **measures: Column) -> Column:
    """An entry for the total, and one for every different value that an array of rows has
    in each dimension."""
    of = lambda d: F.transform(F.array_distinct(F.col(f"{rows}.{d}")), lambda value: entry(d, value, **measures))
    return F.concat(F.array(entry("total", F.lit(None), **measures)), *map(of, DIMENSIONS))


def panel_frame(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row per month, dimension and value, and per month in total.

    A row is moved once to its customer and once to its purchase, not once per dimension:
    what is distinct is counted from the different values that a customer or a purchase has
    in a month.  Copies of a row agree in all columns, so they meet at their purchase."""
    rows = panel_rows(purchases, buyers)
    by = ["month", "dimension", "value"]

    buying = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "month").agg(F.collect_set(F.struct(*DIMENSIONS)).alias("seen"))
    customers = buying.select("month", F.inline(different("seen", customers=F.lit(1)))).groupBy(by).agg(F.sum("customers").alias("customers"))

    once = rows.drop("customer_id").repartition("purchase_id").distinct()
    lines = once.groupBy("purchase_id", "month", *DIMENSIONS).agg(F.sum("price").alias("revenue"), F.sum("freight").alias("freight"))
    bought = lines.groupBy("purchase_id", "month").agg(F.collect_list(F.struct(*DIMENSIONS, "revenue", "freight")).alias("lines"))
    nothing = F.lit(None).cast("double")
    counted = different("lines", purchases=F.lit(1), revenue=nothing, freight=nothing)

    def amounts(line: Column) -> Column:
        measures = {"purchases": F.lit(0), "revenue": line.revenue, "freight": line.freight}
        return F.array(entry("total", F.lit(None), **measures), *[entry(d, line[d], **measures) for d in DIMENSIONS])

    sums = bought.select("month", F.inline(F.concat(counted, F.flatten(F.transform("lines", amounts))))).groupBy(by).agg(*[F.sum(c).alias(c) for c in ("purchases", "revenue", "freight")])

    panel = sums.unionByName(customers, allowMissingColumns=True).groupBy(by).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("purchases", "customers", "revenue", "freight")]
    )
    before = Window.partitionBy("dimension", "value").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return panel.withColumn("previous_revenue", F.when(follows, F.lag("revenue").over(before)))


def sales_panel_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The panel, saved as a table."""
    return written(panel_frame(read_table(spark, folder, PURCHASES), read_table(spark, folder, BUYERS)), "sales-panel")


def unusual_days(purchases: DataFrame, days: int = 56, limit: float = 3.5) -> DataFrame:
    """Each state's revenue per date against what was usual in the ``days`` dates before:
    the median of its logarithm, and the median distance from that.  Neither is moved by
    single odd days.  The first ``days`` dates have nothing to compare with and are left out.

    What is compared are daily sums, so a state is as many rows as there are dates."""
    state = F.upper(F.regexp_replace(first_token("state"), r"^\s+|\s+$", ""))
    rows = purchases.where(F.col("sold_at").isNotNull()).dropDuplicates(FILE_ORDER).select(state.alias("state"), F.to_date("sold_at").alias("day"), "price")
    daily = written(rows.where("state != ''").groupBy("state", "day").agg(F.sum("price").alias("revenue")), "state-revenue")
    span = daily.agg(F.min("day").alias("__first"), F.max("day").alias("__last"))
    dates = with_scalars(daily.select("state").distinct(), span).select("state", F.explode(F.sequence("__first", "__last")).alias("day"))
    filled = dates.join(daily, ["state", "day"], "left").withColumn("revenue", F.round(F.coalesce("revenue", F.lit(0.0)), 2))
    before = Window.partitionBy("state").orderBy("day").rowsBetween(-days, -1)
    x = F.log1p(F.greatest("revenue", F.lit(0.0)))

    def median(values: Column) -> Column:
        ordered = F.array_sort(values)
        return (F.get(ordered, F.lit((days - 1) // 2)) + F.get(ordered, F.lit(days // 2))) / 2

    known = filled.withColumn("x", x).withColumn("past", F.collect_list("x").over(before)).where(F.size("past") == days)
    usual = known.withColumn("usual", median(F.col("past")))
    spread = usual.withColumn("spread", median(F.transform("past", lambda p: F.abs(p - F.col("usual")))))
    score = F.when(F.col("spread") > 0, 0.6745 * (F.col("x") - F.col("usual")) / F.col("spread"))
    return spread.select(
        "state", "day", "revenue", F.expm1("usual").alias("expected"), score.alias("score"), F.coalesce(F.abs(score) > limit, F.lit(False)).alias("is_anomaly")
    )


def state_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return unusual_days(read_table(spark, folder, PURCHASES))
