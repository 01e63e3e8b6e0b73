"""Jobs about the shop's customers: scores for campaigns, and how cohorts come back."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.operators.ranks import rows_below
from brisa.operators.relational import attach_groups
from brisa.plans.sales import FILE_ORDER
from brisa.sources.tables import BUYERS, PURCHASES, read_table, written


def customer_purchases(purchases: DataFrame) -> DataFrame:
    """Dated purchase rows of known customers, each workbook row once."""
    known = purchases.where(F.col("customer_id").isNotNull() & F.col("sold_at").isNotNull())
    return known.dropDuplicates(FILE_ORDER)


def rfm_frame(purchases: DataFrame) -> DataFrame:
    """Per customer: the last day, frequency and value of their purchases, and a score
    from 1 to 5 for each, by the share of customers who are strictly worse."""
    customers = customer_purchases(purchases).groupBy("customer_id").agg(
        F.max(F.to_date("sold_at")).alias("last_day"),
        F.count_distinct("purchase_id").alias("frequency"),
        F.round(F.coalesce(F.sum("price"), F.lit(0.0)), 2).alias("monetary"),
    )
    customers = written(customers, "customers")
    totals = customers.agg(F.count(F.lit(1)).alias("n"), F.max("last_day").alias("latest"))
    n, latest = (totals.select(c).scalar() for c in totals.columns)
    scored = customers
    for measure, score in (("last_day", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        worse = rows_below(customers, measure).select(measure, "n_below")
        scored = scored.join(worse, measure).withColumn(score, (F.floor(5 * F.col("n_below") / n) + 1).cast("int")).drop("n_below")
    return scored.select(
        "customer_id", "last_day", F.date_diff(latest, "last_day").alias("recency_days"), "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_frame(read_table(spark, folder, PURCHASES))


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def retention_frame(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many of that cohort buy, and for
    how much, months without a purchase included.

    Purchases are added up per customer and month first, so a customer with very many of
    them is a few dozen rows afterwards."""
    month = F.trunc("sold_at", "month").alias("month")
    monthly = customer_purchases(purchases).groupBy("customer_id", month).agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = month_number(F.col("month")) - month_number(F.col("cohort_month"))
    active = monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"), F.max("month").alias("month")
    )
    active = written(active, "cohorts")
    last = active.agg(F.max("month")).scalar()
    sizes = active.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    grid = sizes.withColumn("months_since", F.explode(F.sequence(F.lit(0), month_number(last) - month_number(F.col("cohort_month")))))
    found = grid.join(active.drop("month"), ["cohort_month", "months_since"], "left").fillna(0, ["active_customers", "revenue"])
    return found.select(
        "cohort_month", "months_since", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue"
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention_frame(read_table(spark, folder, PURCHASES))


def segment_periods(buyers: DataFrame) -> DataFrame:
    """When each customer was in which segment: ``customer_id, segment, since, until,
    segment_now``, with ``until`` exclusive and null for the last period.

    A version of the customer record holds from its ``updated_at`` to the next version's,
    and the first one also before that.  Versions that leave the segment as it was make
    no period of their own."""
    start = F.lit("0001-01-01").cast("timestamp_ntz")
    versions = Window.partitionBy("customer_id").orderBy("updated_at", *FILE_ORDER)
    known = buyers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "segment", "updated_at", *FILE_ORDER, (F.row_number().over(versions) == 1).alias("first"),
        F.col("segment").eqNullSafe(F.lag("segment").over(versions)).alias("same"),
    )
    since = F.coalesce("updated_at", start)
    changes = known.where(F.col("first") | ~F.col("same")).select(
        "customer_id", "segment", "first", since.alias("since"), F.lead(since).over(versions).alias("until"),
        F.last("segment").over(versions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("segment_now"),
    )
    before = F.when(F.col("first"), start).otherwise(F.col("since"))
    periods = F.array(F.struct(before.alias("since"), F.col("since").alias("until")), F.struct("since", "until"))
    split = changes.select("customer_id", "segment", "segment_now", F.explode(periods).alias("p"))
    return split.select("customer_id", "segment", "p.since", "p.until", "segment_now").where("until IS NULL OR since < until")


def segment_history(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Sales and revenue per month and segment, by the customers' segment at the sale
    and by their segment now.  Both add up to the same in every month."""
    rows = purchases.where(F.col("sold_at").isNotNull()).dropDuplicates(FILE_ORDER).select("customer_id", "sold_at", "price")
    then = segment_periods(buyers).withColumnRenamed("customer_id", "__customer")
    holds = (F.col("sold_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("sold_at") < F.col("until")))
    month = F.to_date(F.trunc("sold_at", "month")).alias("month")
    counts = rows.join(then, (F.col("customer_id") == F.col("__customer")) & holds, "left").groupBy(month, "segment", "segment_now").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("r")
    )
    none, free = F.lit(0).cast("long"), F.lit(0.0)
    view = lambda segment, *measures: F.struct(
        F.col(segment).alias("segment"), *[m.alias(c) for m, c in zip(measures, ("sales_then", "revenue_then", "sales_now", "revenue_now"))]
    )
    n, r = F.col("n"), F.col("r")
    views = counts.select("month", F.inline(F.array(view("segment", n, r, none, free), view("segment_now", none, free, n, r))))
    return views.groupBy("month", "segment").agg(*[F.sum(c).alias(c) for c in ("sales_then", "revenue_then", "sales_now", "revenue_now")])


def segment_revenue_history(spark: SparkSession, folder: str) -> DataFrame:
    return segment_history(read_table(spark, folder, PURCHASES), read_table(spark, folder, BUYERS))


#: Days within which a customer is expected back.
RETURN_DAYS = 90
#: Earlier periods of that length that an estimate learns from: a year, so that every season counts.
PERIODS = 4
HABITS = ["recency", "frequency", "recent"]


def return_chances(purchases: DataFrame, prior: float = 20) -> DataFrame:
    """``run, customer_id, probability, bought``: the chance that a customer buys within
    ``RETURN_DAYS`` of a cut-off date.  Run ``future`` looks ahead from the last sale;
    ``holdout`` does the same one period earlier, where the outcome is known.

    Customers are classed by the time since their last purchase, by the days on which they
    bought at all and by those within the last period, all on logarithmic scales.  The chance
    is the share of customers of that class who came back in the periods before the cut-off,
    drawn towards the share of the wider class by ``prior`` customers.  Each customer is one
    row once their purchase days are counted, and the classes are few hundred."""
    schema = "run string, customer_id long, probability double, bought boolean"
    days = purchases.where(F.col("customer_id").isNotNull() & F.col("sold_at").isNotNull()).select("customer_id", F.to_date("sold_at").alias("day"))
    first, latest = days.agg(F.min("day"), F.max("day")).first()
    if latest is None or (latest - first).days + 1 < 3 * RETURN_DAYS:
        return purchases.sparkSession.createDataFrame([], schema)
    cuts = [latest - timedelta(days=RETURN_DAYS * k) for k in range(PERIODS + 3)]
    until = [F.col("day") <= F.lit(c) for c in cuts]
    counted = days.distinct().groupBy("customer_id").agg(
        *[F.max(F.when(u, F.col("day"))).alias(f"last{k}") for k, u in enumerate(until)],
        *[F.count_if(u).alias(f"days{k}") for k, u in enumerate(until)],
    )
    scale = lambda x: F.floor(2 * F.log2(1 + x)).cast("int")

    def state(k: int) -> Column:
        bought = F.lit(None).cast("boolean") if k == 0 else F.col(f"days{k - 1}") > F.col(f"days{k}")
        return F.struct(
            F.lit(k).alias("cut"), F.col(f"days{k}").alias("days"), bought.alias("bought"), scale(F.date_diff(F.lit(cuts[k]), f"last{k}") / 10).alias("recency"),
            scale(F.col(f"days{k}")).alias("frequency"), scale(F.col(f"days{k}") - F.col(f"days{k + 1}")).alias("recent"),
        )

    states = counted.select("customer_id", F.inline(F.array(*[state(k) for k in range(PERIODS + 2)]))).where("days > 0")
    states = written(states, "customer-states")
    sizes = states.groupBy("cut", *HABITS).agg(F.count(F.lit(1)).alias("n"), F.count_if("bought").alias("b"))
    classes = []
    for cut, run in enumerate(("future", "holdout")):
        # A period counts if customers could be watched for as long before it.
        learned = [k for k in range(cut + 1, cut + 1 + PERIODS) if k == cut + 1 or (cuts[k] - first).days + 1 >= RETURN_DAYS]
        used = F.col("cut").isin(learned)
        own = sizes.where(used | (F.col("cut") == cut)).groupBy(*HABITS).agg(
            *[F.coalesce(F.sum(F.when(used, F.col(c))), F.lit(0)).alias(c) for c in ("n", "b")]
        )
        classes.append(own.select(F.lit(cut).alias("cut"), F.lit(run).alias("run"), *HABITS, "n", "b"))
    rates = classes[0].union(classes[1])
    total = lambda c, keys: F.sum(c).over(Window.partitionBy("cut", *keys))
    rate = (total("b", []) + 0.5) / (total("n", []) + 1)
    for depth in range(1, len(HABITS) + 1):
        rate = (total("b", HABITS[:depth]) + prior * rate) / (total("n", HABITS[:depth]) + prior)
    rates = rates.select("cut", "run", *HABITS, rate.alias("probability"))
    return attach_groups(states.where("cut < 2"), rates, ["cut", *HABITS], "inner").select("run", "customer_id", "probability", "bought")


def customer_repurchase_90d(spark: SparkSession, folder: str) -> DataFrame:
    return return_chances(read_table(spark, folder, PURCHASES))
