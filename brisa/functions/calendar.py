"""Calendar parts and the national holiday table.

Holidays are a small generated table (one row per holiday date) joined to the
distinct dates of a series, instead of a per-row library lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed-date Brazilian national public holidays as (month, day): New Year,
# Tiradentes, Labour Day, Independence, Our Lady Aparecida, All Souls,
# Republic Day, Christmas.
FIXED_HOLIDAYS = [(1, 1), (4, 21), (5, 1), (9, 7), (10, 12), (11, 2), (11, 15), (12, 25)]
# Black Consciousness Day (20 Nov) is a national holiday from this year on.
BLACK_CONSCIOUSNESS_FROM = 2024


def _easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday (anonymous Gregorian algorithm) as a date column."""
    a = year % 19
    b = F.floor(year / 100)
    c = year % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    ll = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * ll) / 451)
    month = F.floor((h + ll - 7 * m + 114) / 31)
    day = (h + ll - 7 * m + 114) % 31 + 1
    return F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))


def holiday_table(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """National holidays between two years, one row per distinct date (``holiday``).

    Good Friday is two days before Easter Sunday; it can coincide with a fixed
    holiday (21 Apr 2000), so dates are de-duplicated."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("y"))
    return holidays_for_years(years)


def add_calendar_parts(df: DataFrame, day_col: str = "day") -> DataFrame:
    """Day of month, month and day of week (Monday = 0)."""
    d = F.col(day_col)
    return df.withColumns(
        {
            "day_of_month": F.dayofmonth(d),
            "month": F.month(d),
            "day_of_week": F.weekday(d),
        }
    )


def is_national_holiday(day: Column | str) -> Column:
    """True on a national holiday, as a pure column expression (no lookup)."""
    d = F.col(day) if isinstance(day, str) else day
    fixed = F.lit(False)
    for m, dd in FIXED_HOLIDAYS:
        fixed = fixed | ((F.month(d) == m) & (F.dayofmonth(d) == dd))
    good_friday = d == F.date_sub(_easter_sunday(F.year(d)), 2)
    black = (F.year(d) >= BLACK_CONSCIOUSNESS_FROM) & (F.month(d) == 11) & (F.dayofmonth(d) == 20)
    return F.when(d.isNull(), F.lit(None).cast("boolean")).otherwise(fixed | good_friday | black)


def add_holiday_flag(
    df: DataFrame, day_col: str = "day", holidays: DataFrame | None = None, name: str = "is_holiday"
) -> DataFrame:
    """Flag dates that are holidays.

    By default the national calendar is evaluated as an expression on each
    date, which stays inside generated code and needs no join.  A caller's own
    holiday table (a ``holiday`` date column, e.g. regional holidays) is
    de-duplicated and joined instead.
    """
    if holidays is None:
        return df.withColumn(name, is_national_holiday(day_col))
    marks = holidays.select(F.col("holiday").alias("__holiday")).distinct()
    out = df.join(marks, F.col(day_col) == F.col("__holiday"), "left")
    return out.withColumn(name, F.col("__holiday").isNotNull()).drop("__holiday")


def holidays_for_years(years: DataFrame) -> DataFrame:
    """Holiday dates for the years in column ``y`` of ``years``."""
    fixed = [F.make_date(F.col("y"), F.lit(m), F.lit(d)) for m, d in FIXED_HOLIDAYS]
    days = fixed + [
        F.date_sub(_easter_sunday(F.col("y")), 2),
        F.when(
            F.col("y") >= BLACK_CONSCIOUSNESS_FROM, F.make_date(F.col("y"), F.lit(11), F.lit(20))
        ),
    ]
    return (
        years.select(F.explode(F.array(*days)).alias("holiday"))
        .where(F.col("holiday").isNotNull())
        .distinct()
    )
