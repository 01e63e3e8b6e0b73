"""Data-quality profiling and descriptive statistics.

Every profile is one or two aggregates over the table: per-column counts are
computed in a single pass whatever the number of columns, and grouped
statistics are joined back only as small per-group tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisa.operators.relational import attach_groups, q, with_scalars

DESCRIBE_PERCENTILES = (0.10, 0.25, 0.50, 0.75, 0.90, 0.95)


def value_counts(df: DataFrame, col: str, name: str = "n_rows") -> DataFrame:
    """Rows per non-null value, most frequent first, ties by value."""
    return (
        df.where(q(col).isNotNull())
        .groupBy(q(col).alias(col))
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), q(col).asc())
    )


def value_shares(df: DataFrame, col: str, name: str = "n_rows", share: str = "share") -> DataFrame:
    """Rows per non-null value and their share of the non-null rows.

    The share is taken over the aggregated table (one row per distinct value),
    never over the raw rows."""
    counts = df.where(q(col).isNotNull()).groupBy(q(col).alias(col)).agg(F.count(F.lit(1)).alias(name))
    # The total is a scalar subquery over the per-value counts (partial sums
    # per task, then one value), so a high-cardinality column never funnels
    # into one task.
    total = counts.agg(F.sum(name)).scalar()
    return counts.withColumn(share, F.col(name) / total)


def repeated_keys(df: DataFrame, key: str, name: str = "n_rows") -> DataFrame:
    """Non-null key values carried by more than one row, with their row counts."""
    return (
        df.where(q(key).isNotNull())
        .groupBy(q(key).alias(key))
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )


def duplicate_row_report(df: DataFrame, cols: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """The ``k`` most repeated whole rows (compared on ``cols``, nulls equal),
    with ``n_duplicates`` > 1; ties by the compared columns, nulls first."""
    cols = list(cols or df.columns)
    groups = df.groupBy(*[q(c).alias(c) for c in cols]).agg(F.count(F.lit(1)).alias("n_duplicates"))
    return (
        groups.where(F.col("n_duplicates") > 1)
        .orderBy(F.col("n_duplicates").desc(), *[q(c).asc_nulls_first() for c in cols])
        .limit(k)
    )


def distinct_values(df: DataFrame, col: str, sort: bool = True, drop_null: bool = True) -> DataFrame:
    """Distinct values of a column, optionally without null and sorted."""
    out = df.select(q(col).alias(col))
    if drop_null:
        out = out.where(q(col).isNotNull())
    out = out.distinct()
    return out.orderBy(q(col).asc_nulls_first()) if sort else out


def _null_count_row(df: DataFrame) -> DataFrame:
    aggs = [F.count_if(q(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    return df.agg(F.count(F.lit(1)).alias("__total"), *aggs)


def _unpivot_counts(row: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"))
            for i, c in enumerate(columns)
        ]
    )
    return row.select("__total", F.explode(pairs).alias("p")).select("__total", "p.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, one pass: ``(column_name, n_null)``."""
    out = _unpivot_counts(_null_count_row(df), df.columns)
    return out.select("column_name", F.col("n").alias("n_null"))


def missing_summary(df: DataFrame) -> DataFrame:
    """Per column: ``missing``, ``total`` and ``percent`` (0 to 100), most
    missing first, ties in table order."""
    out = _unpivot_counts(_null_count_row(df), df.columns)
    return out.select(
        "column_name",
        F.col("n").alias("missing"),
        F.col("__total").alias("total"),
        F.try_divide(F.col("n") * 100.0, F.col("__total")).alias("percent"),
        "position",
    ).orderBy(F.col("missing").desc(), "position").drop("position")


def nullity_patterns(df: DataFrame, id_col: str) -> DataFrame:
    """One row per missing-value pattern: a string with '1' per null column in
    table order, its row count and the smallest and largest id."""
    pattern = F.concat(*[F.when(q(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in df.columns])
    return df.groupBy(pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(q(id_col)).alias("first_id"),
        F.max(q(id_col)).alias("last_id"),
    )


def table_info(df: DataFrame) -> DataFrame:
    """Column inventory: position, name, Spark SQL type, non-null count and
    the row count, from the schema and one aggregate."""
    fields = df.schema.fields
    row = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count(q(f.name)).alias(f"n{i}") for i, f in enumerate(fields)],
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return row.select(F.explode(pairs).alias("p"), F.col("__total").alias("n_rows")).select(
        "p.position", "p.column_name", "p.data_type", "p.non_null", "n_rows"
    )


def join_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str) -> DataFrame:
    """Join two per-group tables on ``by``, a null key matching a null key."""
    if not by:
        return with_scalars(left, right)
    keyed = right.select(*[F.col(b).alias(f"__k_{b}") for b in by], *[c for c in right.columns if c not in by])
    cond = [left[b].eqNullSafe(keyed[f"__k_{b}"]) for b in by]
    return left.join(keyed, cond, how).drop(*[f"__k_{b}" for b in by])


def describe(
    df: DataFrame, col: str, by: Sequence[str] = (), percentiles: Sequence[float] = DESCRIBE_PERCENTILES,
    approx: bool = False,
    small_groups: bool = False,
) -> DataFrame:
    """Count, mean, sample deviation, extremes and linearly interpolated
    percentiles (value at ``q * (n - 1)``) of a column, per ``by`` group.

    The exact percentiles come from :func:`exact_quantiles` (bounded memory
    per task); ``approx=True`` returns the sketch values themselves.
    ``small_groups=True`` is for groups bounded by construction, such as a
    daily series: one aggregate keeps each group's values and needs no
    second pass."""
    by = list(by)
    x = q(col)
    moments = [
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    ]
    if approx:
        agg = df.groupBy(*by).agg(*moments, F.percentile_approx(x, list(percentiles), 10000).alias("__p"))
    elif small_groups:
        agg = df.groupBy(*by).agg(*moments, F.percentile(x, F.array(*[F.lit(p) for p in percentiles])).alias("__p"))
    else:
        base = df.groupBy(*by).agg(*moments)
        quantiles = exact_quantiles(df, col, percentiles, by).select(*by, F.col("__q").alias("__p"))
        agg = join_groups(base, quantiles, by, "left")
    names = [f"p{int(round(p * 100))}" for p in percentiles]
    return agg.select(
        *by, "n", "mean", "std", "min",
        *[F.col("__p")[i].cast("double").alias(nm) for i, nm in enumerate(names)],
        "max",
    )


def group_modes(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per group and column, smallest on ties.

    Rows ``(*by, column_name, mode_value, n_mode)``; ``mode_value`` is null and
    ``n_mode`` 0 when the group holds no value.  Values are counted with a
    map-side combined aggregate, then the best per group is picked."""
    by = list(by)
    long = df.select(
        *[q(b).alias(b) for b in by],
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).cast("double").alias("v")) for c in cols])
        ).alias("__p"),
    ).select(*by, "__p.column_name", "__p.v")
    counts = long.groupBy(*by, "column_name", "v").agg(F.count(F.lit(1)).alias("__n"))
    counted = counts.withColumn("__n", F.when(F.col("v").isNull(), F.lit(0)).otherwise(F.col("__n")))
    best = counted.groupBy(*by, "column_name").agg(
        F.max_by(
            F.struct(F.col("v").alias("mode_value"), F.col("__n").alias("n_mode")),
            F.struct(F.col("__n"), F.when(F.col("v").isNull(), None).otherwise(-F.col("v"))),
        ).alias("__b")
    )
    return best.select(*by, "column_name", "__b.mode_value", F.col("__b.n_mode").cast("long").alias("n_mode"))


def column_mode(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Most frequent non-null value of ``col`` per group, the smallest on a tie.

    Rows ``(*by, mode, n_mode)``; works for any orderable type.  Values are
    counted with a map-side combined aggregate, then each group keeps the
    value with the largest count (smallest value first among equals)."""
    by = list(by)
    x = q(col)
    counts = df.where(x.isNotNull()).groupBy(*[q(b).alias(b) for b in by], x.alias("__v")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    pick = F.min_by(F.struct("__v", "__n"), F.struct(-F.col("__n"), F.col("__v")))
    best = counts.groupBy(*by).agg(pick.alias("__b"))
    return best.select(*by, F.col("__b.__v").alias("mode"), F.col("__b.__n").alias("n_mode"))


def _bounds(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    x = q(col)
    lo, hi = F.min(x), F.max(x)
    return df.groupBy(*by).agg(lo.alias("__lo"), hi.alias("__hi")).where(F.col("__lo").isNotNull())


def histogram(
    df: DataFrame, col: str, bins: int = 10, by: Sequence[str] = (), count_name: str = "n"
) -> DataFrame:
    """Equal-width histogram over ``[min, max]`` per group, empty bins included.

    Bin b (1..bins) covers ``[lo + (b-1)w, lo + bw)`` and the last bin also
    holds the maximum; a constant column spans value +- 0.5.  Rows
    ``(*by, bin, bin_lo, bin_hi, n)``; the bounds are a per-group table joined
    back, the counts one aggregate."""
    by = list(by)
    x = q(col)
    b = _bounds(df, col, by)
    b = b.select(
        *by,
        F.when(F.col("__lo") == F.col("__hi"), F.col("__lo") - 0.5).otherwise(F.col("__lo")).alias("__lo"),
        F.when(F.col("__lo") == F.col("__hi"), F.col("__hi") + 0.5).otherwise(F.col("__hi")).alias("__hi"),
    ).withColumn("__w", (F.col("__hi") - F.col("__lo")) / bins)
    vals = df.where(x.isNotNull()).select(*by, x.alias("__x"))
    binned = attach_groups(vals, b, by, "inner") if by else with_scalars(vals, b)
    idx = F.least(F.floor((F.col("__x") - F.col("__lo")) / F.col("__w")).cast("int") + 1, F.lit(bins))
    idx = F.greatest(idx, F.lit(1))
    counts = binned.groupBy(*by, idx.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    spine = b.select(*by, "__lo", "__w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = spine.join(counts, [*by, "bin"], "left")
    return out.select(
        *by,
        "bin",
        (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("bin_lo"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("bin_hi"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
    )


# Accuracy of the sketch that brackets each quantile's rank; a bracket holds
# about 6 / accuracy of its group's rows.
QUANTILE_SKETCH_ACCURACY = 100_000


def exact_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = (),
    accuracy: int = QUANTILE_SKETCH_ACCURACY,
) -> DataFrame:
    """Per group: ``n`` and ``__q``, the exact quantiles of ``col`` in the
    order of ``probs``, each linearly interpolated at rank ``p * (n - 1)``.

    Two aggregates, both combined map-side, so no task ever holds a whole
    group, however large:

    1. per group the row count, extremes and a bounded-memory sketch whose
       values at ``p -/+ 3 / accuracy`` bracket the two rows around the rank;
    2. per group and quantile, the rows below and above the bracket are
       counted (with the value nearest to it) and the rows inside it are
       counted per distinct value.

    The bracket holds a small share of the group, so running counts over it
    locate the exact order statistics; a rank just outside an edge (small
    groups, where the sketch is exact) takes the nearest value beyond it."""
    by = list(by)
    probs = [float(p) for p in probs]
    k = len(probs)
    margin = 3.0 / accuracy
    lo_p = [max(0.0, p - margin) for p in probs]
    hi_p = [min(1.0, p + margin) for p in probs]
    x = F.col("__x")
    vals = df.where(q(col).isNotNull()).select(*[q(b).alias(b) for b in by], q(col).cast("double").alias("__x"))
    stats = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min(x).alias("__min"),
        F.max(x).alias("__max"),
        F.percentile_approx(x, lo_p + hi_p, accuracy).alias("__s"),
    )
    brackets = stats.select(
        *by,
        "__n",
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("i"),
                    (F.col("__min") if lo_p[i] == 0.0 else F.col("__s")[i]).alias("a"),
                    (F.col("__max") if hi_p[i] == 1.0 else F.col("__s")[k + i]).alias("b"),
                )
                for i in range(k)
            ]
        ).alias("__br"),
    )
    joined = attach_groups(vals, brackets, by, "inner") if by else with_scalars(vals, brackets)
    # Per row and quantile: below the bracket (kind 0), inside it (kind 1, keyed
    # by value) or above it (kind 2).  Below and above collapse to one row
    # each, keeping the nearest value to the bracket for a rank at its edge.
    marks = F.transform(
        "__br",
        lambda r: F.struct(
            r["i"].alias("i"),
            F.when(x < r["a"], 0).when(x <= r["b"], 1).otherwise(2).alias("kind"),
            F.when((x >= r["a"]) & (x <= r["b"]), x).alias("v"),
        ),
    )
    counts = joined.select(*by, "__n", "__x", F.explode(marks).alias("__m")).groupBy(
        *by, "__n", F.col("__m.i").alias("__i"), F.col("__m.kind").alias("__kind"), F.col("__m.v").alias("__v")
    ).agg(F.count(F.lit(1)).alias("__c"), F.max(x).alias("__hi"), F.min(x).alias("__lo"))
    w = Window.partitionBy(*by, "__i").orderBy("__kind", "__v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ends = counts.withColumn("__end", F.sum("__c").over(w))
    h = F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("__i") + 1) * (F.col("__n") - 1)
    r0, r1 = F.floor(h), F.ceil(h)
    start = F.col("__end") - F.col("__c")
    kind = F.col("__kind")

    def at(r: Column) -> Column:
        return (
            F.when((kind == 1) & (start <= r) & (r < F.col("__end")), F.col("__v"))
            .when((kind == 0) & (r == F.col("__end") - 1), F.col("__hi"))
            .when((kind == 2) & (r == start), F.col("__lo"))
        )

    picked = ends.groupBy(*by, "__n", "__i").agg(
        F.max(at(r0)).alias("__v0"), F.max(at(r1)).alias("__v1"), F.first(h).alias("__h")
    )
    value = F.col("__v0") + (F.col("__h") - F.floor(F.col("__h"))) * (F.col("__v1") - F.col("__v0"))
    return picked.groupBy(*by, F.col("__n").alias("n")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("__i"), value.alias("q")))).alias("__q")
    ).select(*by, "n", F.transform("__q", lambda e: e["q"]).alias("__q"))


def quartile_fences(df: DataFrame, col: str, by: Sequence[str] = (), whisker: float = 1.5) -> DataFrame:
    """Per group: n, q1, median, q3 (linear interpolation), iqr and the
    ``whisker * iqr`` fences, from the exact quantiles."""
    stats = exact_quantiles(df, col, (0.25, 0.5, 0.75), by)
    return stats.select(
        *by,
        "n",
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
    ).withColumns(
        {
            "iqr": F.col("q3") - F.col("q1"),
        }
    ).withColumns(
        {
            "lower_fence": F.col("q1") - whisker * F.col("iqr"),
            "upper_fence": F.col("q3") + whisker * F.col("iqr"),
        }
    )


def boxplot_stats(df: DataFrame, col: str, by: Sequence[str] = (), whisker: float = 1.5) -> DataFrame:
    """Box-plot statistics per group: quartiles, whiskers at the furthest
    values inside the fences, and the number of values beyond them."""
    by = list(by)
    x = q(col)
    fences = quartile_fences(df, col, by, whisker)
    vals = df.where(x.isNotNull()).select(*by, x.alias("__x"))
    bounds = fences.select(*by, "lower_fence", "upper_fence")
    joined = attach_groups(vals, bounds, by, "inner") if by else with_scalars(vals, bounds)
    inside = (F.col("__x") >= F.col("lower_fence")) & (F.col("__x") <= F.col("upper_fence"))
    ends = joined.groupBy(*by).agg(
        F.min(F.when(inside, F.col("__x"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("__x"))).alias("upper_whisker"),
        F.count_if(~inside).alias("n_outliers"),
    )
    out = fences.join(ends, by, "inner") if by else with_scalars(fences, ends)
    return out.select(
        *by, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )
