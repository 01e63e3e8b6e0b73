"""Grouped aggregates by name: count, size, sum, mean, median and the rest.

``group_aggregate`` is the one general entry: a name, a list of names, a
callable, or a per-column mapping of those, applied per group of ``by``.  Rows
with a null key are dropped first, as grouping tools that key an index do.
Every aggregate here is decomposable or runs on Spark's partial aggregation:
counts, sums and moments combine map-side; ``nunique`` becomes Spark's
two-level distinct aggregate; the exact median is found from sketch-bracketed
ranks (``profile.exact_quantiles``), so no task holds a whole group
(``approx=True`` returns the sketch value instead).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.operators.profile import exact_quantiles, join_groups
from brisa.operators.relational import q

Agg = str | Callable[[Column], Column]

# Relative error of the median sketch when ``approx=True``.
MEDIAN_ACCURACY = 10_000


def _named(name: str, c: Column, approx: bool) -> Column:
    if name == "count":
        return F.count(c)
    if name == "size":
        return F.count(F.lit(1))
    if name == "sum":
        # A group whose values are all null sums to 0, not null.
        return F.coalesce(F.sum(c), F.lit(0))
    if name == "mean":
        return F.avg(c)
    if name == "median":
        return F.percentile_approx(c, 0.5, MEDIAN_ACCURACY)
    if name == "min":
        return F.min(c)
    if name == "max":
        return F.max(c)
    if name == "std":
        return F.stddev_samp(c)
    if name == "var":
        return F.var_samp(c)
    if name == "nunique":
        return F.count_distinct(c)
    raise ValueError(f"unknown aggregate {name!r}")


def _label(agg: Agg) -> str:
    return agg if isinstance(agg, str) else getattr(agg, "__name__", "agg")


def group_aggregate(
    df: DataFrame,
    by: Sequence[str],
    aggs: Agg | Sequence[Agg] | Mapping[str, Agg | Sequence[Agg]] = "count",
    cols: Sequence[str] | None = None,
    approx: bool = False,
) -> DataFrame:
    """Aggregate per group of ``by``; rows with a null key are dropped.

    ``aggs`` is one aggregate, a list of them applied to every column of
    ``cols`` (all non-key columns by default), or a mapping from column to one
    aggregate or a list.  An aggregate is a name (count, size, sum, mean,
    median, min, max, std, var, nunique) or a ``Column -> Column`` function
    such as ``F.kurtosis`` or a grouped-aggregate pandas UDF.  A column with one
    aggregate keeps its name; with several, or when it is also a key, outputs
    are ``<col>_<aggregate>``.
    """
    by = list(by)
    if isinstance(aggs, Mapping):
        plan = {c: ([a] if isinstance(a, str) or callable(a) else list(a)) for c, a in aggs.items()}
    else:
        names = [aggs] if isinstance(aggs, str) or callable(aggs) else list(aggs)
        targets = list(cols) if cols is not None else [c for c in df.columns if c not in by]
        plan = {c: names for c in targets}
    keep = F.lit(True)
    for b in by:
        keep = keep & q(b).isNotNull()
    kept = df.where(keep)
    exprs, medians, order = [], [], []
    for c, names in plan.items():
        for a in names:
            out = c if len(names) == 1 and c not in by else f"{c}_{_label(a)}"
            order.append(out)
            if a == "median" and not approx:
                medians.append((c, out))
            else:
                expr = _named(a, q(c), approx) if isinstance(a, str) else a(q(c))
                exprs.append(expr.alias(out))
    groups = kept.groupBy(*[q(b).alias(b) for b in by])
    out_df = groups.agg(*exprs) if exprs else groups.count().drop("count")
    # Exact medians come from bracketed ranks, so a hot group's values never
    # meet in one task; each is a per-group table joined back.
    for c, out in medians:
        med = exact_quantiles(kept, c, [0.5], by).select(*by, F.col("__q")[0].alias(out))
        out_df = join_groups(out_df, med, by, "left")
    return out_df.select(*[q(b) for b in by], *[q(o) for o in order])


def group_count(df: DataFrame, by: Sequence[str], col: str | None = None, name: str = "count") -> DataFrame:
    """Non-null values of ``col`` per group (rows per group when ``col`` is
    None or one of the keys, since a kept key is never null)."""
    by = list(by)
    counted = F.count(F.lit(1)) if col is None or col in by else F.count(q(col))
    keep = F.lit(True)
    for b in by:
        keep = keep & q(b).isNotNull()
    return df.where(keep).groupBy(*[q(b).alias(b) for b in by]).agg(counted.alias(name))


def group_mean(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Mean of each column of ``cols`` per group, nulls ignored."""
    return group_aggregate(df, by, "mean", cols)
