"""Distribution transforms: z-scores and maximum-likelihood power transforms.

The power-transform lambda maximises the profile log-likelihood
``-n/2 * ln(var_pop(g(x))) + (lambda - 1) * J`` per group.  Without a local
optimiser, each refinement round scores a grid of candidate lambdas for every
group in ONE aggregate (``var_pop`` of each candidate's transform, combined
map-side), keeps the best candidate's neighbourhood and repeats; a parabola
through the final three points polishes the optimum.  The values never leave
Spark; only one small parameter row per group is carried between rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.operators.relational import attach_groups, q, with_scalars
from brisa.session import work_dir

GRID = 65
ROUNDS = 5
START = (-4096.0, 4096.0)
TINY = 1e-12


def standard_scale(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), prefix: str = "z_"
) -> DataFrame:
    """Add ``prefix + col``: (x - mean) / population sd per ``by`` group; 0
    when the sd is 0, null when x is null."""
    by = list(by)
    stats = df.groupBy(*by).agg(
        *[F.avg(q(c)).alias(f"__m_{c}") for c in cols],
        *[F.stddev_pop(q(c)).alias(f"__s_{c}") for c in cols],
    )
    joined = _attach(df, stats, by)
    z = {
        f"{prefix}{c}": F.when(q(c).isNull(), F.lit(None).cast("double"))
        .when(F.col(f"__s_{c}") == 0, F.lit(0.0))
        .otherwise((q(c) - F.col(f"__m_{c}")) / F.col(f"__s_{c}"))
        for c in cols
    }
    return joined.withColumns(z).select(*[q(c) for c in df.columns], *z.keys())


def _attach(df: DataFrame, per_group: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join one-row-per-group statistics back to the rows.

    With no group key the statistics are a single row, attached as scalars."""
    if by:
        return attach_groups(df, per_group, by)
    return with_scalars(df, per_group)


def yeo_johnson(x: Column, lam: Column) -> Column:
    """Yeo-Johnson transform of ``x`` for ``lam`` (both columns)."""
    pos = F.when(F.abs(lam) < TINY, F.log1p(x)).otherwise(F.expm1(lam * F.log1p(x)) / lam)
    two = F.lit(2.0) - lam
    neg = F.when(F.abs(two) < TINY, -F.log1p(-x)).otherwise(-F.expm1(two * F.log1p(-x)) / two)
    return F.when(x >= 0, pos).otherwise(neg)


def box_cox(x: Column, lam: Column) -> Column:
    """Box-Cox transform of positive ``x`` for ``lam``."""
    return F.when(F.abs(lam) < TINY, F.log(x)).otherwise(F.expm1(lam * F.log(x)) / lam)


TRANSFORMS = {"yeo-johnson": yeo_johnson, "box-cox": box_cox}


def _jacobian(x: Column, method: str) -> Column:
    if method == "box-cox":
        return F.log(x)
    return F.signum(x) * F.log1p(F.abs(x))


def _materialise(params: DataFrame) -> DataFrame:
    """Fix one round's per-group parameters (one small row per group) in the
    checkpoint folder and cut the plan between rounds.  The rows are cached
    first, as a checkpoint would otherwise compute them twice."""
    cached = params.persist(StorageLevel.MEMORY_AND_DISK)
    fixed = cached.checkpoint(eager=True)
    cached.unpersist()
    return fixed


def _reference(x: Column, weight: Column, method: str) -> tuple[Column, Column]:
    """Aggregates of a group: the sign its values share (0 if none) and their mean logarithm."""
    logs = F.log(x) if method == "box-cox" else F.log1p(F.abs(x))
    side = F.when(F.min(x) >= 0, 1).when(F.max(x) < 0, -1).otherwise(0)
    return side.alias("__side"), (F.sum(logs * weight) / F.sum(weight)).alias("__ref")


def _log_variance(method: str, lam: Column) -> tuple[Column, Column]:
    """The transform of ``__x`` for ``lam``, divided by a factor of its group, and the
    logarithm of that factor's square.

    Values of one sign are taken relative to the group's mean logarithm ``__ref``.
    Narrow groups far from 0 then keep their digits under a large lambda, where the
    plain transform differs only in its last ones."""
    x, ref = F.col("__x"), F.col("__ref")
    power = lambda p, logs: F.when(F.abs(p) < TINY, logs - ref).otherwise(F.expm1(p * (logs - ref)) / p)
    if method == "box-cox":
        return power(lam, F.log(x)), 2 * lam * ref
    two = F.lit(2.0) - lam
    own = F.when(F.col("__side") > 0, power(lam, F.log1p(x))).when(F.col("__side") < 0, -power(two, F.log1p(-x)))
    scale = F.when(F.col("__side") > 0, 2 * lam * ref).when(F.col("__side") < 0, 2 * two * ref)
    return F.coalesce(own, yeo_johnson(x, lam)), F.coalesce(scale, F.lit(0.0))


def fit_power_lambda(
    long: DataFrame, by: Sequence[str], value_col: str = "value", method: str = "yeo-johnson"
) -> DataFrame:
    """Maximum-likelihood lambda per group of ``long`` (null values ignored).

    Returns ``(*by, n, lambda)``; a constant group gets lambda 1.  Box-Cox
    needs positive values and raises otherwise."""
    by = list(by)
    work_dir(long.sparkSession)
    x = q(value_col)
    vals = long.where(x.isNotNull()).select(*by, x.alias("__x"))
    if method == "box-cox":
        bad = vals.where(F.col("__x") <= 0).limit(1).count()
        if bad:
            raise ValueError("Box-Cox needs strictly positive values; filter them first")
    # Each distinct value is scored once with its multiplicity: discrete
    # columns (counts, halves) shrink to a handful of rows per group.  The
    # count aggregate combines map-side before its shuffle.
    vals = vals.groupBy(*by, "__x").agg(F.count(F.lit(1)).alias("__w"))
    vals = vals.persist(StorageLevel.MEMORY_AND_DISK)
    means = vals.groupBy(*by).agg(*_reference(F.col("__x"), F.col("__w"), method))
    counted, vals = vals, _attach(vals, _materialise(means), by).persist(StorageLevel.MEMORY_AND_DISK)
    lo, hi = START
    candidates = F.explode(F.sequence(F.lit(0), F.lit(GRID - 1))).alias("__i")
    w = F.col("__w")
    params = None
    for r in range(ROUNDS):
        # Every distinct value meets every candidate of its group inside the
        # stage; the aggregate combines map-side, so only (group, candidate)
        # rows reach the shuffle.  The first round shares one grid for all
        # groups and also counts the group; later rounds join each group's
        # interval.
        if r == 0:
            cand = vals.select(
                *by, "__x", "__w", "__side", "__ref", F.lit(lo).alias("__lo"), F.lit((hi - lo) / (GRID - 1)).alias("__step"),
                candidates,
            )
            carried = [
                F.sum(w).alias("n"),
                F.sum(w * _jacobian(F.col("__x"), method)).alias("__j"),
                (F.min("__x") == F.max("__x")).alias("__const"),
            ]
        else:
            keys = [*by, "n", "__j", "__const", "__lo", "__step"]
            cand = _attach(vals, params.select(*keys), by).select(*keys, "__x", "__w", "__side", "__ref", candidates)
            carried = [F.first(c).alias(c) for c in ("n", "__j", "__const")]
        lam = F.col("__lo") + F.col("__i") * F.col("__step")
        gx, factor = _log_variance(method, lam)
        scored = cand.groupBy(*by, "__lo", "__step", "__i").agg(
            F.sum(w * gx).alias("__s1"), F.sum(w * gx * gx).alias("__s2"), F.first(factor).alias("__f"), *carried
        )
        mean_g = F.col("__s1") / F.col("n")
        scored = scored.withColumn("__v", F.col("__s2") / F.col("n") - mean_g * mean_g)
        finite = ~F.isnan(F.col("__v")) & (F.col("__v") < F.lit(float("inf")))
        ll = F.when(
            finite & (F.col("__v") > 0),
            -F.col("n") / 2.0 * (F.log(F.col("__v")) + F.col("__f")) + (lam - 1.0) * F.col("__j"),
        )
        ll = F.when(F.isnan(ll), F.lit(float("-inf"))).otherwise(F.coalesce(ll, F.lit(float("-inf"))))
        staged = scored.groupBy(*by, "__lo", "__step").agg(
            F.first("n").alias("n"),
            F.first("__j").alias("__j"),
            F.first("__const").alias("__const"),
            F.sort_array(F.collect_list(F.struct(F.col("__i"), ll.alias("ll")))).alias("__lls"),
            F.max_by(F.col("__i"), F.struct(ll, -F.col("__i"))).alias("__bi"),
        )
        bi = F.col("__bi")

        def ll_at(k: Column) -> Column:
            return F.element_at(F.col("__lls"), (k + 1).cast("int")).getField("ll")

        centre = F.col("__lo") + bi * F.col("__step")
        params = staged.select(
            *by, "n", "__j", "__const", "__bi",
            F.greatest(centre - F.col("__step"), F.col("__lo")).alias("__lo"),
            centre.alias("__c"),
            F.col("__step").alias("__s0"),
            (F.col("__step") * 2.0 / (GRID - 1)).alias("__step"),
            ll_at(F.greatest(bi - 1, F.lit(0))).alias("__la"),
            ll_at(bi).alias("__lb"),
            ll_at(F.least(bi + 1, F.lit(GRID - 1))).alias("__lc"),
        )
        params = _materialise(params)
    # Parabola through the best point and its neighbours of the last round.
    a, b, c, s = F.col("__la"), F.col("__lb"), F.col("__lc"), F.col("__s0")
    denom = a - 2 * b + c
    interior = (F.col("__bi") > 0) & (F.col("__bi") < GRID - 1) & (denom < 0)
    shift = F.when(interior, s * (a - c) / (2 * denom)).otherwise(F.lit(0.0))
    lam = F.when(F.col("__const"), F.lit(1.0)).otherwise(F.col("__c") + shift)
    vals.unpersist()
    counted.unpersist()
    return params.select(*by, "n", lam.alias("lambda"))


def power_transform(
    long: DataFrame,
    by: Sequence[str],
    value_col: str = "value",
    method: str = "yeo-johnson",
    out_col: str = "transformed",
    lambdas: DataFrame | None = None,
) -> DataFrame:
    """Power-transform ``value_col`` per group with its fitted lambda, then
    standardise (population sd; 0 when the sd is 0).  Adds ``lambda`` and
    ``out_col``; rows with a null value keep a null transform.

    Standardised values do not depend on the transform's scale, so it is taken relative to
    the group's mean logarithm, which keeps its digits for steep lambdas."""
    by = list(by)
    lambdas = lambdas if lambdas is not None else fit_power_lambda(long, by, value_col, method)
    known = long.where(q(value_col).isNotNull())
    means = known.groupBy(*by).agg(*_reference(q(value_col), F.lit(1), method))
    rows = _attach(_attach(long, lambdas.select(*by, "lambda"), by), means, by).withColumn("__x", q(value_col))
    rows = rows.withColumn("__g", _log_variance(method, F.col("lambda"))[0]).drop("__x", "__side", "__ref")
    moments = rows.groupBy(*by).agg(F.avg("__g").alias("__gm"), F.stddev_pop("__g").alias("__gs"))
    out = _attach(rows, moments, by)
    z = (
        F.when(F.col("__g").isNull(), F.lit(None).cast("double"))
        .when(F.col("__gs") == 0, F.lit(0.0))
        .otherwise((F.col("__g") - F.col("__gm")) / F.col("__gs"))
    )
    return out.withColumn(out_col, z).drop("__g", "__gm", "__gs")


def unpivot_numeric(df: DataFrame, ids: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Long form ``(*ids, column_name, value)`` of numeric columns as doubles."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).cast("double").alias("value")) for c in cols])
    return df.select(*[q(i) for i in ids], F.explode(pairs).alias("__p")).select(*ids, "__p.column_name", "__p.value")
