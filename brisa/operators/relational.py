"""Projections, filters, sampling, joins and patches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def q(name: str) -> Column:
    """Column by exact name (names may hold dots, spaces or accents)."""
    return F.col(f"`{name}`")


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*[q(c) for c in cols])


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def select_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Keep numeric columns only."""
    return select_columns(df, numeric_columns(df, exclude))


def filter_expr(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows matching a Spark SQL predicate (text) or a Column."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Rows whose column equals a value (passed as a literal, never as text)."""
    return df.where(q(column) == F.lit(value))


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | q(c).isNull()
    return cond


def rows_with_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows holding a null in any of ``cols`` (all columns by default)."""
    return df.where(any_null(list(cols) if cols else df.columns))


def sample_rows(df: DataFrame, n: int = 3, seed: int | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows drawn uniformly without replacement.

    Each row gets a random key and the ``n`` smallest are kept: every partition
    keeps its own top ``n`` and only those reach the final task, so the draw
    never gathers the table.  A seed makes the draw repeatable.
    """
    key = F.rand(seed) if seed is not None else F.rand()
    return df.withColumn("__draw", key).orderBy("__draw").limit(n).drop("__draw")


def conditional_assign(df: DataFrame, mask: Column, values: Mapping[str, Any]) -> DataFrame:
    """Set columns where ``mask`` holds; the mask is evaluated on the input row,
    before any of the assignments."""
    return df.withColumns(
        {
            c: F.when(mask, v if isinstance(v, Column) else F.lit(v)).otherwise(q(c))
            for c, v in values.items()
        }
    )


def with_scalars(df: DataFrame, row: DataFrame) -> DataFrame:
    """Attach every column of a one-row table (a global aggregate) to each row.

    Each column becomes a scalar subquery; Catalyst merges subqueries over the
    same plan, so the row is computed once and reaches the tasks as values,
    with no join and no shuffle of ``df``.  An empty table gives nulls."""
    return df.withColumns({c: row.select(q(c)).scalar() for c in row.columns})


#: Copies of a table of groups that rows are dealt to when it is joined to them.
SALTS = 32


def attach_groups(df: DataFrame, per_group: DataFrame, by: Sequence[str], how: str = "left") -> DataFrame:
    """Join a table with one row per group of ``by`` to the rows of these groups; a null
    key is a group too.

    Rows are dealt evenly to ``SALTS`` copies of the groups' table, so a group that holds
    most rows is spread over tasks whether or not Spark broadcasts the table."""
    groups = per_group.select(
        *[q(b).alias(f"__by_{b}") for b in by], *[q(c) for c in per_group.columns if c not in by],
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("__copy"),
    )
    dealt = df.withColumn("__salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
    same = F.col("__salt") == F.col("__copy")
    for b in by:
        same = same & q(b).eqNullSafe(F.col(f"__by_{b}"))
    return dealt.join(groups, same, how).drop("__salt", "__copy", *[f"__by_{b}" for b in by])


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    match_nulls: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Equi-join on one key column; clashing columns get suffixes.

    With ``match_nulls`` null keys match each other (as in an in-memory merge);
    Spark still plans it as a hash or sort-merge join on the key."""
    clash = (set(left.columns) & set(right.columns)) - {key}
    lsel = [q(c).alias(c + suffixes[0]) if c in clash else q(c) for c in left.columns if c != key]
    rsel = [q(c).alias(c + suffixes[1]) if c in clash else q(c) for c in right.columns if c != key]
    lk = left.select(q(key).alias("__lk"), *lsel)
    rk = right.select(q(key).alias("__rk"), *rsel)
    cond = lk["__lk"].eqNullSafe(rk["__rk"]) if match_nulls else lk["__lk"] == rk["__rk"]
    joined = lk.join(rk, cond, how)
    out_cols = [c + suffixes[0] if c in clash else c for c in left.columns if c != key]
    out_cols += [c + suffixes[1] if c in clash else c for c in right.columns if c != key]
    key_col = F.coalesce(F.col("__lk"), F.col("__rk")) if how in ("full", "outer", "right") else F.col("__lk")
    return joined.select(key_col.alias(key), *[q(c) for c in out_cols])


def anti_join(left: DataFrame, right: DataFrame, key: str, match_nulls: bool = True) -> DataFrame:
    """Rows of ``left`` whose key appears nowhere in ``right``.

    With ``match_nulls`` a null key is matched when ``right`` holds a null key.
    Only the distinct right keys take part; a hot left key is split by the
    adaptive skew-join handling rather than landing in one task."""
    keys = right.select(q(key).alias("__rk")).distinct()
    cond = q(key).eqNullSafe(F.col("__rk")) if match_nulls else q(key) == F.col("__rk")
    return left.join(keys, cond, "left_anti")


def patch_update(base: DataFrame, patch: DataFrame, key: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Overwrite cells of ``base`` with the non-null cells of ``patch`` on the same key.

    Never adds rows or columns; ``patch`` must hold at most one row per key."""
    cols = [c for c in (cols or patch.columns) if c != key and c in base.columns]
    p = patch.select(q(key).alias("__pk"), *[q(c).alias(f"__p_{c}") for c in cols])
    joined = base.join(p, q(key) == F.col("__pk"), "left")
    return joined.select(
        *[
            F.coalesce(F.col(f"__p_{c}"), q(c)).cast(base.schema[c].dataType).alias(c) if c in cols else q(c)
            for c in base.columns
        ]
    )


def sort_rows(
    df: DataFrame, cols: Sequence[str], ascending: bool = False, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Rows ordered by ``cols`` (descending by default, nulls last), then by
    ``tie_break`` ascending so equal keys come out in a fixed order.  Spark
    range-partitions the sort, so no task holds the whole table."""
    order = [q(c).asc_nulls_last() if ascending else q(c).desc_nulls_last() for c in cols]
    return df.orderBy(*order, *[q(c).asc_nulls_first() for c in tie_break])


def top_k(df: DataFrame, col: str, k: int = 5, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``col`` (nulls last), ties by ``tie_break``.

    Planned as a take-ordered: each partition keeps its own top ``k`` and only
    those rows reach the final merge."""
    return sort_rows(df, [col], ascending=False, tie_break=tie_break).limit(k)
