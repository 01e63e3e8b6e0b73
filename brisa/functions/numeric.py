"""Numeric column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def difference(a: Column | str, b: Column | str) -> Column:
    """``a - b``, null when either side is null (freight = price with freight - price)."""
    return _c(a) - _c(b)


def round_half_even(c: Column | str, scale: int = 0) -> Column:
    """Banker's rounding: 0.5, 1.5, 2.5 give 0, 2, 2."""
    return F.bround(_c(c), scale)


def cast_integer(c: Column | str, strict: bool = False) -> Column:
    """Truncate toward zero into a bigint; nulls stay null unless ``strict``."""
    col = _c(c)
    out = col.cast("long")
    if strict:
        out = F.when(col.isNull(), F.raise_error(F.lit("null value in integer cast"))).otherwise(out)
    return out


def half_up_ceiling(c: Column | str) -> Column:
    """``ceil(c / 2)`` as a double, the bed count derived from guests."""
    return F.ceil(_c(c) / F.lit(2.0)).cast("double")
