"""String column functions used when cleaning sales rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_token(c: Column | str, sep: str = ",") -> Column:
    """Text before the first ``sep``, untrimmed; the whole value when there is none.

    Used for the state code in values like ``'SP,BR'``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring_index(col, sep, 1)


def replace_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Whole-value replacement (not substring): each key becomes its value."""
    col = F.col(c) if isinstance(c, str) else c
    out = col
    for old, new in mapping.items():
        out = F.when(col == F.lit(old), F.lit(new)).otherwise(out)
    return out


# The sales channel typo fixed before any channel-level report.
CHANNEL_FIXES = {"Mobil": "Mobile"}


def fixed_channel(c: Column | str = "channel") -> Column:
    """Channel with the ``Mobil`` typo corrected; other values (case, spaces) unchanged."""
    return replace_values(c, CHANNEL_FIXES)
