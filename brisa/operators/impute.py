"""Imputation: constants, group modes, derived values, room-type rules and
hierarchical group means.

Segment statistics are always an aggregate joined back on the segment key
(never a window over the segment, which would put a whole segment in one
task).  The four room-type rule sets touch disjoint rows, so they are fused
into guarded ``CASE`` expressions around a single aggregate of modes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.functions.numeric import half_up_ceiling, round_half_even
from brisa.operators.profile import group_modes
from brisa.operators.relational import attach_groups, q

ENTIRE_HOME = "Entire home/apt"
PRIVATE_ROOM = "Private room"
SHARED_ROOM = "Shared room"
HOTEL_ROOM = "Hotel room"
ROOM_COUNTS = ("bathrooms", "bedrooms", "beds")


def fill_constant(df: DataFrame, value: Any, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls with a constant."""
    cols = list(cols or df.columns)
    return df.withColumns({c: F.coalesce(q(c), F.lit(value)) for c in cols})


def segment_modes(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Mode of each column per segment as one row per segment: ``mode_<col>``."""
    long = group_modes(df, by, cols)
    return long.groupBy(*by).agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("mode_value"))).alias(f"mode_{c}") for c in cols]
    )


def fill_mode(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Fill nulls with the mode of the row's segment (smallest on ties); a
    segment without values leaves them null."""
    modes = segment_modes(df, by, cols)
    joined = attach_groups(df, modes, by)
    filled = joined.withColumns({c: F.coalesce(q(c), F.col(f"mode_{c}")) for c in cols})
    return filled.select(*[q(c) for c in df.columns])


def fill_derived(df: DataFrame, col: str, value: Column) -> DataFrame:
    """Fill nulls with a value computed from the same row."""
    return df.withColumn(col, F.coalesce(q(col), value))


def _assign(df: DataFrame, mask: Column, values: Mapping[str, Column]) -> DataFrame:
    """Set several columns where ``mask`` holds, the mask read before the writes."""
    return df.withColumns({c: F.when(mask, v).otherwise(q(c)) for c, v in values.items()})


def repair_room_counts(df: DataFrame, room_col: str = "room_type", guests_col: str = "accommodates") -> DataFrame:
    """Round bathrooms half to even, then apply the room-type rules.

    Entire home: bathrooms < 1 become 1; if bedrooms < 1 or beds < 1 both
    become 0; null bathrooms and bedrooms take the segment mode as it stands
    after those changes; null beds take ceil(guests / 2).
    Private room: null bedrooms become 1; null beds ceil(guests / 2); null
    bathrooms the segment mode.
    Shared room: where bedrooms is null, all three counts become 0.
    Hotel room: null bathrooms and bedrooms take the segment mode, then
    bathrooms < 1 become 1; null beds ceil(guests / 2).
    """
    room = q(room_col)
    bath, bed, beds = F.col("bathrooms"), F.col("bedrooms"), F.col("beds")
    is_entire, is_private = room == ENTIRE_HOME, room == PRIVATE_ROOM
    is_shared, is_hotel = room == SHARED_ROOM, room == HOTEL_ROOM
    zero, one = F.lit(0.0), F.lit(1.0)

    staged = df.withColumn("bathrooms", round_half_even(bath).cast("double"))
    staged = _assign(staged, is_entire & (bath < 1), {"bathrooms": one})
    staged = _assign(staged, is_entire & ((bed < 1) | (beds < 1)), {"bedrooms": zero, "beds": zero})
    staged = _assign(staged, is_private & bed.isNull(), {"bedrooms": one})
    staged = _assign(staged, is_shared & bed.isNull(), {"bathrooms": zero, "bedrooms": zero, "beds": zero})

    modes = segment_modes(staged.where(room.isNotNull()), [room_col], ["bathrooms", "bedrooms"])
    joined = attach_groups(staged, modes, [room_col])
    derived_beds = half_up_ceiling(q(guests_col))
    mode_bath, mode_bed = F.col("mode_bathrooms"), F.col("mode_bedrooms")
    uses_modes = is_entire | is_hotel
    out = joined.withColumns(
        {
            "bathrooms": F.when(uses_modes | is_private, F.coalesce(bath, mode_bath)).otherwise(bath),
            "bedrooms": F.when(uses_modes, F.coalesce(bed, mode_bed)).otherwise(bed),
            "beds": F.when(uses_modes | is_private, F.coalesce(beds, derived_beds)).otherwise(beds),
        }
    )
    out = _assign(out, is_hotel & (bath < 1), {"bathrooms": one})
    return out.select(*[q(c) for c in df.columns])


def fill_group_mean(df: DataFrame, col: str, levels: Sequence[Sequence[str]]) -> DataFrame:
    """Fill nulls with the mean of the row's group, level by level.

    Each level's mean is taken over the values as they stand after the
    previous levels' fills.  A row with a null key skips that level; known
    values are never changed.  Later levels must group by a subset of the
    first level's keys (e.g. (room type, neighbourhood) then room type).

    The table is scanned once: per finest group it keeps the sum and count
    of known values and the number of nulls; every level is then solved on
    that small table, and one fill value per finest group is joined back.
    """
    finest = list(levels[0])
    for keys in levels[1:]:
        if not set(keys) <= set(finest):
            raise ValueError("later levels must use a subset of the first level's keys")
    v = F.col(col)
    stats = df.groupBy(*finest).agg(
        F.sum(v).alias("__s"), F.count(v).alias("__k"), F.count_if(v.isNull()).alias("__m")
    ).withColumn("__fill", F.lit(None).cast("double"))
    for keys in levels:
        keys = list(keys)
        known = F.lit(True)
        for k in keys:
            known = known & F.col(k).isNotNull()
        means = (
            stats.where(known & (F.col("__k") > 0))
            .groupBy(*keys)
            .agg((F.sum("__s") / F.sum("__k")).alias("__mean"))
        )
        joined = stats.join(means, keys, "left")
        fills = known & (F.col("__m") > 0) & F.col("__fill").isNull() & F.col("__mean").isNotNull()
        stats = joined.select(
            *finest,
            F.when(fills, F.col("__s") + F.col("__m") * F.col("__mean")).otherwise(F.col("__s")).alias("__s"),
            F.when(fills, F.col("__k") + F.col("__m")).otherwise(F.col("__k")).alias("__k"),
            F.col("__m"),
            F.when(fills, F.col("__mean")).otherwise(F.col("__fill")).alias("__fill"),
        )
    fill = stats.select(*finest, "__fill").where(F.col("__fill").isNotNull())
    out = attach_groups(df, fill, finest).withColumn(col, F.coalesce(v, F.col("__fill")))
    return out.select(*[q(c) for c in df.columns])
