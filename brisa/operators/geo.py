"""Joins by distance on the earth's surface."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.session import ship_with_tasks

ship_with_tasks(__name__)

EARTH_RADIUS = 6_371_000.0
CUBE = ["__i", "__j", "__k"]
AXES = ["__x", "__y", "__z"]
#: Edge of a cube of the grid, in distances.
REACH = 4
#: Places compared at once with all that lies around them.
BLOCK = 16


def partners(left: pa.Table, right: pa.Table, distance: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of ``left`` with the rows of ``right``, ascending, at most ``distance`` from
    it in a straight line.

    Rows of ``left`` are taken by small cubes, smaller where they lie densely, so that each
    is compared only with what lies around its cube."""
    a, b = (np.column_stack([t[axis].to_numpy() for axis in AXES]) for t in (left, right))
    if not len(a):
        return
    edge = distance / min(4, max(1, math.sqrt(len(a)) // BLOCK))
    small = np.floor(a / edge).astype(np.int64)
    order = np.lexsort(small.T)
    for rows in np.split(order, np.flatnonzero(np.diff(small[order], axis=0).any(axis=1)) + 1):
        centre = (small[rows[0]] + 0.5) * edge
        around = np.flatnonzero((np.abs(b - centre) <= distance + 0.501 * edge).all(axis=1))
        there = (b[around] - centre).T
        # |p - q|^2 <= d^2, with what depends on one side only moved there.
        there = np.vstack([there, -0.5 * (there**2).sum(axis=0)])
        for some in np.split(rows, range(BLOCK, len(rows), BLOCK)):
            here = a[some] - centre
            near = np.column_stack([here, np.ones(len(some))]) @ there >= 0.5 * ((here**2).sum(axis=1) - distance**2)[:, None]
            for row, found in zip(some, near):
                yield row, around[np.flatnonzero(found)]


def within_distance(
    left: DataFrame, right: DataFrame, metres: float, same: Sequence[str], order: str,
    summary: Callable[[pa.Table, pa.Table, Iterator[tuple[int, np.ndarray]]], pa.Table], schema: str,
) -> DataFrame:
    """What ``summary`` makes of the places of ``left`` and those of ``right`` at most
    ``metres`` from them that are equal in the columns ``same``.

    Both tables have ``latitude`` and ``longitude``; rows without a place have no partner.
    The globe stands in a grid of cubes, which needs no special case at the poles or the
    date line.  A task gets the rows of ``left`` in one cube and those of ``right`` in it or
    near it, ascending by ``order``, and calls ``summary`` with both and their pairs.  Pairs grow with the square of
    how densely places lie, so they are never rows of a table: only places are moved."""
    distance = 2 * EARTH_RADIUS * math.sin(metres / (2 * EARTH_RADIUS))
    edge, margin = REACH * distance, 1.001 * distance
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = dict(zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))))
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    here, there = (t.where(placed).withColumns({name: EARTH_RADIUS * axis for name, axis in axes.items()}) for t in (left, right))
    for cube, axis in zip(CUBE, AXES):
        here = here.withColumn(cube, F.floor(F.col(axis) / edge))
        there = there.withColumn(cube, F.explode(F.sequence(F.floor((F.col(axis) - margin) / edge), F.floor((F.col(axis) + margin) / edge))))

    def summed(places: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by(order)
        return summary(places, others, partners(places, others, distance))

    # New columns, as both tables may come from one; the axes say where a place is.
    there = there.select(*[F.col(c).alias(c) for c in there.columns if c not in ("latitude", "longitude")])
    by = [*same, *CUBE]
    return here.groupBy(*by).cogroup(there.groupBy(*by)).applyInArrow(summed, schema)
