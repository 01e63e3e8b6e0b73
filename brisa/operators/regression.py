"""Least squares over distributed rows: the table is read once for its cross-products,
and only these few numbers reach the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.session import ship_with_tasks

ship_with_tasks(__name__)


def cross_products(df: DataFrame, values: Column, size: int, fold: Column | None = None, folds: int = 1) -> np.ndarray:
    """Sums of all products of two of the ``size`` entries of the array ``values``, as a
    square matrix for each of ``folds`` groups of rows."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((folds, size, size))
        for batch in batches:
            x = batch["v"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            group = batch["f"].to_numpy()
            for f in np.unique(group):
                own = x[group == f]
                total[f] += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["i", "s"])

    rows = df.select(values.cast("array<double>").alias("v"), (F.lit(0) if fold is None else fold).cast("int").alias("f"))
    out = np.zeros(folds * size * size)
    for i, s in rows.mapInArrow(summed, "i long, s double").groupBy("i").agg(F.sum("s")).collect():
        out[i] = s
    return out.reshape(folds, size, size)


def inflation_factors(products: np.ndarray, constant: np.ndarray) -> list[float | None]:
    """Variance inflation factor of each attribute from centred cross-products; null for
    constant ones and for those that follow from the others."""
    used = np.flatnonzero(~constant)
    scale = np.sqrt(np.diag(products)[used])
    related = products[np.ix_(used, used)] / np.outer(scale, scale)
    out: list[float | None] = [None] * len(products)
    for place, attribute in enumerate(used):
        rest = np.delete(np.arange(len(used)), place)
        own = related[rest, place]
        left = 1 - own @ np.linalg.pinv(related[np.ix_(rest, rest)], rcond=1e-11, hermitian=True) @ own
        out[attribute] = None if left < 1e-9 else max(1.0, float(1 / left))
    return out
