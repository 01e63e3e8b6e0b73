"""Hard negatives for contrastive training: rows of another label that score close below
an anchor's positives.

Vectors lie in regions around a few split points, and each region knows how far its
vectors are from every split point.  What an anchor looks for scores within a window, so
it lies in a ring around the anchor; a region whose distances to some split point rule
that ring out is never visited.  The same holds inside a region, in a tree of further
split points, down to leaves where all scores are computed.  Anchors travel to the
blocks of vectors; no vector is copied.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.store import saved

#: Split points between regions, and at each place of a tree.
REGIONS, SPLITS = 32, 8
LEAF = 256
#: Vectors in a block, about; a region with more has several.
BLOCK = 20_000
WANTED = "array<struct<name:bigint,low:double,high:double>>"


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of each row of ``x`` to each point."""
    square = (x * x).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * (x @ points.T)
    return np.sqrt(np.maximum(square, 0))


class Split(NamedTuple):
    """Split points, and for each part the least and largest distance of its vectors to
    every split point (a column per part) and the least and largest of their lengths."""

    points: np.ndarray
    near: np.ndarray
    far: np.ndarray
    short: np.ndarray
    long: np.ndarray

    def reached(self, q: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which parts may hold a vector whose product with a row of ``q`` is from ``low`` to ``high``."""
        own, slack = (q * q).sum(axis=1)[:, None], 1e-6
        outer = np.sqrt(np.maximum(own + self.long**2 - 2 * low[:, None], 0)) * (1 + slack) + slack
        inner = np.sqrt(np.maximum(own + self.short**2 - 2 * high[:, None], 0)) * (1 - slack) - slack
        away = distances(q, self.points)[:, :, None]
        outer, inner = outer[:, None, :], inner[:, None, :]
        reach = (self.near <= away + outer) & (self.far >= np.maximum(away - outer, inner - away))
        return reach.all(axis=1) & (low <= high)[:, None]


def split(x: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, Split]:
    """The part of each row, that of the nearest point, and what is known of the parts."""
    away, length = distances(x, points), np.sqrt((x * x).sum(axis=1))
    part = away.argmin(axis=1)
    size = len(points)
    near, far, short, long = np.full((size, size), np.inf), np.full((size, size), -np.inf), np.full(size, np.inf), np.zeros(size)
    for p in np.unique(part):
        own = part == p
        near[:, p], far[:, p], short[p], long[p] = away[own].min(axis=0), away[own].max(axis=0), length[own].min(), length[own].max()
    return part, Split(points, near, far, short, long)


class Tree:
    """Vectors with ids and labels, searched for the best ``k`` in windows of scores."""

    def __init__(self, x: np.ndarray, ids: np.ndarray, labels: np.ndarray, k: int, same: bool):
        self.x, self.ids, self.labels, self.k, self.same = x, ids, labels, k, same
        self.scored = 0
        self.top = self.grown(np.arange(len(x)))

    def grown(self, rows: np.ndarray) -> tuple[np.ndarray, Split | None, list]:
        if len(rows) > LEAF:
            part, known = split(self.x[rows], self.x[rows[:: len(rows) // SPLITS][:SPLITS]])
            if len(parts := np.unique(part)) > 1:
                return rows, known, [(p, self.grown(rows[part == p])) for p in parts]
        return rows, None, []

    def search(self, q: np.ndarray, ids: np.ndarray, labels: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Window number, id and score of the best ``k`` of each window; ``owner`` is the row of ``q`` that it belongs to."""
        self.q, self.own, self.q_labels, self.owner, self.high = q, ids, labels, owner, high
        self.low = low.copy()
        self.best = np.full((len(owner), self.k), np.iinfo(np.int64).max), np.full((len(owner), self.k), -np.inf)
        self.walk(self.top, np.arange(len(owner)))
        window, place = np.nonzero(np.isfinite(self.best[1]))
        return window, self.best[0][window, place], self.best[1][window, place]

    def walk(self, node: tuple, windows: np.ndarray) -> None:
        rows, known, children = node
        if known is None:
            return self.take(rows, windows)
        for p, child in children:  # what was found meanwhile narrows the windows
            reach = known.reached(self.q[self.owner[windows]], self.low[windows], self.high[windows])[:, p]
            if reach.any():
                self.walk(child, windows[reach])

    def take(self, rows: np.ndarray, windows: np.ndarray) -> None:
        """Put what a leaf has for some windows among their best."""
        asked, which = np.unique(self.owner[windows], return_inverse=True)
        self.scored += len(asked) * len(rows)
        score = self.q[asked] @ self.x[rows].T
        fits = ((self.q_labels[asked][:, None] == self.labels[rows]) == self.same) & (self.own[asked][:, None] != self.ids[rows])
        score = np.where(fits, score, -np.inf)[which]
        inside = (score >= self.low[windows][:, None]) & (score <= self.high[windows][:, None]) & np.isfinite(score)
        hit, column = np.nonzero(inside)
        changed, new = np.unique(hit, return_inverse=True)
        if not len(changed):
            return
        at = windows[changed]
        number = np.r_[np.repeat(np.arange(len(changed)), self.k), new]
        scores, ids = np.r_[self.best[1][at].ravel(), score[hit, column]], np.r_[self.best[0][at].ravel(), self.ids[rows[column]]]
        order = np.lexsort((ids, -scores, number))
        counts = np.bincount(number)
        kept = order[(np.cumsum(counts) - counts)[:, None] + np.arange(self.k)]
        self.best[0][at], self.best[1][at] = ids[kept], scores[kept]
        self.low[at] = np.maximum(self.low[at], self.best[1][at, -1])


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Index(NamedTuple):
    """Vectors in blocks (``region``, ``part``), the split between regions, and the parts of each region."""

    vectors: DataFrame
    regions: Split
    parts: np.ndarray


def index_vectors(vectors: DataFrame, id: str, label: str, vector: str) -> Index:
    """Deal vectors to regions.  Only the split points and their distances to each
    region, ``REGIONS`` squared numbers, reach the driver."""
    used = vectors.filter(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, lambda v: v.isNull()))
    size = used.agg(F.max(F.size(vector))).first()[0] or 0
    padded = F.concat(F.col(vector).cast("array<double>"), F.array_repeat(F.lit(0.0), F.lit(size) - F.size(vector)))
    used = used.select(F.col(id).cast("long").alias("id"), F.xxhash64(F.col(label)).alias("label"), padded.alias("v"))
    chosen = used.orderBy(F.xxhash64("id"), "id").limit(REGIONS).select("v").toArrow()["v"].combine_chunks()
    points = np.unique(matrix(chosen), axis=0) if len(chosen) and size else np.zeros((1, size))

    @F.arrow_udf("int")
    def region(column: pa.Array) -> pa.Array:
        return pa.array(distances(matrix(column), points).argmin(axis=1) if len(column) else [], pa.int32())

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["v"])
                part, known = split(x, points)
                here, count = np.unique(part, return_counts=True)
                columns = [here, count, known.short[here], known.long[here]]
                arrays = [pa.array(list(m[:, here].T), pa.list_(pa.float64())) for m in (known.near, known.far)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *arrays], ["region", "n", "short", "long", "near", "far"])

    places = F.arrays_zip("near", "far").alias("p")
    found = used.select("v").mapInArrow(measured, "region long, n long, short double, long double, near array<double>, far array<double>")
    found = found.select("region", "n", "short", "long", F.posexplode(places).alias("point", "p")).groupBy("region", "point").agg(
        F.sum("n"), F.min("short"), F.max("long"), F.min("p.near"), F.max("p.far")
    )
    count = len(points)
    known, parts = Split(points, np.full((count, count), np.inf), np.full((count, count), -np.inf), np.full(count, np.inf), np.zeros(count)), np.zeros(count, int)
    for r, point, n, short, long, near, far in found.collect():
        known.near[point, r], known.far[point, r], known.short[r], known.long[r], parts[r] = near, far, short, long, -(-n // BLOCK)
    part = F.pmod(F.xxhash64("id", F.lit(5)), F.get(F.array(*map(F.lit, np.maximum(parts, 1).tolist())), F.col("region"))).cast("int")
    return Index(saved(used.withColumn("region", region("v")).withColumn("part", part), "regions"), known, parts)


def best_in_windows(index: Index, asked: DataFrame, k: int, same: bool) -> DataFrame:
    """``id, name, rank, found, score``: the best ``k`` rows in each window of the rows
    of ``asked`` (``id, label, v, wanted``), of the ``same`` label or of others."""
    regions, parts = index.regions, index.parts

    @F.arrow_udf("array<struct<region:int,part:int>>")
    def visited(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for v, wanted in columns:
            spans = [(min(w["low"] for w in row), max(w["high"] for w in row)) for row in wanted.to_pylist()]
            reach = regions.reached(matrix(v), *np.array(spans).T) if len(v) else []
            yield pa.array([[{"region": r, "part": p} for r in np.flatnonzero(row) for p in range(parts[r])] for row in reach], pa.list_(pa.struct([("region", pa.int32()), ("part", pa.int32())])))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, tree = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("region", "part", "asks")], axis=1)
            edges = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                rows, key = batch.slice(a, b - a), tuple(keys[a])
                if key[:2] != block:
                    block, held, tree = key[:2], [], None
                if not key[2]:
                    held.append((matrix(rows["v"]), rows["id"].to_numpy(), rows["label"].to_numpy()))
                    continue
                if tree is None:
                    if not held:
                        continue
                    tree, held = Tree(*map(np.concatenate, zip(*held)), k, same), []
                wanted = rows["wanted"].flatten()
                owner = np.repeat(np.arange(len(rows)), [len(w) for w in rows["wanted"]])
                low, high = (wanted.field(c).to_numpy(zero_copy_only=False) for c in (1, 2))
                ids = rows["id"].to_numpy()
                window, found, score = tree.search(matrix(rows["v"]), ids, rows["label"].to_numpy(), owner, low, high)
                names = wanted.field(0).to_numpy(zero_copy_only=False)[window]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[owner[window]], names, found, score.astype(np.int64))], ["id", "name", "found", "score"])

    asked = asked.withColumn("at", F.explode(visited("v", "wanted"))).select("at.*", F.lit(True).alias("asks"), "id", "label", "v", "wanted")
    data = index.vectors.select("region", "part", F.lit(False).alias("asks"), "id", "label", "v", F.lit(None).cast(WANTED).alias("wanted"))
    rows = data.union(asked).repartition("region", "part").sortWithinPartitions("region", "part", "asks")
    found = rows.mapInArrow(searched, "id long, name long, found long, score long")
    order = F.row_number().over(Window.partitionBy("id", "name").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", order).filter(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
    id: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    The positives of an anchor (a row for which ``anchors`` holds) are the other rows of
    its label with the highest inner products.  For each, the negatives are the rows of
    other labels with the highest products from ``least`` to ``most`` percent of the
    positive's.  Ties go to the smaller id.  If there are fewer, there are fewer rows.

    Vectors hold whole numbers, so scores are exact; a shorter one counts as if zeros
    followed.  Rows with a null id, label, vector or component take no part, nor does an
    anchor whose positive scores below 0.  Ids are expected to be unique.  An empty
    table gives an empty one."""
    index = index_vectors(vectors, id, label, vector)
    chosen = vectors.filter(anchors).select(F.col(id).cast("long").alias("id")).distinct()
    asked = saved(index.vectors.join(chosen, "id", "left_semi").select("id", "label", "v"), "anchors")
    window = lambda name, low, high: F.struct(name.alias("name"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    every = F.array(window(F.lit(0).cast("long"), F.lit("-Infinity"), F.lit("Infinity"))).cast(WANTED)
    near = saved(best_in_windows(index, asked.withColumn("wanted", every), positives, same=True), "positives").filter("score >= 0")
    low, high = F.expr(f"({least} * score + 99) div 100"), F.expr(f"{most} * score div 100")
    wanted = near.groupBy("id").agg(F.collect_list(window(F.col("found"), low, high)).cast(WANTED).alias("wanted"))
    found = best_in_windows(index, asked.join(wanted, "id"), negatives, same=False)
    scores = near.select("id", F.col("found").alias("name"), F.col("score").alias("positive_score"))
    return found.join(scores, ["id", "name"]).select(
        F.col("id").alias("anchor_id"), F.col("name").alias("positive_id"), F.col("rank").cast("int"), F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
