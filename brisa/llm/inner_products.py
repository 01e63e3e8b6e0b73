"""Exact top-k search by inner product, with cover trees over queries and data.

Vectors are dealt in blocks and queries in groups; every group meets every block.
There both sides are indexed in a cover tree, whose nodes hold a centre and the
radius that covers all below.  Centres and radii bound the inner product of any two
vectors below a pair of nodes, so the pair is left out when that bound is under the
worst k-th score of the query node.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.sources.tables import table_path

LEAF = 512


class Node(NamedTuple):
    rows: np.ndarray
    centre: np.ndarray
    length: float
    radius: float
    children: list[Node]


def cover_tree(x: np.ndarray, rows: np.ndarray, shrink: float = 0.9) -> Node:
    """Centres of a node's children are vectors further apart than ``shrink`` times
    its radius, and each child covers what is within that distance."""
    centre = x[rows[0]]
    distance = np.sqrt(((x[rows] - centre) ** 2).sum(axis=1))
    radius = float(distance.max())
    children = []
    if len(rows) > LEAF and radius > 0:
        left = rows
        while len(left):
            distance = np.sqrt(((x[left] - x[left[0]]) ** 2).sum(axis=1))
            inside = distance <= shrink * radius
            children.append(cover_tree(x, left[inside], shrink))
            left = left[~inside]
    return Node(rows, centre, float(np.sqrt(centre @ centre)), radius, children)


def bound(q: Node, d: Node) -> float:
    """No inner product of a vector below ``q`` with one below ``d`` is larger."""
    most = q.centre @ d.centre + q.length * d.radius + d.length * q.radius + q.radius * d.radius
    return float(most) + 1e-9 * abs(float(most)) + 1e-6


class Search:
    """The best ``k`` of some data for each of some queries."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.ids, self.k = queries, query_ids, data, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.best = np.full((len(queries), k), np.iinfo(np.int64).max)
        some = self.score(np.arange(len(queries)), np.arange(min(len(data), LEAF)))
        enough = some.shape[1] >= k
        #: A score that the k-th best surely reaches, from a first look at some of the data.
        self.floor = np.sort(some, axis=1)[:, -k] if enough else np.full(len(queries), -np.inf)
        if len(queries) and len(data):
            self.walk(cover_tree(queries, np.arange(len(queries))), [cover_tree(data, np.arange(len(data)))])

    def score(self, q: np.ndarray, d: np.ndarray) -> np.ndarray:
        found = self.queries[q] @ self.data[d].T
        return np.where(self.query_ids[q][:, None] == self.ids[d], -np.inf, found)

    def worst(self, q: Node) -> float:
        return float(np.maximum(self.scores[q.rows, -1], self.floor[q.rows]).min())

    def walk(self, q: Node, nodes: list[Node]) -> None:
        worst = self.worst(q)
        nodes = [n for n in nodes if bound(q, n) >= worst]
        if q.children:
            wide = [c for n in nodes for c in (n.children if n.radius > q.radius and n.children else [n])]
            for child in q.children:
                self.walk(child, wide)
            return
        queue = [(-bound(q, n), i, n) for i, n in enumerate(nodes)]
        heapq.heapify(queue)
        number = len(queue)
        while queue and -queue[0][0] >= self.worst(q):
            node = heapq.heappop(queue)[2]
            for child in node.children:
                number += 1
                heapq.heappush(queue, (-bound(q, child), number, child))
            if not node.children:
                self.take(q.rows, node.rows)

    def take(self, q: np.ndarray, d: np.ndarray) -> None:
        """Put what is good enough among the best of each query."""
        found = self.score(q, d)
        row, column = np.nonzero(found >= np.maximum(self.scores[q, -1], self.floor[q])[:, None])
        changed, new = np.unique(row, return_inverse=True)
        if not len(changed):
            return
        rows = np.r_[np.repeat(np.arange(len(changed)), self.k), new]
        scores = np.r_[self.scores[q[changed]].ravel(), found[row, column]]
        ids = np.r_[self.best[q[changed]].ravel(), self.ids[d[column]]]
        order = np.lexsort((ids, -scores, rows))
        counts = np.bincount(rows)
        kept = order[(np.cumsum(counts) - counts)[:, None] + np.arange(self.k)]
        self.scores[q[changed]], self.best[q[changed]] = scores[kept], ids[kept]


def top_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10, id: str = "vec_id", vector: str = "embedding", block: int = 5000, group: int = 5000
) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` vectors with the largest inner
    product for each query, ties to the smaller id, all if there are fewer.

    Both tables hold whole-numbered vectors, so scores are exact.  A vector is not
    compared with those of its own id, nor with vectors of another length.  Null
    vectors, and vectors with a null, take no part.  ``block`` and ``group`` bound
    what one task holds."""

    def dealt(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        usable = F.col(vector).isNotNull() & ~F.exists(vector, lambda v: v.isNull())
        parts = max(1, -(-df.count() // size))
        part = F.pmod(F.xxhash64(F.col(id), F.lit(7)), F.lit(parts)).cast("int")
        return df.filter(usable).select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("v"), F.size(vector).alias("length"), part.alias("part")), parts

    data, blocks = dealt(vectors, block)
    asked, groups = dealt(queries, group)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = data.select("id", "v", "length", F.col("part").alias("b"), every(groups).alias("g"))
    asked = asked.select("id", "v", "length", F.col("part").alias("g"), every(blocks).alias("b"))

    def searched(q: pa.Table, d: pa.Table) -> pa.Table:
        matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(t), -1)
        found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if len(q) and len(d):
            own = q["id"].to_numpy()
            search = Search(matrix(q), own, matrix(d), d["id"].to_numpy(), k)
            real = np.isfinite(search.scores)
            found = np.repeat(own, real.sum(axis=1)), search.best[real], search.scores[real]
        return pa.table({"query_id": found[0], "id": found[1], "score": found[2].astype(np.int64)})

    keys = ["b", "g", "length"]
    found = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(searched, "query_id long, id long, score long")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", order).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")


def nearest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth vector, components in 1024ths."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~v.isin(float("nan"), float("inf"), float("-inf")))
    whole = F.transform("embedding", lambda v: F.floor(1024 * v.cast("double")))
    vectors = vectors.filter(sound).select("vec_id", whole.alias("embedding"))
    return top_products(vectors.filter("vec_id % 100 = 0"), vectors)
