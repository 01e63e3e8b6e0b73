"""Document statistics, and gradient-boosted trees that judge quality by them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.store import thinned
from brisa.sources.tables import table_path

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS, DIGITS, MARKS = bytes(range(65, 91)), b"0123456789", b"!?.,;:"
CONTINUATION = bytes(range(0x80, 0xC0))
#: Features, and the direction in which each may move the score: more symbols,
#: repeated lines or repeated words never make a document better.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1, "capitals": 0, "digits": 0, "marks": 0}


def statistics(text: bytes) -> list[int]:
    """``COUNTS`` of a UTF-8 text, then its capitals, digits, punctuation marks and lines.

    Words stand between ASCII white space.  Repeated words are those in runs of
    three words that occur twice or more, the first time included."""
    words = text.split()
    count = lambda which: len(text) - len(text.translate(None, which))
    lines = [line for line in text.split(b"\n") if line.strip()]
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(distinct := set(runs)) < len(runs):
        often = {run for run, n in Counter(runs).items() if n > 1}
        until = 0
        for i, run in enumerate(runs):
            if run in often:
                repeated += i + 3 - max(i, until)
                until = i + 3
    del distinct
    return [
        len(words), len(text.translate(None, SPACE + CONTINUATION)), count(SYMBOLS), len(lines) - len(set(lines)), repeated,
        count(CAPITALS), count(DIGITS), count(MARKS), len(lines),
    ]


def features(stats: np.ndarray) -> np.ndarray:
    """``FEATURES`` of rows of ``statistics``."""
    words, chars, symbols, dup_lines, repeats, capitals, digits, marks, lines = stats.T.astype(float)
    some, per_char = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack(
        [words, chars / some, symbols / per_char, dup_lines / np.maximum(lines, 1), repeats / some, capitals / per_char, digits / per_char, marks / per_char], axis=1
    )


class Trees(NamedTuple):
    """Boosted trees of one depth as arrays: one row per tree, inner nodes in level order."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of each row, all trees walked at once."""
        trees = np.arange(len(self.leaf))
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(int(np.log2(self.leaf.shape[1]))):
            right = np.take_along_axis(x, self.feature[trees, node], axis=1) > self.threshold[trees, node]
            node = 2 * node + 1 + right
        total = self.base + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def boost(
    x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 40, depth: int = 3, rate: float = 0.2, bins: int = 32, least: float = 5.0
) -> Trees:
    """Fit boosted trees to labels 0 and 1.  Along a feature with direction -1 (or
    +1) no leaf on the far side of a split scores higher (lower) than one before it."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], axis=1)
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    total = np.full(len(y), base)
    feature, threshold, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    value = lambda g, h: g / (h + 1.0)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, np.maximum(p * (1 - p), 1e-6)
        members, bounds = {0: np.arange(len(y))}, {0: (-np.inf, np.inf)}
        for node in range(2 * inner + 1):
            rows, (low, high) = members[node], bounds[node]
            if node >= inner:
                leaf[tree, node - inner] = rate * np.clip(value(gradient[rows].sum(), weight[rows].sum()), low, high)
                total[rows] += leaf[tree, node - inner]
                continue
            best = (0.0, 0, len(cuts[0]), 0.0, 0.0)
            for f, direction in enumerate(directions):
                g = np.cumsum(np.bincount(binned[rows, f], gradient[rows], len(cuts[f]) + 1))
                h = np.cumsum(np.bincount(binned[rows, f], weight[rows], len(cuts[f]) + 1))
                left, right = np.clip(value(g, h), low, high)[:-1], np.clip(value(g[-1] - g, h[-1] - h), low, high)[:-1]
                gain = g[:-1] * left + (g[-1] - g[:-1]) * right - g[-1] * np.clip(value(g[-1], h[-1]), low, high)
                allowed = (h[:-1] >= least) & (h[-1] - h[:-1] >= least) & ((right - left) * direction >= 0)
                if allowed.any() and (top := np.where(allowed, gain, -np.inf)).max() > best[0]:
                    at = int(top.argmax())
                    best = (top[at], f, at, left[at], right[at])
            gain, f, at, left, right = best
            goes_right = binned[rows, f] > at
            members[2 * node + 1], members[2 * node + 2] = rows[~goes_right], rows[goes_right]
            bounds[2 * node + 1] = bounds[2 * node + 2] = (low, high)
            if gain > 0:
                feature[tree, node], threshold[tree, node] = f, cuts[f][at]
                middle = (left + right) / 2
                if directions[f]:
                    sides = [(low, middle), (middle, high)][:: directions[f]]
                    bounds[2 * node + 1], bounds[2 * node + 2] = sides
    return Trees(base, feature, threshold, leaf)


def fit_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", rows: int = 4000) -> Trees:
    """Trees fitted on about ``rows`` labelled documents."""
    chosen = thinned(labels.filter(F.col(label).isNotNull()).select(id, label), id, rows)
    found = docs.select(id, F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("t")).join(F.broadcast(chosen), id).select("t", label).toArrow()
    stats = np.array([statistics(t.as_py()) for t in found["t"]], np.int64).reshape(-1, 9)
    return boost(features(stats), np.array(found[label].to_pylist(), float), list(FEATURES.values()))


def judge_quality(docs: DataFrame, trees: Trees, text: str = "text", into: str = "quality_rules", least: float = 0.5) -> DataFrame:
    """Add the column ``into``: ``COUNTS``, ``score`` and ``kept`` (score of ``least`` or more).

    Null and empty texts have counts of 0 and are scored like any text.  Rows are
    judged one by one; an existing column named ``into`` is replaced."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS) + ", score double")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            stats = np.array([statistics(t.as_py() or b"") for t in batch], np.int64).reshape(-1, 9)
            columns = [pa.array(c) for c in stats.T[: len(COUNTS)]]
            yield pa.StructArray.from_arrays([*columns, pa.array(trees.score(features(stats)))], [*COUNTS, "score"])

    out = docs.withColumn(into, judged(F.encode(F.col(text), "UTF-8")))
    return out.withColumn(into, F.col(into).withField("kept", F.col(f"{into}.score") >= least))


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document.  Texts under 50 words, or with over
    half of their words in repeated runs, fail whatever the trees say."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    trees = fit_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    judged = judge_quality(docs, trees).select("doc_id", "quality_rules.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "score")
