"""A small convolutional network over the bytes of a text, as a quality classifier.

Each filter looks at ``WIDTH`` bytes at a time and keeps its strongest answer in
every chunk; chunks overlap and cover the whole text, and the mean of their answers
gives one probability.  Texts enter as bytes, so a filter is a table of one weight
per place and byte value.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.store import thinned
from brisa.llm.texts import pieces
from brisa.sources.tables import table_path

WIDTH, STRIDE = 8, 4
#: Filter positions of a chunk, and how far apart chunks begin: the last tenth is shared.
CHUNK, ADVANCE = 128, 115


class Network(NamedTuple):
    filters: np.ndarray  # place, byte value, filter
    weights: np.ndarray
    bias: float


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with zeros between them, where each filter position of each
    chunk begins, and the text of each chunk.  Every text has at least one chunk."""
    sizes = np.diff(offsets)
    begins = offsets[:-1] + 2 * WIDTH * np.arange(len(sizes))
    padded = np.zeros(len(data) + 2 * WIDTH * len(sizes), np.uint8)
    padded[np.arange(len(data)) + np.repeat(begins - offsets[:-1], sizes)] = data
    places = np.maximum(0, -(-(sizes - WIDTH) // STRIDE)) + 1
    counts = np.maximum(0, -(-(places - CHUNK) // ADVANCE)) + 1
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = np.minimum(number[:, None] * ADVANCE + np.arange(CHUNK), places[text, None] - 1)
    return padded, begins[text, None] + STRIDE * place, text


def answers(network: Network, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each filter's answer at each position of some chunks."""
    total = network.filters[0][data[at]]
    for k in range(1, WIDTH):
        total += network.filters[k][data[at + k]]
    return total


def score(network: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of each text."""
    padded, at, text = chunks(data, offsets)
    parts = [np.tanh(answers(network, padded, at[i : i + 64]).max(axis=1)) @ network.weights for i in range(0, len(at), 64)]
    total = np.bincount(text, np.concatenate(parts), len(offsets) - 1) / np.bincount(text, minlength=len(offsets) - 1)
    return 1 / (1 + np.exp(-(total + network.bias)))


def train(texts: list[bytes], labels: np.ndarray, filters: int = 12, passes: int = 6, batch: int = 64, rate: float = 0.02, seed: int = 5) -> Network:
    """Fit the network to labels 0 and 1 by gradient steps over small batches (Adam)."""
    random = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    values = [
        random.normal(0, 0.1, (WIDTH, 256, filters)).astype(np.float32),
        random.normal(0, 0.5, filters).astype(np.float32),
        np.array([np.log(share / (1 - share))], np.float32),
    ]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(passes):
        order = random.permutation(len(texts))
        for rows in (order[i : i + batch] for i in range(0, len(order), batch)):
            step += 1
            offsets = np.cumsum([0, *(len(texts[i]) for i in rows)])
            padded, at, text = chunks(np.frombuffer(b"".join(texts[i] for i in rows), np.uint8), offsets)
            network = Network(values[0], values[1], float(values[2][0]))
            found = answers(network, padded, at)
            best = found.argmax(axis=1)
            hidden = np.tanh(np.take_along_axis(found, best[:, None], axis=1)[:, 0])
            of_text = np.bincount(text, minlength=len(rows))
            total = np.bincount(text, hidden @ network.weights, len(rows)) / of_text + network.bias
            error = (1 / (1 + np.exp(-total)) - labels[rows]) / len(rows)
            per_chunk = (error / of_text)[text]
            slope = (per_chunk[:, None] * network.weights * (1 - hidden**2)).astype(np.float32)
            start = np.take_along_axis(at, best, axis=1)
            by_filter = np.zeros_like(values[0])
            for k in range(WIDTH):
                np.add.at(by_filter[k], (padded[start + k], np.arange(filters)[None]), slope)
            for i, gradient in enumerate((by_filter + 1e-5 * values[0], per_chunk @ hidden, np.array([error.sum()]))):
                means[i] = 0.9 * means[i] + 0.1 * gradient
                squares[i] = 0.99 * squares[i] + 0.01 * gradient**2
                values[i] = (values[i] - rate * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return Network(values[0], values[1], float(values[2][0]))


def fit_classifier(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", rows: int = 3000) -> Network:
    """A network trained on about ``rows`` labelled documents, each with its whole text."""
    chosen = thinned(labels.filter(F.col(label).isNotNull()).select(id, label), id, rows)
    found = docs.select(id, F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("t")).join(F.broadcast(chosen), id).sort(id).toArrow()
    return train(found["t"].to_pylist(), np.array(found[label].to_pylist(), np.float32))


def classify(docs: DataFrame, network: Network, text: str = "text", into: str = "quality_score") -> DataFrame:
    """Add the column ``into``: the probability that a text is good.  Null texts
    count as empty, which get a score as well.  Rows are judged one by one; an
    existing column named ``into`` is replaced."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [score(network, data, offsets) for _, _, data, offsets in pieces(batch)]
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    return docs.withColumn(into, scored(F.col(text)))


def learned_labels(labels: DataFrame) -> DataFrame:
    """The labels that may be learned from; a fixed third is held out."""
    return labels.filter(~is_held_out())


def is_held_out(id: str = "doc_id"):
    return F.crc32(F.col(id).cast("string")) % 3 == 1


def quality_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    network = fit_classifier(docs, learned_labels(spark.read.parquet(table_path(folder, "labels"))))
    scored = classify(docs, network, into="score")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
