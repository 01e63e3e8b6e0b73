"""Removal of passages that occur anywhere else in a corpus, from sorted suffixes.

A passage is any run of ``length`` bytes.  Every run holds an anchor, the stretch of
``ANCHOR`` bytes in it with the smallest hash, so equal runs have equal anchors at equal
places.  Neighbouring runs with one anchor form a segment.  Segments found twice are
repeats as a whole.  Where only the anchor is found again, the segments' texts meet in
one task: there the suffixes that start the runs are merge-sorted.  Two suffixes are
compared by hashes of their prefixes, a binary search for the bytes they have in common,
and neighbours with ``length`` bytes in common are checked byte by byte.  Segments of an
anchor that is met very often are cut smaller first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.store import saved
from brisa.llm.texts import BYTE_CODES, MIX, mix, pieces
from brisa.sources.tables import table_path

ANCHOR = 32
#: Runs that are hashed at once.
PART = 1_000_000
#: Text that a task sorts at once, unless one anchor has more.
SORTED_BYTES = 4_000_000
#: An anchor with more different segments than this has them cut into cells of so many
#: runs, and a cell that is met as often into single runs.
MANY, CELLS = 1_000, (8, 1)
BASE = MIX | np.uint64(1)
#: Its inverse modulo 2 to the power 64.
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
POWERS: dict[np.uint64, np.ndarray] = {}


def powers(of: np.uint64, count: int) -> np.ndarray:
    if of not in POWERS or len(POWERS[of]) < count:
        POWERS[of] = np.cumprod(np.r_[np.uint64(1), np.full(max(count, 2 * PART) - 1, of)])
    return POWERS[of][:count]


class Prefixes:
    """Polynomial hashes of all prefixes of some bytes, which give that of any range."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(INVERSE, len(data) + 1)

    def hash(self, start: np.ndarray | slice, size: np.ndarray | int) -> np.ndarray:
        if isinstance(start, slice):
            return (self.sums[size:] - self.sums[: len(self.sums) - size]) * self.back[: len(self.sums) - size]
        return (self.sums[start + size] - self.sums[start]) * self.back[start]


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, first run, number of runs, place of the anchor after the first run's
    start, anchor hash and content hash of each segment of several texts."""
    for begin in range(0, len(data) - length + 1, PART):
        part = data[begin : begin + PART + length - 1]
        count = len(part) - length + 1
        prefixes = Prefixes(part)
        grams = mix(prefixes.hash(slice(None), ANCHOR))
        # The smallest hash of each run, the first one if several are equal, by doubling.
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        reach, wanted = 1, length - ANCHOR + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        crossing = np.zeros(count + 1, np.int32)
        ends = offsets[1:-1] - begin
        ends = ends[(ends > 0) & (ends < len(part))]
        np.add.at(crossing, np.clip(ends - length + 1, 0, count), 1)
        np.add.at(crossing, np.clip(ends, 0, count), -1)
        inside = np.r_[False, np.cumsum(crossing[:-1]) == 0, False]
        changed = np.r_[True, anchor[1:] != anchor[:-1], True]
        first = np.flatnonzero(inside[1:-1] & (changed[:-1] | ~inside[:-2]))
        last = np.flatnonzero(inside[1:-1] & (changed[1:] | ~inside[2:]))
        runs, ahead = last - first + 1, anchor[first] - first
        content = mix(prefixes.hash(first, runs + length - 1) + mix((runs * 2**20 + ahead).astype(np.uint64)))
        doc = np.searchsorted(offsets, first + begin, "right") - 1
        yield doc, first + begin - offsets[doc], runs, ahead, grams[anchor[first]], content


def common(prefixes: Prefixes, x: np.ndarray, y: np.ndarray, length: int) -> np.ndarray:
    """How many bytes, up to ``length``, the suffixes at ``x`` and ``y`` have in common."""
    found = np.zeros(len(x), np.int64)
    for step in 2 ** np.arange(length.bit_length() - 1, -1, -1):
        fits = np.flatnonzero(found + step <= length)
        a, b = x[fits] + found[fits], y[fits] + found[fits]
        found[fits[prefixes.hash(a, step) == prefixes.hash(b, step)]] += step
    return found


def sort_suffixes(data: np.ndarray, prefixes: Prefixes, start: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Suffixes, given in order of their groups, sorted by their first ``length`` bytes
    within each group: a merge sort of all groups at once."""
    order = np.arange(len(start))
    sizes = np.bincount(group)
    base = np.repeat(np.cumsum(sizes) - sizes, sizes)
    size = np.repeat(sizes, sizes)
    width = 1
    while width < sizes.max(initial=0):
        open = np.flatnonzero(size > width)
        local = open - base[open]
        run = local // width
        left = run % 2 == 0
        other = (run + np.where(left, 1, -1)) * width
        low, high = np.minimum(other, size[open]), np.minimum(other + width, size[open])
        first = low.copy()
        while len(seek := np.flatnonzero(low < high)):
            middle = (low[seek] + high[seek]) // 2
            x, y = start[order[open[seek]]], start[order[base[open[seek]] + middle]]
            shared = common(prefixes, x, y, length)
            inner = np.minimum(shared, length - 1)
            own, their = data[x + inner].astype(np.int16), data[y + inner].astype(np.int16)
            before = np.where(shared == length, ~left[seek], their < own)
            low[seek[before]], high[seek[~before]] = middle[before] + 1, middle[~before]
        target = base[open] + np.minimum(run, run + np.where(left, 0, -1)) * width + local % width + low - first
        order[target] = order[open].copy()
        width *= 2
    return order


def repeated(data: np.ndarray, start: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes begin with the same ``length`` bytes as another one of their group."""
    prefixes, out = Prefixes(data), np.zeros(len(start), bool)
    by_group = np.argsort(group, kind="stable")
    group = np.unique(group[by_group], return_inverse=True)[1]
    start = start[by_group]
    order = sort_suffixes(data, prefixes, start, group, length)
    x, y = order[:-1], order[1:]
    near = np.flatnonzero(group[:-1] == group[1:])
    near = near[prefixes.hash(start[x[near]], length) == prefixes.hash(start[y[near]], length)]
    same = np.ones(len(near), bool)
    loose = np.ndarray(max(0, len(data) - 7), np.uint64, data.tobytes(), strides=(1,))
    for at in [*range(0, length - 7, 8), length - 8]:
        same &= loose[start[x[near]] + at] == loose[start[y[near]] + at]
    good = near[same]
    out[by_group[x[good]]] = out[by_group[y[good]]] = True
    for wrong in np.unique(group[near[~same]]):  # hashes lied: count the texts themselves
        own = np.flatnonzero(group == wrong)
        texts = [data[s : s + length].tobytes() for s in start[own].tolist()]
        counts = Counter(texts)
        out[by_group[own]] = [counts[t] > 1 for t in texts]
    return out


#: Two hashes name a text.
KEY = "k long, l long"
SEGMENT = ["k", "l", "at", "runs", "ahead", "anchor", "content"]
SEGMENTS = f"{KEY}, at long, runs int, ahead int, anchor long, content long"


def find_segments(docs: DataFrame, text: str, length: int) -> DataFrame:
    """The segments of all texts."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k, l = (batch[c].to_numpy() for c in ("k", "l"))
            for lo, _, data, offsets in pieces(batch["t"]):
                for doc, at, runs, ahead, anchor, content in segments(data, offsets, length):
                    columns = [k[lo + doc], l[lo + doc], at, runs.astype(np.int32), ahead.astype(np.int32), anchor.view(np.int64), content.view(np.int64)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), SEGMENT)

    return docs.select("k", "l", F.col(text).alias("t")).mapInArrow(found, SEGMENTS)


def asked_texts(docs: DataFrame, text: str, wanted: DataFrame) -> DataFrame:
    """The texts that some segments stand in, with these segments."""
    asked = wanted.groupBy("k", "l").agg(F.collect_list(F.struct("at", "runs", "ahead", "anchor")).alias("asked"))
    return docs.select("k", "l", F.col(text).cast("binary").alias("t")).join(asked, ["k", "l"])


def cut_texts(docs: DataFrame, text: str, wanted: DataFrame, length: int) -> DataFrame:
    """Segments with their texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()
        for batch in batches:
            for k, l, t, asked in zip(batch["k"].to_pylist(), batch["l"].to_pylist(), batch["t"], batch["asked"]):
                data = t.as_buffer()
                out = [(k, l, *s.values(), data.slice(s["at"], s["runs"] + length - 1).to_pybytes()) for s in asked.as_py()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["k", "l", "at", "runs", "ahead", "anchor", "piece"])

    return asked_texts(docs, text, wanted).mapInArrow(cut, f"{KEY}, at long, runs int, ahead int, anchor long, piece binary")


def cut_cells(docs: DataFrame, text: str, wanted: DataFrame, length: int, width: int) -> DataFrame:
    """Segments cut at every ``width``-th place before their anchor.  What all runs of a
    cell have in common is its anchor from now on."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, l, t, asked in zip(batch["k"].to_pylist(), batch["l"].to_pylist(), batch["t"], batch["asked"]):
                data = np.frombuffer(t.as_buffer(), np.uint8)
                for s in asked.as_py():
                    prefixes = Prefixes(data[s["at"] : s["at"] + s["runs"] + length - 1])
                    cell, first, runs = np.unique((s["ahead"] - np.arange(s["runs"])) // width, return_index=True, return_counts=True)
                    ahead = s["ahead"] - first
                    own = np.uint64(s["anchor"] % 2**64)
                    anchor = mix(prefixes.hash(s["ahead"] - width * cell, length - width + 1) ^ mix(own + cell.astype(np.uint64)))
                    content = mix(prefixes.hash(first, runs + length - 1) + mix((runs * 2**20 + ahead).astype(np.uint64)))
                    columns = [np.full(len(cell), k), np.full(len(cell), l), first + s["at"], runs.astype(np.int32), ahead.astype(np.int32), anchor.view(np.int64), content.view(np.int64)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), SEGMENT)

    return asked_texts(docs, text, wanted).mapInArrow(cut, SEGMENTS)


def sort_pieces(found: DataFrame, length: int) -> DataFrame:
    """The runs of segments with texts that another segment of their anchor repeats."""

    def judged(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        k, l, at, runs, ahead, anchor = (table[c].to_numpy() for c in ("k", "l", "at", "runs", "ahead", "anchor"))
        _, _, data, offsets = next(binary_pieces(table["piece"]))
        segment = np.repeat(np.arange(len(runs)), runs)
        step = np.arange(len(segment)) - np.repeat(np.cumsum(runs) - runs, runs)
        place = np.unique(anchor, return_inverse=True)[1][segment] * 2**20 + ahead[segment] - step
        again = np.r_[False, repeated(data, offsets[segment] + step, place, length), False]
        edge = np.r_[True, segment[1:] != segment[:-1], True] if len(segment) else np.ones(1, bool)
        first = np.flatnonzero(again[1:-1] & (edge[:-1] | ~again[:-2]))
        last = np.flatnonzero(again[1:-1] & (edge[1:] | ~again[2:]))
        own = segment[first]
        columns = [k[own], l[own], at[own] + step[first], at[own] + step[last] + length]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["k", "l", "a", "b"])

    def sorted_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            anchor = batch["anchor"].to_numpy()
            ends = np.r_[np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor)] if len(anchor) else []
            begin = 0
            for end in ends:  # an anchor's segments stay together
                part = batch.slice(begin, end - begin)
                if held and size > SORTED_BYTES and held[-1]["anchor"][-1] != part["anchor"][0]:
                    yield judged(held)
                    held, size = [], 0
                held.append(part)
                size += int(part["runs"].to_numpy().sum()) + length * (end - begin)
                begin = end
        if held:
            yield judged(held)

    ordered = found.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(sorted_pieces, f"{KEY}, a long, b long")


def binary_pieces(column: pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    return pieces(pa.concat_arrays([c.cast(pa.large_binary()).view(pa.large_string()) for c in column.chunks]), 2**40)


def match_segments(every: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The parts of texts whose whole segment is found again; and one segment of each
    content whose anchor is found with other contents, of which there are ``kinds``."""
    counts = every.groupBy("anchor", "content").agg(F.count("*").alias("n"))
    kinds = counts.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("all")).filter("all > 1")
    matched = saved(counts.join(kinds, "anchor").select("anchor", "content", "n", "kinds"), "matched")
    found = saved(every.join(matched, ["anchor", "content"]), "found")
    whole = found.filter("n > 1").select("k", "l", F.col("at").alias("a"), (F.col("at") + F.col("runs") + length - 1).alias("b"))
    return whole, saved(found.filter("kinds > 1").dropDuplicates(["anchor", "content"]), "open")


def find_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 200, into: str = "repeats") -> DataFrame:
    """Add the column ``into``: the parts of each text covered by a run of ``length``
    bytes that also starts anywhere else, in this or another row.

    Parts are ``(start, end)`` in bytes of UTF-8, the end exclusive, in order and apart
    from each other.  Null, empty and short texts have none.  Rows that repeat an id and
    its text are copies like any others.  An existing column ``into`` is replaced."""
    own = [F.xxhash64(F.lit(seed), F.col(id).cast("string"), F.col(text)).alias(name) for seed, name in ((1, "k"), (2, "l"))]
    named = docs.filter(F.octet_length(text) >= length).select(*own, F.col(text).alias("t"))
    parts, level = [], saved(find_segments(named, "t", length), "segments")
    for width in (*CELLS, None):
        whole, open = match_segments(level, length)
        few, often = open.filter(F.col("kinds") <= MANY), open.filter(F.col("kinds") > MANY)
        parts += [whole, saved(sort_pieces(cut_texts(named, "t", few, length), length), "sorted")]
        if not width or often.isEmpty():
            break
        level = saved(cut_cells(named, "t", often, length, width), "cells")
    parts = reduce(DataFrame.union, parts).groupBy("k", "l").agg(F.array_sort(F.collect_list(F.struct("a", "b"))).alias("parts"))

    @F.arrow_udf("array<struct<start:long,end:long>>")
    def merged(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for row in column:
                begin, end = (row.values.field(i).to_numpy() for i in (0, 1)) if row.is_valid else (np.zeros(0, np.int64),) * 2
                reach = np.maximum.accumulate(end)
                new = np.flatnonzero(np.r_[True, begin[1:] > reach[:-1]][: len(begin)])
                out.append([{"start": a, "end": b} for a, b in zip(begin[new].tolist(), reach[np.r_[new[1:] - 1, len(begin) - 1][: len(new)]].tolist())])
            yield pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))

    parts = parts.select(F.col("k").alias("__k"), F.col("l").alias("__l"), merged("parts").alias("__parts"))
    keyed = docs.withColumns({"__k": own[0], "__l": own[1]}).join(parts, ["__k", "__l"], "left")
    nothing = F.array().cast("array<struct<start:long,end:long>>")
    return keyed.withColumn(into, F.coalesce("__parts", nothing)).select(*(c for c in docs.columns if c != into), into)


def without_parts(docs: DataFrame, text: str = "text", parts: str = "repeats", into: str = "kept") -> DataFrame:
    """Add the column ``into``: the bytes of each text without some parts of it.  A cut
    may fall within a character, so they are bytes.  A null text gives none."""

    @F.arrow_udf("binary")
    def kept(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in columns:
            out = []
            for t, row in zip(texts, spans):
                data, rest, at = t.as_buffer(), [], 0
                for s in row.as_py():
                    rest.append(data.slice(at, s["start"] - at).to_pybytes())
                    at = s["end"]
                out.append(b"".join([*rest, data.slice(at).to_pybytes()]))
            yield pa.array(out, pa.binary())

    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.withColumn(into, kept(body, F.col(parts)))


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document, and a digest of what is left."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = without_parts(find_repeats(docs))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
