"""Vectorised views of text batches: bytes, words and their hashes.

All functions work on whole Arrow batches in pieces of bounded size, so the
memory of a Python worker does not depend on the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
#: One fixed random number per byte value, capital and small ASCII letters alike.
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


class Words(NamedTuple):
    """Words of several texts: byte range, text number and hash of each."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(31))) * MIX
    return h ^ (h >> np.uint64(29))


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``lo`` to ``hi`` of a string column with their UTF-8 bytes and
    offsets, at most ``limit`` bytes at a time unless one text is longer.
    Nulls count as empty texts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, raw, data = column.buffers()
    offsets = np.frombuffer(raw, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty byte range; the ranges are in order and do not overlap."""
    if not len(start):
        return np.zeros(0, np.uint64)
    lengths = end - start
    at = np.concatenate([[0], np.cumsum(lengths)])
    within = np.arange(at[-1]) - np.repeat(at[:-1], lengths)
    powers = np.cumprod(np.full(int(lengths.max()), MIX | np.uint64(1)))
    values = codes[data[within + np.repeat(start, lengths)]] * powers[within]
    return mix(np.add.reduceat(values, at[:-1]) + lengths.astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, fold: bool = False) -> Words:
    """The words between ASCII white space of each text; ``fold`` ignores the
    case of ASCII letters in the hashes."""
    inside = ~WHITESPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    start = np.flatnonzero(inside & (edge[:-1] | ~before))
    end = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, doc, range_hashes(data, start, end, FOLDED_CODES if fold else BYTE_CODES))


def windows(values: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` consecutive words within a text, and the index of its first word."""
    n = len(values.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(values.doc[:n] == values.doc[size - 1 :])
    run = values.hash[first].copy()
    for k in range(1, size):
        run = mix(run) + values.hash[first + k]
    return mix(run), first


def by_text(doc: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The order that sorts by text number, then by value."""
    order = np.argsort(value)
    small = doc[order].astype(np.uint16) if len(doc) and doc.max() < 2**16 else doc[order]
    return order[np.argsort(small, kind="stable")]
