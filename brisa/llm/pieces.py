"""Sampled SentencePiece segmentations, and lossless decoding.

Every way to write a word in the model's pieces is a path through a lattice.
Forward filtering sums the weights of all paths to each place of the word, and
backward sampling walks back from its end, each step with the probability that
these sums give it.  The random numbers follow from the row's key, so a row is
segmented the same way in every run.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.texts import MIX, mix
from brisa.sources.tables import table_path

#: How models write a space; a text's own such character is written in bytes.
SPACE, OWN = 0x2581, 0x110000
#: Longer runs without a space are cut where no piece can stand across.
LONGEST = 32
FILTER_BITS = 19
CERTAIN = 2**31 - 1
#: Places of all words whose lattices a task remembers at once.
REMEMBERED = 300_000
#: Characters that are handled at once, and rows at most.
PART, ROWS = 200_000, 1000


class Vocabulary(NamedTuple):
    """Piece hashes in order with their ids; for each value of the first
    ``FILTER_BITS`` bits of a hash, whether a piece (2) or a beginning of one (1)
    may have it; the weight of each id, that of an unknown character, and the bytes each
    id stands for; and the pairs of characters that stand next to each other in a piece."""

    hashes: np.ndarray
    ids: np.ndarray
    filter: np.ndarray
    weight: np.ndarray
    unknown: float
    first_byte: int
    spelled: list[bytes]
    pairs: np.ndarray


def character_codes(c: np.ndarray) -> np.ndarray:
    return mix(c.astype(np.uint64) + np.uint64(77)) | np.uint64(1)


def load_vocabulary(path: str, sharpness: float = 1.0) -> Vocabulary:
    """The pieces of a SentencePiece model file with byte pieces.  A piece weighs what
    the model's scores say: its probability in a unigram model; in one of merges, whose
    scores only rank them, a weight that falls with the rank.  Either is taken to the
    power ``sharpness``: 0 treats all pieces alike."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    usual = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    spelled = [b""] * size
    for i in range(size):
        spelled[i] = bytes([int(names[i][3:5], 16)]) if model.is_byte(i) else b""
    for i in usual:
        spelled[i] = names[i].replace(chr(SPACE), " ").encode()
    chains = [running_hashes(names[i]) for i in usual]
    hashes = np.array([chain[-1] for chain in chains], np.uint64)
    order = np.argsort(hashes)
    possible = np.zeros(2**FILTER_BITS, np.uint8)
    possible[np.array([h for chain in chains for h in chain[:-1]], np.uint64) >> np.uint64(64 - FILTER_BITS)] = 1
    possible[hashes >> np.uint64(64 - FILTER_BITS)] |= 2
    scores = np.array([model.get_score(i) for i in range(size)])
    ranked = (scores[usual] == np.round(scores[usual])).all()
    weight = (np.arange(size) + 1.0) ** -sharpness if ranked else np.exp(scores * sharpness)
    unknown = (size + 1.0) ** -sharpness if ranked else float(weight[usual].min())
    pairs = np.unique(np.array([pair_code(ord(a), ord(b)) for i in usual for a, b in zip(names[i], names[i][1:])], np.int64))
    first_byte = next(i for i in range(size) if model.is_byte(i))
    return Vocabulary(hashes[order], np.array(usual, np.int32)[order], possible, weight, unknown, first_byte, spelled, pairs)


def pair_code(a, b):
    return a * 2**21 + b


def running_hashes(name: str) -> list[int]:
    """The hash of each beginning of a piece, up to the whole piece."""
    chain, value = [], 0
    for code in character_codes(np.array([ord(c) for c in name], np.uint32)):
        value = (value * int(MIX) + int(code)) % 2**64
        chain.append(value)
    return chain


class Lattice(NamedTuple):
    """Ways to reach each place of some words, long pieces first: where those of a
    place begin, and for each way the chance that it or an earlier one is taken
    (of ``CERTAIN``), the place before, and the piece between."""

    first: np.ndarray
    chance: np.ndarray
    before: np.ndarray
    piece: np.ndarray


def build_lattice(chars: np.ndarray, start: np.ndarray, size: np.ndarray, words: Vocabulary) -> Lattice:
    """The lattice of several words; word ``w`` has the places ``start[w] + w`` and on."""
    word = np.repeat(np.arange(len(size), dtype=np.int32), size)
    offset = np.arange(len(chars), dtype=np.int32) - np.repeat(start.astype(np.int32), size)
    left = np.repeat(size.astype(np.int32), size) - offset
    codes = character_codes(chars)
    at, value, length = np.arange(len(chars), dtype=np.int32), np.zeros(len(chars), np.uint64), 0
    begins, afters, found = [], [], []
    while len(at):
        length += 1
        value *= MIX
        value += codes[at + np.int32(length - 1)]
        slot = value >> np.uint64(64 - FILTER_BITS)
        possible = words.filter[slot]
        likely = np.flatnonzero(possible & 2)
        place = np.minimum(np.searchsorted(words.hashes, value[likely]), len(words.hashes) - 1)
        right = words.hashes[place] == value[likely]
        begin, piece = at[likely[right]], words.ids[place[right]]
        if length == 1:  # an unknown character is still a step
            every = -1 - chars.astype(np.int32)
            every[begin] = piece
            begin, piece = at, every
        begins.append(begin)
        found.append(piece)
        afters.append(begin + word[begin] + np.int32(length))
        longer = np.flatnonzero((left[at] > length) & (possible & 1 == 1))
        at, value = at[longer], value[longer]
    begin, after, piece = (np.concatenate(x[::-1]) for x in (begins, afters, found))
    order = np.argsort(after, kind="stable")
    begin, after, piece = begin[order], after[order], piece[order]
    before = begin + word[begin]
    # Logarithms, as the weights of all paths to the end of a very long word are tiny.
    share = np.log(np.where(piece < 0, words.unknown, words.weight[np.maximum(piece, 0)]))
    total = np.full(len(chars) + len(size), -np.inf)
    total[start + np.arange(len(size))] = 0.0
    steps = offset[begin]
    order = np.argsort(steps, kind="stable")
    for step in np.split(order, np.cumsum(np.bincount(steps))[:-1]):
        share[step] += total[before[step]]
        np.logaddexp.at(total, after[step], share[step])
    share = np.exp(share - total[after])
    # Whole numbers add up alike wherever a word stands among others.
    chance = np.cumsum((share * CERTAIN).astype(np.int64))
    ends = np.cumsum(np.bincount(after, minlength=len(total)))
    sizes = np.diff(np.r_[0, ends])
    chance -= np.repeat(np.r_[0, chance][ends - sizes], sizes)
    chance[ends[sizes > 0] - 1] = CERTAIN
    return Lattice(*(x.astype(np.int32) for x in (ends - sizes, chance, before, piece)))


class Lattices:
    """The lattices of the words met so far, so that frequent words are built once."""

    def __init__(self, words: Vocabulary):
        self.words = words
        self.forget()

    def forget(self) -> None:
        self.hashes, self.goals = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.all = Lattice(*(np.zeros(0, np.int32) for _ in Lattice._fields))

    def find(self, hashes: np.ndarray, chars: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """First place of each word; the hashes are in order and differ."""
        if len(self.all.first) > REMEMBERED:
            self.forget()
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if new.any():
            sizes = size[new]
            starts = np.cumsum(sizes) - sizes
            letters = chars[np.arange(sizes.sum()) + np.repeat(start[new] - starts, sizes)]
            fresh = build_lattice(letters, starts, sizes, self.words)
            places, ways = np.int32(len(self.all.first)), np.int32(len(self.all.chance))
            moved = fresh._replace(first=fresh.first + ways, before=fresh.before + places)
            self.all = Lattice(*map(np.concatenate, zip(self.all, moved)))
            known = np.r_[self.hashes, hashes[new]]
            order = np.argsort(known, kind="stable")
            self.hashes, self.goals = known[order], np.r_[self.goals, starts + np.arange(len(starts)) + places][order]
        return self.goals[np.searchsorted(self.hashes, hashes)]


def sample_pieces(texts: list[str], keys: np.ndarray, lattices: Lattices) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and where each text's begin."""
    plain = "".join(f" {t}" if t else "" for t in texts)
    chars = np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    ends = np.cumsum([len(t) + 1 if t else 0 for t in texts])
    chars[chars == SPACE] = OWN
    space = chars == 32
    chars[space] = SPACE
    begin = space & ~np.r_[False, space[:-1]]
    text_starts = np.r_[0, ends[:-1]]
    begin[text_starts[text_starts < len(chars)]] = True
    start = np.flatnonzero(begin)
    size = np.diff(np.r_[start, len(chars)])
    if (long := size > LONGEST).any():
        inner = np.flatnonzero(np.repeat(long, size) & ~begin)
        codes = pair_code(chars[inner - 1].astype(np.int64), chars[inner].astype(np.int64))
        begin[inner[~np.isin(codes, lattices.words.pairs)]] = True
        start = np.flatnonzero(begin)
        size = np.diff(np.r_[start, len(chars)])
    # Equal words share one lattice.
    within = np.arange(len(chars)) - np.repeat(start, size)
    powers = np.cumprod(np.full(size.max(initial=1), MIX))
    spread = np.add.reduceat(character_codes(chars) * powers[within], start) if len(start) else np.zeros(0, np.uint64)
    hashes, one, same = np.unique(mix(spread + size.astype(np.uint64)), return_index=True, return_inverse=True)
    goal = lattices.find(hashes, chars, start[one], size[one])[same]
    lattice = lattices.all
    # All words walk back at once, from their ends to their beginnings.
    text = np.searchsorted(ends, start, "right")
    seed = mix(keys.astype(np.uint64)[text] + (start - text_starts[text]).astype(np.uint64) * MIX)
    place, active = goal + size, np.arange(len(start))
    taken, pieces, count = [], [], np.zeros(len(start), np.int64)
    while len(active):
        seed[active] = mix(seed[active] + MIX)
        draw = np.minimum(seed[active] >> np.uint64(33), CERTAIN - 1).astype(np.int32)
        edge = lattice.first[place[active]]
        later = np.flatnonzero(lattice.chance[edge] <= draw)
        while len(later):
            edge[later] += 1
            later = later[lattice.chance[edge[later]] <= draw[later]]
        taken.append(active)
        pieces.append(lattice.piece[edge])
        count[active] += 1
        place[active] = lattice.before[edge]
        active = active[place[active] > goal[active]]
    last = np.cumsum(count)
    out = np.zeros(last[-1] if len(last) else 0, np.int64)
    for step, (who, piece) in enumerate(zip(taken, pieces)):
        out[last[who] - 1 - step] = piece
    begins = np.r_[0, last][np.searchsorted(start, np.r_[0, ends])]
    return spell_unknown(out, begins, lattices.words)


def spell_unknown(pieces: np.ndarray, begins: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Write characters without a piece, kept as negative numbers, in byte pieces."""
    unknown = pieces < 0
    if not unknown.any():
        return pieces, begins
    different, which = np.unique(pieces[unknown], return_inverse=True)
    spelled = [chr(SPACE if -1 - c == OWN else -1 - c).encode("utf-8", "surrogatepass") for c in different.tolist()]
    sizes = np.ones(len(pieces), np.int64)
    sizes[unknown] = np.array([len(b) for b in spelled])[which]
    ends = np.cumsum(sizes)
    out = np.repeat(pieces, sizes)
    table = np.array([list(b.ljust(4, b"\0")) for b in spelled])
    at = np.flatnonzero(out < 0)
    out[at] = words.first_byte + table[np.repeat(which, sizes[unknown]), at - np.repeat(ends - sizes, sizes)[at]]
    return out, np.r_[0, ends][begins]


def spell(ids: np.ndarray, begins: np.ndarray, spelled: list[bytes]) -> list[bytes]:
    """The UTF-8 bytes of several texts, whose pieces begin at ``begins``."""
    return [b"".join(map(spelled.__getitem__, ids[a:b].tolist()))[1:] for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())]


def encode_pieces(
    docs: DataFrame, words: Vocabulary, id: str = "doc_id", text: str = "text", into: str = "pieces", exact: str | None = None, seed: int = 3
) -> DataFrame:
    """Add the column ``into``: one sampled segmentation of each text, as piece ids; and
    ``exact``, if named: whether they decode to the very text.

    A segmentation depends on the text, the row's id and ``seed`` only; repeated rows get
    the same one.  As usual for such models, a space is put before the text.  Null texts
    give null (which is exact) and empty texts no pieces.  Existing columns of these
    names are replaced."""
    made = {into: "array<int>"} | ({exact: "boolean"} if exact else {})
    kept = [c for c in docs.columns if c not in made]
    rows = docs.select(*kept, F.xxhash64(F.lit(seed), F.col(id).cast("string")).alias("__key"), F.col(text).cast("string").alias("__text"))
    schema = docs.select(*kept, *(F.lit(None).cast(kind).alias(name) for name, kind in made.items())).schema

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(words)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.utf8_length(batch["__text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            at = 0
            while at < batch.num_rows:  # texts and pieces of few rows are held at once
                end = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PART, "right"))
                part = batch.slice(at, min(max(end - at, 1), ROWS))
                at += part.num_rows
                texts = part["__text"].to_pylist()
                ids, begins = sample_pieces([t or "" for t in texts], part["__key"].to_numpy(), lattices)
                offsets = pa.array(begins.astype(np.int32), mask=np.r_[[t is None for t in texts], False].astype(bool))
                columns = [*part.columns[: len(kept)], pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))]
                if exact:
                    columns.append(pa.array([(t or "").encode("utf-8", "surrogatepass") == b for t, b in zip(texts, spell(ids, begins, words.spelled))]))
                yield pa.RecordBatch.from_arrays(columns, [*kept, *made])

    return rows.mapInArrow(encoded, schema)


def decode_pieces(pieces: Column, words: Vocabulary) -> Column:
    """The text that piece ids stand for, exactly as it was encoded; null for null."""
    spelled = words.spelled

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            begins = np.cumsum([0, *(len(row) if row.is_valid else 0 for row in batch)])
            texts = spell(batch.flatten().to_numpy(zero_copy_only=False), begins, spelled)
            yield pa.array(texts, pa.binary(), mask=~batch.is_valid().to_numpy(zero_copy_only=False))

    return F.decode(decoded(pieces), "UTF-8")


def piece_report(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the very text.

    ``model`` is the path of a SentencePiece model, by default the one in the folder
    that the environment variable ``TOKENIZER_DIR`` names."""
    words = load_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    encoded = encode_pieces(docs, words, exact="exact")
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "exact")
