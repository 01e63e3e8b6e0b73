"""Secrets in texts: credential patterns, and random-looking strings told from
ordinary identifiers by two character Markov models."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.store import thinned
from brisa.sources.tables import table_path

#: Patterns by kind, and the least length of what they must hold.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": (ASSIGNED, 6), "access": (r"AKIA[A-Z0-9]+", 20), "hex": (r"[0-9a-f]{24,}", 24)}
#: What the Markov models judge: runs of these characters with a digit and a letter.
RUN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Places of an array that are added up together.
PART = 64
SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def labelled_strings(docs: DataFrame, id: str, text: str, rows: int = 200) -> DataFrame:
    """``value, random``: strings to train on.  Ordinary ones are the words of
    about ``rows`` documents, without what a credential pattern matches; random ones are ``rows`` digests each in
    hexadecimal and base64."""
    clean = F.col(text)
    for pattern, _ in PATTERNS.values():
        clean = F.regexp_replace(clean, pattern, " ")
    words = thinned(docs.select(id, text), id, rows).select(
        F.explode(F.regexp_extract_all(clean, F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("value")
    )
    digest = F.sha2(F.col("id").cast("string"), 256)
    noise = docs.sparkSession.range(rows, numPartitions=1).select(
        F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("value")
    )
    return words.withColumn("random", F.lit(False)).union(noise.withColumn("random", F.lit(True)))


def train_ratios(samples: DataFrame, value: str = "value", random: str = "random") -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of neighbouring
    characters: a square table over the alphabet, as one list.  Only the pair
    counts, at most two per cell, reach the driver."""
    pairs = samples.select(
        F.col(random).alias("random"),
        F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.length(value) - 1, F.lit(1))), lambda i: F.substring(F.col(value), i, 2))).alias("pair"),
    )
    size = len(ALPHABET)
    seen = {True: [0.0] * size**2, False: [0.0] * size**2}
    for row in pairs.groupBy("random", "pair").count().collect():
        a, b = (ALPHABET.find(c) for c in (row.pair or "").ljust(2)[:2])
        if a >= 0 and b >= 0 and row.random is not None:
            seen[row.random][a * size + b] += row["count"]
    share = {}
    for kind, counts in seen.items():
        # Pairs hardly seen lean on how common their second character is.
        totals = [sum(counts[a * size : (a + 1) * size]) for a in range(size)]
        common = [(sum(counts[b::size]) + 1) / (sum(counts) + size) for b in range(size)]
        share[kind] = [(n + 5 * common[i % size]) / (totals[i // size] + 5) for i, n in enumerate(counts)]
    return [math.log(r / o) for r, o in zip(share[True], share[False])]


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of an array of whole numbers up to each place, from 0.

    The array is taken in short parts, so time grows with its length, not the square."""

    def parts(cut: Column) -> Column:
        whole = F.transform(cut, lambda part: F.aggregate(part, F.lit(0), combine))
        return with_value(whole, lambda totals: F.flatten(F.transform(cut, lambda part, i: with_value(
            F.aggregate(F.slice(totals, F.lit(1), i), F.lit(0), combine),
            lambda before: F.transform(part, lambda _, k: F.aggregate(F.slice(part, F.lit(1), k + 1), before, combine)),
        ))))

    numbers = lambda v: F.sequence(F.lit(0), F.floor(F.greatest(F.size(v) - 1, F.lit(0)) / PART).cast("int"))
    return with_value(values, lambda v: with_value(F.transform(numbers(v), lambda i: F.slice(v, i * PART + 1, F.lit(PART))), parts))


def _spans(text: Column, found: Column, pattern: str, kind: str, rank: int) -> Column:
    """Places of all matches: the lengths of the pieces between them add up."""
    sizes = F.transform(found, F.length)
    steps = F.zip_with(F.slice(F.transform(F.split(text, pattern, -1), F.length), F.lit(1), F.size(found)), sizes, lambda gap, size: gap + size)
    span = lambda end, size: F.struct((end - size).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
    return F.zip_with(running(steps, lambda a, b: a + b), sizes, span)


def find_secrets(
    docs: DataFrame, ratios: list[float], text: str = "text", into: str = "secrets", least: float = 20.0
) -> DataFrame:
    """Add the column ``into``: the secrets of each text as ``(start, rank, end,
    kind)`` in characters, the end exclusive, sorted.

    The kinds ``assign``, ``access`` and ``hex`` follow fixed patterns; ``random``
    are other strings of 20 or more characters, with a digit and a letter, that
    are ``e ** least`` times likelier under the model of random strings than under
    that of ordinary identifiers (``ratios``).  A string inside or across a
    pattern's span is not reported twice.  Null and empty texts have no secrets.
    Rows are judged one by one, so repeated rows and ids do not matter; an
    existing column named ``into`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kinds = {kind: pattern for kind, (pattern, _) in PATTERNS.items()} | {"random": RUN}
    own = {kind: f"__{kind}_matches" for kind in kinds}
    out = docs.withColumns({own[kind]: F.regexp_extract_all(body, F.lit(pattern), F.lit(0)) for kind, pattern in kinds.items()})
    value = F.regexp_extract_all(body, F.lit(ASSIGNED), F.lit(2))
    table, size = F.from_json(F.lit(str(ratios)), "array<double>"), len(ALPHABET)

    def ratio(s: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.length(s) - 1),
            F.lit(0.0),
            lambda total, i: total + F.element_at(table, (place(s, i) - 1) * size + place(s, i + 1)),
        )

    def kept(kind: str) -> Column:
        spans = _spans(body, F.col(own[kind]), kinds[kind], kind, list(kinds).index(kind))
        if kind == "random":
            good = F.transform(own[kind], lambda s: s.rlike("[0-9]") & s.rlike("[A-Za-z]") & (ratio(s) >= least))
        elif kind == "assign":
            good = F.transform(value, lambda s: F.length(s) >= PATTERNS[kind][1])
        else:
            good = F.transform(own[kind], lambda s: F.length(s) >= PATTERNS[kind][1])
        picked = F.filter(F.arrays_zip(spans.alias("span"), good.alias("good")), lambda x: x.good)
        return F.when(F.size(own[kind]) > 0, F.transform(picked, lambda x: x.span)).otherwise(F.array().cast(f"array<{SPAN}>"))

    out = out.withColumns({own[kind]: kept(kind) for kind in kinds})
    # In order, a random string overlaps a pattern's span if an earlier one reaches into
    # it, or if the next span begins within it, as random strings don't overlap each other.
    fixed_end = lambda s: F.when(s.kind == "random", 0).otherwise(s.end)

    def apart(spans: Column) -> Column:
        reach = running(F.transform(spans, fixed_end), lambda a, b: F.greatest(a, b))
        free = F.transform(F.arrays_zip(spans.alias("span"), reach.alias("reach")), lambda x, i: F.struct(
            x.span.alias("span"),
            ((x.span.kind != "random") | ((x.reach <= x.span.start) & F.coalesce(F.get(spans, i + 1).start >= x.span.end, F.lit(True)))).alias("free"),
        ))
        return F.transform(F.filter(free, lambda x: x.free), lambda x: x.span)

    spans = F.array_sort(F.concat(*(F.col(c) for c in own.values())))
    found = F.when(F.size(own["random"]) > 0, with_value(spans, apart)).otherwise(spans)
    return out.withColumn(into, found).drop(*own.values())


def place(s: Column, i: Column) -> Column:
    """Place of a string's i-th character in the alphabet, from 1."""
    return F.position(F.substring(s, i, F.lit(1)), F.lit(ALPHABET))


def mask_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets", mark: str = "[SECRET]") -> DataFrame:
    """Put ``mark`` in place of every span of the text; spans that overlap or touch share
    one mark.  A null text stays null."""
    spans = F.col(spans)
    reach = running(F.transform(spans, lambda s: s.end), lambda a, b: F.greatest(a, b))

    def masked(coded: Column, reach: Column) -> Column:
        # Four bytes a character, so that each piece is found without reading up to it.
        piece = lambda a, b: F.decode(F.substring(coded, 4 * a + 1, 4 * (b - a)), "UTF-32")
        before = lambda i: F.when(i > 0, F.get(reach, i - 1)).otherwise(0)
        kept = F.transform(spans, lambda s, i: F.when((s.start > before(i)) | (i == 0), F.concat(piece(before(i), s.start), F.lit(mark))).otherwise(""))
        return F.concat(F.array_join(kept, ""), piece(F.get(reach, F.size(reach) - 1), F.octet_length(coded) / 4))

    hidden = with_value(F.encode(F.col(text), "UTF-32"), lambda coded: with_value(reach, lambda ends: masked(coded, ends)))
    return docs.withColumn(text, F.when(F.size(spans) > 0, hidden).otherwise(F.col(text)))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern and all spans."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    ratios = train_ratios(labelled_strings(docs, "doc_id", "text"))
    found = find_secrets(docs.select("doc_id", "text"), ratios)
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("secrets", lambda s: s.kind != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind in PATTERNS), F.sha2(named(base), 256).alias("base_sha256"), named(F.col("secrets")).alias("spans"))
