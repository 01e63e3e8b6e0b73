"""Exact set-similarity join of documents on their word shingles.

Two documents link when their sets of five-word shingles have a Jaccard similarity
of 0.8 or more.  Relations between sets save most of the work:

* equal sets are one set;
* a set is first compared with the most typical document that shares one of its
  lowest shingles, and a set found similar takes over that document's answers, so pairs
  inside such a class are never looked at;
* the lists of documents per shingle are read in blocks of similar set size, and
  entries whose positions in their sets rule out the similarity are skipped.

Every remaining pair that shares enough of the first shingles of both sets is
checked on the whole sets, so no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.llm.components import connected_components
from brisa.llm.store import RUNTIME_FILTER, saved
from brisa.llm.texts import by_text, mix, pieces, windows, words
from brisa.sources.tables import table_path

#: Shingles remembered as common; they come last in every set.
COMMON = 262_144
#: Shingles by which a set looks for a class to join.
LOWEST = 4
#: Shingles that a task holds at once to see which of them come again.
HELD = 3_000_000
#: Early common shingles that a pair must show, if its heads surely share so many.
FEW = 2


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some texts at a time: how many, and the text number and hash of each of
    their different shingles, in that order.  A text of fewer words than ``size``
    has one shingle, the whole of it."""
    for lo, hi, data, offsets in pieces(texts):
        found = words(data, offsets, fold=True)
        value, first = windows(found, size)
        doc = found.doc[first]
        counts = np.bincount(found.doc, minlength=hi - lo)
        for few in range(1, size):
            if (short := counts == few).any():
                runs, first = windows(found, few)
                own = short[found.doc[first]]
                value, doc = np.r_[value, mix(runs[own] + np.uint64(few))], np.r_[doc, found.doc[first[own]]]
        order = by_text(doc, value)
        doc, value = doc[order], value[order]
        new = np.r_[True, (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])][: len(doc)]
        yield hi - lo, doc[new], value[new]


def common_shingles(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """The shingles of most documents, ``COMMON`` at most, counted where a task meets
    them again.  They only decide which shingles come last in a set, never what is
    similar."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(met), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], ["s", "n"])

        met, held = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for _, _, value in shingle_sets(batch.column(0), size):
                met.append(value)
                held += len(value)
                if held > HELD:
                    yield repeated()
                    met, held = [np.zeros(0, np.uint64)], 0
        yield repeated()

    found = docs.select(text).mapInArrow(counted, "s long, n long").groupBy("s").agg(F.sum("n").alias("n"))
    rows = found.orderBy(F.desc("n"), "s").limit(COMMON).select("s").toArrow()
    return np.sort(rows["s"].to_numpy().view(np.uint64))


def set_heads(docs: DataFrame, id: str, text: str, size: int, least: float, common: np.ndarray) -> DataFrame:
    """Per document the number of its shingles ``n``, two fingerprints of the set,
    its ``head``, so many of its first shingles that similar sets share one, and its
    ``lowest`` few, common or not, which very similar sets mostly have in common.
    ``rare`` counts those that are not common."""

    @F.arrow_udf("n int, a long, b long, head array<long>, lowest array<long>, rare int")
    def headed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for rows, doc, value in shingle_sets(batch, size):
                n = np.bincount(doc, minlength=rows)
                start = np.cumsum(n) - n
                some = n > 0
                a, b = np.zeros(rows, np.uint64), np.zeros(rows, np.uint64)
                if some.any():
                    a[some], b[some] = np.add.reduceat(value, start[some]), np.add.reduceat(mix(value), start[some])
                late = common[np.minimum(np.searchsorted(common, value), len(common) - 1)] == value if len(common) else np.zeros(len(value), bool)
                order = np.argsort(2 * doc + late, kind="stable")
                head = np.where(some, n - np.ceil(least * n - 1e-9).astype(np.int64) + 1, 0)
                place = np.arange(len(value)) - np.repeat(start, n)
                parts.append((n, a, b, np.bincount(doc[~late], minlength=rows), head, value[order][place < np.repeat(head, n)], np.minimum(n, LOWEST), value[place < LOWEST]))
            n, a, b, rare, head, first, few, low = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, np.uint64)] * 8
            lists = [
                pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(values.view(np.int64)))
                for sizes, values in ((head, first), (few, low))
            ]
            columns = [pa.array(n.astype(np.int32)), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), *lists, pa.array(rare.astype(np.int32))]
            yield pa.StructArray.from_arrays(columns, ["n", "a", "b", "head", "lowest", "rare"])

    return docs.select(F.col(id).alias("id"), headed(F.col(text)).alias("s")).select("id", "s.*")


def similar_pairs(pairs: DataFrame, docs: DataFrame, id: str, text: str, size: int, least: float) -> DataFrame:
    """The pairs ``x, y`` whose whole sets are similar enough."""

    @F.arrow_udf("binary")
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = []
            for rows, doc, value in shingle_sets(batch, size):
                # Six bytes of each hash tell the shingles of two documents apart.
                value = np.ascontiguousarray(value[:, None].view(np.uint8)[:, 2:])
                sets += [part.tobytes() for part in np.split(value, np.cumsum(np.bincount(doc, minlength=rows))[:-1])]
            yield pa.array(sets, pa.binary())

    def hashes(value: pa.Scalar) -> np.ndarray:
        kept = np.frombuffer(value.as_buffer(), np.uint8).reshape(-1, 6)
        return np.pad(kept, ((0, 0), (2, 0))).view(np.uint64).ravel()

    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            out = []
            for x, y in zip(left, right):
                x, y = (hashes(v) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                out.append(shared >= least * (len(both) - shared) - 1e-9)
            yield pa.array(out, pa.bool_())

    # The condition on their pairs makes Spark filter the texts by these ids before it moves them.
    needed = pairs.select(F.explode(F.array("x", "y")).alias("id")).groupBy("id").agg(F.count("*").alias("pairs"))
    needed = saved(needed, "compared").filter("pairs > 0")
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("t")).join(needed, "id", "left_semi")
    sets = saved(texts.dropDuplicates(["id"]).select("id", whole("t").alias("s")), "sets", RUNTIME_FILTER)
    both = pairs
    for side in "xy":  # each side moves only the sets that it needs
        own = sets.join(pairs.select(F.col(side).alias("id")).distinct(), "id", "left_semi")
        both = both.join(own.select(F.col("id").alias(side), F.col("s").alias(f"s{side}")), side)
    return both.filter(similar("sx", "sy")).select("x", "y")


def reachable(n: Column, m: Column, at: Column, other: Column, least: float) -> Column:
    """Whether two sets can be similar that have one of their first ``FEW`` common
    shingles ``at`` one place and the ``other``: what they share stands behind it, but
    for those before."""
    needed = least / (1 + least) * (n + m) - 1e-9
    return (F.least(n, m) >= least * F.greatest(n, m) - 1e-9) & (F.least(n - at, m - other) + (FEW - 1) >= needed)


def sure_shared(n: Column, m: Column, least: float) -> Column:
    """How many shingles the heads of two similar sets have in common at least: all
    they must share but those that may stand behind the shorter reach of a head."""
    return F.ceil(least / (1 + least) * (n + m) - 1e-9) - F.ceil(least * F.greatest(n, m) - 1e-9) + 1


def between_classes(entries: DataFrame) -> DataFrame:
    """The entries whose shingle stands in heads of more than one class.

    There are ``COMMON`` common shingles at most, so those that qualify are sent to all
    tasks.  The others are in few heads each: their entries meet, once."""
    common = F.col("at") >= F.col("rare")
    found = entries.filter(common).groupBy("s").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).filter("lo < hi").select("s")
    often = entries.filter(common).join(F.broadcast(saved(found, "shared-shingles")), "s", "left_semi")
    own = Window.partitionBy("s")
    seldom = entries.filter(~common).withColumns({"lo": F.min("c").over(own), "hi": F.max("c").over(own)}).filter("lo < hi")
    return often.unionByName(seldom.drop("lo", "hi"))


def pairs_between(entries: DataFrame, least: float) -> DataFrame:
    """The pairs ``x, y`` of sets of two classes whose heads share as many early
    shingles as those of similar sets must, from lists in blocks of similar set size."""
    small = entries.withColumn("block", F.explode(F.array("block", F.col("block") + 1))).alias("p")
    shared = small.join(entries.alias("q"), ["s", "block"]).filter(
        (F.col("p.c") != F.col("q.c"))
        & ((F.col("p.n") < F.col("q.n")) | ((F.col("p.n") == F.col("q.n")) & (F.col("p.x") < F.col("q.x"))))
        & reachable(F.col("p.n"), F.col("q.n"), F.col("p.at"), F.col("q.at"), least)
    )
    pairs = shared.groupBy(F.col("p.x").alias("x"), F.col("q.x").alias("y"), F.col("p.n").alias("n"), F.col("q.n").alias("m")).agg(F.count("*").alias("shared"))
    return pairs.filter(F.col("shared") >= F.least(F.lit(FEW), sure_shared(F.col("n"), F.col("m"), least))).select("x", "y")


def link_similar(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5, least: float = 0.8) -> DataFrame:
    """``id, n_shingles, component_id`` for every row: the size of its shingle set
    and the smallest id that links lead to.

    Words stand between ASCII white space; the case of ASCII letters is ignored.
    Null texts and texts without a word have no shingles and link with nothing, not
    even each other.  Ids are expected to be unique; rows that repeat one share its
    component if their texts are equal.  Other columns are ignored."""
    common = common_shingles(docs, text, size)
    heads = saved(set_heads(docs, id, text, size, least, common), "heads")
    same = ["n", "a", "b"]
    sets = saved(heads.filter("n > 0").groupBy(*same).agg(F.min("id").alias("x"), F.min_by(F.struct("head", "lowest", "rare"), "id").alias("h")).select(*same, "x", "h.*"), "distinct-sets")

    # Of the documents that share a low shingle, the one with the least of its own is
    # closest to the others: a text that was copied, not one of its altered copies.
    firsts = sets.select("x", "n", "rare", F.explode("lowest").alias("s"))
    leaders = firsts.groupBy("s").agg(F.min(F.struct("rare", "x", "n")).alias("l"), F.count("*").alias("c")).filter("c > 1")
    near = firsts.join(leaders, "s").filter((F.col("x") != F.col("l.x")) & reachable(F.col("n"), F.col("l.n"), F.lit(0), F.lit(0), least))
    links = saved(similar_pairs(saved(near.select("x", F.col("l.x").alias("y")).distinct(), "pairs"), docs, id, text, size, least), "similar")
    known = connected_components(links, "x", "y").select(F.col("node").alias("x"), F.col("component").alias("c"))

    # What is left lies between classes, on shingles that documents of two classes share.
    block = F.floor(F.log(F.col("n")) / math.log(1 / least) + 1e-9).cast("int").alias("block")
    classes = saved(sets.join(known, "x", "left").select("x", F.coalesce("c", "x").alias("c"), "n", "rare", "head"), "heads-of-classes")
    entries = between_classes(classes.select("x", "c", "rare", F.posexplode("head").alias("at", "s")))
    entries = saved(entries.join(classes.select("x", "n", block), "x").select("x", "n", "c", "block", "at", "s"), "entries")
    rest = saved(pairs_between(entries, least), "pairs")
    links = links.union(similar_pairs(rest, docs, id, text, size, least))
    known = connected_components(links, "x", "y").select(F.col("node").alias("x"), F.col("component").alias("c"))
    classes = sets.select(*same, "x").join(known, "x", "left").select(*same, F.coalesce("c", "x").alias("c"))
    return heads.select("id", *same).join(classes, same, "left").select(
        F.col("id").alias(id), F.col("n").cast("long").alias("n_shingles"), F.coalesce("c", "id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", **options) -> DataFrame:
    """The documents without those that links lead from to a smaller id."""
    linked = link_similar(docs, id=id, **options)
    extra = linked.filter(F.col("component_id") != F.col(id)).select(id)
    return docs.join(extra, id, "left_anti").select(docs.columns)


def similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar documents that every document belongs to."""
    return link_similar(spark.read.parquet(table_path(folder, "documents")))
