"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is cut into blocks of equal size.  Blocks go one by one to the source with
the highest quotient ``target / (2 * blocks so far + 1)``, which gives every source
a whole number of them.  Sources are split into shards of bounded size, each with
its share of the source's blocks, and a seeded choice inside each shard picks them.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.sources.tables import table_path

GOLDEN = 0.6180339887498949


def spread(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, no source above ``most`` times its size; what is
    cut off is shared again among the others."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_:
        rate = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if most * sizes[i] < rate * weights[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else rate * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def apportion(targets: Sequence[float], seats: int) -> list[int]:
    """Seats per target by highest quotients.  All but the last few follow from a
    divisor that is surely too large; the rest are awarded one by one."""
    n, total = len(targets), sum(targets)
    if total <= 0:
        return [0] * n
    free = seats - n / 2
    quotas = [int(t * free / total + 0.5) if free > 0 else 0 for t in targets]
    queue = [(-t / (2 * q + 1), i) for i, (t, q) in enumerate(zip(targets, quotas)) if t > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(quotas)):
        i = queue[0][1]
        quotas[i] += 1
        heapq.heapreplace(queue, (-targets[i] / (2 * quotas[i] + 1), i))
    return quotas


def mix_sources(
    docs: DataFrame,
    id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: Sequence[float] = (5, 2, 1),
    most: int = 3,
    block_words: int = 1,
    shard_words: int = 100_000,
    seed: int = 11,
) -> DataFrame:
    """Add ``size, source_size, target, taken``: the words of each document, of its
    source, the words the mix wants of that source, and those it takes of the
    document, repeats counted.

    The mix is as large as ``docs``.  Sources, in the order of their names with
    null last, weigh ``weights`` in turn; none is repeated more than ``most``
    times.  Blocks have ``block_words`` words and may cut through documents.  One row per source reaches the driver,
    which sends the plan, just as small, to all tasks.  Null and empty
    texts have size 0 and give nothing; every row counts for itself, also when ids
    repeat; columns of the four names are replaced.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.withColumn("size", size)
    found = sized.groupBy(F.col(source).alias("s")).agg(F.sum("size").alias("n")).collect()
    found.sort(key=lambda r: (r.s is None, str(r.s).encode()))
    sizes, total = [r.n for r in found], sum(r.n for r in found)
    targets = spread(sizes, [w for w, _ in zip(cycle(weights), found)], total, most)
    block = float(block_words)
    quotas = apportion(targets, round(total / block))
    plan = docs.sparkSession.createDataFrame(
        [(r.s, r.n, t, q, max(1, -(-r.n // shard_words))) for r, t, q in zip(found, targets, quotas)],
        f"__source {docs.schema[source].dataType.simpleString()}, source_size long, target double, __quota long, __shards long",
    )
    mixed = (
        sized.drop("source_size", "target", "taken")
        .join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("__source")), "left")
        .withColumn("__order", F.xxhash64(F.lit(seed), F.col(id).cast("string")))
        .withColumn("__shard", F.pmod("__order", "__shards"))
    )
    whole = Window.partitionBy("__source", "__shard")
    so_far = whole.orderBy("__order", id, "size").rowsBetween(Window.unboundedPreceding, 0)
    mixed = mixed.withColumn("__end", F.sum("size").over(so_far)).withColumn("__words", F.sum("size").over(whole))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("__words") / block))
    # The parts of whole numbers that shards would lose add up evenly over a source.
    uneven = F.pmod(F.col("__shard") * GOLDEN + 0.5, F.lit(1.0))
    quota = F.floor(F.col("__quota") * F.col("__words") / F.greatest("source_size", F.lit(1)) + uneven)
    mixed = mixed.withColumn("__blocks", blocks).withColumn("__own", F.least(quota, most * F.col("__blocks")))
    taken = _taken_before(F.col("__end"), seed) - _taken_before(F.col("__end") - F.col("size"), seed)
    extra = [c for c in mixed.columns if c.startswith("__")]
    return mixed.withColumn("taken", taken.cast("long")).drop(*extra)


def _taken_before(word: Column, seed: int) -> Column:
    """Words taken from the first ``word`` words of a shard.  Every block is taken
    ``own // blocks`` times, and the rest of the quota falls on blocks at even
    steps from a seeded start."""
    blocks, own = F.col("__blocks"), F.col("__own")
    width = F.greatest(F.col("__words"), F.lit(1)) / blocks
    rest, start = own % blocks, F.pmod(F.xxhash64(F.lit(seed), "__source", "__shard"), blocks)
    chosen = lambda block: F.floor((block * rest + start) / blocks)
    block = F.least(F.floor(word / width), blocks)
    inside = (word / width - block) * (chosen(block + 1) - chosen(block))
    return F.floor(F.floor(own / blocks) * word + width * (chosen(block) + inside) + 0.5)


def mixed_documents(docs: DataFrame, id: str = "doc_id", **options) -> DataFrame:
    """The mix itself: every document as often as its taken words fill it, a part
    of a document counting as a whole one with that probability (seeded)."""
    own = {c: f"{c} of the document" for c in ("size", "source_size", "target", "taken") if c in docs.columns}
    mixed = mix_sources(docs.withColumnsRenamed(own), id=id, **options)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(29), F.col(id).cast("string")), 11) / F.lit(2.0**53)
    copies = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + chance).cast("int")
    repeated = F.explode(F.array_repeat(F.lit(0), copies)).alias("__copy")
    return mixed.select(*(mixed[own.get(c, c)].alias(c) for c in docs.columns), repeated).drop("__copy")


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
