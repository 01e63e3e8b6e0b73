"""The tree of conversation beginnings, with what each shared beginning saves.

A node is one sequence of first turns, and its members are the conversations that
start with it.  Each conversation is laid out in rows of ``BLOCK`` turn columns, and
one ``ROLLUP`` over these columns counts the members of all prefixes at once.  A longer
conversation goes on in a further row, keyed by the node that the row before it ended
in, so nothing is collected per conversation and no rounds are needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.store import saved

BLOCK = 8
WORD = r"[^\x20\x09-\x0D]+"
TURNS = [f"t{i}" for i in range(BLOCK)]
#: Conversation ids per piece of the text whose digest is taken: 2 to this power at most.
ID_BITS = 16


def prefix_trie(
    turns: DataFrame, ids: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per node: ``conv_id`` (its smallest member) and ``depth`` name it, and
    ``parent_conv_id`` with ``depth - 1`` its parent.

    ``n_convs`` are its members, ``n_children`` its children, ``n_leaves`` the childless
    nodes below it (itself included), ``saved_tokens`` the words that need not be read
    again if every node at or below it is read once for all members, and
    ``ends_sha256`` the SHA-256 of the comma-joined ids of the members that end there.

    Turns are ordered by ``turn`` (null first), then role and text; a null role or text
    is an empty one, and repeated rows are turns of their own.  Rows without a
    conversation id are left out.  ``ids`` may name conversations that have no turns:
    they are members of the root only.  Without any conversation there are no nodes.
    """
    named = turns.filter(F.col(conv).isNotNull()).select(
        F.col(conv).alias("conv_id"), F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text")))
    )
    blocks, ends = _laid_out(named, ids.select(F.col(conv).alias("conv_id")) if ids is not None else None)
    nodes = saved(_rolled_up(blocks, n_convs="count(*)"), "nodes")
    key, above = ["depth", "a", "b"], [(F.col("depth") - 1).alias("depth"), F.col("pa").alias("a"), F.col("pb").alias("b")]
    children = nodes.filter("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, key, "left").fillna(0, ["n_children"]).withColumn("saves", (F.col("n_convs") - 1) * F.col("words"))

    # A conversation that is a node's smallest member stays so further down.  What its own
    # nodes save thus lies below every node it is a member of, but for those above it.
    own = nodes.groupBy("conv_id").agg(F.sum("saves").alias("saves"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))
    below = _rolled_up(blocks.join(own, "conv_id", "left"), all_saved="sum(saves)", n_leaves="sum(leaf)").select("conv_id", "depth", "all_saved", "n_leaves")
    before = F.sum("saves").over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.withColumn("before", F.coalesce(before, F.lit(0)))
        .join(below, ["conv_id", "depth"])
        .join(parents, ["depth", "pa", "pb"], "left")
        .join(_digests(ends), key, "left")
        .select(
            "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("all_saved") - F.coalesce("before", F.lit(0))).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )


def _laid_out(turns: DataFrame, ids: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Rows of turn columns with the node each begins at, and the node each conversation ends in.

    A turn column holds two hashes of the turn and its place, and its words.  The hashes
    of a prefix, taken together by exclusive or, name its node in 128 bits."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    turns = turns.withColumn("at", F.row_number().over(order) - 1)
    own = [F.xxhash64(F.lit(seed), "at", "role", "text").alias(name) for seed, name in ((1, "a"), (2, "b"))]
    turns = saved(turns.select("conv_id", "at", *own, F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")), "turns")
    by_place = Window.partitionBy("conv_id").orderBy("at")
    earlier = by_place.rowsBetween(Window.unboundedPreceding, -1)
    this = F.struct("a", "b", "words")
    blocks = turns.select(
        "conv_id", F.col("at").alias("start"), *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0).cast("long")).alias(f"k{c}") for c in "ab"),
        *(F.lead(this, i).over(by_place).alias(name) if i else this.alias(name) for i, name in enumerate(TURNS)),
    ).filter(F.col("start") % BLOCK == 0)
    ends = turns.groupBy("conv_id").agg(F.count("*").cast("int").alias("depth"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    if ids is not None:
        silent = ids.filter("conv_id is not null").distinct().join(turns.select("conv_id"), "conv_id", "left_anti")
        blocks = blocks.unionByName(silent.selectExpr("conv_id", "0 as start", "0L as ka", "0L as kb"), allowMissingColumns=True)
        ends = ends.union(silent.selectExpr("conv_id", "0", "0L", "0L"))
    return saved(blocks, "blocks"), ends


def _rolled_up(blocks: DataFrame, **sums: str) -> DataFrame:
    """Every node with its smallest member and ``sums``, SQL aggregates over its members."""
    found = blocks.sparkSession.sql(
        f"SELECT start, ka, kb, {', '.join(TURNS)}, {BLOCK} - bit_count(grouping_id()) AS level, min(conv_id) AS conv_id,"
        f" {', '.join(f'{sql} AS {name}' for name, sql in sums.items())} FROM {{blocks}} GROUP BY start, ka, kb, ROLLUP ({', '.join(TURNS)})",
        blocks=blocks,
    )
    last = F.when(F.col("level") > 0, F.get(F.array(*TURNS), F.col("level") - 1))
    own = {c: reduce(Column.bitwiseXOR, (F.coalesce(F.col(t)[c], F.lit(0)) for t in TURNS), F.col(f"k{c}")) for c in "ab"}
    found = found.withColumn("last", last).filter("last IS NOT NULL OR start + level = 0")
    return found.select(
        "conv_id", (F.col("start") + F.col("level")).cast("int").alias("depth"), *(own[c].alias(c) for c in "ab"),
        *(own[c].bitwiseXOR(F.coalesce(F.col("last")[c], F.lit(0))).alias(f"p{c}") for c in "ab"), F.coalesce("last.words", F.lit(0)).alias("words"), *sums,
    )


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end in a node, in order.  Ids come in
    pieces of bounded size, so a node in which very many end is read piece by piece."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, hashlib.sha256()
        for batch in batches:
            out = []
            for *key, ids in zip(*(batch[name].to_pylist() for name in ("depth", "a", "b", "ids"))):
                if key == last:
                    running.update(b",")
                else:
                    if last:
                        out.append((*last, running.hexdigest()))
                    last, running = key, hashlib.sha256()
                running.update(ids.encode())
            if out:
                yield rows(out)
        if last:
            yield rows([(*last, running.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        types = pa.int32(), pa.int64(), pa.int64(), pa.string()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], ["depth", "a", "b", "ends_sha256"])

    piece = F.shiftright("conv_id", ID_BITS).alias("piece")
    pieces = ends.groupBy("depth", "a", "b", piece).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = pieces.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "piece")
    return ordered.mapInArrow(digested, "depth int, a long, b long, ends_sha256 string")
