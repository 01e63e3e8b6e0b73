"""Licence notices in texts, found by diagonal voting.

Every run of two words of every text is hashed and joined with the places where
the same run stands in a licence notice.  A match votes for a diagonal: the text
position at which the notice would start.  Diagonals a few words apart belong to
one notice with words added or left out, and a span counts once enough different
runs of the notice agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.llm.store import fixed_table
from brisa.sources.tables import table_path

#: Licence names that count wherever their words stand consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening or central sentences of licence notices, and the licence each belongs to.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "licensed under the gnu general public license version 3": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "dedicated to the public domain under cc0 1 0": "cc0",
}
#: Runs of these words alone say nothing about a licence and cast no vote.
COMMON_WORDS = set(
    "a an and any are as at be by can except for from in is it may not of on or that the this to under use with you".split()
)
#: What separates words once ASCII letters are in lower case: every ASCII character but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Capitals outside ASCII whose small form has an ASCII letter.
KELVIN, DOTTED_I = "K", "İ"


def lower_ascii(text: Column) -> Column:
    """Small letters for A-Z; no other character turns into an ASCII letter."""
    odd = text.contains(KELVIN) | text.contains(DOTTED_I)
    plain = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(odd, plain).otherwise(F.lower(text))


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Each two-word run of the templates: its position, its words and how many runs of its template vote."""
    if any(len(words.split()) > 64 for words in (*phrases, *notices)):
        raise ValueError("a licence phrase or notice has at most 64 words")
    rows = [{"template": -1, "label": "", "exact": True, "at": 0, "runs": 1, "first": "", "second": ""}]
    for number, (words, label) in enumerate([*phrases.items(), *notices.items()]):
        exact, words = number < len(phrases), words.split()
        runs = [
            {"template": number, "label": label, "exact": exact, "at": at, "first": a, "second": b}
            for at, (a, b) in enumerate(zip(words, words[1:]))
            if exact or not {a, b} <= COMMON_WORDS
        ]
        rows += [run | {"runs": len(runs)} for run in runs]
    schema = "template int, label string, exact boolean, at int, runs int, first string, second string"
    return fixed_table(spark, rows, schema)


def find_licenses(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    share: float = 0.7,
    slack: int = 2,
) -> DataFrame:
    """Licence spans of every text: ``id, n_words, spans``.

    ``spans`` lists ``(start, end, label, exact, score)`` in word positions, the
    end exclusive.  Phrases of two or more words count where all their words
    follow one another (``exact``, score 1).  A notice counts where ``share`` of
    its different runs agree on a start, give or take ``slack`` words from one run to the
    next; the score is that share.

    One row comes back for each input row, also for repeated ids.  Null and empty
    texts have no words and no spans.  Other columns of ``docs`` are ignored.
    """
    words = F.array_remove(F.split(lower_ascii(F.coalesce(F.col(text), F.lit(""))), SEPARATORS, -1), "")
    # An empty word marks the end of each text; it matches a run of its own, so
    # every text keeps a row and tells its length without a second scan.
    texts = docs.select(
        F.col(id).alias("id"), F.monotonically_increasing_id().alias("row"), F.array_append(words, F.lit("")).alias("words")
    )
    runs = texts.select(
        "id", "row", F.posexplode(F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.size("words")).alias("b")))
    ).select("id", "row", "pos", F.col("col.a").alias("a"), F.coalesce("col.b", F.lit("")).alias("b"))
    known = template_runs(docs.sparkSession, phrases, notices).withColumn("run", F.xxhash64("first", "second"))
    votes = (
        runs.withColumn("run", F.xxhash64("a", "b"))
        .join(F.broadcast(known), "run")
        .select(
            "id", "row", "template", "label", "exact", "runs", "pos", "at", (F.col("pos") - F.col("at")).alias("diagonal"),
            ((F.col("a") == F.col("first")) & (F.col("b") == F.col("second"))).alias("same"),
        )
        .repartition("row")
    )
    # A bit for each run of the template, so that a run said again is no new evidence.
    voted = F.when(F.col("same"), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at"))).otherwise(F.lit(0).cast("long"))
    diagonals = votes.groupBy("row", "id", "template", "label", "exact", "runs", "diagonal").agg(
        F.bit_or(voted).alias("voted"), F.min("pos").alias("first"), F.max("pos").alias("last")
    )
    # Phrases stand on one diagonal; neighbouring diagonals of a notice are joined.
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > slack)
    spans = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("band", F.sum("apart").over(along))
        .groupBy("row", "id", "template", "label", "exact", "runs", "band")
        .agg(F.bit_count(F.bit_or("voted")).alias("votes"), F.min("first").alias("start"), (F.max("last") + 2).alias("end"))
        .withColumn("score", F.col("votes") / F.col("runs"))
        .filter(F.col("score") >= F.when(F.col("exact"), F.lit(1.0)).otherwise(F.lit(share)))
    )
    is_end = F.col("template") == -1
    span = F.struct("start", "end", "label", "exact", "score")
    return spans.groupBy("row", "id").agg(
        F.max(F.when(is_end, F.col("start"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_list(F.when(~is_end, span))).alias("spans"),
    ).select(F.col("id").alias(id), "n_words", "spans")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the count and the reach of the plain licence names."""
    found = find_licenses(spark.read.parquet(table_path(folder, "documents")))
    exact = F.filter("spans", lambda s: s.exact)
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda s: s.start)).cast("long").alias("first_word"),
        F.array_max(F.transform(exact, lambda s: s.start)).cast("long").alias("last_word"),
        joined(exact).alias("base_labels"),
        joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s.score)), F.lit(0.0)).alias("score"),
    )
