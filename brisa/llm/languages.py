"""Language of a text by compression: it is the language whose sample texts,
given to the compressor as a dictionary, make the text smallest."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.store import piece_of, thinned
from brisa.sources.tables import table_path

#: Matches of three bytes pay in texts of a few words.
SETTINGS = dict(window_log=17, hash_log=17, chain_log=16, search_log=3, min_match=3, target_length=32, strategy=zstandard.STRATEGY_LAZY)


def learn_dictionaries(
    docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", rows: int = 60, size: int = 60_000
) -> dict[str, bytes]:
    """Up to ``size`` bytes of text per language, from anywhere in about ``rows`` documents
    each, in small letters.  Languages with more documents come first."""
    docs, pieces = docs.filter(F.col(text).isNotNull()).select(id, text, lang), defaultdict(list)
    found = thinned(docs, id, rows, lang)
    known = docs.filter(F.col(lang).isNotNull()).groupBy(lang).count().collect()
    for row in found.select(F.col(lang).alias("lang"), F.lower(piece_of(F.col(text), F.col(id), 4 * size // rows)).alias("t"), id).sort(id).collect():
        pieces[row.lang].append(row.t)
    return {name: "\n".join(pieces[name]).encode()[:size] for name, _ in sorted(known, key=lambda r: (-r[1], r[0]))}


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", into: str = "language", piece: int = 8192, margin: float = 0.01
) -> DataFrame:
    """Add the column ``into``: ``lang`` (the best language), ``score`` (0 to 1) and ``sure``.

    Texts are compressed whole, in pieces of ``piece`` bytes, so that the
    dictionaries count all along a long text.  ``sure`` is false when the next
    language comes within ``margin`` of the best size; callers that want no doubtful
    answers drop those.  Ties go to the first
    dictionary.  Null texts and texts without a
    letter are ``und``, with score 0, as are all texts if no language was learned.
    An existing column named ``into`` is replaced."""
    names = list(dictionaries)

    @F.arrow_udf("lang string, score double, sure boolean")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        settings = zstandard.ZstdCompressionParameters(**SETTINGS, write_content_size=0, write_checksum=0, write_dict_id=0)
        coders = []
        for content in dictionaries.values():
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(compression_params=settings)
            coders.append(zstandard.ZstdCompressor(dict_data=shared, compression_params=settings).compress)
        for batch in batches:
            rows = []
            for value in batch:
                data = value.as_py()
                if not data or not coders:
                    rows.append(("und", 0.0, False))
                    continue
                pieces = [data[i : i + piece] for i in range(0, len(data), piece)]
                sizes = np.array([sum(len(code(p)) for p in pieces) for code in coders], float)
                best = int(sizes.argmin())
                next_ = np.delete(sizes, best).min(initial=np.inf)
                gap = 1.0 if np.isinf(next_) else 1 - sizes[best] / next_
                rows.append((names[best], float(1 / np.exp((sizes[best] - sizes) / 2).sum()), gap >= margin))
            lang, score, sure = zip(*rows) if rows else ([], [], [])
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(sure, pa.bool_())], ["lang", "score", "sure"])

    letters = F.when(F.col(text).rlike(r"\p{L}"), F.encode(F.lower(F.col(text)), "UTF-8"))
    return docs.withColumn(into, identified(letters))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fixed quarter is never learned from."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(docs.select("doc_id", "text"), learn_dictionaries(docs.filter(~held_out)))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"), F.col("language.sure").alias("sure")
    )
