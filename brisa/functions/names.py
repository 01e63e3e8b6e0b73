"""One spelling for names and words that differ only in case, white space or Unicode form."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.session import ship_with_tasks

ship_with_tasks(__name__)


def one_spelling(name: str | None) -> str | None:
    """Trimmed, composed and upper-case; null for a blank name."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", (name or "").strip()).upper()) or None


def with_one_spelling(df: DataFrame, col: str, into: str) -> DataFrame:
    """Add ``into``: the one spelling of ``col``.  Each value is normalised once per batch
    of rows, and no row is moved."""

    @F.arrow_udf("string")
    def spelled(names: pa.Array) -> pa.Array:
        coded = names.dictionary_encode()
        return pa.array([one_spelling(n) for n in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)

    return df.withColumn(into, spelled(col))


def composed(text: Column) -> Column:
    """A text in composed Unicode form.  Only texts beyond ASCII pass through Python."""

    @F.arrow_udf("string")
    def normal(texts: pa.Array) -> pa.Array:
        return pa.array([t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())

    return F.coalesce(normal(F.when(text.rlike(r"[^\x00-\x7F]"), text)), text)
