"""Delimited text: reading with a header and writing with nulls as empty fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Text that means "missing" in the exported files.
NULL_TOKENS = ["", "NA", "N/A", "null", "NULL", "None", "nan", "NaN"]


def csv_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | None = None,
    sep: str = ";",
    null_tokens: Sequence[str] = NULL_TOKENS,
    multiline: bool = False,
) -> DataFrame:
    """Read delimited text with a header row.

    Standard CSV quoting is used (a doubled quote inside a quoted field stands
    for one).  Every field is first read as text, the null tokens become null,
    and only then are the columns cast: to ``schema`` when given (try-casts, so
    an unparsable value becomes null), otherwise inferred types would let one
    ``NA`` turn a numeric column into text.  ``multiline`` allows line breaks
    inside quoted fields, at the cost of reading each file in one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
        raw = reader.schema(text_schema).csv(path)
    else:
        raw = reader.option("inferSchema", False).csv(path)
    tokens = list(null_tokens)
    cleaned = raw.select(
        *[
            F.when(F.col(f"`{c}`").isin(tokens), F.lit(None).cast("string"))
            .otherwise(F.col(f"`{c}`"))
            .alias(c)
            for c in raw.columns
        ]
    )
    if schema is None:
        return cleaned
    return cleaned.select(
        *[F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").alias(f.name) for f in schema.fields]
    )


def through_file(df: DataFrame, path: str, **options) -> DataFrame:
    """Save a table as comma-separated text in the new folder ``path`` and read it from there."""
    csv_sink(df, path, mode="error", **options)
    first = list(options.get("first", ()))
    schema = df.select(*first, *[c for c in df.columns if c not in first]).schema
    return csv_scan(df.sparkSession, path, schema, sep=",", null_tokens=[]).select(*df.columns)


def csv_sink(
    df: DataFrame,
    path: str,
    sep: str = ",",
    first: Sequence[str] = (),
    mode: str = "overwrite",
    single_file: bool = False,
) -> None:
    """Write delimited text with a header, nulls as empty fields.

    ``first`` names the key columns to put first (the date of a daily table).
    Files are written in parallel, one per partition; ``single_file`` only
    for small, bounded results such as a daily table.
    """
    cols = list(first) + [c for c in df.columns if c not in first]
    out = df.select(*[F.col(f"`{c}`") for c in cols])
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        # Text is written as it is: Spark's writer would trim edge spaces.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
