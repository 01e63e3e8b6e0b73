"""WARC archives compressed with a dictionary of their own.

Each archive begins with a skippable Zstandard frame that holds a dictionary built
from sample records; every record then is a frame of its own, as readers of
``.warc.zst`` files expect.  Spark's text writer puts the frames into files, so
archives can lie in any store that Spark reaches and lost tasks are repeated
safely.  What it writes between two rows is itself an empty skippable frame.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.store import piece_of, thinned
from brisa.session import fresh_path
from brisa.sources.tables import table_path

#: First bytes of the frame with the dictionary, and an empty frame that readers skip.
DICTIONARY, NOTHING = 0x184D2A5D, struct.pack("<II", 0x184D2A50, 0)
DATE = "2024-01-01T00:00:00Z"


def http_head(size: int) -> bytes:
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size


def warc_record(id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that has only the head."""
    name = lambda i: "<urn:page:%s>" % ("" if i is None else i)
    revisit = refers_to is not None
    block = http_head(len(payload)) + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(id),
        "WARC-Date": DATE,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20]", lambda c: "%%%02X" % ord(c[0]), url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": name(refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(pages: DataFrame, id: str, url: str, body: str, rows: int = 400, chars: int = 20_000, size: int = 65_536) -> bytes:
    """A dictionary from the records of about ``rows`` pages, ``chars`` characters from anywhere in each."""
    sample = thinned(pages.select(id, url, piece_of(F.coalesce(F.col(body), F.lit("")), F.col(id), chars).alias("b")), id, rows).sort(id).collect()
    records = [warc_record(row[0], row[1], row[2].encode(), None) for row in sample]
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:  # too few records to learn from: they are the dictionary themselves
        return b"".join(records)[:size]


def write_archives(
    pages: DataFrame, path: str, id: str = "page_id", url: str = "url", body: str = "html", least: int = 0, level: int = 3
) -> None:
    """Write one record per row to archives in the new folder ``path``.

    Of the pages with equal payloads of at least ``least`` bytes, that with the
    largest id is a response and the others are revisits that refer to it; smaller
    payloads are always responses.  Null bodies count as empty.  No rows, no
    archives."""
    plain = F.encode(F.coalesce(F.col(body), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), plain.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = rows.filter(F.length("payload") >= least).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    rows = rows.join(repeated.drop("n"), "digest", "left").select("id", "url", "payload", F.nullif("first", "id").alias("refers_to"))
    dictionary = build_dictionary(pages, id, url, body)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress, begun = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress, False
        for batch in batches:
            out = [] if begun or not len(batch) else [struct.pack("<II", DICTIONARY, len(dictionary)) + dictionary]
            begun = begun or bool(len(batch))
            out += [compress(warc_record(*row.values())) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    written = rows.mapInArrow(frames, "value binary").select(F.col("value").cast("string"))
    written.write.option("lineSep", NOTHING.decode()).text(path)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record of one archive."""
    magic, size = struct.unpack("<II", archive[:8])
    shared = zstandard.ZstdCompressionDict(archive[8 : 8 + size]) if magic == DICTIONARY else None
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(archive, read_across_frames=True), 1 << 20)
    while reader.readline():
        fields = {}
        while line := reader.readline().strip():
            key, _, value = line.decode().partition(": ")
            fields[key] = value
        block = reader.read(int(fields["Content-Length"]))
        reader.read(4)
        yield fields, block


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records in a folder of archives: ``id, url, record_type, refers_to,
    payload_bytes, payload_digest`` and, if asked for, the ``payload`` (null for revisits)."""
    schema = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string" + ", payload binary" * payloads
    number = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                out = []
                for fields, block in read_records(archive.as_py()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    kind = fields["WARC-Type"]
                    full = kind == "response"
                    size = len(payload) if full else int(head.rpartition(b": ")[2])
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if full else fields["WARC-Payload-Digest"][5:]
                    row = (number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, number(fields.get("WARC-Refers-To")), size, digest)
                    out.append(row + (payload if full else None,) * payloads)
                    if len(out) == 1000:
                        yield batch_of(out)
                        out = []
                yield batch_of(out)

    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()][: 6 + payloads]
    names = [part.split()[0] for part in schema.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(records, schema)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the work folder, then list the records found there."""
    path = fresh_path(spark, "archives")
    write_archives(spark.read.parquet(table_path(folder, "pages")), path)
    return read_archives(spark, path, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
