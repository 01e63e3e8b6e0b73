"""Spreadsheet workbooks (.xlsx) read in parallel, one task per file.

Each file is loaded as one binary record and its cells are decoded inside a
``mapInPandas`` task with the standard library (zip container and XML
parts): shared and inline strings, numbers, booleans and date serials, with
skipped cells left empty.  Rows are typed by a declared schema, so no type is
guessed from the data.  Only cell values are read; styles, formulas and
writing are outside the scope.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType,
    TimestampNTZType, TimestampType,
)

from brisa.session import ship_with_tasks

ship_with_tasks(__name__)

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
EPOCH = dt.datetime(1899, 12, 30)
_REF = re.compile(r"([A-Z]+)(\d+)")


def column_index(letters: str) -> int:
    """0-based column of a cell reference's letters (A -> 0, AA -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_path(zf: zipfile.ZipFile, sheet: str | None) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", NS)}
    sheets = wb.findall("m:sheets/m:sheet", NS)
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        raise KeyError(f"sheet {sheet!r} not found")
    target = targets[chosen.get(f"{{{NS['r']}}}id")]
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def read_sheet_cells(content: bytes, sheet: str | None = None) -> list[tuple[int, list]]:
    """``(row number, values by column)`` for each non-empty row of a sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        root = ET.fromstring(zf.read(_sheet_path(zf, sheet)))
    rows = []
    for row in root.iter(f"{{{NS['m']}}}row"):
        values: dict[int, object] = {}
        for pos, c in enumerate(row.findall("m:c", NS)):
            ref = c.get("r")
            col = column_index(_REF.match(ref).group(1)) if ref else pos
            kind = c.get("t", "n")
            v = c.find("m:v", NS)
            if kind == "inlineStr":
                values[col] = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                values[col] = strings[int(v.text)]
            elif kind == "b":
                values[col] = v.text == "1"
            elif kind in ("str", "e"):
                values[col] = v.text
            else:
                values[col] = float(v.text)
        if values:
            width = max(values) + 1
            rows.append((int(row.get("r")), [values.get(i) for i in range(width)]))
    return rows


def _convert(value, dtype):
    if value is None or value == "":
        return None
    if isinstance(dtype, StringType):
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        return str(value)
    if isinstance(dtype, LongType):
        return int(float(value))
    if isinstance(dtype, DoubleType):
        return float(value)
    if isinstance(dtype, BooleanType):
        return bool(value) if not isinstance(value, str) else value.strip().lower() in ("true", "1")
    if isinstance(dtype, (TimestampNTZType, TimestampType, DateType)):
        if isinstance(value, float):
            stamp = EPOCH + dt.timedelta(microseconds=round(value * 86_400_000_000))
        else:
            stamp = dt.datetime.fromisoformat(str(value))
        return stamp.date() if isinstance(dtype, DateType) else stamp
    return value


def workbook_scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sheet: str | None = None,
    file_col: str | None = "source_file",
    row_col: str | None = "sheet_row",
) -> DataFrame:
    """One sheet of every ``*.xlsx`` under ``path`` as a typed table.

    The first row of the sheet names the columns; the fields of ``schema``
    are matched by name (missing columns are null).  ``file_col`` and
    ``row_col``, when in the schema, receive the file name and the sheet row
    number, which give the rows their file order."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    fields = schema.fields
    names = [f.name for f in fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for file_path, content in zip(pdf["path"], pdf["content"]):
                rows = read_sheet_cells(bytes(content), sheet)
                if not rows:
                    continue
                header = [None if h is None else str(h) for h in rows[0][1]]
                where = {h: i for i, h in enumerate(header) if h is not None}
                file_name = file_path.rsplit("/", 1)[-1]
                for number, values in rows[1:]:
                    rec = []
                    for f in fields:
                        if f.name == file_col and file_col not in where:
                            rec.append(file_name)
                        elif f.name == row_col and row_col not in where:
                            rec.append(number)
                        else:
                            i = where.get(f.name)
                            rec.append(_convert(values[i] if i is not None and i < len(values) else None, f.dataType))
                    out.append(rec)
            yield pd.DataFrame(out, columns=names)

    # Workbooks are decoded one file per task, so a folder of monthly files
    # spreads over the cluster.
    spread = files.repartition(F.col("path"))
    return spread.mapInPandas(decode, schema)
