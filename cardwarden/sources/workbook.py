"""Dropped Excel workbooks (``.xlsx``) decoded on the executors.

An ``.xlsx`` file is a zip archive of XML parts. Spark has no Excel source, so each
workbook is read whole as one ``binaryFile`` row and decoded inside ``mapInPandas``:
the first sheet (in workbook order) is found through the workbook's relationships,
its cells are read with a streaming XML parser, shared and inline strings are
resolved, and columns are bound by position to the caller's schema. Date columns
accept Excel serial numbers (days since 1899-12-30) as well as ISO text.

A workbook cannot be split, so parallelism is one task per workbook at most; rows leave
the decoder in chunks, and parsed XML is dropped at once. What stays in memory is the packed
file and the plain text of its shared strings.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from array import array
from urllib.parse import unquote
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType

# Namespaces of the spreadsheet, relationship and package-relationship XML parts.
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
# Day zero of Excel's serial dates (the 1900 date system).
EXCEL_EPOCH = dt.date(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)")
CHUNK_ROWS = 10_000

TERMINAL_WORKBOOK_SCHEMA = StructType([
    StructField("terminal_id", StringType()),
    StructField("terminal_type", StringType()),
    StructField("terminal_city", StringType()),
    StructField("terminal_address", StringType()),
])
BLACKLIST_WORKBOOK_SCHEMA = StructType([
    StructField("entry_date", DateType()),
    StructField("passport", StringType()),
])


def _q(tag: str) -> str:
    return f"{{{_MAIN}}}{tag}"


def column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``C7``."""
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text_of(el: ET.Element) -> str:
    """Text of a string item: a plain ``t`` or the runs of rich text."""
    t = el.find(_q("t"))
    if t is not None:
        return t.text or ""
    return "".join(r.text or "" for r in el.iter(_q("t")))


def first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find(f"{_q('sheets')}/{_q('sheet')}")
    rid = sheet.get(f"{{{_REL}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{_PKG}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("the workbook's first sheet has no part")


class SharedStrings:
    """Strings by number, kept as UTF-8 in one buffer: a large workbook has millions."""

    def __init__(self) -> None:
        self._text, self._ends = bytearray(), array("Q", [0])

    def append(self, text: str) -> None:
        self._text += text.encode("utf-8")
        self._ends.append(len(self._text))

    def __getitem__(self, number: int) -> str:
        return self._text[self._ends[number]:self._ends[number + 1]].decode("utf-8")


def _elements(zf: zipfile.ZipFile, part: str, parent: str, tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` inside ``parent``, each dropped before the next one is read."""
    with zf.open(part) as file:
        above = None
        for event, el in ET.iterparse(file, events=("start", "end")):
            if event == "start" and el.tag == _q(parent):
                above = el
            elif event == "end" and el.tag == _q(tag):
                yield el
                above.clear()


def shared_strings(zf: zipfile.ZipFile) -> SharedStrings:
    strings = SharedStrings()
    if "xl/sharedStrings.xml" in zf.namelist():
        for si in _elements(zf, "xl/sharedStrings.xml", "sst", "si"):
            strings.append(_text_of(si))
    return strings


def sheet_rows(zf: zipfile.ZipFile, path: str, strings: SharedStrings) -> Iterator[list[str | None]]:
    """Rows of a sheet as lists of cell text (None for an empty or skipped cell)."""
    for el in _elements(zf, path, "sheetData", "row"):
        cells: dict[int, str | None] = {}
        for i, c in enumerate(el.iter(_q("c"))):
            ref = c.get("r")
            idx = column_index(ref) if ref else i
            kind = c.get("t")
            if kind == "inlineStr":
                is_el = c.find(_q("is"))
                cells[idx] = _text_of(is_el) if is_el is not None else None
                continue
            v = c.find(_q("v"))
            if v is None or v.text is None:
                cells[idx] = None
            elif kind == "s":
                cells[idx] = strings[int(v.text)]
            else:
                cells[idx] = v.text
        width = max(cells) + 1 if cells else 0
        yield [cells.get(i) for i in range(width)]


def to_date(value: str | None) -> dt.date | None:
    """A date cell: an Excel serial number, or ISO text."""
    if value is None or value == "":
        return None
    try:
        serial = float(value)
    except ValueError:
        return dt.date.fromisoformat(value[:10])
    return EXCEL_EPOCH + dt.timedelta(days=int(serial))


def decode_workbook(content: bytes, schema: StructType, header: bool = True
                    ) -> Iterator[list[list]]:
    """Chunks of typed rows of the first sheet, bound to ``schema`` by position."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    rows = sheet_rows(zf, first_sheet_path(zf), shared_strings(zf))
    if header:
        next(rows, None)
    fields = schema.fields
    chunk: list[list] = []
    for cells in rows:
        if not any(c not in (None, "") for c in cells):
            continue
        cells = cells + [None] * (len(fields) - len(cells))
        out = []
        for f, v in zip(fields, cells):
            out.append(to_date(v) if isinstance(f.dataType, DateType) else v)
        chunk.append(out)
        if len(chunk) >= CHUNK_ROWS:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _decoder(schema: StructType, header: bool):
    names = [f.name for f in schema.fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = unquote(path.rstrip("/").rsplit("/", 1)[-1])
                for chunk in decode_workbook(bytes(content), schema, header):
                    out = pd.DataFrame(chunk, columns=names)
                    out["file_name"] = name
                    yield out

    return decode


def decode_workbooks(files: DataFrame, schema: StructType, header: bool = True) -> DataFrame:
    """Decode a ``binaryFile`` DataFrame (``path``, ``content``; batch or stream) into rows of
    ``schema`` plus ``file_name``."""
    import cardwarden
    from cardwarden.session import ship_package

    ship_package(files.sparkSession, cardwarden)
    out_schema = StructType(schema.fields + [StructField("file_name", StringType())])
    return files.select("path", "content").mapInPandas(_decoder(schema, header), out_schema)


def read_workbooks(spark: SparkSession, paths: str | list[str], schema: StructType,
                   glob: str = "*.xlsx") -> DataFrame:
    """Decode every workbook under ``paths`` whose name matches ``glob``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(paths)
    return decode_workbooks(files, schema)


def read_terminal_workbooks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return read_workbooks(spark, paths, TERMINAL_WORKBOOK_SCHEMA, "terminals*.xlsx")


def read_blacklist_workbooks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return read_workbooks(spark, paths, BLACKLIST_WORKBOOK_SCHEMA, "passport_blacklist*.xlsx")

