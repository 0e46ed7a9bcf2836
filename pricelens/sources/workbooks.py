"""Trades in .xlsx workbooks, read from the files' bytes.

A workbook is parsed in the task that holds its row.  One that can't be read gives no
trades instead of ending the job, and says so.
"""

from __future__ import annotations

import io
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers receive the workbook reader by value (standard library and Arrow
# only), so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET = "trades"
#: Headers of the date, type, amount, price and fee columns.
HEADERS = ("Date", "type", "amount", "price", "fee")
TRADES = "array<struct<seq: long, traded_at: timestamp, type: string, amount: double, price: double, fee: double>>"

#: What the standard library raises for broken archives and markup, and this module for a missing part.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, ValueError, TypeError, AttributeError, EOFError, NotImplementedError, RuntimeError)

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
#: Day zero of workbook date serial numbers (1900 date system).
_EPOCH = datetime(1899, 12, 30, tzinfo=timezone.utc)


def _column_index(ref: str) -> int:
    n = 0
    for letter in re.match(r"[A-Z]+", ref)[0]:
        n = n * 26 + ord(letter) - 64
    return n - 1


def _cell_value(cell: ET.Element, shared: list[str]) -> str | float | bool | None:
    kind, value = cell.get("t"), cell.find("m:v", _NS)
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return value.text == "1"
    return value.text if kind in ("str", "e") else float(value.text)


def sheet_rows(data: bytes, sheet: str) -> list[dict[int, str | float | bool | None]]:
    """Cells by column index of each row of a named sheet; raises ``LookupError`` if it is missing."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for item in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in item.iter(f"{{{_NS['m']}}}t")))
        book = ET.fromstring(z.read("xl/workbook.xml"))
        links = ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("p:Relationship", _NS)
        targets = {r.get("Id"): r.get("Target").lstrip("/") for r in links}
        sheets = {s.get("name"): targets[s.get(f"{{{_NS['r']}}}id")] for s in book.iterfind("m:sheets/m:sheet", _NS)}
        target = sheets[sheet]
        rows = ET.fromstring(z.read(target if target.startswith("xl/") else f"xl/{target}")).iter(f"{{{_NS['m']}}}row")
        return [{_column_index(c.get("r")): _cell_value(c, shared) for c in row.findall("m:c", _NS)} for row in rows]


def _number(value: object) -> float | None:
    return value if isinstance(value, float) else None


def _text(value: object) -> str | None:
    return value.strip().lower() or None if isinstance(value, str) else None


def _time(value: object) -> datetime | None:
    """A date cell or ``yyyy-MM-dd HH:mm:ss`` text, to the second."""
    try:
        if isinstance(value, float):
            return _EPOCH + timedelta(seconds=round(value * 86_400))
        return datetime.strptime(value.strip(), "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc) if isinstance(value, str) else None
    except (ValueError, OverflowError):
        return None


def trades_of(data: bytes | None, sheet: str, headers: tuple[str, ...]) -> list[dict] | None:
    """The complete trades of a workbook, numbered from 1 in sheet order; None if it can't be read."""
    try:
        names, *rows = sheet_rows(data, sheet)
        at = {name.strip(): i for i, name in reversed(names.items()) if isinstance(name, str)}
        columns = [at[h] for h in headers]
    except UNREADABLE:
        return None
    read = (_time, _text, _number, _number, _number)
    trades = ([f(row.get(c)) for f, c in zip(read, columns)] for row in rows)
    complete = (t for t in trades if None not in t)
    return [dict(zip(("seq", "traded_at", "type", "amount", "price", "fee"), (n, *t))) for n, t in enumerate(complete, 1)]


def with_workbook_trades(workbooks: DataFrame, sheet: str = SHEET, headers: tuple[str, ...] = HEADERS) -> DataFrame:
    """Replace ``content``, the bytes of an .xlsx file, by ``trades``.

    The sheet's first row names its columns, in any order; others are ignored.  Rows
    with an empty or unreadable cell among the five are dropped, and ``seq`` numbers
    the rest.  trades is null if the file, the sheet or a header is missing or broken.
    Other columns pass through.
    """
    kept = [f for f in workbooks.schema if f.name not in ("content", "trades")]
    schema = T.StructType([*kept, T.StructType.fromDDL(f"trades {TRADES}")["trades"]])
    trade = pa.struct([("seq", pa.int64()), ("traded_at", pa.timestamp("us", "UTC")), ("type", pa.string())] + [(c, pa.float64()) for c in ("amount", "price", "fee")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, content in enumerate(batch.column("content")):
                row = batch.slice(i, 1)
                trades = pa.array([trades_of(content.as_py(), sheet, headers)], pa.list_(trade))
                yield pa.RecordBatch.from_arrays([*(row.column(f.name) for f in kept), trades], schema.names)

    return workbooks.mapInArrow(parse, schema)


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Every .xlsx file under ``path`` as a landed workbook: path, landed_at (its modification time) and content."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", True).load(path)
    return files.select("path", F.col("modificationTime").alias("landed_at"), "content")
