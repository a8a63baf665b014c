"""Spreadsheet workbooks (.xlsx): one named sheet of every workbook in a folder becomes
one table.

Spark has no workbook source, so the files are listed with the ``binaryFile`` source and
each task parses its own workbooks (an .xlsx file is a zip of XML parts) with the standard
library, yielding Arrow batches through ``mapInPandas``. Workbooks are read in parallel,
one file per row of the listing; the first sheet row is the header, and cells are matched
to the schema by header name.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# This module's functions run inside tasks; ship them by value so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    letters = _CELL.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def sheet_rows(content: bytes, sheet: str) -> list[list]:
    """Cell values (text, number text or None) of sheet ``sheet``, row by row; a ``ValueError``
    if the workbook has no such sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
        rel_id = None
        for s in wb.iter(f"{{{_NS['m']}}}sheet"):
            if s.get("name") == sheet:
                rel_id = s.get(f"{{{_NS['r']}}}id")
        if rel_id is None:
            raise ValueError(f"no sheet named {sheet!r}")
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{{{_NS['p']}}}Relationship") if r.get("Id") == rel_id)
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            sst = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{{{_NS['m']}}}si")]
        data = ElementTree.fromstring(book.read(path))
    rows = []
    for row in data.iter(f"{{{_NS['m']}}}row"):
        cells = {}
        for c in row.iter(f"{{{_NS['m']}}}c"):
            kind, v = c.get("t"), c.find("m:v", _NS)
            if kind == "s":
                value = shared[int(v.text)] if v is not None else None
            elif kind == "inlineStr":
                is_node = c.find("m:is", _NS)
                value = _text(is_node) if is_node is not None else None
            else:
                value = v.text if v is not None else None
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _convert(value, dtype: T.DataType):
    if value is None or value == "":
        return None
    if isinstance(dtype, T.BooleanType):
        return str(value).strip().lower() in ("1", "true")
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(float(value))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(value)
    return str(value)


def read_workbooks(spark: SparkSession, folder: str, sheet: str, schema: T.StructType) -> DataFrame:
    """Rows of sheet ``sheet`` of every .xlsx workbook under ``folder``, typed by ``schema``.

    A workbook without the sheet, or whose header lacks a column of ``schema``, fails the read
    with an error that names the file. A sheet without any row adds none.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    fields = [(f.name, f.dataType) for f in schema.fields]

    def parse(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = sheet_rows(bytes(content), sheet)
                except ValueError as exc:
                    raise ValueError(f"{path}: {exc}") from exc
                if not rows:
                    continue
                header = [str(h) if h is not None else "" for h in rows[0]]
                missing = [name for name, _ in fields if name not in header]
                if missing:
                    raise ValueError(f"{path}: sheet {sheet!r} has no column {', '.join(missing)}")
                where = {name: header.index(name) for name, _ in fields}
                records = [{name: _convert(r[where[name]] if where[name] < len(r) else None, t)
                            for name, t in fields} for r in rows[1:]]
                yield pd.DataFrame.from_records(records, columns=[n for n, _ in fields])

    return files.mapInPandas(parse, schema)
