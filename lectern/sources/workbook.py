"""Spreadsheet (.xlsx) ingest as a Spark job.

A folder of workbooks is scanned with the ``binaryFile`` source, or their bytes
come in a DataFrame column. Each file is decoded on an executor (``mapInPandas``) with the standard library's
zip and XML readers: shared strings, inline strings, numbers, booleans and
skipped (empty) cells are handled. Banner rows above the header are skipped.
A workbook is not splittable, so one file is one task.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))
            for si in root.findall("m:si", _NS)]


def _sheet_path(z: zipfile.ZipFile, sheet: int) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", _NS)
    rel_id = sheets[sheet].get(f"{{{_REL_NS}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    return f"xl/worksheets/sheet{sheet + 1}.xml"


def sheet_rows(content: bytes, sheet: int = 0) -> list[list[str | None]]:
    """All rows of one sheet as text cells (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        root = ElementTree.fromstring(z.read(_sheet_path(z, sheet)))
    rows = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            ref = _CELL_REF.match(c.get("r", ""))
            idx = _column_index(ref.group(1)) if ref else len(cells)
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = strings[int(v.text)]
            elif kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif kind == "b" and v is not None:
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = v.text if v is not None else None
            cells[idx] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def decode_workbooks(files: DataFrame, columns: Sequence[str], skip_rows: int = 0, sheet: int = 0) -> DataFrame:
    """Rows of workbooks held in a DataFrame (``path``, ``content``) as text columns, plus the source file.

    The first ``skip_rows`` rows are banners; the next row is the header and
    is dropped. Cells map to ``columns`` by position. A null or empty content
    has no rows.
    """
    names = list(columns)
    schema = ", ".join(f"`{c}` string" for c in names) + ", source_file string"

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                body = sheet_rows(bytes(content), sheet)[skip_rows + 1:] if content else []
                records = [(r + [None] * len(names))[:len(names)] for r in body
                           if any(v not in (None, "") for v in r)]
                out = pd.DataFrame(records, columns=names, dtype=object)
                out["source_file"] = path
                yield out

    return files.select("path", "content").mapInPandas(decode, schema)


def read_workbooks(spark: SparkSession, folder: str, columns: Sequence[str],
                   skip_rows: int = 0, sheet: int = 0, pattern: str = "*.xlsx") -> DataFrame:
    """Rows of every workbook in ``folder``; see ``decode_workbooks``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return decode_workbooks(files, columns, skip_rows, sheet)


def typed_teacher_rows(raw: DataFrame) -> DataFrame:
    """Teacher workbook rows with the college year read as a number."""
    return raw.select(F.col("college_year").try_cast("int").alias("college_year"), "course",
                      "course_name", "teacher_nr", "teacher_lastname", "source_file")
