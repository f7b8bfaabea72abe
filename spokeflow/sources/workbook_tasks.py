"""Parse XLSX workbooks inside Spark tasks, since Spark has no built-in XLSX data source.

This module imports nothing from the package, so it can be pickled by value and sent to executors.
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from io import BytesIO
from string import digits
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

_SHARED_TEXTS = "xl/sharedStrings.xml"
# Exceptions raised when unzipping or parsing a truncated, encrypted or non-XLSX file.
_DAMAGE = (
    AttributeError,
    BadZipFile,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    ParseError,
    RuntimeError,
    TypeError,
    ValueError,
    zlib.error,
)


def _extract_text(holder: Element) -> str:
    """Extract an element's plain or rich text, excluding phonetic annotations."""
    text_nodes = holder.findall("{*}t") + holder.findall("{*}r/{*}t")
    return "".join(node.text or "" for node in text_nodes)


def _first_sheet_path(workbook: ZipFile) -> str:
    sheet = fromstring(workbook.read("xl/workbook.xml")).find("{*}sheets/{*}sheet")
    rel_id = next(value for key, value in sheet.items() if key.endswith("}id"))
    rel = fromstring(workbook.read("xl/_rels/workbook.xml.rels")).find(
        f"*[@Id='{rel_id}']"
    )
    return posixpath.join("xl", rel.get("Target")).lstrip("/")


def _cells(
    row: Element, shared_strings: Sequence[str]
) -> Iterator[tuple[int, str | None]]:
    """Yield (1-based column index, text) for each non-error cell in a row.

    A cell without a cell reference takes the column after the previous cell.
    """
    column = 0
    for cell in row.iterfind("{*}c"):
        letters = cell.get("r", "").rstrip(digits)
        column = (
            reduce(lambda acc, letter: acc * 26 + ord(letter) - 64, letters, 0)
            or column + 1
        )
        value = cell.findtext("{*}v") or "".join(
            map(_extract_text, cell.findall("{*}is"))
        )
        if cell.get("t") != "e":
            yield column, (
                shared_strings[int(value)] if value and cell.get("t") == "s" else value
            ) or None


def _rows(path: str, content: bytes, width: int) -> Iterator[tuple]:
    with ZipFile(BytesIO(content)) as workbook:
        has_shared_strings = _SHARED_TEXTS in workbook.namelist()
        shared_strings = (
            list(map(_extract_text, fromstring(workbook.read(_SHARED_TEXTS))))
            if has_shared_strings
            else []
        )
        row_number = 0
        for _, row in iterparse(workbook.open(_first_sheet_path(workbook))):
            if row.tag.endswith("}row"):
                row_number, cells = int(row.get("r", row_number + 1)), dict(
                    _cells(row, shared_strings)
                )
                yield path, row_number - 1, *map(cells.get, range(1, width + 1))
                row.clear()


def sheet_rows(
    cells: Sequence[str], files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse the first sheet of each (file_path, file_bytes) into (workbook, row_no, *cells) rows.

    An unreadable workbook yields a single row in which every column except ``workbook`` is null.
    """
    cell_fields = [(cell, pa.string()) for cell in cells]
    row_type = pa.struct(
        [("workbook", pa.string()), ("row_no", pa.int64()), *cell_fields]
    )
    for batch in files:
        for path, content in zip(batch["file_path"].to_pylist(), batch["file_bytes"]):
            try:
                rows = pa.array(_rows(path, content.as_py(), len(cells)), row_type)
            except _DAMAGE:
                rows = pa.array([{"workbook": path}], row_type)
            yield pa.RecordBatch.from_struct_array(rows)
