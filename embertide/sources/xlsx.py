"""A small reader for the first sheet of an ``.xlsx`` workbook held in memory.

It runs inside Spark tasks (one workbook per call), reading only what the
loaders need: sheet order, shared and inline strings, number formats to tell
dates from plain numbers, and cell positions so skipped cells become nulls.
Cells come back as ``(kind, value)`` with kind ``text``, ``number``, ``date``
(a date-styled number, still the serial), ``bool`` or ``None`` for empty.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

# Day zero of the 1900 date system as spreadsheets count it.
EXCEL_EPOCH = datetime(1899, 12, 30)

_CELL_REF = re.compile(r"([A-Z]+)")


class WorkbookError(ValueError):
    """The bytes are not a readable workbook."""


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_M}t"))


def _is_date_format(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[ymdhs]", stripped))


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    if sheet is None:
        raise WorkbookError("workbook has no sheets")
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise WorkbookError("first sheet has no part")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in styles.findall("m:numFmts/m:numFmt", _NS)
    }
    dated = set()
    for i, xf in enumerate(styles.findall("m:cellXfs/m:xf", _NS)):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
            dated.add(i)
    return dated


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.findall("m:si", _NS)]


def _cell_text(c, shared: list[str], dated: set[int]) -> tuple[str | None, str | None]:
    """Kind and stored text of a cell; a number keeps the digits the file has."""
    kind = c.get("t", "n")
    v = c.find(f"{_M}v")
    if kind == "inlineStr":
        node = c.find(f"{_M}is")
        return ("text", _text_of(node)) if node is not None else (None, None)
    if v is None or v.text is None:
        return (None, None)
    if kind == "s":
        return ("text", shared[int(v.text)])
    if kind in ("str", "e"):
        return ("text", v.text)
    if kind == "b":
        return ("bool", v.text.strip())
    return ("date" if int(c.get("s", "0")) in dated else "number", v.text.strip())


def _cell(c, shared: list[str], dated: set[int]):
    kind, text = _cell_text(c, shared, dated)
    if kind in ("number", "date"):
        return (kind, float(text))
    return (kind, text == "1") if kind == "bool" else (kind, text)


def stream_first_sheet(data: bytes) -> Iterator[list[tuple]]:
    """Rows of the first sheet one by one, as lists of ``(kind, text)`` cells.

    The sheet is never held as a whole, so long sheets take little memory.
    """
    z = zipfile.ZipFile(io.BytesIO(data))
    shared, dated = _shared_strings(z), _date_styles(z)
    with z.open(_first_sheet_path(z)) as sheet:
        events = ET.iterparse(sheet, events=("start", "end"))
        rows = None
        for event, node in events:
            if event == "start":
                rows = node if node.tag == f"{_M}sheetData" else rows
            elif node.tag == f"{_M}row":
                cells: list[tuple] = []
                for c in node.iter(f"{_M}c"):
                    ref = c.get("r")
                    at = _column_index(ref) if ref else len(cells)
                    cells += [(None, None)] * (at - len(cells))
                    cells.append(_cell_text(c, shared, dated))
                yield cells
                rows.clear()


def read_first_sheet(data: bytes) -> list[list[tuple]]:
    """All rows of the workbook's first sheet, each a list of cells by column
    position (missing cells are ``(None, None)``)."""
    try:
        z = zipfile.ZipFile(io.BytesIO(data))
        shared = _shared_strings(z)
        dated = _date_styles(z)
        sheet = z.read(_first_sheet_path(z))
    except (zipfile.BadZipFile, KeyError, ET.ParseError, ValueError) as exc:
        raise WorkbookError(str(exc)) from exc
    rows = []
    for row in ET.fromstring(sheet).iter(f"{_M}row"):
        cells: dict[int, tuple] = {}
        nxt = 0
        for c in row.findall(f"{_M}c"):
            ref = c.get("r")
            pos = _column_index(ref) if ref else nxt
            cells[pos] = _cell(c, shared, dated)
            nxt = pos + 1
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i, (None, None)) for i in range(width)])
    return rows


def serial_to_datetime(serial: float) -> datetime:
    """A 1900-system date serial as a timestamp rounded to the nearest second."""
    return EXCEL_EPOCH + timedelta(seconds=round(serial * 86400))


def number_text(value: float) -> str:
    """Integral numbers as their digits, others as the shortest round-trip text."""
    return str(int(value)) if float(value).is_integer() else repr(float(value))
