"""Minimal cell decoder for .xlsx workbooks, run inside Spark tasks.

An .xlsx file is a zip of XML parts.  This helper reads the sheet list, the shared
strings and each sheet's rows with ``iterparse`` (streaming, so a large sheet is
never held whole), and yields every row as a list of cells.  A filled cell is a pair of
its kind and its text: ``text``, ``number`` (the shortest plain decimal that reads back
as the same number) or ``date`` (a number whose style shows a date or time).  An empty
cell is None.  Typing is left to Spark, column by column.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree.ElementTree import iterparse, parse

NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)")

# Built-in number formats that show dates or times.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_LITERAL = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'AB12'."""
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{NS_MAIN}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, elem in iterparse(fh):
            if elem.tag == f"{NS_MAIN}si":
                out.append(_text(elem))
                elem.clear()
    return out


def sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = {}
    with zf.open("xl/_rels/workbook.xml.rels") as fh:
        for _, elem in iterparse(fh):
            if elem.tag == f"{NS_PKG}Relationship":
                target = elem.get("Target")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
                rels[elem.get("Id")] = path
    out = []
    with zf.open("xl/workbook.xml") as fh:
        for _, elem in iterparse(fh):
            if elem.tag == f"{NS_MAIN}sheet":
                out.append((elem.get("name"), rels[elem.get(f"{NS_REL}id")]))
    return out


def date_styles(zf: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    with zf.open("xl/styles.xml") as fh:
        root = parse(fh).getroot()
    dates = set(_DATE_FORMATS)
    for custom in root.iter(f"{NS_MAIN}numFmt"):
        if re.search("[dmyhs]", _LITERAL.sub("", custom.get("formatCode", "")), re.IGNORECASE):
            dates.add(int(custom.get("numFmtId")))
    styles = root.find(f"{NS_MAIN}cellXfs")
    return {str(k) for k, style in enumerate(styles if styles is not None else ()) if int(style.get("numFmtId", 0)) in dates}


def plain_decimal(number: str) -> str:
    """'123.0' -> '123', '1E-3' -> '0.001'."""
    value = float(number)
    return str(int(value)) if value.is_integer() else format(Decimal(repr(value)), "f")


def _cell(c, shared: list[str], dates: set[str]) -> tuple[str, str] | None:
    kind, v = c.get("t", "n"), c.find(f"{NS_MAIN}v")
    text = _text(c) if kind == "inlineStr" else v.text if v is not None else None
    if text and kind == "s":
        text = shared[int(text)]
    if not text:
        return None
    if kind == "n":
        return "date" if c.get("s") in dates else "number", plain_decimal(text)
    return "text", text


def sheet_rows(zf: zipfile.ZipFile, part: str, shared: list[str], dates: set[str]) -> Iterator[tuple[int, list]]:
    """(1-based sheet row number, cells) for every row present in the sheet, and for row 1 in any case."""
    number = 0
    with zf.open(part) as fh:
        for _, elem in iterparse(fh):
            if elem.tag != f"{NS_MAIN}row":
                continue
            # Numbers are optional: a row without one follows the row before it.
            before, number = number, int(elem.get("r") or number + 1)
            if before == 0 and number > 1:
                yield 1, []
            cells: dict[int, tuple[str, str] | None] = {}
            position = -1
            for c in elem.iter(f"{NS_MAIN}c"):
                position = column_index(c.get("r")) if c.get("r") else position + 1
                cells[position] = _cell(c, shared, dates)
            yield number, [cells.get(i) for i in range(max(cells, default=-1) + 1)]
            elem.clear()
    if number == 0:
        yield 1, []


def decode_workbook(name: str, content: bytes) -> Iterator[tuple[str, str, int, int, list]]:
    """(file, sheet, 1-based sheet position, row number, cells) for every row."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared, dates = _shared_strings(zf), date_styles(zf)
        for position, (sheet, part) in enumerate(sheets(zf), start=1):
            for number, cells in sheet_rows(zf, part, shared, dates):
                yield name, sheet, position, number, cells
