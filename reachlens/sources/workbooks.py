"""Reading the cells of Excel workbooks (xlsx) as text."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from xml.etree import ElementTree

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_OF_DOCUMENT = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
#: Built-in number formats that show dates or times.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}


def _text(node: ElementTree.Element) -> str:
    """A string with its formatted runs, without reading aids; control characters are written as _xHHHH_."""
    runs = [node, *node.findall(f"{_MAIN}r")]
    plain = "".join(t.text or "" for run in runs for t in run.findall(f"{_MAIN}t"))
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda code: chr(int(code[1], 16)), plain)


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """The cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    styles = ElementTree.fromstring(book.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")): re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", f.get("formatCode", "")) for f in styles.iter(f"{_MAIN}numFmt")}
    dates = _DATE_FORMATS | {i for i, code in own.items() if re.search("[ymdhs]", code, re.IGNORECASE)}
    cells = styles.find(f"{_MAIN}cellXfs")
    return {i for i, style in enumerate(cells if cells is not None else []) if int(style.get("numFmtId", 0)) in dates}


def _column(reference: str) -> int:
    number = 0
    for letter in reference:
        if not letter.isalpha():
            break
        number = number * 26 + ord(letter.upper()) - 64
    return number - 1


def sheet_rows(content: bytes, sheet: str | None = None) -> list[list[str | None]]:
    """The rows of a sheet, by default the first one.

    Numbers are given as they are written, dates as ``2024-05-01 13:00:00.000``,
    and cells that don't exist as None. A missing sheet is a KeyError; a file
    that is no workbook raises an error, too.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        links = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
        sheets = {s.get("name"): links[s.get(f"{_OF_DOCUMENT}id")] for s in workbook.iter(f"{_MAIN}sheet")}
        target = sheets[sheet] if sheet is not None else next(iter(sheets.values()))
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text(s) for s in ElementTree.fromstring(book.read("xl/sharedStrings.xml"))]
        dates = _date_styles(book)
        about = workbook.find(f"{_MAIN}workbookPr")
        since_1904 = about is not None and about.get("date1904") in ("1", "true")
        first_day = dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)
        data = ElementTree.fromstring(book.read(target[1:] if target.startswith("/") else f"xl/{target}"))

    def value(cell: ElementTree.Element) -> str | None:
        kind, written = cell.get("t", "n"), cell.find(f"{_MAIN}v")
        if kind == "inlineStr":
            inline = cell.find(f"{_MAIN}is")
            return None if inline is None else _text(inline)
        if written is None or kind == "e":
            return None
        if kind == "s":
            return shared[int(written.text)]
        if kind == "n" and int(cell.get("s", 0)) in dates:
            # A double holds today's dates to the millisecond.
            moment = first_day + dt.timedelta(milliseconds=round(float(written.text) * 86_400_000))
            return moment.isoformat(" ", "milliseconds")
        return written.text or ""

    rows = []
    for row in data.iter(f"{_MAIN}row"):
        cells: list[str | None] = []
        for cell in row.iter(f"{_MAIN}c"):
            place = _column(cell.get("r", "")) if cell.get("r") else len(cells)
            cells += [None] * (place + 1 - len(cells))
            cells[place] = value(cell)
        rows.append(cells)
    return rows
