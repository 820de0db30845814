"""Landed spreadsheet exports (Office Open XML workbooks) read into a table.

A workbook is a zip of XML parts, which no built-in Spark source reads.
Each workbook arrives as one row with its bytes, so ``mapInPandas`` hands
whole files to Python workers: work spreads by file and no file is split.
The reader is a small helper over ``zipfile`` and ``xml.etree``: it finds
the first sheet through the workbook relationships, resolves shared and
inline strings, and returns every row after the header row.  Files that are
not readable workbooks produce one row with the error instead.
"""

from __future__ import annotations

import sys

import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run on Python workers; ship them with the task so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
SHARED_STRINGS = "xl/sharedStrings.xml"
RECORD_COLUMNS = ("id", "full_name", "email", "salary")
CELL_SCHEMA = (
    "path string, row_number int, id string, full_name string, email string, salary string, "
    "id_numeric boolean, error string"
)


def _text(node) -> str:
    """Text of a string item: its own <t> or those of its rich runs, without phonetic notes."""
    return "".join(t.text or "" for t in [*node.findall("m:t", NS), *node.findall("m:r/m:t", NS)])


def _column(ref: str | None, before: int) -> int:
    """Number of a cell's column; a cell without a reference follows the one before."""
    if ref is None:
        return before + 1
    number = 0
    for letter in re.match(r"[A-Z]+", ref).group(0):
        number = 26 * number + ord(letter) - 64
    return number


def _number_text(v: str) -> str:
    """A numeric cell's decimal digits, without fraction when whole."""
    try:
        d = Decimal(v)
    except InvalidOperation:
        return v
    if d == d.to_integral_value():
        return str(int(d))
    return format(d.normalize(), "f")


def _first_sheet(zf: zipfile.ZipFile) -> str:
    """Name of the part that holds the first sheet."""
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rid = wb.find("m:sheets/m:sheet", NS).get(f"{{{NS['r']}}}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("rel:Relationship", NS) if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else "xl/" + target


def _cell(c, shared: list[str]) -> tuple[str, bool] | None:
    """A cell's text and whether it is a number; None for a blank cell."""
    kind, v, inline = c.get("t", "n"), c.find("m:v", NS), c.find("m:is", NS)
    if kind == "inlineStr":
        return None if inline is None else (_text(inline), False)
    if v is None or (kind == "n" and v.text is None):
        return None
    if kind == "s":
        return shared[int(v.text)], False
    return (_number_text(v.text), True) if kind == "n" else (v.text or "", False)


def read_first_sheet(content: bytes) -> list[tuple[int, dict[str, tuple[str, bool]]]]:
    """[(row_number, {header: (text, numeric)})] of the first sheet's data rows.

    References of rows and cells are optional in the format; without them,
    each follows the one before.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if SHARED_STRINGS in zf.namelist():
        shared = [_text(si) for si in ElementTree.fromstring(zf.read(SHARED_STRINGS)).findall("m:si", NS)]
    rows, number = [], 0
    for row in ElementTree.fromstring(zf.read(_first_sheet(zf))).iter(f"{{{NS['m']}}}row"):
        number, cells, column = int(row.get("r") or number + 1), {}, 0
        for c in row.findall("m:c", NS):
            column = _column(c.get("r"), column)
            cell = _cell(c, shared)
            if cell is not None:
                cells[column] = cell
        rows.append((number, cells))
    if not rows:
        return []
    rows.sort(key=lambda x: x[0])
    header = {col: text for col, (text, _) in rows[0][1].items()}
    return [(number, {header[col]: cell for col, cell in cells.items() if col in header}) for number, cells in rows[1:]]


def _elements(xml: bytes, name: str) -> list[tuple[int, int, dict[str, str]]]:
    """Start, end and attributes of the elements with a local name, as byte positions."""
    parser, found, open_at = expat.ParserCreate(), [], []

    def start(tag: str, attributes: dict[str, str]) -> None:
        if tag.split(":")[-1] == name:
            open_at.append((parser.CurrentByteIndex, attributes))

    def end(tag: str) -> None:
        if tag.split(":")[-1] == name:
            begin, attributes = open_at.pop()
            found.append((begin, xml.index(b">", parser.CurrentByteIndex) + 1, attributes))

    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.Parse(xml, True)
    return found


def _shared_used(xml: bytes) -> set[int]:
    cells = ElementTree.fromstring(xml).iter(f"{{{NS['m']}}}c")
    return {int(c.findtext("m:v", namespaces=NS)) for c in cells if c.get("t") == "s" and c.find("m:v", NS) is not None}


def without_rows(content: bytes, numbers: set[int]) -> bytes:
    """The workbook without some rows of its first sheet; all its other bytes of XML stay as they are.

    Shared strings that only the removed rows used are emptied, so that
    nothing of them stays in the file.
    """
    source, out = zipfile.ZipFile(io.BytesIO(content)), io.BytesIO()
    parts = {info.filename: source.read(info) for info in source.infolist()}
    sheet = _first_sheet(source)
    before, kept, at, number = parts[sheet], [], 0, 0
    for begin, end, attributes in _elements(before, "row"):
        number = int(attributes.get("r") or number + 1)
        if number in numbers:
            kept.append(before[at:begin])
            at = end
    parts[sheet] = b"".join([*kept, before[at:]])
    if SHARED_STRINGS in parts:
        sheets = [xml for name, xml in parts.items() if name.startswith("xl/worksheets/") and name.endswith(".xml")]
        lost = _shared_used(before) - set().union(*map(_shared_used, sheets))
        strings, kept, at = parts[SHARED_STRINGS], [], 0
        for i, (begin, end, _) in enumerate(_elements(strings, "si")):
            if i in lost:
                tag = strings[begin + 1 : end].split(b">")[0].split()[0].decode()
                prefix = tag.removesuffix("si")
                kept += [strings[at:begin], f"<{tag}><{prefix}t/></{tag}>".encode()]
                at = end
        parts[SHARED_STRINGS] = b"".join([*kept, strings[at:]])
    with zipfile.ZipFile(out, "w") as target:
        for info in source.infolist():
            target.writestr(info, parts[info.filename], compress_type=info.compress_type)
    return out.getvalue()


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows = read_first_sheet(bytes(content))
            except Exception as exc:  # any broken zip or XML makes the file unreadable
                out.append((path, None, None, None, None, None, None, f"{type(exc).__name__}: {exc}"))
                continue
            for number, cells in rows:
                vals = [cells.get(c, (None, False)) for c in RECORD_COLUMNS]
                out.append((path, number, vals[0][0], vals[1][0], vals[2][0], vals[3][0], vals[0][1], None))
        yield pd.DataFrame(out, columns=["path", "row_number", "id", "full_name", "email", "salary", "id_numeric", "error"])


def read_workbooks(files: DataFrame) -> DataFrame:
    """Cells of every workbook's first sheet, plus one error row per unreadable file."""
    return files.select("path", "content").mapInPandas(_read_batches, CELL_SCHEMA)


def workbook_records(cells: DataFrame) -> DataFrame:
    """path, row_number, id (numeric cell or digits), full_name, email, salary."""
    ok = cells.where(F.col("error").isNull())
    id_text = F.col("id")
    id_value = F.when(id_text.rlike("^[0-9]+$"), id_text.try_cast("bigint"))
    return ok.select("path", "row_number", id_value.alias("id"), "full_name", "email", "salary")


def unreadable_workbooks(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
