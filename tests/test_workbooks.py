"""Workbooks built in the test are read back cell by cell."""

import io
import re
import zipfile
from datetime import datetime

from veilframe.sources.workbooks import read_first_sheet, read_workbooks, unreadable_workbooks, workbook_records

WB = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Mitarbeiter" sheetId="1" r:id="rId1"/><sheet name="Note" sheetId="2" r:id="rId2"/></sheets>
</workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>
</Relationships>"""
SST = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>id</t></si><si><t>full_name</t></si><si><t>email</t></si><si><t>salary</t></si>
<si><r><t>Jörg </t></r><r><t>Bäcker</t></r></si><si><t xml:space="preserve"> 85k </t></si>
</sst>"""
# Names and addresses are made up for the test.
SHEET1 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>
<row r="2"><c r="A2"><v>17</v></c><c r="B2" t="s"><v>4</v></c><c r="C2" t="inlineStr"><is><t>j@example.test</t></is></c><c r="D2"><v>85000</v></c></row>
<row r="3"><c r="B3" t="inlineStr"><is><t>No Id</t></is></c><c r="D3" t="s"><v>5</v></c></row>
<row r="5"><c r="A5"><v>18</v></c><c r="D5"><v>1234.5</v></c></row>
</sheetData></worksheet>"""
SHEET2 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>"""


PARTS = {
    "xl/workbook.xml": WB,
    "xl/_rels/workbook.xml.rels": RELS,
    "xl/sharedStrings.xml": SST,
    "xl/worksheets/sheet1.xml": SHEET1,
    "xl/worksheets/sheet2.xml": SHEET2,
}


def _xlsx(changed: dict[str, str] | None = None) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in (PARTS | (changed or {})).items():
            z.writestr(name, text)
    return buf.getvalue()


def test_first_sheet_rows(spark):
    good = _xlsx()
    files = spark.createDataFrame(
        [("w/good.xlsx", datetime(2025, 1, 1), len(good), bytearray(good)),
         # A workbook cut off on purpose for the test.
         ("w/cut.xlsx", datetime(2025, 1, 1), 40, bytearray(good[:40]))],
        "path string, modification_time timestamp_ntz, length bigint, content binary",
    )
    cells = read_workbooks(files)
    rows = sorted(tuple(r) for r in workbook_records(cells).collect())
    assert rows == [
        ("w/good.xlsx", 2, 17, "Jörg Bäcker", "j@example.test", "85000"),
        ("w/good.xlsx", 3, None, "No Id", None, " 85k "),
        ("w/good.xlsx", 5, 18, None, None, "1234.5"),
    ]
    assert [r.path for r in unreadable_workbooks(cells).collect()] == ["w/cut.xlsx"]


def test_references_are_optional_and_phonetic_notes_no_text():
    # A made-up workbook without row and cell references.
    sheet = re.sub(r' r="[A-Z]?[0-9]+"', "", SHEET1)
    strings = SST.replace("<si><r><t>Jörg", "<si><rPh sb='0' eb='1'><t>YORUGU</t></rPh><r><t>Jörg")
    rows = read_first_sheet(_xlsx({"xl/worksheets/sheet1.xml": sheet, "xl/sharedStrings.xml": strings}))
    assert [number for number, _ in rows] == [2, 3, 4]
    assert rows[0][1] == {"id": ("17", True), "full_name": ("Jörg Bäcker", False), "email": ("j@example.test", False), "salary": ("85000", True)}
