"""Helpers for building minimal XLSX files."""

import io
import zipfile
from datetime import date
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


def make_workbook_from_xml(rows_xml: str, strings_xml: str = "") -> bytes:
    """Build a workbook whose first worksheet contains `rows_xml`.

    It is stored as sheet2.xml, after a dummy sheet, so that file order differs from tab order.
    """

    def build_relationships_xml(**targets: tuple[str, str]) -> str:
        relationships_xml = "".join(
            f'<Relationship Id="{rel_id}" Type="{OFFICE_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{relationships_xml}</Relationships>'

    def build_sheet_xml(sheet_data: str) -> str:
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": build_relationships_xml(
            book=("officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="data" sheetId="2" r:id="data"/><sheet name="notes" sheetId="1" r:id="notes"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            notes=("worksheet", "worksheets/sheet1.xml"),
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            strings=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            '<row r="2"><c r="A2"><v>999</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook(*rows: tuple) -> bytes:
    """Build a workbook with a header followed by `rows`. Cells may be strings, dates or None."""

    def build_cell_xml(value) -> str:
        if isinstance(value, date):
            return f"<c><v>{(value - date(1899, 12, 30)).days}</v></c>"
        return (
            "<c/>"
            if value is None
            else f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        )

    return make_workbook_from_xml(
        "".join(
            f"<row>{''.join(map(build_cell_xml, row))}</row>"
            for row in [("header",), *rows]
        )
    )
