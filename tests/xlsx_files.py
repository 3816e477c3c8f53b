"""Build small .xlsx files from cell XML."""

import io
from collections.abc import Sequence
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell styles by index: general, built-in date, custom datetime, custom currency.
_STYLES_XML = """<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>
    <numFmt numFmtId="165" formatCode="&quot;usd&quot; 0.00;[Red]0.00"/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
"""


def text(value: str) -> str:
    """Return the XML for an inline string cell."""
    return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'


def build_row_xml(*cells: str, number: int | None = None) -> str:
    return "".join([f'<row r="{number}">' if number else "<row>", *cells, "</row>"])


def table(*rows: Sequence[str]) -> bytes:
    """Build a workbook from rows of plain strings."""
    return build_workbook(*(build_row_xml(*map(text, values)) for values in rows))


def build_workbook(
    *rows: str, shared: Sequence[str] = (), from_1904: bool = False
) -> bytes:
    """Build a workbook with its first sheet in sheet2.xml and a dummy sheet in sheet1.xml."""
    dummy_rows = build_row_xml(text("CASE_NUMBER")) + build_row_xml(
        text("from the second sheet")
    )
    shared_strings_xml = "".join(f"<si>{item}</si>" for item in shared)
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">
            <workbookPr date1904="{int(from_1904)}"/>
            <sheets><sheet name="A" sheetId="2" r:id="link1"/>
            <sheet name="B" sheetId="1" r:id="link0"/></sheets></workbook>""",
        "xl/styles.xml": f'<styleSheet xmlns="{_MAIN_NAMESPACE}">{_STYLES_XML}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NAMESPACE}">{shared_strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": _build_sheet_xml(dummy_rows),
        "xl/worksheets/sheet2.xml": _build_sheet_xml("".join(rows)),
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, part_xml in parts.items():
            archive.writestr(name, part_xml)
    return buffer.getvalue()


def _build_sheet_xml(rows_xml: str) -> str:
    return f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _build_relationships_xml(*relationships: tuple[str, str]) -> str:
    entries = (
        f'<Relationship Id="link{index}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{''.join(entries)}</Relationships>"
