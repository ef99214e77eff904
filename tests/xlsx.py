"""Helpers for building small XLSX files in tests."""

import io
import zipfile
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """The attributes and body of a cell as XML, such as ``t="e"><v>#N/A</v>``."""


def _cell_xml(cell_ref, value):
    if value is None:
        return ""
    if isinstance(value, RawCell):
        body = value
    elif isinstance(value, str):
        body = f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
    else:
        body = f"><v>{value}</v>"
    return f'<c r="{cell_ref}" {body}</c>'


def sheet_xml(rows):
    """Build worksheet XML from lists of cell values, omitting any cell or row that is None."""
    body = ""
    for row_number, values in enumerate(rows, start=1):
        if values is not None:
            cells = (
                _cell_xml(f"{chr(65 + i)}{row_number}", value)
                for i, value in enumerate(values)
            )
            body += f'<row r="{row_number}">{"".join(cells)}</row>'
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'


def make_workbook(rows, shared=(), draft=()):
    """Build an XLSX workbook and return its bytes.

    ``rows`` holds the rows or raw XML of the first sheet, which is stored as ``sheet2.xml``.
    ``shared`` holds the shared string XML fragments, and ``draft`` the rows of the second sheet.
    """
    relationships = {
        "data": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "draft": ("worksheet", "worksheets/sheet1.xml"),
        "texts": ("sharedStrings", "sharedStrings.xml"),
    }
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    sheet_entries = '<sheet name="Data" sheetId="2" r:id="data"/>'
    sheet_entries += '<sheet name="Draft" sheetId="1" r:id="draft"/>'
    namespaces = f'xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"'
    shared_strings_xml = "".join(f"<si>{item}</si>" for item in shared)
    parts = {
        "workbook.xml": f"<workbook {namespaces}><sheets>{sheet_entries}</sheets></workbook>",
        "_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{rels_xml}</Relationships>',
        "worksheets/sheet1.xml": sheet_xml(draft),
        "worksheets/sheet2.xml": rows if isinstance(rows, str) else sheet_xml(rows),
        "sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def write_files(directory, files):
    """Write a mapping of file names to contents under ``directory`` and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)
