"""Extract raw cell text from one XLSX file. Runs on executors; Spark handles type conversion."""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

# A cell is a (raw text, cell type) pair. Error cells have no text.
Cell = tuple[str | None, str | None]
NUMBER, TEXT, BOOLEAN, ERROR = "n", "s", "b", "e"
EMPTY_CELL: Cell = (None, None)

# Exceptions raised when reading a truncated, encrypted or malformed file.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_MAX_ROWS = 1_048_576


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row's number and non-empty cells, keyed by column number, from the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _find_parts(archive)
        shared_strings = []
        if strings_part:
            shared_strings = [
                _extract_text(item, ns)
                for item, ns in _iter_elements(archive, strings_part, "si")
            ]
        row_number = 0
        for row, namespace in _iter_elements(archive, sheet_part, "row"):
            row_number = int(row.get("r", row_number + 1))
            if not 1 <= row_number <= _MAX_ROWS:
                raise ValueError(f"row {row_number} lies outside the sheet")
            yield row_number, _parse_cells(row, namespace, shared_strings)


def _find_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet (not always ``sheet1.xml``) and shared strings."""
    first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    sheet_rel_id = [
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    ][0]
    parts, strings_part = {}, None
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = part
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            strings_part = part
    return parts[sheet_rel_id], strings_part


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Yield each element matching ``tag`` and its namespace, without loading the whole document."""
    tag_suffix = "}" + tag
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(tag_suffix):
                yield element, element.tag[: -len(tag)]
                element.clear()


def _extract_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic hints."""
    runs = (run.findtext(namespace + "t", "") for run in item.findall(namespace + "r"))
    return item.findtext(namespace + "t", "") + "".join(runs)


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cells(
    row: ElementTree.Element, namespace: str, shared: list[str]
) -> dict[int, Cell]:
    cells, column, value_tag = {}, 0, namespace + "v"
    for cell in row.findall(namespace + "c"):
        address = cell.get("r")
        cell_type = cell.get("t", NUMBER)
        column = _column_number(address) if address else column + 1
        text = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            text = "".join(
                _extract_text(item, namespace)
                for item in cell.findall(namespace + "is")
            )
        elif cell_type == TEXT and text:
            text = shared[int(text)]
        elif cell_type == "d" and text:
            text = text.replace("T", " ").removesuffix("Z").partition(".")[0]
        if text and cell_type == ERROR:
            cells[column] = (None, ERROR)
        elif text:
            cells[column] = (
                text,
                cell_type if cell_type in (NUMBER, BOOLEAN) else TEXT,
            )
    return cells
