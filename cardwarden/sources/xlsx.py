"""Parser for the first sheet of an XLSX workbook. This runs inside Spark tasks."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised by a corrupt archive, a missing part or malformed content.
UNREADABLE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

MAX_ROW_NUMBER = 1_048_576

SheetRow = tuple[int, list[str | None], list[bool]]


def read_first_sheet(content: bytes, width: int) -> list[SheetRow]:
    """Return (row number, values, numeric flags) for rows with data in the first `width` columns."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        sheet_path, strings_path = _locate_parts(book)
        shared_strings = (
            [
                _parse_rich_text(item)
                for item in _iter_elements(book, strings_path, "si")
            ]
            if strings_path
            else []
        )
        rows, row_no = [], 0
        for row in _iter_elements(book, sheet_path, "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 1 <= row_no <= MAX_ROW_NUMBER:
                raise ValueError(f"no sheet has a row {row_no}")
            values, is_numeric, col_index = [None] * width, [False] * width, -1
            for cell in row.iterfind("{*}c"):
                col_index = (
                    _column_index(cell.attrib["r"])
                    if "r" in cell.attrib
                    else col_index + 1
                )
                if col_index < width:
                    values[col_index] = _parse_cell_text(cell, shared_strings) or None
                    is_numeric[col_index] = cell.get("t", "n") == "n"
            if any(values):
                rows.append((row_no, values, is_numeric))
        return rows


def _locate_parts(book: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet and, if present, the shared strings table."""
    workbook_path = _read_relationships(book, "")["officeDocument"]
    relationships = _read_relationships(book, workbook_path)
    first_sheet = ElementTree.fromstring(book.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    rel_id = [
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    ][0]
    return relationships[rel_id], relationships.get("sharedStrings")


def _read_relationships(book: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of the relationships of `part`, keyed by both id and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        book.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target_path = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target_path
        )
    return targets


def _iter_elements(book: zipfile.ZipFile, member: str, tag: str) -> Iterator[Element]:
    with book.open(member) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _column_index(cell_ref: str) -> int:
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _parse_rich_text(item: Element) -> str:
    """Concatenate a string item's plain text and rich text runs, and decode escape sequences."""
    text_nodes = item.findall("{*}t") + item.findall("{*}r/{*}t")
    text = "".join(node.text or "" for node in text_nodes)
    return re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _parse_cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_parse_rich_text, cell.iterfind("{*}is")))
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "d":
        return value.partition("T")[0]
    if (
        value
        and cell_type == "n"
        and (number := Decimal(value)) == number.to_integral_value()
    ):
        return str(int(number))
    return value
