"""Minimal XLSX reader and writer for a single flat sheet.

Header matching, type casting and cell rendering are implemented elsewhere as Spark expressions.
"""

import io
import marshal
import math
import posixpath
import re
import shutil
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from decimal import Decimal
from tempfile import SpooledTemporaryFile
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions that reading a corrupt, encrypted or non-XLSX file can raise.
READ_ERRORS = (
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

# Namespaces and static parts of a single-sheet workbook, as defined by ECMA-376.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_PART = "xl/worksheets/sheet1.xml"
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships"><Relationship Id="rId1" '
        f'Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships"><Relationship Id="rId1" '
        f'Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    ),
}

# Some spreadsheet applications reject ZIP64, so it is used only for sheets above this size.
_PLAIN_ZIP_BYTES = 256 << 20

# Buffers above this size spill from memory to a temporary file.
_HELD_BYTES = 1 << 20

_CHUNK_BYTES = 16 << 10

_ESCAPED_CHARACTERS = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")


def read_first_sheet(content: bytes) -> dict[int, dict[int, str]]:
    """Return the first sheet's non-empty cells as text, keyed by row number and column number."""
    with sheet_rows(io.BytesIO(content)) as rows:
        return dict(rows)


@contextmanager
def sheet_rows(source: BinaryIO) -> Iterator[Iterator[tuple[int, dict[int, str]]]]:
    """Yield an ordered iterator of (row number, non-empty cells) for a workbook's first sheet.

    The whole sheet is spooled to a temporary file on entry, so a corrupt file raises before any row
    is returned. Rows are sorted in memory only if they violate the format's row ordering; for
    duplicate row numbers, the last occurrence is kept.
    """
    with SpooledTemporaryFile(_HELD_BYTES) as buffer:
        prev_row_number, is_sorted = 0, True
        for row_number, cells in _iter_rows(source):
            prev_row_number, is_sorted = (
                row_number,
                is_sorted and row_number > prev_row_number,
            )
            serialized_row = marshal.dumps((row_number, cells))
            buffer.write(len(serialized_row).to_bytes(8) + serialized_row)

        def iter_buffered_rows() -> Iterator[tuple[int, dict[int, str]]]:
            buffer.seek(0)
            while size := int.from_bytes(buffer.read(8)):
                yield marshal.loads(buffer.read(size))

        yield (
            iter_buffered_rows()
            if is_sorted
            else iter(sorted(dict(iter_buffered_rows()).items()))
        )


def _iter_rows(source: BinaryIO) -> Iterator[tuple[int, dict[int, str]]]:
    with zipfile.ZipFile(source) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_part)
        first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        (sheet_rel_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        shared_strings = []
        if "sharedStrings" in parts:
            shared_strings = [
                _parse_string_item(item)
                for item in _iter_elements(archive, parts["sharedStrings"], "si")
            ]
        row_number = 0
        for row in _iter_elements(
            archive, parts[sheet_rel_id], "row", within="*/{*}sheetData"
        ):
            row_number = int(row.get("r", row_number + 1))
            if not 0 < row_number < 2**31:
                raise ValueError(f"row number {row_number} is out of range")
            yield row_number, dict(_cells(row, shared_strings))


@contextmanager
def sheet_writer(output: BinaryIO) -> Iterator[Callable[[bytes], None]]:
    """Yield a function that appends ``<row>`` elements to a one-sheet workbook in constant memory.

    The workbook is written to ``output`` only if the block succeeds. Sheet data is buffered until
    it is known whether ZIP64 is needed; the rest is compressed as it is written.
    """
    with SpooledTemporaryFile(_HELD_BYTES) as zip_buffer:
        with (
            zipfile.ZipFile(
                zip_buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=3
            ) as archive,
            ExitStack() as stack,
        ):
            for name, text in _FIXED_PARTS.items():
                with archive.open(name, "w") as part:
                    part.write((_XML_DECLARATION + text).encode())
            target = sheet_buffer = stack.enter_context(
                SpooledTemporaryFile(_HELD_BYTES)
            )

            def open_sheet(is_large: bool) -> BinaryIO:
                sheet = stack.enter_context(
                    archive.open(_SHEET_PART, "w", force_zip64=is_large)
                )
                sheet_buffer.seek(0)
                shutil.copyfileobj(sheet_buffer, sheet)
                sheet_buffer.close()
                return sheet

            def write(markup: bytes) -> None:
                nonlocal target
                target.write(markup)
                if target is sheet_buffer and sheet_buffer.tell() > _PLAIN_ZIP_BYTES:
                    target = open_sheet(is_large=True)

            write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
            )
            yield write
            write(b"</sheetData></worksheet>")
            if target is sheet_buffer:
                open_sheet(is_large=False)
        zip_buffer.seek(0)
        shutil.copyfileobj(zip_buffer, output)


def write_workbook(xml_rows: Iterator[bytes]) -> bytes:
    """Return the bytes of a single-sheet workbook containing the given ``<row>`` elements."""
    output = io.BytesIO()
    with sheet_writer(output) as write:
        for row_xml in xml_rows:
            write(row_xml)
    return output.getvalue()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    targets = {}
    for rel in rels:
        target = posixpath.normpath(posixpath.join("/", folder, rel.attrib["Target"]))[
            1:
        ]
        targets[rel.attrib["Id"]] = target
        targets[posixpath.basename(rel.attrib["Type"])] = target
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str, within: str = "*"
) -> Iterator[Element]:
    """Stream the ``tag`` elements under ``within``, freeing consumed ones to limit memory use.

    Removing completed elements from the tree as it is built is several times faster than
    ``iterparse``, which also emits an event for every nested element.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            if (parent := document.find(within)) is not None:
                yield from (
                    child
                    for child in parent[:-1]
                    if child.tag.rpartition("}")[2] == tag
                )
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{within}/{{*}}{tag}")


def _cells(row: Element, shared_strings: list[str]) -> Iterator[tuple[int, str]]:
    namespace, column = row.tag.removesuffix("row"), 0
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"
    for cell in row.findall(f"{namespace}c"):
        column = (
            _parse_column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
        )
        cell_type = cell.get("t", "n")
        if (
            cell_type == "inlineStr"
            and (inline_string := cell.find(inline_tag)) is not None
        ):
            text = _parse_string_item(inline_string)
        elif not (value := cell.findtext(value_tag)):
            continue
        elif cell_type == "s":
            text = shared_strings[int(value)]
        else:
            text = _normalize_number(value) if cell_type == "n" else _unescape(value)
        if text:
            yield column, text


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_string_item(item: Element) -> str:
    """Extract the text of a plain or rich-text string item, ignoring phonetic hints."""
    text = ""
    for child in item:
        tag = child.tag.rpartition("}")[2]
        if tag == "t":
            text += _unescape(child.text or "")
        elif tag == "r":
            text += _parse_string_item(child)
    return text


def _unescape(text: str) -> str:
    """Decode the ``_xHHHH_`` escapes that XLSX uses for characters not allowed in XML."""

    def decode(match: re.Match) -> str:
        code_units = bytes.fromhex(match[0].replace("_x", "").replace("_", ""))
        return code_units.decode("utf-16-be", "replace")

    return _ESCAPED_CHARACTERS.sub(decode, text) if "_x" in text else text


def _normalize_number(value: str) -> str:
    """Format a numeric cell value without an exponent, omitting the fraction for integers."""
    float_value = float(value)
    if not math.isfinite(float_value):
        raise ValueError(f"{value!r} is not a number that a cell can hold")
    if float_value.is_integer():
        return str(int(Decimal(value).to_integral_value()))
    return format(Decimal(repr(float_value)), "f")
