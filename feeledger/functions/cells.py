"""Conversions between ledger values and spreadsheet cells."""

from collections.abc import Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape

from pyspark.sql import Column
from pyspark.sql import functions as F

from feeledger.functions.text import null_if_empty, or_empty
from feeledger.functions.times import format_timestamp, parse_timestamp
from feeledger.schemas import SHEET_HEADINGS

# Columns where an empty cell is read as '' rather than null.
OPTIONAL_TEXT = ("notes", "file_link")

# XML entity replacements. "&" must come first to avoid double escaping.
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

# Escaped as _xHHHH_: characters invalid in XML, and underscores that could start such an escape.
_OOXML_ESCAPE_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]|_(?=x[0-9A-Fa-f]{4})"
_MAY_NEED_ESCAPE = r"[\x00-\x08\x0B-\x1F&<>\uFFFE\uFFFF]"


def parse_ledger_cells(cells: Column) -> list[Column]:
    """Parse a map of header to cell text into the ten typed ledger columns."""
    values = {
        name: F.try_element_at(cells, F.lit(title))
        for name, title in SHEET_HEADINGS.items()
    }
    quantity = values["quantity"]
    values["ts"] = parse_timestamp(values["ts"])
    values["quantity"] = F.when(
        quantity.rlike(r"^-?[0-9]+\z"), quantity.try_cast("long")
    )
    values.update({name: or_empty(values[name]) for name in OPTIONAL_TEXT})
    return [value.alias(name) for name, value in values.items()]


def normalize_text_columns() -> dict[str, Column]:
    """Normalize text columns to match a workbook round trip, which conflates '' and null."""
    columns = [name for name in SHEET_HEADINGS if name not in ("ts", "quantity")]
    return {
        name: (or_empty if name in OPTIONAL_TEXT else null_if_empty)(name)
        for name in columns
    }


def build_header_xml(headers: Sequence[str]) -> str:
    """Build the ``<row>`` element for a sheet's header."""
    cells = (
        f'<c r="{letter}1" t="inlineStr"><is><t>{escape(header)}</t></is></c>'
        for letter, header in zip(ascii_uppercase, headers)
    )
    return f'<row r="1">{"".join(cells)}</row>'


def build_row_xml(sheet_row: Column) -> Column:
    """Serialize a ledger row as a ``<row>``. Text is never written as a formula or a number."""
    row_number = sheet_row.cast("string")
    cells = [
        F.concat(F.lit(f'<c r="{letter}'), row_number, _cell_body(name), F.lit("</c>"))
        for letter, name in zip(ascii_uppercase, SHEET_HEADINGS)
    ]
    return F.concat_ws(
        "", F.lit('<row r="'), row_number, F.lit('">'), *cells, F.lit("</row>")
    )


def _cell_body(column_name: str) -> Column:
    value = F.col(column_name)
    if column_name == "quantity":
        return F.concat(F.lit('"><v>'), value.cast("string"), F.lit("</v>"))
    text = format_timestamp(value) if column_name == "ts" else _escape_xml(value)
    return F.concat(
        F.lit('" t="inlineStr"><is><t xml:space="preserve">'), text, F.lit("</t></is>")
    )


def _escape_xml(text: Column) -> Column:
    """Escape text for XML. Most values need no escaping and skip the expensive branch."""

    def escape_first_char(segment: Column) -> Column:
        code = F.format_string("_x%04X_", F.ascii(segment))
        needs_escape = segment.rlike(f"^(?:{_OOXML_ESCAPE_PATTERN})")
        return F.when(
            needs_escape, F.concat(code, F.substr(segment, F.lit(2)))
        ).otherwise(segment)

    escaped = F.array_join(
        F.transform(F.split(text, f"(?={_OOXML_ESCAPE_PATTERN})"), escape_first_char),
        "",
    )
    for character, entity in _ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return F.when(
        text.rlike(_MAY_NEED_ESCAPE) | text.contains("_x"), escaped
    ).otherwise(text)
