"""Parsing and formatting of work order IDs such as ``WO-000042``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ID is this prefix followed by a number zero-padded to at least this many digits.
ID_PREFIX = "WO-"
ID_DIGITS = 6

# Anchor with \z because $ would also match before a trailing newline.
ID_NUMBER_PATTERN = r"^[^-]*- *[+]?([0-9]+) *(?:-|\z)"
WELL_FORMED_ID_PATTERN = rf"^{ID_PREFIX}[0-9]{{{ID_DIGITS},}}\z"


def parse_id(work_order_id: Column | str) -> Column:
    """Extract the number from an ID's second dash-separated field, or null if there is none.

    The prefix and any third field are ignored, so a manually edited ``X-7-9`` still parses as 7.
    """
    digits = F.regexp_extract(work_order_id, ID_NUMBER_PATTERN, 1)
    return digits.try_cast("long")


def format_id(number: Column) -> Column:
    """Format an order number as a canonical ID without truncating it. Null input returns null."""
    digits = number.cast("string")
    padding = F.repeat(F.lit("0"), ID_DIGITS - F.length(digits))
    return F.concat(F.lit(ID_PREFIX), padding, digits)


def next_number(last_id: Column, row_count: Column) -> Column:
    """Return the next order number: 1 for an empty ledger, null if the last ID cannot be parsed.

    The result is a decimal so that incrementing the largest 64-bit integer does not overflow.
    """
    return F.when(row_count == 0, 1).otherwise(
        parse_id(last_id).cast("decimal(20,0)") + 1
    )


def is_well_formed_id(work_order_id: Column) -> Column:
    """Return true if the ID is the prefix plus at least ``ID_DIGITS`` digits; false for null."""
    return F.coalesce(work_order_id.rlike(WELL_FORMED_ID_PATTERN), F.lit(False))
