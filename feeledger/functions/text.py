"""Null and blank handling for user-entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches anything except the 29 whitespace characters: ASCII whitespace controls, NEL and the
# Unicode separators. Spark's trim and \s cover only a few of them.
NON_BLANK_PATTERN = r"[^\x09-\x0D\x1C-\x1F\x85\p{Z}]"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def has_text(text: Column | str) -> Column:
    """Return true unless the text is null, empty or only whitespace."""
    return or_empty(text).rlike(NON_BLANK_PATTERN)


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))
