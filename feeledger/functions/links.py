"""Attachment paths of the form ``uploads/<yyyyMMdd_HHmmss>_<original name>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feeledger.functions.text import or_empty
from feeledger.functions.times import format_timestamp, parse_timestamp

# Every path starts with this directory, and every stored file name has a timestamp prefix.
LINK_FOLDER = "uploads/"
_TIMESTAMP_PREFIX_PATTERN = (
    r"^([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})_"
)
_TIMESTAMP_PREFIX_LENGTH = len("yyyyMMdd_HHmmss_")


def attachment_path(uploaded_at: Column, file_name: Column) -> Column:
    """Build an attachment path from the upload time and file name, or '' if either is null."""
    prefix = F.translate(format_timestamp(uploaded_at), " -:", "_")
    return or_empty(F.concat(F.lit(LINK_FOLDER), prefix, F.lit("_"), file_name))


def stored_time(stored_name: Column) -> Column:
    """Parse the timestamp prefix of a stored file name, or return null if there is none."""
    prefix = F.regexp_extract(stored_name, _TIMESTAMP_PREFIX_PATTERN, 0)
    return parse_timestamp(
        F.regexp_replace(prefix, _TIMESTAMP_PREFIX_PATTERN, "$1-$2-$3 $4:$5:$6")
    )


def original_name(stored_name: Column) -> Column:
    """Strip the timestamp prefix, if any, from a stored file name."""
    stripped = F.substr(stored_name, F.lit(_TIMESTAMP_PREFIX_LENGTH + 1))
    return F.when(stored_name.rlike(_TIMESTAMP_PREFIX_PATTERN), stripped).otherwise(
        stored_name
    )
