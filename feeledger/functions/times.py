"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which
shifts timestamps that fall in a daylight saving time gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Workbook timestamp format: yyyy-MM-dd HH:mm:ss.
_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return F.substring_index(ts.cast("string"), ".", 1)


def parse_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string, returning null for invalid input."""
    is_well_formed = text.rlike(_TIMESTAMP_PATTERN) & ~text.startswith("0000")
    return F.when(is_well_formed, text.try_cast("timestamp_ntz"))


def whole_seconds(ts: Column) -> Column:
    """Truncate a timestamp to the second."""
    return _set_minute_and_second(ts, F.minute(ts), F.second(ts))


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return _set_minute_and_second(ts, F.lit(0), F.lit(0))


def _set_minute_and_second(ts: Column, minute: Column, second: Column) -> Column:
    midnight = ts.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(ts), minute, second)


def month_start(ts: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(ts.cast("date"), "month")


def month_label(ts: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return F.substring_index(ts.cast("date").cast("string"), "-", 2)


def month_number(ts: Column) -> Column:
    """Return the timestamp's month as year * 100 + month."""
    return (F.year(ts) * 100 + F.month(ts)).cast("long")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from start to end as a decimal."""
    return (end - start).cast("decimal(20,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from start to end, rounded down."""
    return F.floor(elapsed_seconds(start, end)).cast("long")


def millis_between(start: Column, end: Column) -> Column:
    """Return the number of milliseconds from start to end, rounded down."""
    return F.floor(elapsed_seconds(start, end) * 1000).cast("long")
