"""Column functions for parsing and formatting epoch strings, dates and months.

All conversions use epoch arithmetic in UTC, so results do not depend on the session or system time
zone. Malformed input returns null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    substring,
    substring_index,
    timestamp_micros,
    unix_seconds,
    when,
)

from threadlake.functions.columns import ColumnOrName, as_column, floor_divide

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH_PATTERN = r"\A[0-9]{1,10}(?:\.[0-9]{1,6})?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_epoch(text: ColumnOrName) -> Column:
    """Check whether a string is epoch seconds with at most six decimal places. Never null."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(_EPOCH_PATTERN)


def epoch_seconds(text: ColumnOrName) -> Column:
    """Parse an epoch string to whole seconds, truncating the fractional part."""
    return when(is_epoch(text), substring_index(text, ".", 1).try_cast("long"))


def epoch_micros(text: ColumnOrName) -> Column:
    """Parse an epoch string to microseconds without loss of precision."""
    seconds = as_column(text).try_cast("decimal(16,6)")
    return when(is_epoch(text), (seconds * MICROS_PER_SECOND).cast("long"))


def epoch_to_timestamp(text: ColumnOrName) -> Column:
    """Convert an epoch string to a timestamp."""
    return timestamp_micros(epoch_micros(text))


def epoch_to_date(text: ColumnOrName) -> Column:
    """Convert an epoch string to a UTC date."""
    return date_from_unix_date((epoch_seconds(text) / SECONDS_PER_DAY).cast("int"))


def epoch_datetime_text(text: ColumnOrName) -> Column:
    """Format an epoch string as `yyyy-MM-dd HH:mm:ss` in UTC, truncating fractional seconds."""
    unix_epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (unix_epoch + epoch_seconds(text).cast("interval second")).cast("string")


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a UTC date."""
    days = floor_divide(unix_seconds(timestamp), SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict `yyyy-MM-dd` string, returning null unless it is a valid date."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def format_month(date: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM`."""
    return substring(as_column(date).cast("string"), 1, 7)
