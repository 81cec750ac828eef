"""Timezone-naive date and timestamp expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, trunc, when

UNIX_EPOCH = "1970-01-01"
SPREADSHEET_EPOCH = "1899-12-30"
SECONDS_PER_DAY = 86_400

# Spreadsheet serial dates for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
DAY_SERIAL_RANGE = (-693_593.0, 2_958_465.99999)

DATE_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
EPOCH_SECONDS_PATTERN = r"\A[0-9]{1,10}\z"


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a date or datetime string."""
    return lit(text).cast("timestamp_ntz")


def _add_seconds_to_epoch(epoch: str, seconds: Column) -> Column:
    return timestamp_ntz_literal(epoch) + seconds * expr("INTERVAL 1 SECOND")


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or epoch seconds in UTC; return null for anything else."""
    return when(text.rlike(DATE_TIME_PATTERN), text.try_cast("timestamp_ntz")).when(
        text.rlike(EPOCH_SECONDS_PATTERN),
        _add_seconds_to_epoch(UNIX_EPOCH, text.try_cast("long")),
    )


def from_day_serial(days: Column) -> Column:
    """Convert a spreadsheet serial date to a timestamp, rounded to the nearest second; null if out of range."""
    seconds = floor(days * SECONDS_PER_DAY + 0.5)
    return when(
        days.between(*DAY_SERIAL_RANGE),
        _add_seconds_to_epoch(SPREADSHEET_EPOCH, seconds),
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return trunc(timestamp.cast("date"), "week")
