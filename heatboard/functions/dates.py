"""Date and exchange-local timestamp helpers. Only the current time uses the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    extract,
    lit,
    localtimestamp,
    make_dt_interval,
    minute,
    trunc,
    when,
)

from heatboard.functions.numeric import as_column

# Format patterns for record dates, record timestamps and chart axis labels.
DATE_PATTERN = "yyyy-MM-dd"
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm"
LABEL_PATTERN = "yyyy/MM/dd"


def format_date(date: Column | str, pattern: str = DATE_PATTERN) -> Column:
    """Format a date as a string."""
    return date_format(date, pattern)


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if invalid."""
    return _matches_date_pattern(text, DATE_PATTERN).try_cast("date")


def parse_stamp(text: Column | str) -> Column:
    """Parse a timestamp in strict `yyyy-MM-dd HH:mm` format, returning null if invalid."""
    return _matches_date_pattern(text, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def _matches_date_pattern(text: Column | str, pattern: str) -> Column:
    """Null out malformed input a cast would accept: padding, short fields, suffixes and year 0."""
    regex = re.sub("[A-Za-z]", "[0-9]", pattern)
    return when(as_column(text).rlike(rf"\A(?!0000){regex}\z"), as_column(text))


def floor_to_minutes(timestamp: Column | str, minutes: int = 1) -> Column:
    """Round a timestamp down to a multiple of `minutes` past the hour."""
    remainder = make_dt_interval(
        mins=minute(timestamp) % minutes, secs=extract(lit("second"), timestamp)
    )
    return as_column(timestamp) - remainder


def run_timestamp(now: Column | None = None) -> Column:
    """Return the run timestamp: `now` or the current time, truncated to the minute."""
    return floor_to_minutes(localtimestamp() if now is None else now)


def month_start(date: Column | str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(as_column(date).cast("date"), "month")
