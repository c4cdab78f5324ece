"""Timestamp helpers. Values stay `timestamp_ntz`, so results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.text import matches

# Regexes for the yyyy-MM-dd and yyyy-MM-dd HH:mm:ss formats.
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"

EPOCH = date(1970, 1, 1)

# A date, a datetime, or the string representation of either.
TimestampLike = date | str


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` would interpret a Python datetime in the local time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def year_start(year: int) -> Column:
    """Return the timestamp at the start of a calendar year."""
    return F.make_date(F.lit(year), F.lit(1), F.lit(1)).cast("timestamp_ntz")


def parse_timestamp(text: Column, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Parse a timestamp string; return null if it does not fully match `pattern` or is not a valid timestamp."""
    return F.when(matches(text, pattern), text.try_cast("timestamp_ntz"))


def month_of(time: Column | str) -> Column:
    """Return the first day of the calendar month as a date."""
    return F.trunc(F.to_date(time), "month")


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the epoch. `unix_micros` and `timestamp_diff` would apply the session time zone."""
    seconds = (time - timestamp_literal(EPOCH)).cast("decimal(19,6)")
    return (seconds * 1_000_000).cast("long")
