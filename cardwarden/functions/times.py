"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

These helpers subtract timestamps directly. Spark's epoch and `timestampdiff` functions use the
session time zone, where a daylight saving transition would shift a transaction by an hour.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_CALENDAR_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Order transactions by time, breaking ties by ID compared as a string.
TIME_ORDER = ("micros", "trans_id")

# Transaction feed timestamp format: YYYY-MM-DD HH:MM:SS with up to six fractional digits.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def parse_time(text: Column) -> Column:
    """Parse `text` as a timestamp, returning null if it is invalid or not in the feed's format."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def to_micros(time_col: str = "trans_date") -> Column:
    """Return microseconds since 0001-01-01, a cheap and exact key for sorting and subtraction."""
    return F.expr(f"({time_col} - {_CALENDAR_EPOCH}) div {_MICROSECOND} AS micros")


def time_from_micros() -> Column:
    """Convert `micros` back to a timestamp. Doing so after a window avoids shuffling both."""
    return F.expr(f"{_CALENDAR_EPOCH} + micros * {_MICROSECOND}")


def time_bucket(time_col: str, seconds: int) -> Column:
    """Return the index of the `seconds`-wide time bucket that contains `time_col`."""
    return F.expr(f"({time_col} - {_CALENDAR_EPOCH}) div INTERVAL {seconds} SECONDS")


def micros_to_seconds(microseconds: Column) -> Column:
    """Convert a duration in microseconds to fractional seconds."""
    return microseconds / MICROS_PER_SECOND


def seconds_to_interval(seconds: int) -> Column:
    """Return an interval to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL {seconds} SECONDS")


def event_day(time_col: str = "trans_date") -> Column:
    """Return the calendar date of `time_col`."""
    return F.expr(f"CAST({time_col} AS DATE) AS event_day")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a literal, allowing Parquet predicate pushdown."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def is_expired(valid_to_col: str, time_col: str = "trans_date") -> Column:
    """Return whether `time_col` is after the last valid day. A null date never expires."""
    return F.expr(f"coalesce({valid_to_col} < CAST({time_col} AS DATE), false)")


def is_night(time_col: str = "trans_date") -> Column:
    """Return whether `time_col` is between midnight and 06:00."""
    return F.hour(time_col) < 6
