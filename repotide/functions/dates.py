"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

from repotide.feeds import LOOKBACK_DAYS

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_epoch_day(timestamp).cast("int"))


def utc_midnight(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return timestamp_seconds(_epoch_day(timestamp) * SECONDS_PER_DAY)


def in_lookback_window(
    timestamp: Column,
    as_of: Column,
    days: int = LOOKBACK_DAYS,
    whole_days: bool = False,
) -> Column:
    """Check whether ``timestamp`` is in the ``days`` * 24 hours up to ``as_of``, inclusive.

    ``whole_days`` truncates the start to UTC midnight so that the oldest day is fully included.
    """
    start = timestamp_micros(unix_micros(as_of) - days * MICROS_PER_DAY)
    return timestamp.between(utc_midnight(start) if whole_days else start, as_of)


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def repo_day_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-repo range window, with bounds in calendar days relative to the current row.

    Requires the ``day_number`` column from ``with_day_number``. Ordering by the same column lets
    several such windows share one sort.
    """
    return (
        Window.partitionBy("repo")
        .orderBy("day_number")
        .rangeBetween(start_offset, end_offset)
    )


def with_day_number(rows: DataFrame, date: str = "date") -> DataFrame:
    """Add ``day_number``, the number of days since the Unix epoch."""
    return rows.withColumn("day_number", unix_date(date))


def _epoch_day(timestamp: Column | str) -> Column:
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY)
