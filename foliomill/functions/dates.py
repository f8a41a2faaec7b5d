"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    month,
    trunc,
    unix_seconds,
    weekday,
    year,
)

SECONDS_PER_DAY = 86_400


def truncate_to_month(date_col: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return trunc(date_col, "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def is_weekend(date_col: Column | str) -> Column:
    return weekday(date_col) >= 5


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
