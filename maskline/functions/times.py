"""Timestamp truncation in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)
