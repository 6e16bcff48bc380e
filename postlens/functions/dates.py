"""Convert timestamps to UTC dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_date(timestamp), "month")
