"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofweek,
    floor,
    lit,
    trunc,
    try_make_timestamp_ntz,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def months_since_year_zero(day: Column | str) -> Column:
    """Return a month index from year 0. Subtracting two gives a difference in calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def weekday_from_sunday(day: Column | str) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(day) - 1


def is_publication_day(day: Column | str) -> Column:
    """Return whether the date is a Monday, Wednesday or Friday."""
    return weekday_from_sunday(day).isin(1, 3, 5)


def date_or_null(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Build a date from its parts, returning null for invalid dates such as 30 February."""
    zero = lit(0)
    return try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
