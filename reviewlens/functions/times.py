"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    lit,
    pmod,
    unix_seconds,
    weekday,
)

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the UTC date."""
    date = utc_date(timestamp)
    return date_sub(date, weekday(date))


def utc_minute_text(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM`` in UTC, truncating the seconds."""
    minutes = floor(pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / 60)
    return format_string(
        "%s %02d:%02d",
        utc_date(timestamp).cast("string"),
        floor(minutes / 60),
        minutes % 60,
    )
