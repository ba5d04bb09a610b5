"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Built-ins such as ``date_trunc`` and ``unix_timestamp`` convert through the session time zone and shift
timestamps that fall into its daylight-saving gaps. These expressions avoid that conversion.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    pmod,
    substring,
    timestamp_micros,
    trunc,
    weekday,
    window,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

EPOCH = date(1970, 1, 1)

# The epoch was a Thursday, which starts this many hours into a week that begins on Sunday.
EPOCH_HOUR_OF_WEEK = 96


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal for a date or datetime."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (time - timestamp_ntz_literal(EPOCH)).cast("long")


def to_utc_instant(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a ``timestamp``, interpreting it as UTC. Watermarks require that type."""
    return timestamp_micros(
        ((time - timestamp_ntz_literal(EPOCH)).cast("decimal(18, 6)") * 1_000_000).cast(
            "long"
        )
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating both to whole seconds first."""
    return epoch_seconds(end) - epoch_seconds(start)


def add_hours(time: Column, hours: Column | int) -> Column:
    """Add a whole number of hours to a timestamp."""
    return time + lit(hours).cast("interval hour")


def epoch_hour(seconds: Column) -> Column:
    """Convert epoch seconds to hours since the epoch, rounding down."""
    return floor(seconds / SECONDS_PER_HOUR)


def clock_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour using a tumbling window. Spark allows one time window per projection."""
    return window(time, "1 hour").start


def hour_of_week(seconds: Column) -> Column:
    """Convert epoch seconds to the hour of the week, from 0 (Sunday 00:00) to 167."""
    return pmod(epoch_hour(seconds) + EPOCH_HOUR_OF_WEEK, HOURS_PER_WEEK).cast("int")


def is_weekend(day: Column) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday(day) >= 5


def month_start(time: Column) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than a formatted string."""
    return trunc(time.cast("date"), "month")


def format_month(time: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring(time.cast("date").cast("string"), 1, 7)
