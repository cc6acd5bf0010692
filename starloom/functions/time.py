"""Time expressions. They assume the session time zone is UTC (see ``configure_session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds (NULL stays NULL).

    ``from_unixtime(ms / 1000)`` would drop the fraction and so change keys built on it.
    """
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def utc_date(ms: Column | str) -> Column:
    """Calendar date of an epoch-millisecond instant in UTC."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def weekday_sunday_first(ts: Column | str) -> Column:
    """Day of week as an integer, Sunday = 0 to Saturday = 6.

    ``dayofweek`` counts Sunday as 1 and ``weekday`` counts Monday as 0.
    """
    return F.dayofweek(ts) - 1


def calendar_parts(ts: Column | str) -> list[Column]:
    """The time dimension's parts of a timestamp: hour, day, ISO week, month, year and
    the weekday as text ('0' is Sunday). All are NULL for a NULL timestamp."""
    return [
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.weekofyear(ts).alias("week"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        weekday_sunday_first(ts).cast("string").alias("weekday"),
    ]
