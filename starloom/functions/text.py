"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_text(ts: Column | str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' in the session zone, followed by '.' and the
    fraction without trailing zeros when it is not zero (Spark's own cast to string)."""
    return F.col(ts).cast("string") if isinstance(ts, str) else ts.cast("string")


def normalized_level(level: Column | str) -> Column:
    """Subscription level with blanks trimmed and lower-cased, so 'PAID' and 'Free '
    join 'paid' and 'free'. NULL stays NULL."""
    return F.lower(F.trim(F.col(level) if isinstance(level, str) else level))


def state_code(location: Column | str) -> Column:
    """The text after the last ', ' of a 'City, ST' location; NULL when there is none."""
    loc = F.col(location) if isinstance(location, str) else location
    tail = F.regexp_extract(loc, r"^.*, (.*)$", 1)
    return F.when(loc.contains(", "), tail)
