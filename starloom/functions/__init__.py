"""Column expressions shared by the builds and reports. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from starloom.functions.keys import surrogate_key
from starloom.functions.text import normalized_level, state_code, timestamp_text
from starloom.functions.time import (
    calendar_parts,
    epoch_ms_to_timestamp,
    utc_date,
    weekday_sunday_first,
)

__all__ = [
    "calendar_parts",
    "epoch_ms_to_timestamp",
    "normalized_level",
    "state_code",
    "surrogate_key",
    "timestamp_text",
    "utc_date",
    "weekday_sunday_first",
]
