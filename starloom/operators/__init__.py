"""Reusable DataFrame operators that know nothing about music."""

from starloom.operators.modeling import (
    broadcast_dimension_join,
    broadcast_if_small,
    distinct_instants,
    greatest_first,
    group_max,
    hot_keys,
    latest_per_key,
    left_lookup_join,
    salted_left_join,
)
from starloom.operators.quality import (
    Check,
    check_foreign_key,
    check_not_null,
    check_unique,
    count_rows,
    run_checks,
)
from starloom.operators.storage import TableSpec, Warehouse

__all__ = [
    "broadcast_dimension_join",
    "broadcast_if_small",
    "Check",
    "TableSpec",
    "Warehouse",
    "check_foreign_key",
    "check_not_null",
    "check_unique",
    "count_rows",
    "distinct_instants",
    "greatest_first",
    "group_max",
    "hot_keys",
    "latest_per_key",
    "left_lookup_join",
    "run_checks",
    "salted_left_join",
]
