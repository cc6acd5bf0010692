"""DuckDB SQL stating what several star builds and reports return, used to test them."""

from __future__ import annotations

from importlib.resources import files


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` in this folder."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
