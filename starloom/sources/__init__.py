"""Reading the given tables and raw JSON text into typed staging DataFrames."""

from starloom.sources.tables import read_table

__all__ = ["read_table"]
