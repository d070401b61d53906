"""Helpers for safely referencing columns whose names come from data."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote and escape ``name`` as a SQL identifier for a top-level column."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column ``name``, treating dots and backticks literally."""
    return col(quoted(name))


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return named(column) if isinstance(column, str) else column
