"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def lookup_by_key(
    key: ColumnOrName, mapping: Mapping[object, Column | float]
) -> Column:
    """Look up each row's key in a small numeric mapping; return null for unmapped keys."""
    cases = [
        when(as_column(key) == map_key, value) for map_key, value in mapping.items()
    ]
    return coalesce(*cases) if cases else lit(None).cast("double")
