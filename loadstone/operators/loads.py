"""List and filter a table's daily loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.columns import column


def list_load_dates(df: DataFrame, load_column: str = "load_date") -> list[date]:
    """Return the distinct load dates in ascending order. With at most one per day, they are safe to collect."""
    return sorted(
        day for (day,) in df.select(column(load_column)).dropna().distinct().collect()
    )


def is_latest_load(df: DataFrame, load_column: str = "load_date") -> Column:
    """Return a predicate matching the latest load. It compares against a literal to allow predicate pushdown."""
    return column(load_column) == df.agg(F.max(column(load_column))).first()[0]
