"""Reusable single-table transforms. Each factory returns a function for ``DataFrame.transform``."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nullif, trim, upper

from loadstone.functions.columns import column, all_not_null, quote

Transform = Callable[[DataFrame], DataFrame]


def chain(*transforms: Transform) -> Transform:
    """Combine transforms into one that applies them from left to right."""
    return lambda df: reduce(
        lambda acc, transform: acc.transform(transform), transforms, df
    )


def select_columns(*names: str) -> Transform:
    return lambda df: df.select(*map(quote, names))


def derive_column(name: str, expression: str) -> Transform:
    """Add or replace a column with the value of a SQL expression."""
    return lambda df: df.withColumn(name, expr(expression))


def map_columns(function: Callable[[Column], Column], *names: str) -> Transform:
    return lambda df: df.withColumns({name: function(column(name)) for name in names})


def trim_spaces(*names: str) -> Transform:
    return map_columns(trim, *names)


def empty_to_null(*names: str) -> Transform:
    return map_columns(lambda col: nullif(col, lit("")), *names)


def upper_case(*names: str) -> Transform:
    return map_columns(upper, *names)


def drop_nulls(*names: str) -> Transform:
    """Drop rows with a null in any of the given columns."""
    return lambda df: df.filter(all_not_null(names))


def drop_duplicates() -> Transform:
    return lambda df: df.distinct()


def add_run_id(name: str, run_id: str) -> Transform:
    """Append the run id as a literal column, or replace the column if it already exists."""
    return lambda df: df.withColumn(name, lit(run_id))


def union_with_labels(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames that have the same columns, adding each one's label as the first column."""
    labelled_dfs = (
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), labelled_dfs)
