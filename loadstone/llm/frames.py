"""Helpers for adding result columns to a DataFrame without temporary column name collisions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from loadstone.functions.columns import all_of, column, exclude_columns
from loadstone.operators.skew import hide_partitioning


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until no column name in ``df`` starts with it."""
    while any(existing.lower().startswith(name.lower()) for existing in df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_column = unique_column_name(df, "_fields")
    with_struct_df = df.withColumn(temp_column, struct)
    fields = with_struct_df.schema[temp_column].dataType.names
    return with_struct_df.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join ``right_df`` to ``left_df`` using null-safe equality, adding its non-key columns.

    ``join_keys`` maps each key column of ``right_df`` to an expression over ``left_df``.
    The join is structured so that adaptive query execution can split skewed keys in ``left_df``.
    """
    left_prefix = unique_column_name(left_df, "_own")
    right_prefix = unique_column_name(left_df, "_fact")
    keyed_df = left_df.withColumns(
        {left_prefix + name: value for name, value in join_keys.items()}
    )
    prefixed_df = hide_partitioning(
        right_df.toDF(*(right_prefix + name for name in right_df.columns))
    )
    joined_df = keyed_df.join(
        prefixed_df,
        all_of(
            column(left_prefix + name).eqNullSafe(column(right_prefix + name))
            for name in join_keys
        ),
        how,
    )
    added_columns = exclude_columns(right_df.columns, join_keys)
    return joined_df.select(
        *map(column, exclude_columns(left_df.columns, added_columns)),
        *(column(right_prefix + name).alias(name) for name in added_columns),
    )
