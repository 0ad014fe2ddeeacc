"""Helpers for column names and multi-column conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

Names = str | Sequence[str]
"""Column names, as a list or a comma-separated string such as a job parameter."""


def to_name_list(names: Names) -> list[str]:
    if isinstance(names, str):
        return [name.strip() for name in names.split(",") if name.strip()]
    return list(names)


def quote(name: str) -> str:
    """Quote a SQL identifier so that dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def table_name(database: str | None, table: str) -> str:
    """Return the quoted, qualified table name. ``database`` may include a catalog, as in ``lake.staging``."""
    return ".".join(map(quote, [*(database.split(".") if database else []), table]))


def column(name: str) -> Column:
    return col(quote(name))


def exclude_columns(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the ``names`` that are not in ``excluded``, ignoring case as Spark does."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(names: Iterable[str]) -> Column:
    return all_of(column(name).isNotNull() for name in names)


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def total_order(df: DataFrame, leading: Sequence[str] = ()) -> list[Column]:
    """Return sort keys on which only identical rows tie: ``leading``, then the other columns in schema order.

    Among the other columns, non-orderable types such as maps are compared as JSON strings.
    """
    column_types = {field.name: field.dataType for field in df.schema}
    return [column(name) for name in leading] + [
        column(name) if _is_orderable(column_types[name]) else to_json(column(name))
        for name in exclude_columns(df.columns, leading)
    ]
