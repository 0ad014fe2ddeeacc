"""Rewrite range joins as equi-joins, so that Spark can partition them by join key.

The 64-bit integers are bucketed into cells of 1, 16, 256, ... values. A cell is identified by ``cell_shift``
(0, 4, 8, ...) and ``cell_index`` (``value >> cell_shift``). A range of any width decomposes into at
most 30 cells of each size, and a value is in the range if and only if it is in one of those cells.
Counts can be pre-aggregated per cell before the join, so value-range pairs are never enumerated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    call_function,
    coalesce,
    col,
    date_part,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    sequence,
    try_add,
    try_subtract,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from loadstone.errors import JobDefinitionError
from loadstone.functions.columns import column
from loadstone.functions.times import epoch_seconds

CELL_COLUMNS = ["cell_shift", "cell_index"]

_BITS_PER_LEVEL = 4
_SIBLING_MASK = 2**_BITS_PER_LEVEL - 1
_MAX_SHIFT = 64 - _BITS_PER_LEVEL


def range_cells(ranges: DataFrame, low: str, high: str) -> DataFrame:
    """Explode each inclusive range into disjoint cells. Ranges that are empty or have a null bound are dropped.

    Spark estimates the output size from the number of ranges and would broadcast all the cells. The
    result is therefore hinted to use a sort-merge join, which partitions the cells and can spill to disk.
    """
    start = _as_integer(ranges, low)
    end = _as_integer(ranges, high)
    offset_mask = expr("shiftleft(1L, cell_shift) - 1")
    full_cell_bounds = {
        "_first": _cell_index(start)
        + (start.bitwiseAND(offset_mask) != 0).cast("bigint"),
        "_last": _cell_index(end)
        - (end.bitwiseAND(offset_mask) != offset_mask).cast("bigint"),
    }
    first = col("_first")
    last = col("_last")
    index = col("cell_index")
    boundary_cells = array_union(
        sequence(first, least(last, _last_sibling(first))),
        sequence(greatest(first, _first_sibling(last)), last),
    )
    is_covered_by_parent = (_first_sibling(index) >= first) & (
        _last_sibling(index) <= last
    )
    return (
        _explode_shifts(ranges.filter(start <= end), _largest_shift(start, end))
        .withColumns(full_cell_bounds)
        .filter(first <= last)
        .withColumn("cell_index", explode(boundary_cells))
        .filter(~is_covered_by_parent | (col("cell_shift") == _MAX_SHIFT))
        .drop(*full_cell_bounds)
        .hint("merge")
    )


def value_cells(
    values: DataFrame, ranges: DataFrame, value: str, low: str, high: str
) -> DataFrame:
    """Explode each value into the cells that contain it, up to the largest cell size that ``ranges`` can use."""
    if (
        len(
            {
                _get_range_type(values, value),
                _get_range_type(ranges, low),
                _get_range_type(ranges, high),
            }
        )
        > 1
    ):
        raise JobDefinitionError(
            f"{value}, {low} and {high} must be of one kind to be compared as a range"
        )
    start = _as_integer(ranges, low)
    end = _as_integer(ranges, high)
    max_shift = (
        ranges.filter(start <= end).agg(F.max(_largest_shift(start, end))).scalar()
    )
    non_null_values = values.filter(column(value).isNotNull()).withColumn(
        "_largest_used", max_shift
    )
    cells = _explode_shifts(non_null_values, col("_largest_used")).drop("_largest_used")
    return cells.withColumn("cell_index", _cell_index(_as_integer(values, value)))


def _largest_shift(start: Column, end: Column) -> Column:
    log2_width = length(F.bin(try_add(try_subtract(end, start), lit(1)))) - 1
    return coalesce(log2_width - log2_width % _BITS_PER_LEVEL, lit(_MAX_SHIFT))


def _explode_shifts(df: DataFrame, max_shift: Column) -> DataFrame:
    return df.withColumn(
        "cell_shift", explode(sequence(lit(0), max_shift, lit(_BITS_PER_LEVEL)))
    )


def _cell_index(value: Column) -> Column:
    return call_function("shiftright", value, col("cell_shift"))


def _first_sibling(index: Column) -> Column:
    return index.bitwiseAND(~_SIBLING_MASK)


def _last_sibling(index: Column) -> Column:
    return index.bitwiseOR(_SIBLING_MASK)


def _get_range_type(df: DataFrame, name: str) -> type:
    data_type = df.select(column(name)).schema[0].dataType
    for range_type in (IntegralType, DateType, TimestampType, TimestampNTZType):
        if isinstance(data_type, range_type):
            return range_type
    raise JobDefinitionError(
        f"ranges hold integers, dates or times, but {name} is {data_type.simpleString()}"
    )


def _as_integer(df: DataFrame, name: str) -> Column:
    value = column(name)
    range_type = _get_range_type(df, name)
    if range_type is DateType:
        value = unix_date(value)
    elif range_type is TimestampType:
        value = unix_micros(value)
    elif range_type is TimestampNTZType:
        value = (epoch_seconds(value) + date_part(lit("SECOND"), value) % 1) * 1_000_000
    return value.cast("bigint")
