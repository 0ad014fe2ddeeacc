"""Assign gapless row numbers without shuffling all rows into a single partition."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from loadstone.functions.columns import (
    Names,
    column,
    to_name_list,
    all_not_null,
    quote,
    total_order,
)
from loadstone.storage.scratch import materialize

_ORIGIN = "_origin"
_RANGE = "_range"
_POSITION = "_position"

# The low 33 bits of monotonically_increasing_id hold the row index within a partition.
_POSITION_MASK = (1 << 33) - 1


def number_rows(
    frame: DataFrame, number_column: str, order_by: Names, after: int = 0
) -> DataFrame:
    """Prepend ``number_column``, numbering rows from ``after + 1`` by ``order_by`` ascending, nulls first.

    The remaining columns break ties, so the numbering is independent of the input's physical layout.
    Rows are range-partitioned, sorted and materialized so the partition bounds are not resampled. Each
    row number is then its index within its partition plus the sizes of all preceding partitions.
    """
    sort_columns = total_order(frame, to_name_list(order_by))
    # Use the input partition ID as the last range key, so even identical rows are spread across partitions.
    sorted_df = materialize(
        frame.withColumn(_ORIGIN, spark_partition_id())
        .repartitionByRange(*sort_columns, _ORIGIN)
        .drop(_ORIGIN)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {
                _RANGE: spark_partition_id(),
                _POSITION: monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
            }
        )
    )
    partition_sizes = dict(sorted_df.groupBy(_RANGE).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=after + 1,
    )
    partition_offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[
        col(_RANGE)
    ]
    return sorted_df.select(
        (partition_offset + col(_POSITION)).alias(number_column),
        *map(quote, frame.columns),
    )


def continue_sequence(
    frame: DataFrame, existing: DataFrame, number_column: str, order_by: Names
) -> DataFrame:
    """Number ``frame`` starting after the maximum ``number_column`` in ``existing``, or from 1 if there is none."""
    max_number = existing.agg(F.max(column(number_column))).first()[0]
    return number_rows(frame, number_column, order_by, after=int(max_number or 0))


def new_surrogate_keys(
    members: DataFrame, issued: DataFrame, key_column: str, natural_key: Names
) -> DataFrame:
    """Assign sequential surrogate keys, in natural key order, to the ``members`` not yet in ``issued``."""
    natural_key = to_name_list(natural_key)
    candidates = (
        members.filter(all_not_null(natural_key))
        .select(*map(quote, natural_key))
        .distinct()
    )
    return continue_sequence(
        candidates.join(issued, natural_key, "left_anti"),
        issued,
        key_column,
        natural_key,
    )
