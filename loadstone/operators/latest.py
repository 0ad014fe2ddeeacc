"""Deduplicate a change table to the latest version of each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from loadstone.functions.columns import (
    Names,
    all_of,
    column,
    to_name_list,
    all_not_null,
    quote,
    total_order,
)
from loadstone.operators.skew import build_hot_key_predicate

_LATEST = "_latest"
_PLACE = "_place"


def latest_per_key(changes: DataFrame, keys: Names, change_time: str) -> DataFrame:
    """Return all rows with the maximum ``change_time`` for their key, including ties and duplicates.

    Rows with a null in the key are dropped. Null times rank last, so a key with only null times
    keeps all its rows. Regular keys are ranked with a window function. That would shuffle all tied
    rows of a hot key to one task, so hot keys are filtered with a broadcast semi join instead.
    """
    keys = to_name_list(keys)
    valid_df = changes.filter(all_not_null(keys))
    is_hot = build_hot_key_predicate(changes, keys)
    rank = F.rank().over(
        Window.partitionBy(*map(quote, keys)).orderBy(
            column(change_time).desc_nulls_last()
        )
    )
    regular_latest = (
        valid_df.filter(~is_hot)
        .withColumn(_PLACE, rank)
        .filter(col(_PLACE) == 1)
        .drop(_PLACE)
    )

    hot_df = valid_df.filter(is_hot)
    max_times = broadcast(
        hot_df.groupBy(*map(quote, keys)).agg(F.max(column(change_time)).alias(_LATEST))
    )
    keys_match = all_of(
        col(f"hot.{quote(key)}") == col(f"latest.{quote(key)}") for key in keys
    )
    is_latest = keys_match & col(f"hot.{quote(change_time)}").eqNullSafe(col(_LATEST))
    return regular_latest.union(
        hot_df.alias("hot").join(max_times.alias("latest"), is_latest, "left_semi")
    )


def best_per_key(changes: DataFrame, keys: Names, change_time: str) -> DataFrame:
    """Return the single latest row per key, breaking ties by the remaining columns in descending order.

    Nulls rank last, and rows with a null in the key are dropped. Spark also applies the window
    group limit before the shuffle, so each input partition emits only one row per key.
    """
    keys = to_name_list(keys)
    sort_order = [
        expr.desc_nulls_last()
        for expr in total_order(changes, [*keys, change_time])[len(keys) :]
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*map(quote, keys)).orderBy(*sort_order)
    )
    return (
        changes.filter(all_not_null(keys))
        .withColumn(_PLACE, row_number)
        .filter(col(_PLACE) == 1)
        .drop(_PLACE)
    )


def filter_newer_records(
    candidates: DataFrame, existing: DataFrame, keys: Names, order_by: Names
) -> DataFrame:
    """Return the candidates that have a new key or are strictly greater than all existing rows for their key.

    Rows are compared lexicographically by the ``order_by`` columns, with nulls lowest.
    """
    keys = to_name_list(keys)
    order_by = to_name_list(order_by)
    max_per_key = existing.groupBy(*map(quote, keys)).agg(
        _max_struct(order_by).alias(_LATEST)
    )
    is_newer = col(_LATEST).isNull() | (struct(*map(column, order_by)) > col(_LATEST))
    return (
        candidates.join(max_per_key, keys, "left")
        .filter(is_newer)
        .select(*map(quote, candidates.columns))
    )


def _max_struct(column_names: list[str]) -> Column:
    # max() on a scalar uses a hash aggregate, whereas max() on a struct requires a sort aggregate.
    if len(column_names) == 1:
        return struct(F.max(column(column_names[0])).alias(column_names[0]))
    return F.max(struct(*map(column, column_names)))
