"""Temporal operators over the history of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from loadstone.functions.columns import (
    Names,
    column,
    to_name_list,
    all_not_null,
    exclude_columns,
    quote,
)
from loadstone.operators.skew import (
    SPLIT_COLUMN,
    cut_hot_keys,
    hide_partitioning,
    summarize_splits,
)
from loadstone.storage.scratch import materialize

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def as_of_join(
    rows: DataFrame, versions: DataFrame, keys: Names, time: str, version_time: str
) -> DataFrame:
    """Left join each row to the latest version of its key at or before its ``time``.

    Ties on version time resolve to the greatest version, compared column by column with nulls lowest.
    Unmatched rows are kept with null version columns. Rows and versions are unioned and sorted into
    one timeline per key instead of range joined, so the work is linear in both inputs.
    """
    keys = to_name_list(keys)
    key_columns = [quote(key) for key in keys]
    version_columns = [
        version_time,
        *exclude_columns(versions.columns, [*keys, version_time]),
    ]
    lookups_df = rows.filter(all_not_null([*keys, time])).select(
        *key_columns, column(time), lit(True).alias("_asked")
    )
    valid_versions_df = versions.filter(all_not_null([*keys, version_time])).select(
        *key_columns,
        column(version_time).alias(time),
        struct(*map(column, version_columns)).alias("_version"),
    )
    timeline_df = cut_hot_keys(
        lookups_df.unionByName(valid_versions_df, allowMissingColumns=True),
        keys,
        [time],
    )
    split_summary_df = summarize_splits(
        timeline_df,
        keys,
        {"_last": F.max("_version")},
        lambda pieces, in_order: pieces.withColumn(
            "_inherited",
            F.max("_last").over(in_order.rowsBetween(_UNBOUNDED_PRECEDING, -1)),
        ),
    )
    running_window = (
        Window.partitionBy(*key_columns, SPLIT_COLUMN)
        .orderBy(column(time))
        .rowsBetween(_UNBOUNDED_PRECEDING, 0)
    )
    matches_df = (
        _semi_join_on_keys(timeline_df, lookups_df, keys)
        .groupBy(*key_columns, SPLIT_COLUMN, column(time))
        .agg(F.max("_version").alias("_version"), F.max("_asked").alias("_asked"))
        .withColumn("_version", last("_version", ignorenulls=True).over(running_window))
        .filter("_asked")
        .join(split_summary_df, [*keys, SPLIT_COLUMN], "left")
        .select(
            *key_columns,
            column(time),
            coalesce("_version", "_inherited").alias("_version"),
        )
    )
    return rows.join(matches_df, [*keys, time], "left").select(
        *map(quote, rows.columns), "_version.*"
    )


def value_periods(
    changes: DataFrame,
    keys: Names,
    time: str,
    value: str,
    for_keys_in: DataFrame | None = None,
) -> DataFrame:
    """Collapse each key's changes into validity periods during which ``value`` is constant.

    Returns the key, ``version_no`` (from 1), the value, ``valid_from`` and ``valid_to`` (null for
    the last period). Changes with a null key, time or value are ignored, and ties on time resolve to
    the greatest value. ``for_keys_in`` restricts processing to the keys of another DataFrame;
    ``changes`` is then scanned once, and the matching rows are materialized for all further work.
    """
    keys = to_name_list(keys)
    key_columns = [quote(key) for key in keys]
    selected_df = changes.select(
        *key_columns, column(time).alias("valid_from"), column(value).alias("_value")
    )
    if for_keys_in is not None:
        selected_df = materialize(_semi_join_on_keys(selected_df, for_keys_in, keys))
    timeline_df = cut_hot_keys(selected_df, keys, ["valid_from"]).filter(
        all_not_null(selected_df.columns)
    )
    # Only hot keys can have enough changes per timestamp to need partial aggregation before the shuffle.
    hot_key_groups = timeline_df.filter(col(SPLIT_COLUMN) > 0).groupBy(
        *key_columns, "valid_from", SPLIT_COLUMN
    )
    hot_starts_df = _find_period_starts(
        hot_key_groups.agg(F.max("_value").alias("_value")), key_columns
    )
    starts_df = _find_period_starts(
        timeline_df.filter(col(SPLIT_COLUMN) == 0), key_columns
    ).unionByName(hot_starts_df)
    aggregations = {
        "_n_starts": count("*"),
        "_first_value": min_by("_value", "valid_from"),
        "_last_value": max_by("_value", "valid_from"),
        "_first_start": F.min("valid_from"),
        "_second_start": F.min("_next"),
    }
    return (
        starts_df.join(
            summarize_splits(
                hot_starts_df, keys, aggregations, _merge_periods_across_splits
            ),
            [*keys, SPLIT_COLUMN],
            "left",
        )
        .filter((col("_number") > 1) | ~col("_continues").eqNullSafe(True))
        .select(
            *key_columns,
            (col("_number") + coalesce("_offset", lit(0))).alias("version_no"),
            col("_value").alias(value),
            "valid_from",
            coalesce("_next", "_later_start").alias("valid_to"),
        )
    )


def _find_period_starts(timeline_df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return the changes that start a period within their split, with the period number and next start time."""
    split_window = Window.partitionBy(*key_columns, SPLIT_COLUMN).orderBy(
        "valid_from", "_value"
    )
    return (
        timeline_df.withColumn("_next", lead("valid_from").over(split_window))
        .filter(~col("valid_from").eqNullSafe(col("_next")))
        .withColumn("_before", lag("_value").over(split_window))
        .filter(~col("_value").eqNullSafe(col("_before")))
        .withColumns(
            {
                "_number": row_number().over(split_window),
                "_next": lead("valid_from").over(split_window),
            }
        )
    )


def _semi_join_on_keys(
    rows: DataFrame, other_df: DataFrame, keys: list[str]
) -> DataFrame:
    distinct_keys_df = other_df.select(*map(quote, keys)).distinct()
    return hide_partitioning(
        rows.join(hide_partitioning(distinct_keys_df), keys, "left_semi")
    )


def _merge_periods_across_splits(pieces: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Merge periods across split boundaries where a split's first value equals the previous split's last."""
    later_splits_window = in_order.orderBy(desc(SPLIT_COLUMN)).rowsBetween(
        _UNBOUNDED_PRECEDING, -1
    )
    n_new_periods = col("_n_starts") - col("_continues").cast("int")
    first_new_start = when(col("_continues"), col("_second_start")).otherwise(
        col("_first_start")
    )
    return (
        pieces.withColumn(
            "_continues",
            lag("_last_value").over(in_order).eqNullSafe(col("_first_value")),
        )
        .withColumn(
            "_offset",
            F.sum(n_new_periods).over(in_order.rowsBetween(_UNBOUNDED_PRECEDING, 0))
            - col("_n_starts"),
        )
        .withColumn("_later_start", F.min(first_new_start).over(later_splits_window))
    )
