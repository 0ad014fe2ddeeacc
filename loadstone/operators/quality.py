"""Data quality metrics for deciding whether a load should proceed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from loadstone.functions.columns import Names, column, to_name_list, all_not_null, quote
from loadstone.functions.run_ids import decode_run_id
from loadstone.functions.text import format_as_text
from loadstone.operators.skew import hide_partitioning

_MERGED_SKETCH_ENTRIES = 10_000_000

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15


def profile_columns(frame: DataFrame) -> DataFrame:
    """Return one row per column with exact row, null and distinct counts, and its min and max as strings.

    All columns are profiled in a single scan. Values are unpivoted into one slot column per data
    type, so min and max use the type's native ordering rather than string ordering.
    """
    data_types = dict.fromkeys(field.dataType for field in frame.schema)
    slots = {f"slot_{index}": data_type for index, data_type in enumerate(data_types)}
    unpivot_structs = [
        struct(
            lit(field.name.lower()).alias("column_name"),
            *(
                (
                    column(field.name)
                    if field.dataType == data_type
                    else lit(None).cast(data_type)
                ).alias(slot)
                for slot, data_type in slots.items()
            ),
        )
        for field in frame.schema
    ]
    column_names = explode(lit([name.lower() for name in frame.columns])).alias(
        "column_name"
    )
    zero_counts = frame.sparkSession.range(1, numPartitions=1).select(
        column_names, lit(0).alias("count")
    )
    has_value = coalesce(*(when(col(slot).isNotNull(), True) for slot in slots))
    return (
        frame.select(inline(array(*unpivot_structs)))
        .groupBy("column_name", *slots)
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(has_value, 0).otherwise(col("count"))).alias("n_nulls"),
            count(has_value).alias("n_distinct"),
            coalesce(
                *(
                    format_as_text(F.min(slot), data_type)
                    for slot, data_type in slots.items()
                )
            ).alias("min_text"),
            coalesce(
                *(
                    format_as_text(F.max(slot), data_type)
                    for slot, data_type in slots.items()
                )
            ).alias("max_text"),
        )
    )


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, primary_key: str
) -> DataFrame:
    """Return each foreign key value missing from the parent table, as ``missing_value`` with ``n_rows``."""
    child_key_counts = (
        child.filter(column(foreign_key).isNotNull())
        .groupBy(column(foreign_key).alias("value"))
        .count()
    )
    parent_keys = parent.select(column(primary_key).alias("value")).distinct()
    return child_key_counts.join(parent_keys, "value", "left_anti").select(
        col("value").cast("string").alias("missing_value"), col("count").alias("n_rows")
    )


def late_arrivals(
    changes: DataFrame,
    keys: Names,
    change_time: str,
    load_date: str,
    grace_days: int = 1,
) -> DataFrame:
    """Count undated, late, future-dated and out-of-order changes per load.

    A change is late if it is more than ``grace_days`` older than its load date, and out of order if an
    earlier load contained a newer change for the same key.
    """
    keys = to_name_list(keys)
    change_time_col = column(change_time)
    load_date_col = column(load_date)
    # Pre-aggregate so the window processes one row per key and load, however many changes the key has.
    earlier_loads = (
        Window.partitionBy(*map(quote, keys))
        .orderBy(load_date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out_of_order_keys = (
        changes.filter(all_not_null([*keys, change_time]))
        .groupBy(*map(quote, keys), load_date_col)
        .agg(
            F.min(change_time_col).alias("_earliest"),
            F.max(change_time_col).alias("_latest"),
        )
        .withColumn("_already_seen", F.max("_latest").over(earlier_loads))
        .filter(col("_already_seen") > col("_earliest"))
    )
    delay_days = datediff(load_date_col, change_time_col.cast("date"))
    return (
        changes.join(hide_partitioning(out_of_order_keys), [*keys, load_date], "left")
        .groupBy(load_date_col)
        .agg(
            count("*").alias("n_rows"),
            count_if(change_time_col.isNull()).alias("n_undated"),
            count_if(delay_days > grace_days).alias("n_late"),
            count_if(delay_days < 0).alias("n_future"),
            count_if(col("_already_seen") > change_time_col).alias("n_out_of_order"),
        )
    )


def count_rows_per_run(frame: DataFrame, run_id_column: str) -> DataFrame:
    """Count rows per run ID, and decode each run's start time and process."""
    run_counts = frame.groupBy(quote(run_id_column)).agg(count("*").alias("n_rows"))
    return run_counts.withColumn("_run", decode_run_id(column(run_id_column))).select(
        *map(quote, run_counts.columns), "_run.*"
    )


def estimate_distinct_count(columns: Names) -> Column:
    """Return an aggregate for the approximate distinct count of ``columns``, ignoring rows where any is null."""
    columns = to_name_list(columns)
    key_hash = when(all_not_null(columns), xxhash64(*map(column, columns)))
    return hll_sketch_estimate(hll_sketch_agg(key_hash, _DISTINCT_SKETCH_BITS))


def estimate_percentiles(
    frame: DataFrame,
    group_by: Names,
    value_column: str,
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``n_rows`` and an approximate percentile per group and ``pct``, within a relative ``rank_error``."""
    group_by = [quote(name) for name in to_name_list(group_by)]
    estimates = percentile_approx(
        column(value_column),
        [percentile / 100 for percentile in percentiles],
        int(1 / rank_error),
    )
    return (
        frame.filter(column(value_column).isNotNull())
        .groupBy(*group_by)
        .agg(
            count("*").alias("n_rows"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("_estimates"),
        )
        .select("*", explode("_estimates").alias("pct", value_column))
        .select(*group_by, "pct", "n_rows", quote(value_column))
    )


def frequent_values(frame: DataFrame, column_name: str, min_share: float) -> DataFrame:
    """Return the values that account for at least ``min_share`` of the non-null rows, with ``n_rows``.

    A fixed-size sketch yields at most ``2 / min_share`` candidates, with no false negatives. A second
    scan computes exact counts for those candidates only, so other values are never shuffled.
    """
    values = frame.select(column(column_name).alias("value")).filter(
        col("value").isNotNull()
    )
    # A single task merges all sketches, so limit their number to what it can handle, even on a large cluster.
    n_sketches = max(
        int(_MERGED_SKETCH_ENTRIES * min_share / 2),
        frame.sparkSession.sparkContext.defaultParallelism,
    )
    sketch = values.coalesce(n_sketches).freqItems(["value"], min_share / 2)
    candidates = sketch.select(explode("value_freqItems").alias("candidate"))
    counts = (
        values.join(broadcast(candidates), col("value") == col("candidate"), "left")
        .groupBy("candidate")
        .agg(count("*").alias("n_rows"))
        .agg(
            F.sum("n_rows").alias("total"),
            collect_list(struct("candidate", "n_rows")).alias("counts"),
        )
        .select("total", inline("counts"))
    )
    is_frequent = col("candidate").isNotNull() & (
        col("n_rows") >= col("total") * min_share
    )
    return counts.filter(is_frequent).select(
        col("candidate").alias(column_name), "n_rows"
    )
