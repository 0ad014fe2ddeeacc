"""Mitigate data skew, so that a hot key does not overload a single task.

Aggregations need no special handling, because Spark partially aggregates before the shuffle. Adaptive
query execution (AQE) splits skewed joins once ``hide_partitioning`` has prepared their inputs. Spark
cannot split a window partition, so either route hot keys separately with ``build_hot_key_predicate``, or
divide them into ordered splits with ``cut_hot_keys`` and carry state across those with ``summarize_splits``.

Hot keys are detected from a sample whose size depends only on the number of shuffle partitions. They
are embedded in the query plan as literals, so task retries are deterministic. Sampling affects load
balancing but never the result.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from loadstone.functions.columns import Names, column, to_name_list, quote

SPLIT_COLUMN = "piece"
MIN_SPLIT_ROWS_SETTING = "spark.loadstone.minPieceRows"

_DEFAULT_MIN_SPLIT_ROWS = 20_000
_SPLITS_PER_PARTITION = 4
_SAMPLES_PER_SPLIT = 20
_SHUFFLE_PARTITIONS_UPPER_BOUND = 1 << 24


def hide_partitioning(frame: DataFrame) -> DataFrame:
    """Force the next join, aggregation or window to reshuffle ``frame`` instead of reusing its partitioning.

    Spark skips the shuffle if rows are already partitioned by a suitable key, which leaves a hot key
    in one task: AQE splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on its output partitioning. This ``coalesce`` merges no partitions and has no cost
    if the DataFrame is broadcast. The SQL equivalent is ``/*+ COALESCE(16777216) */``.
    """
    return frame.coalesce(_SHUFFLE_PARTITIONS_UPPER_BOUND)


def spread(scan: DataFrame) -> DataFrame:
    """Repartition an under-partitioned scan across all cores before expensive per-row work.

    An input that already has enough partitions is returned unchanged.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if scan.rdd.getNumPartitions() * 2 <= parallelism
        else scan
    )


def build_hot_key_predicate(frame: DataFrame, keys: Names) -> Column:
    """Return a predicate for keys large enough to dominate a task. There are at most a few per shuffle partition."""
    key_hash = _key_hash(keys)
    hot_keys = _find_hot_keys(
        _collect_sorted_sample(frame, struct(key_hash.alias("_key")))
    )
    return key_hash.isin(*hot_keys) if hot_keys else lit(False)


def cut_hot_keys(frame: DataFrame, keys: Names, order_by: Names) -> DataFrame:
    """Add ``SPLIT_COLUMN``: 0 for regular keys, and a positive index increasing with ``order_by`` for hot keys.

    A window partitioned by key and split then has no more rows per partition than an average task. Rows
    that tie on ``order_by`` share a split, so aggregate them before applying the window.
    """
    key_hash = _key_hash(keys)
    sort_key = struct(key_hash.alias("_key"), *map(column, to_name_list(order_by)))
    sample = _collect_sorted_sample(frame, sort_key)
    hot_keys = _find_hot_keys(sample)
    if not hot_keys:
        return frame.withColumn(SPLIT_COLUMN, lit(0))

    boundaries = [row for row in sample if row["_key"] in hot_keys][
        _SAMPLES_PER_SPLIT::_SAMPLES_PER_SPLIT
    ]
    sort_key_type = frame.select(sort_key).schema[0].dataType
    split_index = col(SPLIT_COLUMN)
    frame = frame.withColumn(SPLIT_COLUMN, when(key_hash.isin(*hot_keys), 0))
    for level in _build_search_levels(boundaries):
        is_after_boundary = (
            _build_nested_literal(level, ArrayType(sort_key_type))[split_index]
            < sort_key
        )
        frame = frame.withColumn(
            SPLIT_COLUMN, split_index * 2 + is_after_boundary.cast("int")
        )
    # The explode blocks predicate pushdown on the split column, which would double the filter's size at each level.
    return frame.withColumn(
        SPLIT_COLUMN, explode(array(coalesce(split_index + 1, lit(0))))
    )


def summarize_splits(
    frame: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    apply_window: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Return one row per hot key split, with values computed across that key's splits.

    ``aggregations`` are computed per split, then ``apply_window`` adds columns using a window over
    each key's splits in order. There are only a few splits per shuffle partition regardless of
    data volume, so the result is marked for broadcast.
    """
    split_summaries = (
        frame.filter(col(SPLIT_COLUMN) > 0)
        .groupBy(*map(quote, keys), SPLIT_COLUMN)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return broadcast(
        apply_window(
            split_summaries, Window.partitionBy(*map(quote, keys)).orderBy(SPLIT_COLUMN)
        ).drop(*aggregations)
    )


def _key_hash(keys: Names) -> Column:
    return xxhash64(*map(column, to_name_list(keys)))


def _find_hot_keys(sample: list[dict]) -> set[int]:
    return {
        key
        for key, count in Counter(row["_key"] for row in sample).items()
        if count > _SAMPLES_PER_SPLIT
    }


def _collect_sorted_sample(frame: DataFrame, sort_key: Column) -> list[dict]:
    get_conf = frame.sparkSession.conf.get
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_rows = frame.count()
    n_splits = min(
        int(initial_partitions or get_conf("spark.sql.shuffle.partitions"))
        * _SPLITS_PER_PARTITION,
        n_rows
        // int(get_conf(MIN_SPLIT_ROWS_SETTING, None) or _DEFAULT_MIN_SPLIT_ROWS),
    )
    if n_splits < 2:
        return []
    sample = frame.select(sort_key.alias("position")).sample(
        min(1.0, n_splits * _SAMPLES_PER_SPLIT / n_rows), seed=0
    )
    return json.loads(
        sample.agg(to_json(sort_array(collect_list("position")))).first()[0]
    )


def _build_search_levels(boundaries: list[dict]) -> list[list[dict]]:
    """Arrange sorted boundaries into binary search tree levels: the median, then the two quartiles, and so on."""
    depth = len(boundaries).bit_length()
    padded = boundaries + [boundaries[-1]] * (2**depth - 1 - len(boundaries))
    return [
        padded[2 ** (height - 1) - 1 :: 2**height] for height in range(depth, 0, -1)
    ]


def _build_nested_literal(value: list, data_type: DataType) -> Column:
    """Build a nested literal in one call. Spark parses the JSON once, during plan optimization."""
    return from_json(lit(json.dumps(value)), data_type)
