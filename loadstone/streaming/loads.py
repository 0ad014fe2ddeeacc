"""Streaming loads. None uses a watermark, because a change feed must process all late-arriving rows.

When both the table and its micro-batches are unique by key, replacing by key is equivalent to an upsert
and cheaper, as it skips the check for duplicate target rows.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from loadstone.functions.columns import Names, to_name_list, exclude_columns, quote
from loadstone.operators.latest import best_per_key, filter_newer_records
from loadstone.session import session_settings
from loadstone.sources import MutableSource
from loadstone.staging.folders import DATE_FOLDER_GLOB, get_delivery_columns
from loadstone.staging.loader import DEFAULT_LAYOUT, ExtractLayout
from loadstone.streaming.sink import write_stream
from loadstone.targets import MutableTarget

_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, JSON truncates timestamps to milliseconds and uses the session time zone.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
_DIGEST_BYTES = 16


def stage_arriving_files(
    spark: SparkSession,
    data_folder: str,
    pattern: str,
    schema_file: str,
    table: MutableSource,
    progress_folder: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    layout: ExtractLayout = DEFAULT_LAYOUT,
) -> StreamingQuery:
    """Append each new extract in the date folders exactly once, adding ``load_date`` and ``file_name``."""
    extracts = layout.source(data_folder, f"{DATE_FOLDER_GLOB}/{pattern}", schema_file)
    # By default, Spark ignores files modified more than a week before the latest file it has seen.
    source = replace(extracts, path_column="_path", options={"maxFileAge": "36500d"})
    delivery_columns = get_delivery_columns(spark, data_folder, col("_path"))
    records = (
        source.read_stream(spark, files_per_batch)
        .withColumns(delivery_columns)
        .drop("_path")
    )
    return write_stream(
        records,
        MutableTarget(table.folder, table.table, "append"),
        progress_folder,
        interval=interval,
    )


def upsert_latest(
    changes_df: DataFrame,
    keys: Names,
    change_time: str,
    table: MutableSource,
    progress_folder: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest record per key (see ``best_per_key``) into ``table``, regardless of arrival order.

    The table is the only state: a batch's top-ranked record is written only if it outranks the stored one.
    """
    keys = to_name_list(keys)
    order_columns = [
        change_time,
        *exclude_columns(changes_df.columns, [*keys, change_time]),
    ]

    def get_newer_records(batch_df: DataFrame) -> DataFrame:
        # For a small batch Spark broadcasts the keys, and the table is scanned but not shuffled.
        existing_df = table.read(batch_df.sparkSession).join(
            batch_df.select(*map(quote, keys)).distinct(), keys, "left_semi"
        )
        return filter_newer_records(
            best_per_key(batch_df, keys, change_time), existing_df, keys, order_columns
        )

    target = MutableTarget(table.folder, table.table, "replace", keys=keys)
    return write_stream(
        changes_df,
        target,
        progress_folder,
        prepare=get_newer_records,
        interval=interval,
    )


def append_unseen(
    records: DataFrame,
    table: MutableSource,
    progress_folder: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate the stream and append it to ``table``, no matter how late duplicates arrive.

    The state stores a SHA-256 digest truncated to 128 bits per distinct record, regardless of record
    width. It is kept on disk in RocksDB unless the session configures another state store provider.
    """
    digest = substring(
        unhex(sha2(to_json("record", _LOSSLESS_JSON_OPTIONS), 256)), 1, _DIGEST_BYTES
    )
    deduplicated_df = (
        records.select(struct(*map(quote, records.columns)).alias("record"))
        .withColumn("digest", digest)
        # Streaming dropDuplicates has no map-side aggregation, so all copies would be shuffled to one task.
        .withColumn("is_first", _is_first_in_batch(col("digest")))
        .filter("is_first")
        .dropDuplicates(["digest"])
        .select("record.*")
    )
    spark = records.sparkSession
    target = MutableTarget(table.folder, table.table, "append")
    with session_settings(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in _LARGE_STATE_SETTINGS.items()
        },
    ):
        return write_stream(deduplicated_df, target, progress_folder, interval=interval)


def maintain_summary(
    summary_df: DataFrame,
    group_keys: Names,
    table: MutableSource,
    progress_folder: str,
    *,
    state_partitions: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting changed rows on ``group_keys``.

    Spark keeps one state store per shuffle partition and commits each in every batch. For low-cardinality
    keys, reduce the partition count with ``state_partitions``. It cannot change after the first run.
    """
    target = MutableTarget(
        table.folder, table.table, "replace", keys=group_keys, null_safe=True
    )
    settings = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with session_settings(summary_df.sparkSession, settings):
        return write_stream(summary_df, target, progress_folder, interval=interval)


def _is_first_in_batch(column: Column) -> Column:
    """Flag the first occurrence of each value within an Arrow batch."""

    def is_first(values: pa.Array) -> pa.Array:
        return pa.array(
            pc.index_in(values, values).to_numpy() == np.arange(len(values))
        )

    return arrow_udf(is_first, "boolean").asNondeterministic()(column)
