"""Streaming jobs that replay the stored loads in arrival order.

Each stream processes the backlog of earlier loads and stops. The latest load then lands and the
stream restarts from its checkpoint, simulating a scheduled nightly run.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from loadstone.billing.extracts.jobs import DEVICE_FILES, DEVICE_SCHEMA
from loadstone.billing.extracts.landing import LandingZone
from loadstone.billing.model import CHANGE_TIME, DEVICE_KEY, SOURCE_COLUMNS
from loadstone.billing.sandbox import Sandbox
from loadstone.functions.text import normalize_code
from loadstone.functions.times import start_of_hour
from loadstone.operators.latest import best_per_key
from loadstone.operators.loads import is_latest_load, list_load_dates
from loadstone.sources import MutableSource
from loadstone.staging.folders import DATE_FOLDER_GLOB
from loadstone.storage.filesystem import FileSystem, escape_glob
from loadstone.streaming import (
    append_unseen,
    maintain_summary,
    stage_arriving_files,
    upsert_latest,
)
from loadstone.targets import FileTarget

_CATCH_UP_BATCHES = 2


def stage_extracts_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each device extract to the staging table exactly once as it arrives."""
    landing = LandingZone(spark, data_dir)
    staging = MutableSource(landing.table_folder, "stg_devices")
    schema_file = landing.restore_schema(DEVICE_SCHEMA)
    *earlier_dates, latest_date = list_load_dates(landing.snapshot("extract_lines"))

    def run_stream(files_per_batch: int | None) -> None:
        stream_args = (
            landing.data_folder,
            DEVICE_FILES,
            schema_file,
            staging,
            landing.path("progress"),
        )
        stage_arriving_files(
            spark, *stream_args, files_per_batch=files_per_batch
        ).awaitTermination()

    landing.restore_extracts(earlier_dates)
    run_stream(
        _compute_files_per_batch(
            spark, landing.data_folder, f"{DATE_FOLDER_GLOB}/{DEVICE_FILES}/part-*"
        )
    )
    landing.restore_extracts([latest_date])
    run_stream(None)
    return staging.read(spark)


def follow_device_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each device's latest state into a table seeded from the mirror. Late rows never overwrite newer ones."""
    sandbox = Sandbox(spark, data_dir)
    states = MutableSource(sandbox.table_folder, "device_states")
    mirror_df = sandbox.snapshot("device_mirror").select(*SOURCE_COLUMNS)
    sandbox.mutable_table(states.table).overwrite(
        best_per_key(mirror_df, DEVICE_KEY, CHANGE_TIME)
    )
    _replay_changes(
        sandbox,
        SOURCE_COLUMNS,
        lambda df: upsert_latest(
            df, DEVICE_KEY, CHANGE_TIME, states, sandbox.path("progress")
        ),
    )
    return states.read(spark)


def drop_resent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate change records across all loads."""
    sandbox = Sandbox(spark, data_dir)
    deduplicated = MutableSource(sandbox.table_folder, "distinct_changes")
    _replay_changes(
        sandbox,
        SOURCE_COLUMNS,
        lambda df: append_unseen(df, deduplicated, sandbox.path("progress")),
    )
    return deduplicated.read(spark)


def count_changes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain change counts per hour and status, updating past hours when late rows arrive."""
    sandbox = Sandbox(spark, data_dir)
    counts = MutableSource(sandbox.table_folder, "hourly_counts")
    group_keys = {
        "hour_start": start_of_hour(col(CHANGE_TIME)),
        "cd_status": normalize_code(col("cd_status")),
    }

    def start_query(changes_df: DataFrame) -> StreamingQuery:
        hourly_df = (
            changes_df.filter(col(CHANGE_TIME).isNotNull())
            .withColumns(group_keys)
            .groupBy(*group_keys)
            .agg(count("*").alias("n_changes"), F.max("load_date").alias("last_load"))
        )
        # Rows are partially aggregated before the shuffle, and state grows only with the time range, so it stays small.
        return maintain_summary(
            hourly_df,
            list(group_keys),
            counts,
            sandbox.path("progress"),
            state_partitions=8,
        )

    _replay_changes(sandbox, (CHANGE_TIME, "cd_status", "load_date"), start_query)
    return counts.read(spark)


def _replay_changes(
    sandbox: Sandbox,
    columns: tuple[str, ...],
    start: Callable[[DataFrame], StreamingQuery],
) -> None:
    spark = sandbox.spark
    input_dir = sandbox.path("inbox")
    changes_df = sandbox.snapshot("device_changes").select(
        *dict.fromkeys([*columns, "load_date"])
    )
    in_latest_load = is_latest_load(changes_df)

    def write_input(df: DataFrame) -> None:
        FileTarget(input_dir, mode="append", partition_by=["load_date"]).write(df)

    def run_stream(**options: int) -> None:
        stream_df = (
            spark.readStream.schema(changes_df.schema)
            .options(**options)
            .parquet(escape_glob(input_dir))
        )
        start(stream_df.select(*columns)).awaitTermination()

    write_input(changes_df.filter(~in_latest_load))
    run_stream(
        maxFilesPerTrigger=_compute_files_per_batch(spark, input_dir, "*/part-*")
    )
    write_input(changes_df.filter(in_latest_load))
    run_stream()


def _compute_files_per_batch(spark: SparkSession, input_dir: str, pattern: str) -> int:
    """Return the files per micro-batch needed to process the backlog in a fixed number of batches."""
    return max(
        1, math.ceil(FileSystem(spark).count(input_dir, pattern) / _CATCH_UP_BATCHES)
    )
