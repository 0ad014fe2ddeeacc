"""Tests for streaming loads across micro-batches, restarts and replays."""

import os
from datetime import date, datetime

import pytest

from loadstone import FileSource, MutableSource
from loadstone.session import session_settings
from loadstone.streaming import (
    append_unseen,
    maintain_summary,
    stage_arriving_files,
    upsert_latest,
)
from tests.support import sort_rows, collect_sorted, write_schema

SCHEMA = "k INT, t INT, v STRING"
MICRO_BATCHES = [
    [(1, 5, "a"), (1, 5, "a"), (2, None, "a"), (None, 1, None)],
    [(1, 4, "late"), (2, None, "b"), (None, 1, None), (1, 5, "a"), (3, 1, "a")],
]

LOAD_CASES = {
    "upsert_latest": (
        lambda stream_df, *args: upsert_latest(stream_df, "k", "t", *args),
        [(1, 5, "a"), (2, None, "b"), (3, 1, "a")],
    ),
    "append_unseen": (append_unseen, sort_rows({*MICRO_BATCHES[0], *MICRO_BATCHES[1]})),
    "maintain_summary": (
        lambda stream_df, *args: maintain_summary(
            stream_df.groupBy("k").count(), "k", *args
        ),
        [(1, 4), (2, 2), (3, 1), (None, 2)],
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def delete_checkpoint_commit(checkpoint, batch_id):
    """Simulate a query failure after a batch is written but before it is committed to the checkpoint."""
    for commit_file in (checkpoint / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize("name", LOAD_CASES)
def test_load_is_idempotent_across_restart_and_batch_replay(spark, tmp_path, name):
    start_query, expected = LOAD_CASES[name]
    input_dir = str(tmp_path / "inbox")
    checkpoint = tmp_path / "progress"
    sink = MutableSource(str(tmp_path), "t")

    def run_query():
        query = start_query(
            FileSource(input_dir).read_stream(spark), sink, str(checkpoint)
        )
        query.awaitTermination()
        return query.lastProgress

    for rows in MICRO_BATCHES:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        run_query()
    assert collect_sorted(sink.read(spark)) == expected
    delete_checkpoint_commit(checkpoint, 1)
    assert run_query().batchId == 1
    assert collect_sorted(sink.read(spark)) == expected


def test_append_unseen_drops_exact_duplicates_and_stores_only_hashes_in_state(
    spark, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    checkpoint = str(tmp_path / "progress")
    sink = MutableSource(str(tmp_path), "t")
    early, late = (datetime(2022, 3, 4, microsecond=n) for n in (1, 2))
    rows = [
        ("a", "b", *timestamps)
        for timestamps in [(early, early), (early, late), (late, early), (None, None)]
    ]
    string_pairs = [
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("null", "ab"),
        ("x" * 9000, "y"),
    ]
    rows += [(*pair, None, None) for pair in string_pairs]
    input_df = spark.createDataFrame(
        rows, "digest STRING, `odd.name` STRING, local TIMESTAMP_NTZ, instant TIMESTAMP"
    )
    for time_zone in ("UTC", "Asia/Tokyo"):
        input_df.union(input_df).write.mode("append").parquet(input_dir)
        with session_settings(spark, {"spark.sql.session.timeZone": time_zone}):
            append_unseen(
                FileSource(input_dir).read_stream(spark), sink, checkpoint
            ).awaitTermination()
    assert collect_sorted(sink.read(spark)) == collect_sorted(input_df)
    state_keys = (
        spark.read.format("statestore").load(checkpoint).select("key.*").collect()
    )
    assert [list(map(len, key)) for key in state_keys] == [[16]] * len(rows)


def test_stages_each_file_once_regardless_of_modification_time(spark, tmp_path):
    load_dir = tmp_path / "landing zone" / "2022-03-04"
    sink = MutableSource(str(tmp_path), "t")
    stream_args = (
        str(load_dir.parent),
        "A*",
        write_schema(tmp_path, "id INT"),
        sink,
        str(tmp_path / "progress"),
    )
    load_dir.mkdir(parents=True)
    (load_dir / "A 1+.csv").write_text("id\n1\n")
    (load_dir / "B.csv").write_text("id\n9\n")
    stage_arriving_files(spark, *stream_args).awaitTermination()
    delete_checkpoint_commit(tmp_path / "progress", 0)

    (load_dir / "A2.csv").mkdir()
    (load_dir / "A2.csv" / "part-0").write_text("id\n2\n")
    os.utime(load_dir / "A2.csv" / "part-0", (1, 1))
    query = stage_arriving_files(spark, *stream_args, interval="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert collect_sorted(sink.read(spark)) == [
        (1, date(2022, 3, 4), "A 1+.csv"),
        (2, date(2022, 3, 4), "A2.csv"),
    ]
