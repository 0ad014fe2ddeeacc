"""Tests for run ID, timestamp and glob expressions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import struct

from loadstone.functions.run_ids import decode_run_id, format_run_id, new_run_id
from loadstone.functions.text import matches_glob
from loadstone.functions.times import epoch_seconds, start_of_hour
from loadstone.session import session_settings
from loadstone.storage.filesystem import FileSystem
from tests.support import evaluate_column_function


def test_run_ids_round_trip(spark):
    run_id_parts = [
        (datetime(2020, 12, 31, 23, 59, 59), 4_194_304),
        (datetime(2022, 1, 1), 7),
    ]
    expected = {format_run_id(*parts): parts for parts in run_id_parts}
    malformed = [
        "213660000000001",
        "220000000000001",
        "220018640000001",
        "2200100000001",
        "x" * 15,
        None,
    ]
    expected |= dict.fromkeys(malformed)
    assert evaluate_column_function(spark, expected, decode_run_id) == expected


def test_consecutive_run_ids_are_unique_and_increasing():
    run_ids = [new_run_id() for _ in range(3)]
    assert run_ids == sorted(set(run_ids))


def test_timestamp_ntz_arithmetic_ignores_session_time_zone(spark):
    expected = {
        datetime(2021, 3, 14, 2, 30, 1, 900_000): (
            datetime(2021, 3, 14, 2),
            1_615_689_001,
        ),
        datetime(1969, 12, 31, 23, 59, 59, 500_000): (datetime(1969, 12, 31, 23), -1),
    }
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = evaluate_column_function(
            spark,
            expected,
            lambda ts: struct(start_of_hour(ts), epoch_seconds(ts)),
            "timestamp_ntz",
        )
    assert actual == expected


@pytest.mark.parametrize(
    "glob", ["A_*", "A_?.csv", "*.{csv,t?p}", "A_[12].csv", "A_[!1].csv", "A_1.csv"]
)
def test_glob_matching_is_consistent_with_filesystem(spark, tmp_path, glob):
    names = [
        "A_1.csv",
        "A_2.csv",
        "A_12.csv",
        "a_3.csv",
        "A_1xcsv",
        "A_1.csv.tmp",
        "BA_1.csv",
    ]
    for name in names:
        (tmp_path / name).touch()
    fs_matches = {
        path.rpartition("/")[2] for path in FileSystem(spark).glob(str(tmp_path), glob)
    }
    assert evaluate_column_function(
        spark, names, lambda name: matches_glob(name, glob)
    ) == {name: name in fs_matches for name in names}
