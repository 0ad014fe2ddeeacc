"""Tests for filtering rows by their position in Parquet files."""

import pytest

from loadstone.operators import positions
from loadstone.operators.positions import ScannedFiles, semi_join_scan, with_positions
from loadstone.storage.scratch import materialize
from tests.support import collect_sorted

BOUNDARY_POSITIONS = [0, 31, 32, 63, 64, 1023, 1024, 2099, 2101, 4199]


@pytest.mark.parametrize("most_blocks", [0, 100], ids=["stored", "broadcast"])
def test_semi_and_anti_joins_match_exact_positions(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(positions, "_MAX_BROADCAST_BLOCKS", most_blocks)
    scan_df = materialize(spark.range(4200, numPartitions=2))
    files = ScannedFiles(scan_df)
    positions_df = with_positions(scan_df).filter(
        scan_df["id"].isin(BOUNDARY_POSITIONS)
    )
    for join_type, expected in (
        ("left_semi", BOUNDARY_POSITIONS),
        ("left_anti", sorted(set(range(4200)) - set(BOUNDARY_POSITIONS))),
    ):
        assert (
            sorted(
                row.id
                for row in files.join(
                    scan_df, positions_df.union(positions_df), join_type
                ).collect()
            )
            == expected
        )


def test_semi_join_returns_same_rows_with_and_without_positions(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('a', 1), ('a', 1), ('b', 2), ('c', NULL) AS t(v, k)"
    )
    for scan_df in (df, materialize(df)):
        assert collect_sorted(semi_join_scan(scan_df, df.filter("v <> 'b'"), "k")) == [
            ("a", 1),
            ("a", 1),
        ]
