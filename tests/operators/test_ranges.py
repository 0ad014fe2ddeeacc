"""Tests for decomposing ranges into cells, including 64-bit boundary values."""

import re

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from loadstone.billing.reports.jobs import port_range_usage
from loadstone.billing.sandbox import snapshot
from loadstone.operators.matching import RangeMatch
from loadstone.operators.ranges import CELL_COLUMNS, range_cells, value_cells
from tests.support import sort_rows, collect_sorted

LEAST, GREATEST = -(2**63), 2**63 - 1
BOUNDARY_VALUES = [
    LEAST,
    LEAST + 1,
    -17,
    -16,
    -1,
    0,
    1,
    15,
    16,
    2**60,
    GREATEST - 1,
    GREATEST,
]
bounds = st.integers(LEAST, GREATEST) | st.integers(-300, 300)


@given(st.lists(st.tuples(bounds, bounds), min_size=50, max_size=100, unique=True))
@example([(low, high) for low in BOUNDARY_VALUES for high in BOUNDARY_VALUES])
def test_cells_cover_range_without_gaps_or_overlaps(spark, ranges):
    intervals_by_range = {(low, high): [] for low, high in ranges if low <= high}
    cells_df = range_cells(
        spark.createDataFrame(ranges, "low BIGINT, high BIGINT"), "low", "high"
    )
    for low, high, shift, index in cells_df.collect():
        intervals_by_range[low, high].append((index << shift, (index + 1) << shift))
    for (low, high), intervals in intervals_by_range.items():
        starts, ends = zip(*sorted(intervals))
        assert [low, *ends] == [*starts, high + 1]
        assert len(intervals) <= 30 * 16


def test_value_joins_each_containing_range_exactly_once(spark):
    pairs = [(low, high) for low in BOUNDARY_VALUES for high in BOUNDARY_VALUES]
    ranges_df = spark.createDataFrame(
        [*pairs, (None, 5), (5, None)], "low BIGINT, high BIGINT"
    )
    values_df = spark.createDataFrame(
        [(value,) for value in [*BOUNDARY_VALUES, None]], "v BIGINT"
    )
    joined_df = (
        value_cells(values_df, ranges_df, "v", "low", "high")
        .join(range_cells(ranges_df, "low", "high"), CELL_COLUMNS)
        .drop(*CELL_COLUMNS)
    )
    assert collect_sorted(joined_df) == sort_rows(
        (v, low, high)
        for v in BOUNDARY_VALUES
        for low, high in pairs
        if low <= v <= high
    )


def ports_in_ranges(spark, folder):
    ports_df = snapshot(spark, folder, "device_mirror")
    ranges_df = snapshot(spark, folder, "port_ranges")
    return RangeMatch("port_id", "first_port", "last_port").sources_per_target(
        ports_df, ranges_df
    )


@pytest.mark.parametrize("join", [port_range_usage, ports_in_ranges])
def test_cells_from_small_range_table_are_not_broadcast(spark, tmp_path, capsys, join):
    ranges_df = spark.range(9).selectExpr(
        "id AS range_id", "'a' AS switch_code", "id AS first_port", "999L AS last_port"
    )
    ranges_df.write.parquet(str(tmp_path / "port_ranges.parquet"))
    spark.range(9).toDF("port_id").write.parquet(
        str(tmp_path / "device_mirror.parquet")
    )
    join(spark, str(tmp_path)).explain()
    assert re.findall(r"(\w+Join) \[cell_", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]
