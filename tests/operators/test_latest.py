"""Tests for selecting the latest record per key."""

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from loadstone.operators.latest import (
    best_per_key,
    latest_per_key,
    filter_newer_records,
)
from loadstone.operators.skew import MIN_SPLIT_ROWS_SETTING
from loadstone.session import session_settings
from tests.support import sort_rows, nulls_lowest, collect_sorted, small_values

SCHEMA = "k INT, t INT, v INT"
changes = st.lists(
    st.tuples(st.just(1) | small_values, small_values, small_values),
    min_size=40,
    max_size=80,
)


@pytest.fixture(scope="module", autouse=True)
def small_keys_can_be_hot(spark):
    with session_settings(spark, {MIN_SPLIT_ROWS_SETTING: 2}):
        yield


@given(changes)
@example([(1, 10, 0), (1, 20, 0), (2, 20, 0), (2, 20, 0)])
@example([(3, None, 0), (3, 10, 0), (4, None, 0), (4, None, 1), (None, 1, 0)])
@example(
    [(1, None, 0)] * 40
    + [(None, 1, 0)] * 40
    + [(2, t % 3, 0) for t in range(40)]
    + [(3, 1, 0), (3, 2, 0)]
)
@example([])
def test_latest_per_key_keeps_all_ties(spark, rows):
    latest_times = {
        k: max((t for key, t, _ in rows if key == k), key=nulls_lowest)
        for k, _, _ in rows
    }
    expected = [(k, t, v) for k, t, v in rows if k is not None and t == latest_times[k]]
    assert collect_sorted(
        latest_per_key(spark.createDataFrame(rows, SCHEMA), "k", "t")
    ) == sort_rows(expected)


@given(changes)
def test_best_per_key_breaks_ties_on_remaining_columns(spark, rows):
    keys = {k for k, _, _ in rows} - {None}
    expected = [
        max((row for row in rows if row[0] == k), key=lambda row: nulls_lowest(*row))
        for k in keys
    ]
    assert collect_sorted(
        best_per_key(spark.createDataFrame(rows, SCHEMA), "k", "t")
    ) == sort_rows(expected)


def test_supports_map_columns_and_special_column_names(spark):
    schema = "`the.key` INT, `order` INT, m MAP<STRING, INT>"
    df = spark.createDataFrame([(1, 1, {"a": 1}), (1, 1, {"a": 2})], schema)
    assert collect_sorted(best_per_key(df, ["THE.KEY"], "order")) == [(1, 1, {"a": 2})]
    assert latest_per_key(df, ["the.key"], "order").count() == 2


def test_filter_keeps_only_strictly_newer_records(spark):
    existing_df = spark.createDataFrame(
        [(1, 5, 0), (1, 9, 0), (2, 5, 0), (3, None, 0), (4, None, 0), (5, 5, 0)], SCHEMA
    )
    incoming_rows = [
        (1, 7, 1),
        (2, 5, 1),
        (3, 0, 1),
        (4, None, 1),
        (5, 6, 1),
        (6, None, 1),
    ]
    incoming_df = spark.createDataFrame(incoming_rows, SCHEMA)
    assert [
        k
        for k, _, _ in collect_sorted(
            filter_newer_records(incoming_df, existing_df, "k", "t")
        )
    ] == [3, 5, 6]
    assert [
        k
        for k, _, _ in collect_sorted(
            filter_newer_records(incoming_df, existing_df, "k", "t, v")
        )
    ] == [2, 3, 4, 5, 6]
