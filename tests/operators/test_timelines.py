"""Tests for as-of joins and validity periods against a Python reference, with hot keys split into many buckets."""

from itertools import groupby

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from loadstone.operators.skew import MIN_SPLIT_ROWS_SETTING, cut_hot_keys
from loadstone.operators.timelines import as_of_join, value_periods
from loadstone.session import session_settings
from tests.support import sort_rows, nulls_lowest, collect_sorted

keys = st.sampled_from([1, 1, 1, 1, 2, 3, None])
times = st.sampled_from([*range(40), None])
changes = st.lists(
    st.tuples(keys, times, st.sampled_from(["a", "a", "a", "b", None])),
    min_size=60,
    max_size=120,
)


@pytest.fixture(scope="module", autouse=True)
def tiny_pieces(spark):
    with session_settings(spark, {MIN_SPLIT_ROWS_SETTING: 2}):
        yield


def test_splits_only_hot_keys_into_ordered_buckets(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS k", "CAST(id AS STRING) AS t"
    )
    split_df = cut_hot_keys(df, "k", "t")
    assert split_df.filter("(k IS NULL) <> (piece > 0)").isEmpty()
    bucket_ids = [
        row.piece for row in split_df.filter("k IS NULL").orderBy("t").collect()
    ]
    assert bucket_ids == sorted(bucket_ids)
    assert max(map(bucket_ids.count, set(bucket_ids))) < 2_500


def test_plan_size_grows_linearly_with_bucket_count(spark, capsys):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 50}):
        cut_hot_keys(
            spark.range(10_000).selectExpr("0 AS k", "id AS t"), "k", "t"
        ).filter("piece > 0").explain()
    assert len(capsys.readouterr().out) < 200 * 100


@given(st.lists(st.tuples(keys, times), min_size=20, max_size=60), changes)
@example([(1, t) for t in range(100)], [(1, 3, "only")])
@example([(1, 1)], [])
def test_as_of_join_selects_latest_version_at_or_before_row_time(spark, rows, versions):
    def get_version_as_of(key, time):
        candidates = [
            (t, v)
            for k, t, v in versions
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(
            candidates, key=lambda version: nulls_lowest(*version), default=(None, None)
        )

    joined_df = as_of_join(
        spark.createDataFrame(rows, "k INT, at INT"),
        spark.createDataFrame(versions, "k INT, t INT, v STRING"),
        keys="k",
        time="at",
        version_time="t",
    )
    assert collect_sorted(joined_df) == sort_rows(
        (*row, *get_version_as_of(*row)) for row in rows
    )


@given(changes)
@example([(1, t, "b" if t == 150 else "a") for t in range(300)])
@example([])
def test_consecutive_equal_values_form_one_period(spark, rows):
    expected = []
    for key in (1, 2, 3):
        max_value_by_time = dict(
            sorted((t, v) for k, t, v in rows if k == key and None not in (t, v))
        )
        starts = [
            next(run)
            for _, run in groupby(
                max_value_by_time.items(), key=lambda change: change[1]
            )
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            (key, n, value, start, end)
            for n, ((start, value), end) in enumerate(zip(starts, ends), 1)
        ]
    periods_df = value_periods(
        spark.createDataFrame(rows, "k INT, t INT, v STRING"), "k", "t", "v"
    )
    assert collect_sorted(periods_df) == sort_rows(expected)
