"""Tests for merge operations with each match condition type against a nested-loop Python reference."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadstone.errors import JobDefinitionError
from loadstone.operators import merge
from loadstone.operators.matching import (
    RangeMatch,
    PredicateMatch,
    KeyMatch,
    OverlapMatch,
)
from tests.support import sort_rows, collect_sorted

SCHEMA = "a INT, b INT, note STRING"

CONDITIONS = {
    "keys": (KeyMatch("a"), lambda t, s: t[0] is not None and t[0] == s[0]),
    "null_safe_keys": (KeyMatch("a, b", null_safe=True), lambda t, s: t[:2] == s[:2]),
    "range": (
        RangeMatch("a", "a", "b"),
        lambda t, s: None not in (t[0], *s[:2]) and s[0] <= t[0] <= s[1],
    ),
    "overlap": (
        OverlapMatch("a", "b"),
        lambda t, s: None not in (*t[:2], *s[:2])
        and max(t[0], s[0]) <= min(t[1], s[1]),
    ),
    "predicate": (
        PredicateMatch(
            "old.A <=> new.a AND coalesce(old.b < new.b, true)", "old", "new"
        ),
        lambda t, s: t[0] == s[0] and (None in (t[1], s[1]) or t[1] < s[1]),
    ),
    "no_equality": (
        PredicateMatch("target.a > source.b + 30", allow_cross_join=True),
        lambda t, s: None not in (t[0], s[1]) and t[0] > s[1] + 30,
    ),
}

values = st.sampled_from([None, -20, 0, 1, 16, 40])


def table(note):
    return st.lists(
        st.tuples(values, values, st.sampled_from([note, note.upper()])),
        min_size=8,
        max_size=16,
    )


@pytest.mark.parametrize("kind", CONDITIONS)
@settings(max_examples=3)
@given(table("old"), table("new"))
def test_merge_operations_match_nested_loop_reference(spark, kind, target, source):
    condition, is_match = CONDITIONS[kind]
    target_df = spark.createDataFrame(target, SCHEMA)
    source_df = spark.createDataFrame(source, SCHEMA)

    def find_matches(row, candidates):
        return [candidate for candidate in candidates if is_match(row, candidate)]

    assert collect_sorted(merge.delete(target_df, source_df, condition)) == sort_rows(
        row for row in target if not find_matches(row, source)
    )

    conflict_counts = Counter()
    for conflict in merge.conflicts(target_df, source_df, condition).collect():
        conflict_counts[
            conflict.n_source_rows, conflict.n_versions
        ] += conflict.n_target_rows
    matches_per_target = [find_matches(row, source) for row in target]
    assert conflict_counts == Counter(
        (len(rows), len(set(rows))) for rows in matches_per_target if len(rows) > 1
    )

    flagged_rows = [
        (*row, any(row in rows for rows in matches_per_target if len(rows) > 1))
        for row in source
    ]
    assert collect_sorted(
        merge.mark_ambiguous(target_df, source_df, condition)
    ) == sort_rows(flagged_rows)

    unambiguous = []
    for candidate in source:
        if all(len(find_matches(row, [*unambiguous, candidate])) < 2 for row in target):
            unambiguous.append(candidate)
    inserted = [
        row
        for row in unambiguous
        if not any(is_match(target_row, row) for target_row in target)
    ]
    expected = [
        (find_matches(row, unambiguous) or [row])[0] for row in target
    ] + inserted
    assert collect_sorted(
        merge.upsert(target_df, spark.createDataFrame(unambiguous, SCHEMA), condition)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "condition",
    ["target.id BETWEEN source.id AND source.id + 1", "target.id IN (source.id, 7)"],
)
def test_rejects_condition_without_equi_join_key(spark, condition):
    with pytest.raises(JobDefinitionError, match="in_range"):
        merge.delete(spark.range(3), spark.range(2), PredicateMatch(condition))


@pytest.mark.parametrize("copies", [10_001, 25_000])
def test_upsert_preserves_duplicate_target_rows_for_hot_key(spark, copies):
    target_df = spark.range(copies).selectExpr("1 AS a", "'old' AS note")
    result_df = merge.upsert(
        target_df, spark.sql("SELECT 1 AS a, 'new' AS note"), KeyMatch("a")
    )
    assert collect_sorted(result_df.groupBy("note").count()) == [("new", copies)]


@pytest.mark.parametrize(
    ("data_type", "start", "step"),
    [
        ("DATE", date(1969, 12, 29), timedelta(days=1)),
        (
            "TIMESTAMP_NTZ",
            datetime(1969, 12, 31, 23, 59, 59, 999_998),
            timedelta(microseconds=1),
        ),
        ("TIMESTAMP", datetime(2022, 3, 4), timedelta(microseconds=1)),
    ],
)
def test_range_match_supports_dates_and_timestamps(spark, data_type, start, step):
    points = [(start + step * index,) for index in range(5)]
    ranges_df = spark.createDataFrame(
        [(*points[1], *points[3])], f"low {data_type}, high {data_type}"
    )
    remaining_df = merge.delete(
        spark.createDataFrame(points, f"at {data_type}"),
        ranges_df,
        RangeMatch("at", "low", "high"),
    )
    assert sorted(remaining_df.collect()) == [points[0], points[4]]


@pytest.mark.parametrize(
    "bounds", ["'a' AS low, 'b' AS high", "current_date AS low, current_date AS high"]
)
def test_range_match_rejects_unsupported_or_mismatched_types(spark, bounds):
    with pytest.raises(JobDefinitionError):
        merge.delete(
            spark.range(1),
            spark.sql(f"SELECT {bounds}"),
            RangeMatch("id", "low", "high"),
        )
