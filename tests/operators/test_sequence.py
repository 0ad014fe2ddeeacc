"""Tests for distributed row numbering and surrogate key generation."""

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from loadstone.operators.sequence import (
    continue_sequence,
    new_surrogate_keys,
    number_rows,
)
from loadstone.session import session_settings
from tests.support import sort_rows, nulls_lowest, collect_sorted, small_values


@given(
    st.lists(st.tuples(small_values, small_values), min_size=10, max_size=60),
    st.integers(1, 12),
)
@example([], 3)
def test_row_numbers_match_global_sort_for_any_partition_count(
    spark, rows, num_partitions
):
    sorted_rows = sorted(rows, key=lambda row: nulls_lowest(row[1], row[0]))
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        numbered_df = number_rows(
            spark.createDataFrame(rows, "v INT, k INT"), "n", "k", after=2**40
        )
    assert collect_sorted(numbered_df) == sort_rows(
        (n, *row) for n, row in enumerate(sorted_rows, 2**40 + 1)
    )


@pytest.mark.parametrize(
    ("existing", "first"), [([], 1), ([None], 1), ([3, 7], 8), ([-9], -8)]
)
def test_sequence_continues_after_max_existing_value(spark, existing, first):
    target_df = spark.createDataFrame([(n,) for n in existing], "n BIGINT")
    assert sorted(
        continue_sequence(spark.range(3), target_df, "n", "id").collect()
    ) == [(first + i, i) for i in range(3)]


def test_assigns_one_surrogate_key_per_new_natural_key(spark):
    existing_df = spark.createDataFrame(
        [(10, "b"), (4, "gone")], "key BIGINT, code STRING"
    )
    incoming_df = spark.createDataFrame(
        [("c",), ("b",), ("a",), ("c",), (None,)], "code STRING"
    )
    assert collect_sorted(
        new_surrogate_keys(incoming_df, existing_df, "key", "code")
    ) == [(11, "a"), (12, "c")]
