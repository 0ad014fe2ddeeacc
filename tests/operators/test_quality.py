"""Tests for column profiling and frequent value detection."""

from loadstone.operators.quality import frequent_values, profile_columns
from tests.support import collect_sorted


def test_profile_computes_min_and_max_using_column_type(spark):
    df = spark.createDataFrame(
        [(9, "", None), (10, "b", None), (10, None, None)],
        "N INT, text STRING, day DATE",
    )
    assert collect_sorted(profile_columns(df)) == [
        ("day", 3, 3, 0, None, None),
        ("n", 3, 0, 2, "9", "10"),
        ("text", 3, 1, 2, "", "b"),
    ]


def test_profile_handles_empty_input(spark):
    assert collect_sorted(profile_columns(spark.range(0))) == [
        ("id", 0, 0, 0, None, None)
    ]


def test_finds_frequent_values_within_and_across_partitions(spark):
    value_expr = """
        CASE WHEN id >= 10000 THEN NULL WHEN id % 100 = 0 THEN -1
             WHEN id < 102 THEN -2 WHEN id > 9900 THEN -3 ELSE id END
    """
    df = spark.range(20_000, numPartitions=7).selectExpr(f"{value_expr} AS v")
    assert collect_sorted(frequent_values(df, "v", min_share=0.01)) == [
        (-1, 100),
        (-2, 100),
    ]
    assert frequent_values(df.filter("v IS NULL"), "v", min_share=0.01).isEmpty()
