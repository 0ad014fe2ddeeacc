"""Helpers for building inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pytest
from hypothesis import strategies as st
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# Keep cardinality low so that ties, duplicates and nulls are common.
small_values = st.sampled_from([None, -1, 0, 1, 2])

# Map DuckDB type names to Spark's where they differ. Integer sums are 128-bit in DuckDB but 64-bit in Spark.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}


def nulls_lowest(*values: object) -> list[tuple]:
    """Return a lexicographic sort key with nulls first, matching Spark's default ordering."""
    return [(value is not None, value) for value in values]


def evaluate_column_function(
    spark: SparkSession,
    values: Iterable,
    function: Callable[[Column], Column],
    data_type: str = "string",
) -> dict:
    """Apply a column function and return a mapping from each input value to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(df["value"])).collect())


def write_schema(output_dir: Path, schema_ddl: str) -> str:
    (output_dir / "schema.json").write_text(StructType.fromDDL(schema_ddl).json())
    return str(output_dir / "schema.json")


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples for comparison with the output of ``sort_rows``."""
    return sort_rows(df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def run_sql(sql: str, data_dir: Path) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB and return the schema (as Spark dtypes) and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that columns, types and rows match the query, ignoring row order. Only floats use a tolerance."""
    expected_dtypes, expected = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    actual = collect_sorted(df)
    expected = sort_rows(expected)
    if "double" in dict(df.dtypes).values():
        assert len(actual) == len(expected)
        for got, want in zip(actual, expected):
            assert got == tuple(map(_approx_if_float, want))
    else:
        got = Counter(map(repr, actual))
        want = Counter(map(repr, expected))
        assert not (
            got - want or want - got
        ), f"extra {list(got - want)[:3]}, missing {list(want - got)[:3]}"


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )
