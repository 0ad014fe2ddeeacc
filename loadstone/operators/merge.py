"""Upserts and deletes implemented as joins. Each operation returns the resulting target rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
)
from pyspark.sql.types import StructType

from loadstone.errors import SchemaMismatchError
from loadstone.functions.columns import (
    Names,
    to_name_list,
    exclude_columns,
    quote,
    total_order,
)
from loadstone.operators.conform import conform_to_schema
from loadstone.operators.matching import MATCH_COUNT_COLUMN, MergeCondition
from loadstone.storage.scratch import materialize

_MIN_COPIES_PER_CHUNK = 10_000
_CHUNK_START = "_chunk_start"


def align_source_schema(source: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``source`` to the target's types. All target columns are required, and extra columns are kept."""
    if missing_columns := exclude_columns(schema.names, source.columns):
        raise SchemaMismatchError(
            f"the merge source lacks the column {', '.join(missing_columns)}"
        )
    extra_fields = [
        source.schema[name] for name in exclude_columns(source.columns, schema.names)
    ]
    return conform_to_schema(source, StructType([*schema, *extra_fields]))


def get_matched_rows(
    target: DataFrame, source: DataFrame, match: MergeCondition
) -> DataFrame:
    """Return the matched target rows, with the number of matching source rows in ``MATCH_COUNT_COLUMN``."""
    return match.look_up(target, match.sources_per_target(target, source), "inner")


def delete(target: DataFrame, source: DataFrame, match: MergeCondition) -> DataFrame:
    """Delete the target rows that match any source row."""
    return match.unmatched_targets(target, source)


def replace(target: DataFrame, source: DataFrame, match: MergeCondition) -> DataFrame:
    """Delete the matched target rows and insert every source row once."""
    return delete(target, source, match).union(
        source.select(*map(quote, target.columns))
    )


def upsert(target: DataFrame, source: DataFrame, match: MergeCondition) -> DataFrame:
    """Update each matched target row from its source row, and insert the unmatched source rows.

    Duplicate keys in the target keep their row count. No target row may match more than one
    source row; use ``conflicts`` to find those that do.
    """
    duplicate_counts = match.repeated_targets(target, source)
    extra_copies = _replicate_rows(
        match.look_up(source, duplicate_counts, "inner"), col(MATCH_COUNT_COLUMN) - 1
    )
    return replace(target, source, match).union(
        extra_copies.select(*map(quote, target.columns))
    )


def conflicts(
    target: DataFrame, source: DataFrame, match: MergeCondition, ignoring: Names = ()
) -> DataFrame:
    """Return the target join keys that match multiple source rows.

    Each row includes ``n_source_rows``, ``n_versions`` (the number of distinct source rows, excluding
    the columns in ``ignoring``) and ``n_target_rows``.
    """
    ambiguous_keys = match.sources_per_target(target, source).filter(
        col(MATCH_COUNT_COLUMN) > 1
    )
    key_columns = [
        quote(name) for name in ambiguous_keys.drop(MATCH_COUNT_COLUMN).columns
    ]
    payload = source.drop(*to_name_list(ignoring))
    versions = payload.select(*total_order(payload)).toDF(*payload.columns).distinct()
    report = target.groupBy(*key_columns).agg(count("*").alias("n_target_rows"))
    for name, counts in (
        ("n_source_rows", ambiguous_keys),
        ("n_versions", match.sources_per_target(target, versions)),
    ):
        report = match.look_up(report, counts, "inner").withColumnRenamed(
            MATCH_COUNT_COLUMN, name
        )
    return report.select(*key_columns, "n_source_rows", "n_versions", "n_target_rows")


def mark_ambiguous(
    target: DataFrame, source: DataFrame, match: MergeCondition
) -> DataFrame:
    """Add ``is_ambiguous`` to flag source rows that match the same target row as another source row.

    Unflagged rows are safe to upsert.
    """
    ambiguous_targets = (
        get_matched_rows(target, source, match)
        .filter(col(MATCH_COUNT_COLUMN) > 1)
        .drop(MATCH_COUNT_COLUMN)
    )
    source_with_counts = match.look_up(
        source, match.targets_per_source(materialize(ambiguous_targets), source), "left"
    )
    return source_with_counts.withColumn(
        "is_ambiguous", col(MATCH_COUNT_COLUMN).isNotNull()
    ).drop(MATCH_COUNT_COLUMN)


def _replicate_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Replicate each row by exploding into chunks and then into copies, to distribute large counts across tasks."""
    chunk_size = greatest(lit(_MIN_COPIES_PER_CHUNK), ceil(sqrt(n_copies)))
    chunks = df.withColumn(
        _CHUNK_START, explode(sequence(lit(1), n_copies, chunk_size))
    )
    chunk_end = least(n_copies, col(_CHUNK_START) + chunk_size - 1)
    return chunks.hint("rebalance").withColumn(
        _CHUNK_START, explode(sequence(_CHUNK_START, chunk_end))
    )
