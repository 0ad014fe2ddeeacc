"""Merge conditions that define which source rows match which target rows.

A merge only needs each row's match count, never the matching pairs. Every condition therefore
aggregates both sides to their distinct join key values first, so a key with millions of rows on each
side still costs one comparison. Before that, a semi-join filters out unmatched target rows. If the
source is small, Spark broadcasts it for the semi-join and shuffles only the matching rows.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from loadstone.errors import JobDefinitionError
from loadstone.functions.columns import (
    Names,
    all_of,
    column,
    to_name_list,
    all_not_null,
    quote,
)
from loadstone.operators.positions import (
    FILE_HASH_COLUMN,
    ROW_INDEX_COLUMN,
    ScannedFiles,
)
from loadstone.operators.ranges import CELL_COLUMNS, range_cells, value_cells
from loadstone.operators.skew import hide_partitioning
from loadstone.query_plans import has_cartesian_join
from loadstone.storage.scratch import materialize

MATCH_COUNT_COLUMN = "_matches"


class MergeCondition(ABC):
    """Base class for merge conditions. ``null_safe`` controls whether null join keys can match."""

    null_safe: bool = False

    @abstractmethod
    def sources_per_target(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the number of matching source rows for each distinct target join key."""

    @abstractmethod
    def targets_per_source(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the number of matching target rows for each distinct source join key."""

    def look_up(self, df: DataFrame, counts: DataFrame, how: str) -> DataFrame:
        """Join ``df`` to ``counts``, which has one row per join key."""
        aliases = {
            name: f"_compared_{index}"
            for index, name in enumerate(counts.columns)
            if name != MATCH_COUNT_COLUMN
        }
        equals = Column.eqNullSafe if self.null_safe else Column.__eq__
        join_condition = all_of(
            equals(column(name), col(alias)) for name, alias in aliases.items()
        )
        lookup_df = hide_partitioning(counts.withColumnsRenamed(aliases))
        return df.join(lookup_df, join_condition, how).drop(*aliases.values())

    def unmatched_targets(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the target rows that match no source row."""
        return self.look_up(
            target, self.sources_per_target(target, source), "left_anti"
        )

    def repeated_targets(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Filter ``targets_per_source`` to the keys that match more than one target row."""
        return self.targets_per_source(target, source).filter(
            col(MATCH_COUNT_COLUMN) > 1
        )

    def matched_per_source(self, matched: DataFrame, source: DataFrame) -> DataFrame:
        """Return ``targets_per_source`` for target rows that are all known to have a match."""
        return self.targets_per_source(matched, source)

    def evaluated(self, target: DataFrame, source: DataFrame) -> MergeCondition:
        """Precompute this condition for reuse with ``source`` and any subset of ``target``.

        The match counts are materialized, so they are computed once and can be broadcast if small.
        """
        return _EvaluatedMatch(
            self, materialize(self.sources_per_target(target, source))
        )


@dataclass(frozen=True)
class KeyMatch(MergeCondition):
    """Match rows with equal ``keys``. With ``null_safe``, null equals null."""

    keys: Names
    null_safe: bool = False

    def __post_init__(self):
        if not to_name_list(self.keys):
            raise JobDefinitionError("a merge on keys needs at least one key")

    def sources_per_target(self, target: DataFrame, source: DataFrame) -> DataFrame:
        return self._rows_per_key(source)

    def targets_per_source(self, target: DataFrame, source: DataFrame) -> DataFrame:
        return self._rows_per_key(
            hide_partitioning(
                self.look_up(target, self._rows_per_key(source), "left_semi")
            )
        )

    def matched_per_source(self, matched: DataFrame, source: DataFrame) -> DataFrame:
        return self._rows_per_key(matched)

    def evaluated(self, target: DataFrame, source: DataFrame) -> MergeCondition:
        """Return ``self``, since recounting the source keys costs no more than materializing them."""
        return self

    def _rows_per_key(self, df: DataFrame) -> DataFrame:
        keys = to_name_list(self.keys)
        return _count_by_keys(
            df if self.null_safe else df.filter(all_not_null(keys)), keys
        )


@dataclass(frozen=True)
class RangeMatch(MergeCondition):
    """Match rows where the target's ``value`` is between the source's ``low`` and ``high``, inclusive.

    This runs as an equi-join on range cells, regardless of range width or overlap.
    """

    value: str
    low: str
    high: str

    def sources_per_target(self, target: DataFrame, source: DataFrame) -> DataFrame:
        values, ranges = self._cells(target, source)
        return _sum_match_counts(
            values.drop(MATCH_COUNT_COLUMN).join(
                hide_partitioning(_sum_match_counts(ranges, CELL_COLUMNS)), CELL_COLUMNS
            ),
            [self.value],
        )

    def targets_per_source(self, target: DataFrame, source: DataFrame) -> DataFrame:
        values, ranges = self._cells(target, source)
        return _sum_match_counts(
            ranges.drop(MATCH_COUNT_COLUMN).join(
                hide_partitioning(_sum_match_counts(values, CELL_COLUMNS)), CELL_COLUMNS
            ),
            [self.low, self.high],
        )

    def _cells(
        self, target: DataFrame, source: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        values = value_cells(
            _count_by_keys(target, [self.value]),
            source,
            self.value,
            self.low,
            self.high,
        )
        return values, range_cells(
            _count_by_keys(source, [self.low, self.high]), self.low, self.high
        )


@dataclass(frozen=True)
class OverlapMatch(MergeCondition):
    """Match rows whose inclusive ranges from ``low`` to ``high`` overlap.

    A range with a null bound or with ``low > high`` never matches. Two ranges overlap if and only if one
    starts within the other, so this uses two ``RangeMatch`` joins and never enumerates pairs of ranges.
    """

    low: str
    high: str

    def sources_per_target(self, target: DataFrame, source: DataFrame) -> DataFrame:
        return self._partners(target, source)

    def targets_per_source(self, target: DataFrame, source: DataFrame) -> DataFrame:
        return self._partners(source, target)

    def _partners(self, left: DataFrame, right: DataFrame) -> DataFrame:
        bounds = [self.low, self.high]
        starts_within = RangeMatch(self.low, self.low, self.high)
        left, right = (
            df.filter(column(self.low) <= column(self.high)) for df in (left, right)
        )
        # Both joins count ranges with the same start, so subtract them once.
        double_count_correction = _count_by_keys(right, [self.low]).withColumn(
            MATCH_COUNT_COLUMN, -col(MATCH_COUNT_COLUMN)
        )
        covering_counts = _sum_match_counts(
            starts_within.sources_per_target(left, right).union(
                double_count_correction
            ),
            [self.low],
        )
        earlier_start_counts = self.look_up(
            _count_by_keys(left, bounds).drop(MATCH_COUNT_COLUMN),
            covering_counts.filter(col(MATCH_COUNT_COLUMN) > 0),
            "inner",
        )
        return _sum_match_counts(
            starts_within.targets_per_source(right, left).union(earlier_start_counts),
            bounds,
        )


@dataclass(frozen=True)
class PredicateMatch(MergeCondition):
    """Match rows using a SQL predicate over the target and source aliases.

    Spark joins on the predicate's equality conditions and applies the rest as a filter on each pair.
    A predicate with no equality needs a cross join and is rejected unless ``allow_cross_join`` is set.
    """

    condition: str
    target_alias: str = "target"
    source_alias: str = "source"
    allow_cross_join: bool = False
    null_safe = True

    def sources_per_target(self, target: DataFrame, source: DataFrame) -> DataFrame:
        target_counts, source_counts = self._values(target, source)
        return self._partners(target_counts, self.target_alias, source_counts)

    def targets_per_source(self, target: DataFrame, source: DataFrame) -> DataFrame:
        target_counts, source_counts = self._values(target, source)
        return self._partners(source_counts, self.source_alias, target_counts)

    def _values(
        self, target: DataFrame, source: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return row counts per join key for the matched target rows and for all source rows."""
        self._require_equality(target, source)
        source_counts = hide_partitioning(
            _count_by_keys(source, self._mentioned(source))
        ).alias(self.source_alias)
        matched = target.alias(self.target_alias).join(
            source_counts, expr(self.condition), "left_semi"
        )
        return (
            _count_by_keys(hide_partitioning(matched), self._mentioned(target)).alias(
                self.target_alias
            ),
            source_counts,
        )

    def _partners(
        self, left: DataFrame, left_alias: str, right: DataFrame
    ) -> DataFrame:
        left_keys = left.drop(MATCH_COUNT_COLUMN)
        matched = hide_partitioning(left_keys.join(right, expr(self.condition)))
        left_columns = [
            f"{quote(left_alias)}.{quote(name)}" for name in left_keys.columns
        ]
        return _sum_match_counts(
            matched.select(*left_columns, MATCH_COUNT_COLUMN), left_keys.columns
        )

    def _require_equality(self, target: DataFrame, source: DataFrame) -> None:
        # Plan against empty scans with the same schemas, so upstream joins do not affect the check.
        left, right = (
            df.sparkSession.read.schema(df.schema).parquet() for df in (target, source)
        )
        trial_join = left.alias(self.target_alias).join(
            right.alias(self.source_alias), expr(self.condition)
        )
        if not self.allow_cross_join and has_cartesian_join(trial_join):
            raise JobDefinitionError(
                f"the merge condition {self.condition!r} has no equality, so every row would be compared with every "
                "other; state a range with in_range or overlap, or set allow_cross_join"
            )

    def _mentioned(self, df: DataFrame) -> list[str]:
        """Return the columns named in the predicate, or the first column if none are. False positives are harmless."""
        predicate = self.condition.replace("``", "`")
        referenced_columns = [
            name
            for name in df.columns
            if re.search(rf"(?i)(?<!\w){re.escape(name)}(?!\w)", predicate)
        ]
        return referenced_columns or df.columns[:1]


class _EvaluatedMatch(MergeCondition):
    def __init__(self, match: MergeCondition, matching_values: DataFrame):
        self.null_safe = match.null_safe
        self._match = match
        self._matching_values = matching_values

    def sources_per_target(self, target: DataFrame, source: DataFrame) -> DataFrame:
        return self._matching_values

    def targets_per_source(self, target: DataFrame, source: DataFrame) -> DataFrame:
        return self._match.targets_per_source(target, source)


class PositionalMatch(MergeCondition):
    """A merge condition where ``matched`` holds the matched target rows' join keys and positions in ``files``.

    Rows are dropped by position, which avoids shuffling the target even if the source is too large to broadcast.
    """

    def __init__(self, match: MergeCondition, matched: DataFrame, files: ScannedFiles):
        self.null_safe = match.null_safe
        self._match = match
        self._matched = matched
        self._files = files

    def sources_per_target(self, target: DataFrame, source: DataFrame) -> DataFrame:
        return self._match.sources_per_target(target, source)

    def targets_per_source(self, target: DataFrame, source: DataFrame) -> DataFrame:
        return self._match.matched_per_source(
            self._matched.drop(MATCH_COUNT_COLUMN, FILE_HASH_COLUMN, ROW_INDEX_COLUMN),
            source,
        )

    def repeated_targets(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Materialize the duplicate key counts, so a small result is broadcast and the source is not shuffled."""
        return materialize(super().repeated_targets(target, source))

    def unmatched_targets(self, target: DataFrame, source: DataFrame) -> DataFrame:
        return self._files.join(target, self._matched, "left_anti")


def _count_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*map(quote, dict.fromkeys(keys))).agg(
        count("*").alias(MATCH_COUNT_COLUMN)
    )


def _sum_match_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*map(quote, dict.fromkeys(keys))).agg(
        F.sum(MATCH_COUNT_COLUMN).alias(MATCH_COUNT_COLUMN)
    )
