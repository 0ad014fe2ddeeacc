"""Write targets for tables that support merges."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadstone.errors import JobDefinitionError
from loadstone.functions.columns import Names, to_name_list, quote
from loadstone.operators.matching import (
    RangeMatch,
    MergeCondition,
    PredicateMatch,
    KeyMatch,
    OverlapMatch,
)
from loadstone.storage.filesystem import FileSystem, join
from loadstone.storage.mutable_table import MutableTable, Receipt
from loadstone.targets.base import Target, validate_mode

_WRITE_METHODS = {"append": MutableTable.append, "overwrite": MutableTable.overwrite}
_MERGE_METHODS = {
    "upsert": MutableTable.upsert,
    "replace": MutableTable.replace,
    "delete": MutableTable.delete,
}


@dataclass(frozen=True)
class MutableTarget(Target):
    """A mutable table, written in ``append``, ``overwrite``, ``upsert``, ``replace`` or ``delete`` mode.

    The last three are merges. They require an existing table and exactly one of:

    * ``keys``: equi-join keys, compared with null-safe equality if ``null_safe`` is set;
    * ``condition``: a SQL predicate over ``target`` and ``source`` or the configured aliases, which must
      include an equi-join condition unless ``allow_cross_join`` is set;
    * ``in_range``: the target's ``value`` column and the source's ``low`` and ``high`` columns;
    * ``overlap``: the ``low`` and ``high`` range columns, present in both source and target.
    """

    folder: str
    table: str
    mode: str
    keys: Names = ()
    null_safe: bool = False
    condition: str | None = None
    target_alias: str = "target"
    source_alias: str = "source"
    in_range: Mapping[str, str] | None = None
    overlap: Mapping[str, str] | None = None
    allow_cross_join: bool = False
    max_file_rows: int | None = None

    def __post_init__(self):
        validate_mode(self.mode, [*_WRITE_METHODS, *_MERGE_METHODS])
        if self.in_range and set(self.in_range) != {"value", "low", "high"}:
            raise JobDefinitionError(
                "in_range names three columns: value, low and high"
            )
        if self.overlap and set(self.overlap) != {"low", "high"}:
            raise JobDefinitionError("overlap names two columns: low and high")
        if len(self._matches()) != (self.mode in _MERGE_METHODS):
            raise JobDefinitionError(
                "a merge needs one of keys, condition, in_range and overlap; other modes none"
            )

    @property
    def rereads_rows(self) -> bool:
        return self.mode in _MERGE_METHODS

    def open(self, spark: SparkSession) -> MutableTable:
        return MutableTable(spark, self.folder, self.table, self.max_file_rows)

    def write(self, df: DataFrame) -> None:
        self.write_to(self.open(df.sparkSession), df, None)

    def write_once(self, df: DataFrame, receipt: Receipt) -> None:
        table = self.open(df.sparkSession)
        if not table.has_receipt(receipt):
            self.write_to(table, df, receipt)

    def write_to(
        self, table: MutableTable, df: DataFrame, receipt: Receipt | None
    ) -> None:
        """Write to this target's already opened table. The caller is responsible for checking the receipt."""
        if self.mode in _MERGE_METHODS:
            _MERGE_METHODS[self.mode](table, df, self._matches()[0], receipt)
        else:
            _WRITE_METHODS[self.mode](table, df, receipt)

    def _matches(self) -> list[MergeCondition]:
        conditions = [
            self.keys and KeyMatch(self.keys, self.null_safe),
            self.condition
            and PredicateMatch(
                self.condition,
                self.target_alias,
                self.source_alias,
                self.allow_cross_join,
            ),
            self.in_range and RangeMatch(**self.in_range),
            self.overlap and OverlapMatch(**self.overlap),
        ]
        return [condition for condition in conditions if condition]


_DELTA_MERGE_ACTIONS = {
    "upsert": "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *",
    "delete": "WHEN MATCHED THEN DELETE",
}


@dataclass(frozen=True)
class DeltaTarget(Target):
    """A path-based Delta Lake table that uses Delta's native MERGE. Requires a Delta-enabled session.

    A merge requires either ``condition`` or ``keys``, with the same semantics as in ``MutableTarget``.
    """

    folder: str
    table: str
    mode: str
    condition: str | None = None
    target_alias: str = "target"
    source_alias: str = "source"
    keys: Names = ()
    null_safe: bool = False

    def __post_init__(self):
        validate_mode(self.mode, [*_WRITE_METHODS, *_DELTA_MERGE_ACTIONS])
        if bool(self.condition) + bool(to_name_list(self.keys)) != (
            self.mode in _DELTA_MERGE_ACTIONS
        ):
            raise JobDefinitionError(
                "a merge needs either keys or a condition; other modes take neither"
            )

    def changed_folder(self, spark: SparkSession) -> str:
        return FileSystem(spark).qualify(join(self.folder, self.table))

    def merge_statement(self, path: str, source_view: str) -> str:
        target = quote(self.target_alias)
        source = quote(self.source_alias)
        eq_op = "<=>" if self.null_safe else "="
        key_condition = " AND ".join(
            f"{target}.{key} {eq_op} {source}.{key}"
            for key in map(quote, to_name_list(self.keys))
        )
        return (
            f"MERGE INTO delta.{quote(path)} AS {target} USING {quote(source_view)} AS {source} "
            f"ON {self.condition or key_condition}\n{_DELTA_MERGE_ACTIONS[self.mode]}"
        )

    def write(self, df: DataFrame) -> None:
        spark = df.sparkSession
        path = self.changed_folder(spark)
        if self.mode in _WRITE_METHODS:
            df.write.format("delta").mode(self.mode).save(path)
            return
        source_view = f"merge_source_{uuid.uuid4().hex}"
        df.createTempView(source_view)
        try:
            spark.sql(self.merge_statement(path, source_view))
        finally:
            spark.catalog.dropTempView(source_view)
