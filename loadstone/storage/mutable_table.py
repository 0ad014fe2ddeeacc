"""A path-based, copy-on-write Parquet table that supports appends, overwrites and merges.

Data files are never modified or deleted. Each write adds files under ``data/`` and then commits a
small numbered metadata file under ``_versions/`` that lists the active files. As a result, a failed
write leaves the previous version readable, a DataFrame keeps its snapshot even if the same job
modifies the table, and a merge rewrites only the files that contain matched rows.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from loadstone.errors import (
    AmbiguousMergeError,
    ConcurrentWriteError,
    MissingInputError,
    SchemaMismatchError,
    TargetExistsError,
)
from loadstone.functions.columns import Names, column, to_name_list, quote
from loadstone.operators import merge
from loadstone.operators.conform import conform_to_schema
from loadstone.operators.matching import (
    MATCH_COUNT_COLUMN,
    PositionalMatch,
    MergeCondition,
)
from loadstone.operators.positions import (
    FILE_HASH_COLUMN,
    ROW_INDEX_COLUMN,
    ScannedFiles,
    with_positions,
)
from loadstone.storage.filesystem import FileSystem, escape_glob, join, path_of_uri
from loadstone.storage.scratch import materialize

_PLACE = "_stored_in_place"

Receipt = tuple[str, str]
"""An idempotency token of the form (writer name, write ID). It is committed with the data, so an
interrupted writer can check whether its last write succeeded."""


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot. ``parts`` are paths of whole folders or individual files."""

    number: int
    schema: StructType
    parts: Sequence[str] = ()
    receipts: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class _AffectedFiles:
    """All rows of the files that a merge must rewrite, plus the paths it leaves unchanged."""

    rows: DataFrame
    untouched: Sequence[str]
    match: MergeCondition
    is_ambiguous: bool


class MutableTable:
    """A versioned table at ``folder/name`` that supports concurrent readers and a single writer.

    Merges evaluate their source more than once, so materialize it first (see ``materialize``). The job
    runner does this automatically. ``max_file_rows`` caps the rows in each file this instance writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        max_file_rows: int | None = None,
    ):
        self._max_file_rows = max_file_rows
        self._spark = spark
        self._files = FileSystem(spark)
        self.path = self._files.qualify(join(folder, name))

    def exists(self) -> bool:
        return self._latest() is not None

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        current = self._current()
        return self._scan(current.schema, current.parts)

    def has_receipt(self, receipt: Receipt) -> bool:
        writer, write_id = receipt
        latest = self._latest()
        return latest is not None and latest.receipts.get(writer) == write_id

    def superseded_files(self) -> list[str]:
        """List files under ``data/`` that are not in the current version, for retention. Call only between writes."""
        active_files = set(self._files_of(self._current()))
        return [
            path
            for path in self._files.glob(self.path, "data/*/*.parquet")
            if path not in active_files
        ]

    def create(self, schema: StructType, parquet_paths: Sequence[str] = ()) -> None:
        """Create the table, optionally registering existing Parquet data without copying it."""
        if self.exists():
            raise TargetExistsError(f"{self.path} already exists")
        if any(self._files.glob(path, "*=*") for path in parquet_paths):
            raise SchemaMismatchError(
                "the files of a partitioned folder lack some columns; append its rows instead"
            )
        self._publish(
            TableVersion(0, schema.toNullable()),
            [self._files.qualify(path) for path in parquet_paths],
        )

    def append(self, df: DataFrame, receipt: Receipt | None = None) -> None:
        """Append rows, creating the table if needed. Input with unknown columns is rejected."""
        base = self._latest() or TableVersion(0, df.schema.toNullable())
        self._publish(
            base,
            [*base.parts, self._store(conform_to_schema(df, base.schema))],
            receipt,
        )

    def overwrite(self, df: DataFrame, receipt: Receipt | None = None) -> None:
        """Replace all rows, preserving the schema. ``df`` may be derived from the table itself."""
        base = self._latest() or TableVersion(0, df.schema.toNullable())
        self._publish(base, [self._store(conform_to_schema(df, base.schema))], receipt)

    def upsert(
        self,
        source_df: DataFrame,
        condition: MergeCondition,
        receipt: Receipt | None = None,
    ) -> None:
        """Replace each matched row with its source row, and insert the unmatched source rows."""
        base = self._current()
        source_df = merge.align_source_schema(source_df, base.schema)
        plan = self._find(base, source_df, condition)
        if plan.is_ambiguous:
            get_conflicts = partial(merge.conflicts, plan.rows, source_df, condition)
            raise AmbiguousMergeError(
                f"several source rows match one row of {self.path}", get_conflicts
            )
        self._publish(
            base,
            [
                *plan.untouched,
                self._store(merge.upsert(plan.rows, source_df, plan.match)),
            ],
            receipt,
        )

    def replace(
        self,
        source_df: DataFrame,
        condition: MergeCondition,
        receipt: Receipt | None = None,
    ) -> None:
        """Delete the matched rows and insert all source rows in a single commit."""
        base = self._current()
        source_df = merge.align_source_schema(source_df, base.schema)
        plan = self._find(base, source_df, condition)
        self._publish(
            base,
            [
                *plan.untouched,
                self._store(merge.replace(plan.rows, source_df, plan.match)),
            ],
            receipt,
        )

    def delete(
        self,
        source_df: DataFrame,
        condition: MergeCondition,
        receipt: Receipt | None = None,
    ) -> None:
        """Delete every row that matches at least one source row."""
        base = self._current()
        plan = self._find(base, source_df, condition)
        if set(plan.untouched) != set(base.parts):
            self._publish(
                base,
                [
                    *plan.untouched,
                    self._store(merge.delete(plan.rows, source_df, plan.match)),
                ],
                receipt,
            )

    def compact(self, keys: Names, rows_per_file: int) -> None:
        """Compact the table into key-sorted files of about ``rows_per_file`` rows, and at most twice that.

        File names sort in key order, nulls first. This clustering lets later merges on a narrow key range
        rewrite few files. Rows with the same key may span several files.
        """
        base = self._current()
        sort_cols = list(map(column, to_name_list(keys)))
        df = self._scan(base.schema, base.parts)
        n_files = -(-df.count() // rows_per_file)
        # Salt the range key with a hash of each row's position, so even exact duplicates spread across partitions.
        salted_df = df.withColumn(
            _PLACE, xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        sorted_df = (
            salted_df.repartitionByRange(max(n_files, 1), *sort_cols, _PLACE)
            .drop(_PLACE)
            .sortWithinPartitions(*sort_cols)
        )
        self._publish(
            base,
            (
                [self._store(sorted_df, max_file_rows=2 * rows_per_file)]
                if n_files
                else []
            ),
        )

    def _find(
        self, base: TableVersion, source_df: DataFrame, condition: MergeCondition
    ) -> _AffectedFiles:
        """Find the matched rows and their files, reading and shuffling only the merge condition's columns."""
        target_df = self._scan(base.schema, base.parts)
        if not base.parts:
            return _AffectedFiles(target_df, [], condition, is_ambiguous=False)
        files = ScannedFiles(target_df)
        condition = condition.evaluated(target_df, source_df)
        match_cols = map(
            quote, condition.sources_per_target(target_df, source_df).columns
        )
        matched_df = materialize(
            merge.get_matched_rows(
                with_positions(target_df), source_df, condition
            ).select(*match_cols, FILE_HASH_COLUMN, ROW_INDEX_COLUMN)
        )
        ambiguous_by_file = dict(
            matched_df.groupBy(FILE_HASH_COLUMN)
            .agg(F.max(MATCH_COUNT_COLUMN) > 1)
            .collect()
        )
        affected, untouched = self._divide(
            base,
            {path_of_uri(files.uris[file_hash]) for file_hash in ambiguous_by_file},
        )
        if affected:
            condition = PositionalMatch(condition, matched_df, files)
        return _AffectedFiles(
            self._scan(base.schema, affected),
            untouched,
            condition,
            any(ambiguous_by_file.values()),
        )

    def _divide(
        self, base: TableVersion, affected_files: set[str]
    ) -> tuple[list[str], list[str]]:
        """Split the table into affected and untouched paths. Unsplit folders keep one path, which lists faster."""
        parts = set(base.parts)
        files_by_part = defaultdict(set)
        for path in self._files_of(base):
            folder = path.rpartition("/")[0]
            files_by_part[folder if folder in parts else path].add(path)
        if affected_files.difference(*files_by_part.values()):
            raise ConcurrentWriteError(
                f"files of {self.path} disappeared during the merge"
            )
        affected, untouched = [], []
        for part, part_files in files_by_part.items():
            for paths, subset in (
                (affected, part_files & affected_files),
                (untouched, part_files - affected_files),
            ):
                paths.extend([part] if subset == part_files else sorted(subset))
        return affected, untouched

    def _scan(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        df = self._spark.read.schema(schema).parquet(*map(escape_glob, parts))
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return df if parts else df.limit(0)

    def _files_of(self, version: TableVersion) -> list[str]:
        return sorted(
            map(path_of_uri, self._scan(version.schema, version.parts).inputFiles())
        )

    def _store(self, df: DataFrame, max_file_rows: int | None = None) -> str:
        folder = join(self.path, "data", uuid.uuid4().hex)
        row_limit = max_file_rows or self._max_file_rows
        (
            df.write.option("maxRecordsPerFile", row_limit) if row_limit else df.write
        ).parquet(folder)
        return folder

    def _latest(self) -> TableVersion | None:
        version_number = self._latest_number()
        if not version_number:
            return None
        metadata = json.loads(self._files.read_text(self._version_file(version_number)))
        parts = [
            part if "://" in part else join(self.path, part)
            for part in metadata["parts"]
        ]
        return TableVersion(
            metadata["number"],
            StructType.fromJson(metadata["schema"]),
            parts,
            metadata["receipts"],
        )

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, avoiding a folder listing. Versions are contiguous from 1."""

        def is_missing(version_number: int) -> bool:
            return not self._files.exists(self._version_file(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _version_file(self, version_number: int) -> str:
        return join(self.path, "_versions", f"{version_number:012d}.json")

    def _current(self) -> TableVersion:
        latest = self._latest()
        if latest is None:
            raise MissingInputError(f"there is no mutable table at {self.path}")
        return latest

    def _publish(
        self, base: TableVersion, parts: Sequence[str], receipt: Receipt | None = None
    ) -> None:
        version_number = base.number + 1
        metadata = {
            "number": version_number,
            "schema": base.schema.jsonValue(),
            "parts": [part.removeprefix(self.path + "/") for part in parts],
            "receipts": {**base.receipts, **dict([receipt] if receipt else [])},
        }
        try:
            self._files.create_text(
                self._version_file(version_number), json.dumps(metadata)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another writer"
            ) from error
