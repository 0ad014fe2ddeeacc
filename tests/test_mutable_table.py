"""Tests for MutableTable, a persisted table that supports merges."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from loadstone.errors import (
    AmbiguousMergeError,
    ConcurrentWriteError,
    MissingInputError,
    SchemaMismatchError,
    TargetExistsError,
)
from loadstone.operators.matching import PredicateMatch, KeyMatch
from loadstone.storage.filesystem import FileSystem
from loadstone.storage.mutable_table import MutableTable
from tests.support import collect_sorted

ON_K = KeyMatch("k")
INITIAL_ROWS = [(1, "a"), (2, "b")]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "k BIGINT, v STRING").coalesce(
        1
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    table = MutableTable(spark, str(tmp_path / "odd [name] 100%"), "t")
    table.append(rows(*INITIAL_ROWS))
    return table


def test_upsert_updates_inserts_and_preserves_unmatched_rows(table, rows):
    table.append(rows((2, "c"), (None, "n")))
    table.upsert(rows((2, "x"), (3, "y"), (3, "z"), (None, "m")), ON_K)
    assert collect_sorted(table.read()) == [
        (1, "a"),
        (2, "x"),
        (2, "x"),
        (3, "y"),
        (3, "z"),
        (None, "m"),
        (None, "n"),
    ]


def test_ambiguous_upsert_fails_and_reports_conflicts(table, rows):
    with pytest.raises(AmbiguousMergeError) as exc_info:
        table.upsert(rows((1, "x"), (1, "x"), (1, "y"), (2, "z")), ON_K)
    assert collect_sorted(exc_info.value.conflicts()) == [(1, 3, 2, 1)]
    assert collect_sorted(table.read()) == INITIAL_ROWS


def test_delete_allows_duplicate_source_keys_and_can_empty_table(table, rows):
    table.delete(rows((2, "x"), (2, "y"), (7, "z")).select("k"), ON_K)
    assert collect_sorted(table.read()) == [(1, "a")]
    table.delete(table.read(), ON_K)
    assert collect_sorted(table.read()) == []


def test_replace_overwrites_all_rows_for_matching_keys(table, rows):
    table.replace(rows((2, "x"), (2, "y")), ON_K)
    assert collect_sorted(table.read()) == [(1, "a"), (2, "x"), (2, "y")]


def test_merge_resolves_columns_by_name_and_can_match_on_extra_columns(spark, table):
    table.upsert(
        spark.sql("SELECT 'x' AS V, 1 AS old_key, 5 AS K"),
        PredicateMatch("target.k = source.old_key"),
    )
    assert table.read().dtypes == [("k", "bigint"), ("v", "string")]
    assert collect_sorted(table.read()) == [(2, "b"), (5, "x")]


def test_merge_rewrites_only_files_with_matches(table, rows):
    original_files = set(table.read().inputFiles())
    table.append(rows((3, "c")).union(rows((4, "d"))).repartitionByRange(2, "k"))
    table.upsert(rows((3, "x")), ON_K)
    assert collect_sorted(table.read()) == [*INITIAL_ROWS, (3, "x"), (4, "d")]
    assert original_files < set(table.read().inputFiles())
    assert len(table.superseded_files()) == 1


def test_rejects_writes_with_mismatched_schema(spark, table, rows):
    with pytest.raises(SchemaMismatchError, match="extra"):
        table.append(rows((3, "c")).withColumn("extra", lit(1)))
    with pytest.raises(SchemaMismatchError):
        table.overwrite(spark.sql("SELECT 'three' AS k, 'c' AS v"))
    with pytest.raises(SchemaMismatchError, match="lacks"):
        table.upsert(rows((1, "x")).select("k"), ON_K)
    assert collect_sorted(table.read()) == INITIAL_ROWS


def test_append_fills_missing_columns_with_null(spark, table):
    table.append(spark.sql("SELECT 3 AS k"))
    assert collect_sorted(table.read()) == [*INITIAL_ROWS, (3, None)]


def test_read_returns_snapshot_isolated_from_later_writes(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter("k = 1"))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        INITIAL_ROWS,
        [(1, "a")],
    )


def test_failed_write_preserves_existing_rows(table):
    with pytest.raises(Exception, match="broken"):
        table.overwrite(
            table.read().withColumn(
                "v", when(col("k") == 2, raise_error("broken")).otherwise("x")
            )
        )
    assert collect_sorted(table.read()) == INITIAL_ROWS


def test_write_fails_if_concurrent_writer_commits_first(
    spark, table, rows, monkeypatch
):
    other_writer = MutableTable(spark, *table.path.rsplit("/", 1))
    original_store = table._store

    def store_after_concurrent_append(df):
        other_writer.append(rows((3, "rival")))
        return original_store(df)

    monkeypatch.setattr(table, "_store", store_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.append(rows((4, "slow")))
    assert collect_sorted(table.read()) == [*INITIAL_ROWS, (3, "rival")]


@pytest.mark.parametrize(
    "merge", [MutableTable.upsert, MutableTable.replace, MutableTable.delete]
)
def test_merge_requires_existing_table(spark, tmp_path, rows, merge):
    with pytest.raises(MissingInputError):
        merge(MutableTable(spark, str(tmp_path), "absent"), rows((1, "a")), ON_K)


def test_external_files_are_never_modified(spark, tmp_path, rows):
    external_dir = tmp_path / "original"
    rows(*INITIAL_ROWS).write.parquet(str(external_dir))
    original_contents = {path: path.read_bytes() for path in external_dir.iterdir()}
    table = MutableTable(spark, str(tmp_path), "adopted")
    table.create(rows().schema, [str(external_dir)])
    table.upsert(rows((1, "x")), ON_K)
    assert collect_sorted(table.read()) == [(1, "x"), (2, "b")]
    assert {
        path: path.read_bytes() for path in external_dir.iterdir()
    } == original_contents
    assert table.superseded_files() == []
    with pytest.raises(TargetExistsError):
        table.create(rows().schema)


def test_create_rejects_partitioned_external_directory(spark, tmp_path, rows):
    rows(*INITIAL_ROWS).write.partitionBy("k").parquet(str(tmp_path / "by_k"))
    with pytest.raises(SchemaMismatchError):
        MutableTable(spark, str(tmp_path), "adopted").create(
            rows().schema, [str(tmp_path / "by_k")]
        )


def test_copied_directory_is_independent_table(spark, tmp_path, table):
    shutil.copytree(Path(table.path.removeprefix("file://")), tmp_path / "duplicate")
    copied_df = MutableTable(spark, str(tmp_path), "duplicate").read()
    assert collect_sorted(copied_df) == INITIAL_ROWS
    assert all("/duplicate/" in uri for uri in copied_df.inputFiles())


@pytest.mark.parametrize("n_versions", [2, 3, 8, 10_000])
def test_latest_version_lookup_uses_few_filesystem_calls(
    table, monkeypatch, n_versions
):
    versions_dir = Path(table.path.removeprefix("file://"), "_versions")
    first_version_json = (versions_dir / f"{1:012d}.json").read_text()
    (versions_dir / f"{n_versions:012d}.json").write_text(
        first_version_json.replace('"receipts": {}', '"receipts": {"w": "1"}')
    )
    for version in range(2, n_versions):
        (versions_dir / f"{version:012d}.json").touch()
    calls, original_locate = [], FileSystem._locate
    monkeypatch.setattr(
        FileSystem,
        "_locate",
        lambda fs, path: calls.append(path) or original_locate(fs, path),
    )
    assert table.has_receipt(("w", "1"))
    assert len(calls) <= 30 and not any("*" in path for path in calls)


def test_compaction_preserves_rows_and_reduces_file_count(table, rows):
    for key in (9, None, 5, 1):
        table.append(rows((key, "x")))
    original_rows = collect_sorted(table.read())
    table.compact("k", rows_per_file=3)
    assert collect_sorted(table.read()) == original_rows
    assert (len(table.read().inputFiles()), len(table.superseded_files())) == (2, 5)


def test_failed_compaction_preserves_existing_files(table, monkeypatch):
    original_files = table.read().inputFiles()
    monkeypatch.setattr(table, "_publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.compact("k", rows_per_file=1)
    assert (collect_sorted(table.read()), table.read().inputFiles()) == (
        INITIAL_ROWS,
        original_files,
    )


def test_empty_table_can_be_compacted(table, rows):
    table.overwrite(rows())
    for _ in range(2):
        table.compact("k", rows_per_file=10)
    assert collect_sorted(table.read()) == []
