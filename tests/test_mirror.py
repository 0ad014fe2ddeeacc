"""Tests for the mirror job and history tables."""

import pytest

from loadstone import DeltaSource, MutableTable, run_job
from loadstone.errors import AmbiguousMergeError, SchemaMismatchError
from loadstone.mirror import History, Mirror, refresh_job, undo_job, undoable
from tests.support import collect_sorted

INITIAL_ROWS = [(5, 1, 10, "old", "I", "run0"), (7, 2, 10, "old", "I", "run0")]


@pytest.fixture
def stored(spark, tmp_path):
    table = MutableTable(spark, str(tmp_path), "things")
    table.append(
        spark.createDataFrame(
            INITIAL_ROWS,
            "ROW_NUM BIGINT, k INT, t INT, v STRING, flag STRING, FILE_ID STRING",
        )
    )
    return table


@pytest.fixture
def refresh(spark, tmp_path, database, stored):
    def run_refresh(
        changes, run_id, schema="k INT, t INT, v STRING, file_id STRING", **options
    ):
        spark.createDataFrame(changes, schema).write.saveAsTable(
            f"{database}.staged", mode="overwrite"
        )
        mirror = Mirror(str(tmp_path), "things", "k", "t", flags="flag")
        run_job(
            spark, refresh_job(mirror, database, "staged", database, **options), run_id
        )
        return sorted(stored.read().collect())

    return run_refresh


def test_upserted_rows_are_renumbered_and_copied_to_batch_table(
    spark, database, refresh
):
    batch = [(8, 2, 3, "late", "I", "run1"), (9, 3, None, "new", "I", "run1")]
    assert refresh(
        [(3, None, "new", "s"), (2, 3, "late", "s"), (2, 1, "older", "s")], "run1"
    ) == [INITIAL_ROWS[0], *batch]
    assert collect_sorted(spark.table(f"{database}.things_batch")) == batch


def test_refresh_with_newer_only_is_idempotent(refresh):
    changes = [(1, 11, "newer", "s"), (2, 10, "resent", "s")]
    expected = [INITIAL_ROWS[1], (8, 1, 11, "newer", "I", "run1")]
    assert refresh(changes, "run1", newer_only=True) == expected
    assert refresh(changes, "run2", newer_only=True) == expected


def test_tied_changes_with_keep_ties_fail_before_any_write(
    spark, database, stored, refresh
):
    with pytest.raises(AmbiguousMergeError):
        refresh([(1, 11, "a", "s"), (1, 11, "b", "s")], "run1", keep_ties=True)
    assert collect_sorted(stored.read()) == INITIAL_ROWS
    assert not spark.catalog.tableExists(f"{database}.things_batch")


def test_rejects_feed_missing_mirrored_column(refresh):
    with pytest.raises(SchemaMismatchError, match="v"):
        refresh([(1, 11)], "run1", schema="k INT, t INT")


def test_undo_preserves_rows_from_later_refresh(spark, tmp_path, database, stored):
    duplicate_key_row = (6, 1, 9, "older", "I", "run0")
    same_run_row = (4, 5, 1, "untouched", "I", "run1")
    stored.append(
        spark.createDataFrame([duplicate_key_row, same_run_row], stored.read().schema)
    )
    mirror = Mirror(str(tmp_path), "things", "k", "t", flags="flag")
    for run_id, keys in (("run1", [1, 2, 3, 4]), ("run2", [2, 4])):
        changes_df = spark.createDataFrame(
            [(key, 1, "new") for key in keys], "k INT, t INT, v STRING"
        )
        changes_df.write.saveAsTable(f"{database}.staged", mode="overwrite")
        run_job(
            spark, undoable(refresh_job(mirror, database, "staged"), mirror), run_id
        )
    expected = [
        same_run_row,
        INITIAL_ROWS[0],
        duplicate_key_row,
        (12, 2, 1, "new", "I", "run2"),
        (13, 4, 1, "new", "I", "run2"),
    ]
    for _ in range(2):
        run_job(spark, undo_job(mirror, "run1"))
        assert sorted(stored.read().collect()) == expected


def test_delta_mirror_refresh_uses_single_merge_statement():
    job = refresh_job(
        Mirror("/lake", "things", "a, b", "t", kind="delta"), "staging", "changes"
    )
    assert job.inputs[0].source == DeltaSource("/lake", "things")
    assert " ".join(
        job.outputs[0].target.merge_statement("/lake/things", "batch").split()
    ) == (
        "MERGE INTO delta.`/lake/things` AS `target` USING `batch` AS `source` "
        "ON `target`.`a` = `source`.`a` AND `target`.`b` = `source`.`b` "
        "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
    )


def test_late_changes_split_and_remove_periods(spark, tmp_path):
    changes = [(1, 1, "A"), (1, 5, "A"), (2, 1, "S"), (2, 5, "A"), (3, 1, "A")]
    initial_df = spark.createDataFrame(changes, "k INT, t INT, v STRING")
    late_df = spark.createDataFrame(
        [(1, 3, "S"), (2, 5, "S"), (3, None, "D")], initial_df.schema
    )
    history = History(MutableTable(spark, str(tmp_path), "history"), "k", "t", "v")
    history.build(initial_df)
    history.update(late_df, initial_df.union(late_df))
    assert collect_sorted(history.table.read()) == [
        (1, 1, "A", 1, 3),
        (1, 2, "S", 3, 5),
        (1, 3, "A", 5, None),
        (2, 1, "S", 1, None),
        (3, 1, "A", 1, None),
    ]
