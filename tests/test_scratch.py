"""Tests for scratch storage of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import current_timestamp

from loadstone.errors import LoadstoneError
from loadstone.session import run_concurrently
from loadstone.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tests.support import collect_sorted


def make_stub_session(spark, master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=settings, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scratch_path_uses_configured_shared_directory(spark, tmp_path):
    cluster_session = make_stub_session(
        spark, "yarn", {SHARED_FOLDER_SETTING: str(tmp_path)}
    )
    assert new_scratch_path(cluster_session, "x").startswith(
        f"file://{tmp_path}/loadstone-"
    )


def test_cluster_never_falls_back_to_local_directory(spark):
    with pytest.raises(LoadstoneError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(make_stub_session(spark, "yarn", {}), "x")


def test_materialized_rows_are_stable_across_reads(spark):
    materialized_df = materialize(spark.range(5).withColumn("now", current_timestamp()))
    assert collect_sorted(materialized_df.select("*")) == collect_sorted(
        materialized_df.select("*")
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def create_scratch_file():
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    with scratch_scope(spark):
        outer_file = create_scratch_file()
        with scratch_scope(spark):
            inner_file = create_scratch_file()
        assert (outer_file.exists(), inner_file.exists()) == (True, False)
    assert (outer_file.exists(), create_scratch_file().exists()) == (False, True)


def test_concurrent_calls_inherit_scratch_scope(spark):
    with scratch_scope(spark):
        materialized_dfs = run_concurrently(
            spark, materialize, [(spark.range(size),) for size in (3, 1, 2)]
        )
        assert [df.count() for df in materialized_dfs] == [3, 1, 2]
    assert not any(
        Path(df.inputFiles()[0].removeprefix("file://")).exists()
        for df in materialized_dfs
    )
