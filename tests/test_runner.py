"""Tests for running jobs defined in code."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import lit

from loadstone import (
    CatalogSource,
    CatalogTarget,
    FileSource,
    FileTarget,
    FrameSource,
    Input,
    Job,
    MutableSource,
    MutableTarget,
    Output,
    PythonStep,
    SqlStep,
    Target,
    compute_tables,
    run_job,
)
from loadstone.errors import JobDefinitionError
from loadstone.operators.transforms import derive_column
from loadstone.plans import CACHE_LEVELS, chains
from loadstone.plans.journal import Journal
from loadstone.plans.rollback import build_rollback_job
from tests.support import collect_sorted


@dataclass
class RecordingTarget(Target):
    """A target that records the rows passed to each write."""

    writes: list = field(default_factory=list)

    def write(self, df):
        self.writes.append(collect_sorted(df))


class UnreachableTarget(Target):
    def write(self, df):
        raise ConnectionError


@pytest.fixture(params=["files", "catalog", "mutable"])
def store(request, spark, tmp_path, database):
    """Return a source containing ids 0 to 2 and a target that appends to it."""
    folder = str(tmp_path / "store")
    source, target = {
        "files": (FileSource(folder), FileTarget(folder, mode="append")),
        "catalog": (
            CatalogSource(database, "t"),
            CatalogTarget(database, "t", "append"),
        ),
        "mutable": (MutableSource(folder, "t"), MutableTarget(folder, "t", "append")),
    }[request.param]
    target.write(spark.range(3))
    return source, target


def test_sql_and_python_steps_share_tables_and_can_rebind_names(spark):
    steps = [
        SqlStep("numbers", "SELECT * FROM numbers WHERE id >= :LEAST;"),
        PythonStep(
            "doubled", lambda _, tables: tables["numbers"].selectExpr("id * 2 AS id")
        ),
        PythonStep(
            "total", lambda session, _: session.sql("SELECT sum(id) FROM doubled")
        ),
    ]
    job = Job(
        "mixed",
        [Input("numbers", FrameSource(spark.range(5)))],
        steps,
        parameters={"LEAST": 3},
    )
    assert collect_sorted(compute_tables(spark, job)["total"]) == [(14,)]


def test_run_restores_session_temp_views(spark):
    spark.range(1).createOrReplaceTempView("mine")
    run_job(
        spark,
        Job(
            "views",
            steps=[
                SqlStep("mine", "SELECT 7"),
                SqlStep("the other", "SELECT * FROM mine"),
            ],
        ),
    )
    assert collect_sorted(spark.table("mine")) == [(0,)]
    assert not spark.catalog.tableExists("`the other`")
    spark.catalog.dropTempView("mine")


def test_concurrent_jobs_can_use_same_table_names(spark):
    def run(number):
        steps = [
            SqlStep("t", f"SELECT {number} AS n"),
            *[SqlStep("t", "SELECT * FROM t")] * 5,
        ]
        return compute_tables(spark, Job("threaded", steps=steps))["t"].first().n

    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(run, range(6))) == list(range(6))


def test_run_does_not_unpersist_caller_cached_dataframe(spark):
    cached_df = spark.range(17).cache()
    run_job(
        spark,
        Job(
            "borrow",
            [Input("t", FrameSource(cached_df), cache="DEFAULT")],
            [SqlStep("u", "SELECT * FROM t")],
        ),
    )
    assert cached_df.storageLevel != StorageLevel.NONE
    cached_df.unpersist()


def test_same_run_id_is_written_only_to_outputs_with_run_id_column(spark):
    recorder = RecordingTarget()
    outputs = [
        Output("t", recorder, "added"),
        Output("t", recorder),
        Output("t", recorder, "RUN"),
    ]
    run_id = run_job(
        spark,
        Job(
            "stamps",
            steps=[SqlStep("t", "SELECT 'old' AS run, 1 AS n")],
            outputs=outputs,
        ),
    )
    assert recorder.writes == [[("old", 1, run_id)], [("old", 1)], [(run_id, 1)]]


@pytest.mark.parametrize("cache", [None, "MEMORY_ONLY"])
def test_later_outputs_are_isolated_from_earlier_writes(spark, store, cache):
    (source, target), recorder = store, RecordingTarget()
    job = Job(
        "feedback",
        [Input("stored", source, cache=cache)],
        [
            SqlStep(
                "next", "SELECT (SELECT max(id) FROM stored) + 1 AS id", repeatable=True
            )
        ],
        [Output("next", target), Output("next", recorder), Output("stored", recorder)],
    )
    run_job(spark, job)
    assert recorder.writes == [[(3,)], [(0,), (1,), (2,)]]
    assert source.read(spark).count() == 4


def test_initially_empty_input_is_isolated_from_earlier_writes(spark, database):
    spark.sql(
        f"CREATE TABLE {database}.t (id BIGINT, part INT) USING parquet PARTITIONED BY (part)"
    )
    recorder = RecordingTarget()
    outputs = [
        Output("new", CatalogTarget(database, "t", "append", partition_by="part")),
        Output("stored", recorder),
    ]
    steps = [SqlStep("new", "SELECT 1L AS id, 1 AS part")]
    run_job(
        spark,
        Job(
            "feedback", [Input("stored", CatalogSource(database, "t"))], steps, outputs
        ),
    )
    assert recorder.writes == [[]]


def test_job_can_overwrite_its_own_input(spark, store):
    source, target = store
    transforms = [derive_column("id", "id + 1"), derive_column("id", "id * 2")]
    dfs = chains.transform(chains.extract(spark, [source]), [transforms])
    chains.load(dfs, [replace(target, mode="overwrite")])
    assert collect_sorted(source.read(spark)) == [(2,), (4,), (6,)]


def test_nondeterministic_result_is_consistent_across_targets(spark):
    recorder = RecordingTarget()
    run_job(
        spark,
        Job(
            "now",
            steps=[SqlStep("t", "SELECT now() AS at")],
            outputs=[Output("t", recorder, "run")] * 2,
        ),
    )
    assert recorder.writes[0] == recorder.writes[1]


@pytest.fixture(
    params=["id > (SELECT max(id) FROM {0})", "id NOT IN (SELECT id FROM {0})"]
)
def unloaded_ids(request, spark, tmp_path, database):
    """Return an input for ids 3 and 4 that reads the table in the ``loaded`` directory only through a subquery."""
    spark.range(5).write.saveAsTable(f"{database}.offered")
    spark.range(3).write.saveAsTable(
        f"{database}.loaded", path=str(tmp_path / "loaded")
    )
    unloaded_predicate = request.param.format(f"{database}.loaded")
    return Input(
        "new",
        CatalogSource(
            query=f"SELECT id FROM {database}.offered WHERE {unloaded_predicate}"
        ),
    )


def test_result_with_subquery_on_target_is_consistent_across_targets(
    spark, database, unloaded_ids
):
    recorder = RecordingTarget()
    outputs = [
        Output("new", CatalogTarget(database, "loaded", "append")),
        Output("new", recorder),
    ]
    run_job(spark, Job("incremental", [unloaded_ids], outputs=outputs))
    assert (
        recorder.writes == [[(3,), (4,)]]
        and spark.table(f"{database}.loaded").count() == 5
    )


def test_job_can_overwrite_directory_read_by_subquery(spark, tmp_path, unloaded_ids):
    folder = str(tmp_path / "loaded")
    run_job(
        spark,
        Job(
            "incremental",
            [unloaded_ids],
            outputs=[Output("new", FileTarget(folder, mode="overwrite"))],
        ),
    )
    assert collect_sorted(spark.read.parquet(folder)) == [(3,), (4,)]


@pytest.mark.parametrize("written", [("t", "t"), ("t", "copy"), ("copy", "other_copy")])
@pytest.mark.parametrize("through_view", [False, True])
def test_nondeterministic_source_is_evaluated_once(
    spark, database, written, through_view
):
    spark.sql(f"CREATE VIEW {database}.clock AS SELECT now() AS at")
    source = (
        CatalogSource(database, "clock")
        if through_view
        else CatalogSource(query="SELECT now() AS at")
    )
    recorder = RecordingTarget()
    steps = [SqlStep(name, "SELECT * FROM t") for name in ("copy", "other_copy")]
    run_job(
        spark,
        Job(
            "now",
            [Input("t", source)],
            steps,
            [Output(name, recorder, "run") for name in written],
        ),
    )
    assert recorder.writes[0] == recorder.writes[1]


@pytest.mark.parametrize("level", ["DISK_ONLY_2", "DEFAULT"])
def test_cache_is_held_during_run_and_released_on_failure(spark, level):
    shared_df = spark.range(3).withColumn("level", lit(level))
    observed_levels = []

    def record_storage_level(_, tables):
        observed_levels.append(shared_df.storageLevel)
        return tables["shared"]

    steps = [
        PythonStep("shared", lambda *_: shared_df, cache=level),
        SqlStep("shared", "SELECT id FROM shared"),
        PythonStep("t", record_storage_level),
    ]
    with pytest.raises(ConnectionError):
        run_job(
            spark,
            Job("cached", steps=steps, outputs=[Output("t", UnreachableTarget())]),
        )
    assert (observed_levels, shared_df.storageLevel) == (
        [CACHE_LEVELS[level]],
        StorageLevel.NONE,
    )


def make_restartable_job(source, *targets):
    step = SqlStep("next", "SELECT max(id) + 1 AS id FROM stored")
    return Job(
        "restartable",
        [Input("stored", source)],
        [step],
        [Output("next", target) for target in targets],
    )


def test_restart_writes_only_pending_outputs(spark, tmp_path, store):
    (source, target), recorder, journal_dir = (
        store,
        RecordingTarget(),
        str(tmp_path / "runs"),
    )
    with pytest.raises(ConnectionError):
        run_job(
            spark,
            make_restartable_job(source, target, UnreachableTarget()),
            "1",
            journal_dir,
        )
    for run_id in ("1", "1", "2"):
        run_job(
            spark, make_restartable_job(source, target, recorder), run_id, journal_dir
        )
    assert recorder.writes == [[(3,)], [(4,)]]
    assert collect_sorted(source.read(spark)) == [(n,) for n in range(5)]


def test_mutable_table_write_is_idempotent_without_journal_entry(
    spark, tmp_path, monkeypatch
):
    source = MutableSource(str(tmp_path), "t")
    target = MutableTarget(str(tmp_path), "t", "append")
    target.write(spark.range(1))
    monkeypatch.setattr(Journal, "mark_written", lambda *_: None)
    for _ in range(2):
        run_job(
            spark, make_restartable_job(source, target), "1", str(tmp_path / "runs")
        )
    assert collect_sorted(source.read(spark)) == [(0,), (1,)]


def test_rollback_archives_rows_before_deleting(spark, tmp_path):
    source = MutableSource(str(tmp_path), "t")
    archive_dir = str(tmp_path / "archive")
    df = spark.createDataFrame(
        [(1, "good"), (1, "bad"), (1, "bad"), (2, None)], "n INT, run STRING"
    )
    MutableTarget(source.folder, source.table, "append").write(df)
    run_job(spark, build_rollback_job(source, "run", "bad", archive_dir))
    with pytest.raises(Exception, match="already exists"):
        run_job(spark, build_rollback_job(source, "run", "good", archive_dir))
    assert collect_sorted(source.read(spark)) == [(1, "good"), (2, None)]
    assert collect_sorted(spark.read.parquet(archive_dir)) == [(1, "bad")] * 2


@pytest.mark.parametrize(
    "attempt",
    [
        lambda spark: SqlStep("t", "SELECT 1", cache="SOMEWHERE"),
        lambda spark: Job("j", outputs=[Output("undefined", RecordingTarget())]),
        lambda spark: Job(
            "j", steps=[SqlStep("t", "SELECT 1"), SqlStep("T", "SELECT 2")]
        ),
        lambda spark: run_job(
            spark, Job("j", steps=[PythonStep("t", lambda *_: None)])
        ),
        lambda spark: chains.transform([spark.range(1)], []),
        lambda spark: chains.load([], [RecordingTarget()]),
    ],
)
def test_rejects_invalid_job_definitions(spark, attempt):
    with pytest.raises(JobDefinitionError):
        attempt(spark)
