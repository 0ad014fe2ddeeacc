"""Jobs that apply the staged device changes to the mirror."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadstone.billing.model import (
    CHANGE_TIME,
    DEVICE_KEY,
    FIRST_RUN,
    MIRROR_FLAGS,
    RUN_ID_COLUMN,
    SECOND_RUN,
)
from loadstone.billing.sandbox import Sandbox
from loadstone.errors import MissingInputError
from loadstone.functions.run_ids import format_run_id
from loadstone.mirror import Mirror, backfill_mirror, refresh_job, undo_job, undoable
from loadstone.operators.transforms import union_with_labels
from loadstone.plans import Job, packaged_job, run_job
from loadstone.sources import CatalogSource, MutableSource

DEVICE_MIRROR_COLUMNS = """
    row_num BIGINT, co_id BIGINT, cd_seqno BIGINT, cd_activ_date DATE, cd_deactiv_date DATE, port_id BIGINT,
    cd_sm_num STRING, cd_status STRING, upd_cd_status STRING, upd_cd_deactiv_date STRING,
    upd_timestamp TIMESTAMP_NTZ, cd_userlastmod STRING, action_flg STRING, file_id STRING
"""
EVENT_MIRROR_COLUMNS = """
    row_num BIGINT, user_id BIGINT, event_type STRING, ts TIMESTAMP_NTZ, event_id BIGINT, value DOUBLE,
    props STRING, file_id STRING
"""


def device_mirror(target: MutableSource) -> Mirror:
    return Mirror(target.folder, target.table, DEVICE_KEY, CHANGE_TIME, MIRROR_FLAGS)


def refresh_device_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each device's latest change with a sequence number and run ID, and return the mirror."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.mutable_copy("device_mirror")
    _run_refresh(sandbox, target)
    return target.read(spark)


def copy_refreshed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mirror and return the batch copy, which has the same sequence numbers as the mirror."""
    sandbox = Sandbox(spark, data_dir)
    return _run_refresh(sandbox, sandbox.mutable_copy("device_mirror")).read(spark)


def load_empty_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mirror's initial load, keeping every row that ties for its device's latest timestamp."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.empty_mutable_table(
        "device_mirror", StructType.fromDDL(DEVICE_MIRROR_COLUMNS)
    )
    _run_refresh(sandbox, target, keep_ties=True)
    return target.read(spark)


def refresh_with_newer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mirror without letting a late-arriving or redelivered change overwrite a newer row."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.mutable_copy("device_mirror")
    _run_refresh(sandbox, target, newer_only=True)
    return target.read(spark)


def restart_stopped_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure and restart, and return both output tables, which match an uninterrupted run.

    The run upserts the mirror and then fails because the database for the batch copy is missing. Once
    that database exists, rerunning with the same run ID writes only the batch copy.
    """
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.mutable_copy("device_mirror")
    restart_folder = sandbox.path("runs")
    job, batch_copy = _build_refresh_job(sandbox, target)
    try:
        run_job(spark, job, SECOND_RUN, restart_folder)
    except MissingInputError:
        sandbox.create_database("copies")
        run_job(spark, job, SECOND_RUN, restart_folder)
    combined = union_with_labels(
        "stored_in", {"mirror": target.read(spark), "copy": batch_copy.read(spark)}
    )
    return combined.select(
        "stored_in", "row_num", *DEVICE_KEY, "cd_status", CHANGE_TIME, RUN_ID_COLUMN
    )


def replay_missed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the mirror with one run per staged load, using each load date's nightly run ID."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.mutable_copy("device_mirror")
    changes = sandbox.catalog_copy("device_changes")
    backfill_mirror(
        spark,
        device_mirror(target),
        changes.database,
        changes.table,
        run_id_for=_nightly_run_id,
    )
    return target.read(spark)


def undo_earlier_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mirror from the earlier loads and then from the latest, and roll back only the first refresh."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.mutable_copy("device_mirror")
    changes = sandbox.catalog_copy("device_changes")
    mirror = device_mirror(target)
    for run_id, comparison in ((FIRST_RUN, "<"), (SECOND_RUN, "=")):
        change_filter = f"load_date {comparison} (SELECT max(load_date) FROM staged)"
        refresh = refresh_job(
            mirror, changes.database, changes.table, change_filter=change_filter
        )
        run_job(spark, undoable(refresh, mirror), run_id)
    run_job(spark, undo_job(mirror, FIRST_RUN))
    return target.read(spark)


def apply_changes_and_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply changes and then deletes in one job, keeping devices updated after their delete timestamp."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.mutable_copy("device_mirror")
    changes = sandbox.catalog_copy("device_changes")
    sandbox.catalog_copy("device_deletes")
    parameters = {"MIRROR_FOLDER": target.folder, "STAGING_DB": changes.database}
    run_job(
        spark,
        packaged_job(__package__, "apply_changes_and_deletes.json", parameters),
        SECOND_RUN,
    )
    return target.read(spark)


def mirror_user_events(
    spark: SparkSession, data_dir: str, cutover: date = date(2024, 1, 4)
) -> DataFrame:
    """Mirror the events table with the same job: load events before ``cutover``, then refresh with the rest."""
    sandbox = Sandbox(spark, data_dir)
    events = sandbox.catalog_copy("events")
    target = sandbox.empty_mutable_table(
        "event_mirror", StructType.fromDDL(EVENT_MIRROR_COLUMNS)
    )
    mirror = Mirror(
        target.folder, target.table, keys=["user_id", "event_type"], change_time="ts"
    )
    before_cutover = f"ts < TIMESTAMP_NTZ '{cutover}'"
    for run_id, change_filter in (
        (FIRST_RUN, before_cutover),
        (SECOND_RUN, f"ts IS NULL OR NOT {before_cutover}"),
    ):
        run_job(
            spark,
            refresh_job(
                mirror, events.database, events.table, change_filter=change_filter
            ),
            run_id,
        )
    return target.read(spark)


def _build_refresh_job(
    sandbox: Sandbox, target: MutableSource, **options: bool
) -> tuple[Job, CatalogSource]:
    """Return the job that applies all staged device changes, and a source for reading its batch copy."""
    changes = sandbox.catalog_copy("device_changes")
    mirror = device_mirror(target)
    batch_copy = CatalogSource(sandbox.database_name("copies"), mirror.batch_table)
    return (
        refresh_job(
            mirror, changes.database, changes.table, batch_copy.database, **options
        ),
        batch_copy,
    )


def _run_refresh(
    sandbox: Sandbox, target: MutableSource, **options: bool
) -> CatalogSource:
    job, batch_copy = _build_refresh_job(sandbox, target, **options)
    sandbox.create_database("copies")
    run_job(sandbox.spark, job, SECOND_RUN)
    return batch_copy


def _nightly_run_id(load_date: date) -> str:
    return format_run_id(datetime.combine(load_date, time(3)), process_id=4712)
