"""Jobs that apply CDC operators to the staged device changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadstone.billing.model import CHANGE_TIME, DEVICE_KEY, SOURCE_COLUMNS
from loadstone.billing.sandbox import Sandbox, snapshot
from loadstone.functions.columns import exclude_columns
from loadstone.functions.text import normalize_code
from loadstone.mirror import History
from loadstone.operators.compare import change_flags, reconcile
from loadstone.operators.latest import best_per_key, latest_per_key
from loadstone.operators.loads import is_latest_load
from loadstone.operators.sequence import continue_sequence, number_rows
from loadstone.operators.timelines import as_of_join

# Columns tracked by each of the mirror's change flags.
TRACKED_COLUMNS = {
    "upd_cd_status": ["cd_status"],
    "upd_cd_deactiv_date": ["cd_deactiv_date"],
    "action_flg": [
        "cd_activ_date",
        "cd_deactiv_date",
        "port_id",
        "cd_sm_num",
        "cd_status",
    ],
}


def latest_device_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest changes for each device, including ties."""
    return latest_per_key(
        snapshot(spark, data_dir, "device_changes"), DEVICE_KEY, CHANGE_TIME
    )


def number_all_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless row numbers to all changes in device key order, continuing the mirror's sequence."""
    changes = snapshot(spark, data_dir, "device_changes")
    mirror = snapshot(spark, data_dir, "device_mirror")
    return continue_sequence(changes, mirror, "row_num", DEVICE_KEY)


def number_changed_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the distinct devices with staged changes in key order, like a global ``ROW_NUMBER``."""
    devices = (
        snapshot(spark, data_dir, "device_changes")
        .select(*DEVICE_KEY)
        .dropna()
        .distinct()
    )
    return number_rows(devices, "device_no", DEVICE_KEY)


def flag_device_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staged devices as new, changed or unchanged for each set of tracked columns before a merge."""
    return change_flags(
        *_read_latest_staged_and_mirror_rows(spark, data_dir),
        DEVICE_KEY,
        TRACKED_COLUMNS,
    )


def reconcile_with_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices that differ between the staged changes and the mirror, with the mismatched columns."""
    compare_columns = exclude_columns(SOURCE_COLUMNS, DEVICE_KEY)
    return reconcile(
        *_read_latest_staged_and_mirror_rows(spark, data_dir),
        DEVICE_KEY,
        compare_columns,
        sides=("staged", "mirror"),
    )


def maintain_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 device status history from earlier loads, then update it with the latest load."""
    sandbox = Sandbox(spark, data_dir)
    changes = sandbox.snapshot("device_changes").withColumn(
        "cd_status", normalize_code(col("cd_status"))
    )
    in_latest_load = is_latest_load(changes)
    history = History(
        sandbox.mutable_table("status_history"), DEVICE_KEY, CHANGE_TIME, "cd_status"
    )
    history.build(changes.filter(~in_latest_load))
    history.update(changes.filter(in_latest_load), changes)
    return history.table.read()


def device_state_at_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each device's status as of its delete event."""
    version_columns = [*DEVICE_KEY, CHANGE_TIME, "cd_status"]
    mirror = snapshot(spark, data_dir, "device_mirror").select(*version_columns)
    changes = snapshot(spark, data_dir, "device_changes").select(*version_columns)
    deletes = snapshot(spark, data_dir, "device_deletes").select(
        *DEVICE_KEY, "deleted_at"
    )
    return as_of_join(
        deletes, mirror.union(changes), DEVICE_KEY, "deleted_at", CHANGE_TIME
    )


def _read_latest_staged_and_mirror_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    changes = snapshot(spark, data_dir, "device_changes").select(*SOURCE_COLUMNS)
    mirror = snapshot(spark, data_dir, "device_mirror").select(
        "row_num", *SOURCE_COLUMNS
    )
    return best_per_key(changes, DEVICE_KEY, CHANGE_TIME), best_per_key(
        mirror, DEVICE_KEY, "row_num"
    )
