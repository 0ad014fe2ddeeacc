"""Jobs that modify a stored table in place."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length
from pyspark.sql.types import StructType

from loadstone.billing.mirrors.jobs import device_mirror
from loadstone.billing.model import (
    BUSINESS_DAY,
    DEVICE_KEY,
    FIRST_RUN,
    RUN_ID_COLUMN,
    SECOND_RUN,
)
from loadstone.billing.sandbox import Sandbox, snapshot_source
from loadstone.errors import AmbiguousMergeError
from loadstone.mirror import refresh_job
from loadstone.operators.latest import best_per_key
from loadstone.operators.loads import list_load_dates
from loadstone.operators.matching import OverlapMatch
from loadstone.operators.merge import mark_ambiguous
from loadstone.operators.sequence import number_rows
from loadstone.operators.transforms import union_with_labels
from loadstone.plans import (
    Input,
    Job,
    OperatorStep,
    Output,
    SqlStep,
    packaged_job,
    run_job,
)
from loadstone.plans.rollback import build_rollback_job
from loadstone.sources import FileSource, FrameSource, MutableSource
from loadstone.storage.scratch import materialize
from loadstone.targets import FileTarget, MutableTarget

USER_TOTALS_COLUMNS = """
    cd_userlastmod STRING, cd_status STRING, n_changes BIGINT, n_loads BIGINT, last_change TIMESTAMP_NTZ, last_load DATE
"""
CONFLICT_COLUMNS = "co_id BIGINT, cd_seqno BIGINT, n_source_rows BIGINT, n_versions BIGINT, n_mirror_rows BIGINT"


def append_by_load(
    changes: DataFrame, table: MutableSource, max_file_rows: int | None = None
) -> None:
    """Append the changes to ``table`` with one run per load, in date order. The first run creates the table."""
    loads = [
        changes.filter(col("load_date") == load_date)
        for load_date in list_load_dates(changes)
    ]
    output = Output(
        "one_load",
        MutableTarget(table.folder, table.table, "append", max_file_rows=max_file_rows),
    )
    for load_df in loads or [changes]:
        run_job(
            changes.sparkSession,
            Job(
                "append_load",
                [Input("one_load", FrameSource(load_df))],
                outputs=[output],
            ),
        )


def drop_repeated_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the mirror in place, overwriting it with the most recently loaded row of each device."""
    mirror = Sandbox(spark, data_dir).mutable_copy("device_mirror")
    job = Job(
        "drop_repeated_devices",
        inputs=[Input("mirror", mirror)],
        steps=[
            OperatorStep(
                "last_rows",
                best_per_key,
                ["mirror"],
                {"keys": DEVICE_KEY, "change_time": "row_num"},
            )
        ],
        outputs=[
            Output("last_rows", MutableTarget(mirror.folder, mirror.table, "overwrite"))
        ],
    )
    run_job(spark, job)
    return mirror.read(spark)


def upsert_contract_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the earlier loads per contract, then upsert the latest load's summary into the result."""
    sandbox = Sandbox(spark, data_dir)
    folder = sandbox.table_folder
    table = "contract_summaries"
    summary_sql = """
        SELECT co_id, count(*) AS n_changes, max(upd_timestamp) AS last_change
        FROM changes WHERE load_date {comparison} (SELECT max(load_date) FROM changes) GROUP BY co_id
    """
    runs = [
        (FIRST_RUN, "<", MutableTarget(folder, table, "overwrite")),
        (
            SECOND_RUN,
            "=",
            MutableTarget(
                folder, table, "upsert", condition="target.co_id = source.co_id"
            ),
        ),
    ]
    for run_id, comparison, target in runs:
        job = Job(
            "summarise_contracts",
            inputs=[Input("changes", snapshot_source(data_dir, "device_changes"))],
            steps=[SqlStep("summary", summary_sql.format(comparison=comparison))],
            outputs=[Output("summary", target, RUN_ID_COLUMN)],
        )
        run_job(spark, job, run_id)
    return sandbox.mutable_table(table).read()


def accumulate_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build running totals per user and status with one upsert per load, using null-safe key matching."""
    sandbox = Sandbox(spark, data_dir)
    changes = sandbox.catalog_copy("device_changes")
    totals = sandbox.empty_mutable_table(
        "user_totals", StructType.fromDDL(USER_TOTALS_COLUMNS)
    )
    for load_date in list_load_dates(changes.read(spark)):
        parameters = {
            "TOTALS_FOLDER": totals.folder,
            "STAGING_DB": changes.database,
            "LOAD_DATE": load_date,
        }
        run_job(spark, packaged_job(__package__, "add_load_to_totals.json", parameters))
    return totals.read(spark)


def report_ambiguous_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a refresh that keeps tied changes, and list the devices that make the upsert ambiguous."""
    sandbox = Sandbox(spark, data_dir)
    changes = sandbox.catalog_copy("device_changes")
    mirror = device_mirror(sandbox.mutable_copy("device_mirror"))
    try:
        run_job(
            spark,
            refresh_job(mirror, changes.database, changes.table, keep_ties=True),
            SECOND_RUN,
        )
    except AmbiguousMergeError as error:
        report = error.conflicts(ignoring=["row_num"]).withColumnRenamed(
            "n_target_rows", "n_mirror_rows"
        )
        FileTarget(sandbox.path("conflicts")).write(report)
        return FileSource(sandbox.path("conflicts")).read(spark)
    return spark.createDataFrame([], CONFLICT_COLUMNS)


def delete_noticed_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete from the mirror every device listed in the delete feed."""
    mirror = Sandbox(spark, data_dir).mutable_copy("device_mirror")
    job = Job(
        "delete_noticed_devices",
        inputs=[Input("notices", snapshot_source(data_dir, "device_deletes"))],
        outputs=[
            Output(
                "notices",
                MutableTarget(mirror.folder, mirror.table, "delete", keys=DEVICE_KEY),
            )
        ],
    )
    run_job(spark, job)
    return mirror.read(spark)


def purge_retired_ports(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DAY
) -> DataFrame:
    """Delete from the mirror every device whose port is in a range retired on or before ``as_of``."""
    mirror = Sandbox(spark, data_dir).mutable_copy("device_mirror")
    range_match = {"value": "port_id", "low": "first_port", "high": "last_port"}
    job = Job(
        "purge_retired_ports",
        inputs=[Input("port_ranges", snapshot_source(data_dir, "port_ranges"))],
        steps=[
            SqlStep(
                "retired",
                "SELECT * FROM port_ranges WHERE retired_date <= :AS_OF",
                repeatable=True,
            )
        ],
        outputs=[
            Output(
                "retired",
                MutableTarget(
                    mirror.folder, mirror.table, "delete", in_range=range_match
                ),
            )
        ],
        parameters={"AS_OF": as_of},
    )
    run_job(spark, job)
    return mirror.read(spark)


def reissue_port_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reissued port blocks by range overlap, and return the table and any quarantined rows.

    If several reissued blocks overlap one stored block, the whole upsert is rejected. Those blocks are
    then quarantined for manual review, and the rest are upserted.
    """
    sandbox = Sandbox(spark, data_dir)
    bounds = {"low": "first_port", "high": "last_port"}
    blocks = sandbox.mutable_copy("port_ranges")
    quarantine = FileTarget(sandbox.path("held"))
    reissued = Input("reissued", snapshot_source(data_dir, "port_range_updates"))
    upsert = MutableTarget(blocks.folder, blocks.table, "upsert", overlap=bounds)
    fallback_job = Job(
        "reissue_unambiguous_port_blocks",
        inputs=[Input("blocks", blocks), reissued],
        steps=[
            OperatorStep(
                "marked",
                mark_ambiguous,
                ["blocks", "reissued"],
                {"match": OverlapMatch(**bounds)},
            ),
            OperatorStep("marked", materialize, ["marked"]),
            SqlStep(
                "held", "SELECT * EXCEPT (is_ambiguous) FROM marked WHERE is_ambiguous"
            ),
            SqlStep(
                "clear",
                "SELECT * EXCEPT (is_ambiguous) FROM marked WHERE NOT is_ambiguous",
                repeatable=True,
            ),
        ],
        outputs=[Output("held", quarantine), Output("clear", upsert)],
    )
    try:
        run_job(
            spark,
            Job(
                "reissue_port_blocks", [reissued], outputs=[Output("reissued", upsert)]
            ),
        )
    except AmbiguousMergeError:
        run_job(spark, fallback_job)
        return union_with_labels(
            "stored_in",
            {
                "table": blocks.read(spark),
                "held": FileSource(quarantine.folder).read(spark),
            },
        )
    return union_with_labels("stored_in", {"table": blocks.read(spark)})


def compact_appended_loads(
    spark: SparkSession,
    data_dir: str,
    small_file_rows: int = 10_000,
    rows_per_file: int = 100_000,
) -> DataFrame:
    """Append each load as small files, compact in device key order, and return each row with its file number."""
    sandbox = Sandbox(spark, data_dir)
    changes = MutableSource(sandbox.table_folder, "device_changes")
    append_by_load(sandbox.snapshot("device_changes"), changes, small_file_rows)
    sandbox.mutable_table(changes.table).compact(DEVICE_KEY, rows_per_file)
    compacted = changes.read(spark).withColumn("file", col("_metadata.file_name"))
    files = (
        compacted.select("file").distinct().withColumn("name_length", length("file"))
    )
    file_numbers = number_rows(files, "file_no", ["name_length", "file"]).select(
        "file", col("file_no").cast("int")
    )
    return compacted.join(file_numbers, "file").drop("file")


def roll_back_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest staging run, and return both the remaining and the archived rows."""
    sandbox = Sandbox(spark, data_dir)
    changes = sandbox.mutable_copy("device_changes")
    archive = FileSource(sandbox.path("archive"))
    last_run_id = changes.read(spark).agg(F.max(RUN_ID_COLUMN)).first()[0]
    run_job(
        spark, build_rollback_job(changes, RUN_ID_COLUMN, last_run_id, archive.folder)
    )
    return union_with_labels(
        "stored_in", {"table": changes.read(spark), "archive": archive.read(spark)}
    )
