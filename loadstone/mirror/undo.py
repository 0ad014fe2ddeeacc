"""Roll back a single mirror refresh, even after later refreshes have run.

An undoable refresh first appends to an undo log table. For every key it writes, it records the
assigned sequence number and the pre-image of each overwritten row.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from loadstone.functions.columns import Names, to_name_list, quote
from loadstone.mirror.refresh import Mirror
from loadstone.operators.positions import semi_join_scan
from loadstone.plans import Input, Job, OperatorStep, Output, SqlStep
from loadstone.storage.scratch import materialize


def undoable(job: Job, mirror: Mirror) -> Job:
    """Extend a job from ``refresh_job`` to log the rows it overwrites, tagged with its run ID."""
    step = OperatorStep(
        "overwritten", overwritten_rows, ["batch", "mirror"], {"keys": mirror.keys}
    )
    undo_output = Output(
        "overwritten",
        mirror.target(mirror.undo_table, "append"),
        run_id_column="file_id",
    )
    return replace(job, steps=[*job.steps, step], outputs=[undo_output, *job.outputs])


def undo_job(mirror: Mirror, run_id: str) -> Job:
    """Build a job that restores the rows a refresh overwrote and deletes the rows it inserted.

    Keys written by a later refresh are left unchanged. The job is idempotent and can be rerun to
    complete an interrupted rollback. To roll back several refreshes, start with the latest. The
    mirror must be a mutable table.
    """
    options = {"keys": mirror.keys, "run_id": run_id}
    return Job(
        f"undo_{mirror.table}",
        inputs=[
            Input("mirror", mirror.source(mirror.table)),
            Input("kept", mirror.source(mirror.undo_table)),
        ],
        steps=[
            OperatorStep("in_force", still_in_force, ["kept", "mirror"], options),
            SqlStep(
                "overwritten",
                "SELECT previous.* FROM in_force WHERE previous IS NOT NULL",
                repeatable=True,
            ),
            SqlStep(
                "inserted",
                "SELECT * FROM in_force WHERE previous IS NULL",
                repeatable=True,
            ),
        ],
        outputs=[
            Output(
                "overwritten", mirror.target(mirror.table, "replace", keys=mirror.keys)
            ),
            Output("inserted", mirror.target(mirror.table, "delete", keys=mirror.keys)),
        ],
    )


def overwritten_rows(batch: DataFrame, mirror: DataFrame, keys: Names) -> DataFrame:
    """Return each batch row's key and ``row_num`` with every ``previous`` row for that key (null for inserts)."""
    key_columns = list(map(quote, to_name_list(keys)))
    batch_keys = batch.select(*key_columns, "row_num")
    existing = semi_join_scan(mirror, batch, keys)
    # Use an inner join rather than an outer join so Spark can broadcast a small batch and split skewed keys.
    updated = existing.select(*key_columns, struct("*").alias("previous")).join(
        batch_keys, to_name_list(keys)
    )
    inserted = batch_keys.join(
        existing.select(*key_columns).distinct(), to_name_list(keys), "left_anti"
    )
    return updated.unionByName(inserted, allowMissingColumns=True)


def still_in_force(
    kept: DataFrame, mirror: DataFrame, keys: Names, run_id: str
) -> DataFrame:
    """Materialize the run's entries from the undo log ``kept`` for keys that have not been rewritten since."""
    join_keys = [*to_name_list(keys), "row_num"]
    is_from_run = col("file_id") == run_id
    current_keys = mirror.filter(is_from_run).select(*map(quote, join_keys)).distinct()
    return materialize(
        semi_join_scan(kept.filter(is_from_run), current_keys, join_keys)
    )
