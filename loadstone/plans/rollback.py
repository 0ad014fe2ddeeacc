"""Roll back a bad load from a table."""

from __future__ import annotations

from loadstone.functions.columns import quote
from loadstone.plans.job import Input, Job, Output, SqlStep
from loadstone.sources import MutableSource
from loadstone.targets import FileTarget, MutableTarget


def build_rollback_job(
    table: MutableSource, run_id_column: str, bad_run_id: str, archive_folder: str
) -> Job:
    """Return a job that archives the rows tagged with ``bad_run_id`` to a new folder, then deletes them.

    Only that run's files are modified. Rows that the run overwrote are not restored.
    """
    query = f"SELECT * FROM stored WHERE {quote(run_id_column)} = :BAD_RUN"
    return Job(
        f"roll_back_{table.table}",
        inputs=[Input("stored", table)],
        steps=[SqlStep("stamped", query, repeatable=True)],
        outputs=[
            Output("stamped", FileTarget(archive_folder)),
            Output(
                "stamped",
                MutableTarget(
                    table.folder, table.table, "delete", keys=[run_id_column]
                ),
            ),
        ],
        parameters={"BAD_RUN": bad_run_id},
    )
