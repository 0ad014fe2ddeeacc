"""Python API for the mirror refresh job (``refresh_mirror.json``)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import SparkSession

from loadstone.functions.columns import Names, to_name_list, quote
from loadstone.operators.loads import list_load_dates
from loadstone.plans import Job, packaged_job, run_job
from loadstone.plans.job_file import SOURCE_KINDS, TARGET_KINDS
from loadstone.sources import CatalogSource, Source
from loadstone.targets import Target


@dataclass(frozen=True)
class Mirror:
    """Configuration for a mirror table: its location, key columns and change time column.

    In addition to the source columns, the table has ``row_num`` (a load sequence number, reassigned on
    update), ``file_id`` (the run that wrote the row) and any ``flags``. The storage ``kind`` is
    ``mutable`` or ``delta``.
    """

    folder: str
    table: str
    keys: Names
    change_time: str
    flags: Names = ()
    kind: str = "mutable"

    @property
    def batch_table(self) -> str:
        """The name of the catalog table that receives a copy of each batch."""
        return f"{self.table}_batch"

    @property
    def undo_table(self) -> str:
        """The name of the table in the mirror's folder where refreshes can log the rows they overwrite."""
        return f"{self.table}_undo"

    def source(self, table: str) -> Source:
        return SOURCE_KINDS[self.kind](self.folder, table)

    def target(self, table: str, mode: str, keys: Names = ()) -> Target:
        return TARGET_KINDS[self.kind](self.folder, table, mode, keys=keys)


def refresh_job(
    mirror: Mirror,
    staging_database: str,
    staging_table: str,
    copy_database: str | None = None,
    *,
    change_filter: str = "true",
    keep_ties: bool = False,
    newer_only: bool = False,
) -> Job:
    """Build a job that upserts the staged changes matching the SQL predicate ``change_filter``.

    If ``copy_database`` is set, the batch is also copied there. See ``operators.mirroring`` for
    ``keep_ties`` and ``newer_only``.
    """
    parameters = {
        "MIRROR_FOLDER": mirror.folder,
        "MIRROR_TABLE": mirror.table,
        "MIRROR_KIND": mirror.kind,
        "STAGING_DB": staging_database,
        "STAGING_TABLE": staging_table,
        "COPY_DB": copy_database or "",
        "KEYS": ",".join(to_name_list(mirror.keys)),
        "CHANGE_TIME": mirror.change_time,
        "FLAGS": ",".join(to_name_list(mirror.flags)),
        "CHANGE_FILTER": change_filter,
        "KEEP_TIES": keep_ties,
        "NEWER_ONLY": newer_only,
    }
    job = packaged_job(__package__, "refresh_mirror.json", parameters)
    return job if copy_database else replace(job, outputs=job.outputs[:1])


def backfill_mirror(
    spark: SparkSession,
    mirror: Mirror,
    staging_database: str,
    staging_table: str,
    load_column: str = "load_date",
    run_id_for: Callable[[date], str] | None = None,
) -> dict[date, str]:
    """Replay the staged loads in date order, one run per load, and return the run IDs by load date."""
    run_ids = {}
    for day in list_load_dates(
        CatalogSource(staging_database, staging_table).read(spark), load_column
    ):
        job = refresh_job(
            mirror,
            staging_database,
            staging_table,
            change_filter=f"{quote(load_column)} = DATE '{day}'",
        )
        run_ids[day] = run_job(spark, job, run_id_for(day) if run_id_for else None)
    return run_ids
