"""Load CSV extracts from dated landing folders into catalog tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from loadstone.errors import StagingError
from loadstone.functions.parsing import TimeFormats
from loadstone.functions.run_ids import new_run_id
from loadstone.plans import Input, Job, Output, SqlStep, run_job
from loadstone.sources import FileSource
from loadstone.staging.folders import list_pending_load_dates
from loadstone.staging.manifest import ManifestEntry, read_manifest
from loadstone.storage.filesystem import join
from loadstone.targets import CatalogTarget

RUN_ID_COLUMN = "file_id"

# Default date and timestamp formats of extract files.
EXTRACT_FORMATS = TimeFormats(date="MM/dd/yyyy", timestamp="MM/dd/yyyy HH:mm:ss")


@dataclass(frozen=True)
class ExtractLayout:
    """CSV format options for extract files."""

    header: bool = True
    formats: TimeFormats = EXTRACT_FORMATS

    def source(self, folder: str, pattern: str, schema_file: str) -> FileSource:
        return FileSource(
            folder,
            pattern,
            "csv",
            schema_file,
            self.header,
            self.formats.date,
            self.formats.timestamp,
        )


DEFAULT_LAYOUT = ExtractLayout()


def stage_load_date(
    spark: SparkSession,
    job_name: str,
    manifest_file: str,
    load_date: date | str,
    database: str,
    data_folder: str,
    schema_folder: str,
    *,
    delimiter: str = "|",
    first_line: int = 1,
    last_line: int | None = None,
    run_id: str | None = None,
    layout: ExtractLayout = DEFAULT_LAYOUT,
) -> list[ManifestEntry]:
    """Overwrite each manifest entry's table with the matching files in ``data_folder/load_date``.

    Tables are loaded in manifest order under one run ID, and the loaded entries are returned. The first
    failure, such as a pattern that matches no files, aborts the batch with a ``StagingError``; pass its
    ``line_no`` as ``first_line`` to resume.
    """
    run_id = run_id or new_run_id()
    entries = read_manifest(spark, manifest_file, delimiter, first_line, last_line)
    for entry in entries:
        source = layout.source(
            join(data_folder, str(load_date)),
            entry.pattern,
            join(schema_folder, entry.schema_file),
        )
        output = Output(
            "extract", CatalogTarget(database, entry.table, "overwrite"), RUN_ID_COLUMN
        )
        try:
            run_job(
                spark,
                Job(
                    f"{job_name}/{entry.table}",
                    [Input("extract", source)],
                    outputs=[output],
                ),
                run_id,
            )
        except Exception as error:
            message = f"staging stopped at manifest line {entry.line_no} ({entry.table}): {error}"
            raise StagingError(message, entry.line_no) from error
    return entries


def stage_history(
    spark: SparkSession,
    data_folder: str,
    pattern: str,
    schema_file: str,
    database: str,
    table: str,
    *,
    load_dates: Iterable[date] | None = None,
    run_id: str | None = None,
    layout: ExtractLayout = DEFAULT_LAYOUT,
    add_columns: bool = False,
) -> None:
    """Stage the given load dates, or all pending ones, into a table partitioned by ``load_date``.

    Each date overwrites only its own partition, so restaging a date creates no duplicates. Columns are
    matched by name. Columns missing from the table are rejected unless ``add_columns`` is set.
    """
    run_id = run_id or new_run_id()
    for load_date in (
        list_pending_load_dates(spark, data_folder)
        if load_dates is None
        else load_dates
    ):
        target = CatalogTarget(
            database,
            table,
            "overwrite",
            partition={"load_date": load_date},
            add_columns=add_columns,
        )
        job = Job(
            f"stage_{table}/{load_date}",
            inputs=[
                Input(
                    "extract",
                    layout.source(
                        join(data_folder, str(load_date)), pattern, schema_file
                    ),
                )
            ],
            steps=[SqlStep("dated", "SELECT *, :LOAD_DATE AS load_date FROM extract")],
            outputs=[Output("dated", target, RUN_ID_COLUMN)],
            parameters={"LOAD_DATE": load_date},
        )
        run_job(spark, job, run_id)
