"""Job execution."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from loadstone.errors import JobDefinitionError
from loadstone.functions.run_ids import new_run_id
from loadstone.operators.transforms import add_run_id
from loadstone.plans.job import CACHE_LEVELS, Input, Job, Output, Step, Tables
from loadstone.plans.journal import Journal
from loadstone.plans.views import borrowed_views
from loadstone.query_plans import get_scanned_paths
from loadstone.storage.filesystem import is_within
from loadstone.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


def run_job(
    spark: SparkSession,
    job: Job,
    run_id: str | None = None,
    restart_folder: str | None = None,
) -> str:
    """Run ``job`` and return its run id, generating one if none is given.

    Every output sees the inputs as they were before the first write, even if the job writes to
    one of its own sources. Writes are not atomic across outputs; with a ``restart_folder``, a run
    interrupted between outputs can be resumed by rerunning the job with the same run id.
    """
    run_id = run_id or new_run_id()
    log.info("job %s: run %s starts", job.name, run_id)
    with scratch_scope(spark), ExitStack() as cache_stack:
        if restart_folder:
            _complete_run(
                spark,
                job,
                run_id,
                cache_stack,
                Journal(spark, restart_folder, job.name, run_id),
            )
        else:
            results = _compute_stable_results(spark, job, cache_stack)
            for output in job.outputs:
                output.target.write(_get_output_rows(output, results, run_id))
    return run_id


def compute_tables(spark: SparkSession, job: Job) -> Tables:
    """Return all named tables of ``job`` as lazy DataFrames, without writing any of its outputs."""
    with ExitStack() as cache_stack:
        return _compute_tables(spark, job, cache_stack)


def _compute_tables(
    spark: SparkSession,
    job: Job,
    cache_stack: ExitStack,
    on_table: Callable[[DataFrame], None] | None = None,
    inputs_to_materialize: Collection[str] = (),
) -> Tables:
    tables = {}

    def register_table(entry: Input | Step, df: DataFrame) -> None:
        if not isinstance(df, DataFrame):
            raise JobDefinitionError(
                f"{entry.name} must be a DataFrame, not {type(df).__name__}"
            )
        if on_table:
            on_table(df)
        if entry.cache and not df.is_cached:
            cache_stack.callback(df.persist(CACHE_LEVELS[entry.cache]).unpersist)
        tables[entry.name] = df

    for entry in job.inputs:
        input_df = entry.source.read(spark)
        register_table(
            entry,
            materialize(input_df) if entry.name in inputs_to_materialize else input_df,
        )
    if job.steps:
        with borrowed_views(spark) as register_view:
            for name, df in tables.items():
                register_view(name, df)
            for step in job.steps:
                register_table(step, step.compute(spark, dict(tables), job.parameters))
                register_view(step.name, tables[step.name])
    return tables


def _compute_stable_results(
    spark: SparkSession, job: Job, cache_stack: ExitStack
) -> Tables:
    """Compute the results, materializing any that could differ between reads or have their input overwritten."""
    read_counts = Counter(output.name for output in job.outputs)
    read_counts.update(
        output.name for output in job.outputs if output.target.rereads_rows
    )
    repeatable_by_step = {step.name: step.repeatable for step in job.steps}
    # Any step may use any input, so each step that is written counts as one more read of every input.
    n_written_steps = len(repeatable_by_step.keys() & read_counts.keys())
    inputs_to_materialize = [
        entry.name
        for entry in job.inputs
        if n_written_steps
        + (0 if entry.name in repeatable_by_step else read_counts[entry.name])
        > 1
        and not entry.source.is_repeatable(spark)
    ]
    overwrite_detector = _InputOverwriteDetector(
        [output.target.changed_folder(spark) for output in job.outputs]
    )
    tables = _compute_tables(
        spark, job, cache_stack, overwrite_detector.watch, inputs_to_materialize
    )

    results_to_materialize = {
        name
        for name, is_repeatable in repeatable_by_step.items()
        if read_counts[name] > 1 and not is_repeatable
    }
    results_to_materialize |= {
        output.name for output in job.outputs[overwrite_detector.n_harmless_outputs :]
    }
    return {
        name: (
            materialize(tables[name])
            if name in results_to_materialize
            else tables[name]
        )
        for name in read_counts
    }


def _complete_run(
    spark: SparkSession, job: Job, run_id: str, cache_stack: ExitStack, journal: Journal
) -> None:
    """Start or resume a run, skipping work that the journal records as complete."""
    if not journal.has_results():
        tables = _compute_tables(spark, job, cache_stack)
        journal.store_results(
            {output.name: tables[output.name] for output in job.outputs}
        )
    results = journal.results()
    for position, output in enumerate(job.outputs, start=1):
        if not journal.is_written(position):
            output.target.write_once(
                _get_output_rows(output, results, run_id),
                (f"{job.name}/{position}", run_id),
            )
            journal.mark_written(position)


def _get_output_rows(output: Output, results: Tables, run_id: str) -> DataFrame:
    log.info(
        "run %s: writing %s to a %s", run_id, output.name, type(output.target).__name__
    )
    df = results[output.name]
    return (
        df.transform(add_run_id(output.run_id_column, run_id))
        if output.run_id_column
        else df
    )


class _InputOverwriteDetector:
    """Counts the outputs that precede the first one to modify the job's input files."""

    def __init__(self, changed_folders: list[str | None]):
        self._changed_folders = changed_folders
        self.n_harmless_outputs = len(changed_folders)

    def watch(self, df: DataFrame) -> None:
        """Check a DataFrame's scanned paths against the output folders. Call before caching, which hides the paths."""
        folders = self._changed_folders[: self.n_harmless_outputs]
        if not any(folders):
            return
        paths = get_scanned_paths(df)
        for position, folder in enumerate(folders):
            # If a source's paths are unknown, assume that it may read any folder.
            if folder and (
                paths is None
                or any(
                    is_within(path, folder) or is_within(folder, path) for path in paths
                )
            ):
                self.n_harmless_outputs = position
                return
