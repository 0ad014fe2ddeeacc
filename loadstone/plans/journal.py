"""Progress tracking for restartable runs, persisted in a shared folder."""

from __future__ import annotations

import json
import uuid
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession

from loadstone.plans.job import Tables
from loadstone.storage.filesystem import FileSystem, escape_glob, join


class Journal:
    """Checkpoints a run's results before its first write and records a completion marker per output.

    A restart writes the checkpointed results instead of recomputing them, because the job's own
    earlier writes may have changed its inputs.
    """

    def __init__(self, spark: SparkSession, folder: str, job_name: str, run_id: str):
        self._spark = spark
        self._files = FileSystem(spark)
        self._folder = join(folder, quote_plus(job_name), quote_plus(run_id))
        self._index = join(self._folder, "results.json")

    def has_results(self) -> bool:
        return self._files.exists(self._index)

    def store_results(self, tables: Tables) -> None:
        """Checkpoint the tables. The index is committed last, so results of different attempts are never mixed."""
        folders = {name: f"result-{uuid.uuid4().hex}" for name in tables}
        for name, df in tables.items():
            df.write.parquet(join(self._folder, folders[name]))
        self._files.create_text(self._index, json.dumps(folders))

    def results(self) -> dict[str, DataFrame]:
        folders = json.loads(self._files.read_text(self._index))
        return {
            name: self._spark.read.parquet(escape_glob(join(self._folder, subfolder)))
            for name, subfolder in folders.items()
        }

    def is_written(self, position: int) -> bool:
        return self._files.exists(self._mark(position))

    def mark_written(self, position: int) -> None:
        self._files.create_text(self._mark(position), "")

    def _mark(self, position: int) -> str:
        return join(self._folder, f"output-{position}.done")
