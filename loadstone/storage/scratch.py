"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loadstone.errors import LoadstoneError
from loadstone.storage.filesystem import FileSystem, escape_glob, join

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_app_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder under ``spark.checkpoint.dir``."""
    return join(_get_app_folder(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def materialize(
    frame: DataFrame,
    spark: SparkSession | None = None,
    compression: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``frame`` to scratch Parquet files and read it back in ``spark``, defaulting to its own session.

    Unlike a cache, the result cannot change when an executor is lost or an input is rewritten.
    Downstream plans also get accurate size statistics and column pruning. The files are kept until the
    enclosing ``scratch_scope`` exits or, if there is none, until the application exits.
    """
    spark = spark or frame.sparkSession
    path = join(
        _scope_folder.get() or _get_app_folder(spark), f"rows-{uuid.uuid4().hex}"
    )
    frame.write.parquet(path, compression=compression, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(escape_glob(path))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized inside the block when it exits successfully."""
    with FileSystem(spark).temporary_folder(_get_app_folder(spark), "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _get_app_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _app_folders:
        _app_folders[shared_folder] = FileSystem(spark).application_folder(
            shared_folder, "loadstone"
        )
    return _app_folders[shared_folder]


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise LoadstoneError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )
