"""Helpers for running vectorized Arrow and NumPy code inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from loadstone.storage.filesystem import FileSystem
from loadstone.storage.scratch import new_scratch_path

ArrayFunction = Callable[[pa.Array], pa.Array]

_SLICE_BYTES = 2 << 20
_MAX_ROWS_PER_SLICE = 1 << 13

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition as a stream of Arrow batches."""
    _distribute_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``keys`` and apply ``function`` to each group. The caller must bound the group size."""
    _distribute_package(left.sparkSession)
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(lambda a, b: function(a, b), schema)
    )


def make_arrow_udf(
    spark: SparkSession, function: ArrayFunction, returns: str
) -> Callable[..., Column]:
    """Wrap a function on Arrow arrays as a Spark UDF."""
    _distribute_package(spark)

    def apply(values: pa.Array) -> pa.Array:
        return function(values)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(apply, returns).asNondeterministic()


def make_text_udf(
    spark: SparkSession, function: ArrayFunction, returns: str
) -> Callable[..., Column]:
    """Like ``make_arrow_udf``, but pass a few megabytes of whole texts per call, with nulls as empty strings."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return make_arrow_udf(spark, apply_in_slices, returns)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Split an array into slices of bounded size. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end_by_size = (
            int(np.searchsorted(offsets, offsets[start] + _SLICE_BYTES, side="right"))
            - 1
        )
        end = min(max(end_by_size, start + 1), start + _MAX_ROWS_PER_SLICE)
        yield texts[start:end].cast(pa.string()).fill_null("")
        start = end
    # Workers are reused across tasks, and Arrow's memory pool would otherwise hold its peak allocation indefinitely.
    pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans batches. Yield each batch with its group sizes."""
    pending_group = None
    for batch in filter(len, batches):
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        key_values = np.stack([rows[key].to_numpy() for key in keys])
        group_starts = np.flatnonzero(
            np.r_[True, (key_values[:, 1:] != key_values[:, :-1]).any(axis=0)]
        )
        if len(group_starts) > 1:
            yield rows[: group_starts[-1]], np.diff(group_starts)
        pending_group = rows[group_starts[-1] :]
    if pending_group is not None:
        yield pending_group, np.array([len(pending_group)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with these starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors. If it is running from a zip, ``--py-files`` has already shipped it."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = new_scratch_path(spark, "library") + ".zip"
    FileSystem(spark).create_file(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)
