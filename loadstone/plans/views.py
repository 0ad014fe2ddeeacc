"""Scoped temporary views that expose a job's tables to its steps."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from loadstone.functions.columns import quote

_locks: WeakKeyDictionary[SparkSession, threading.RLock] = WeakKeyDictionary()


@contextmanager
def borrowed_views(spark: SparkSession) -> Iterator[Callable[[str, DataFrame], None]]:
    """Yield a function that registers a DataFrame as a temporary view, and restore the original views on exit.

    A session has a single view namespace, so this block holds a per-session lock to serialize threads.
    """
    shadowed_views: dict[str, DataFrame | None] = {}

    def register_view(name: str, df: DataFrame) -> None:
        if name not in shadowed_views:
            shadowed_views[name] = _get_existing_view(spark, quote(name))
        df.createOrReplaceTempView(quote(name))

    with _locks.setdefault(spark, threading.RLock()):
        try:
            yield register_view
        finally:
            for name, original_df in shadowed_views.items():
                # Dropping a view also uncaches its DataFrame, so replace the view first.
                (
                    spark.range(0) if original_df is None else original_df
                ).createOrReplaceTempView(quote(name))
                if original_df is None:
                    spark.catalog.dropTempView(name)


def _get_existing_view(spark: SparkSession, name: str) -> DataFrame | None:
    is_temp_view = (
        spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    )
    return spark.table(name) if is_temp_view else None
