"""Isolated directories and databases for running jobs against table snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadstone.sources import CatalogSource, FileSource, MutableSource
from loadstone.storage.filesystem import FileSystem, join
from loadstone.storage.mutable_table import MutableTable
from loadstone.storage.scratch import new_scratch_path


def snapshot_source(data_dir: str, table: str) -> FileSource:
    return FileSource(join(data_dir, f"{table}.parquet"))


def snapshot(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return snapshot_source(data_dir, table).read(spark)


class Sandbox:
    """Isolated storage in the shared scratch directory. Snapshot copies are shallow and reuse the data files.

    The storage is deleted when the application ends. Use a session without a persistent metastore,
    which would otherwise retain the database entries.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._id = uuid.uuid4().hex[:12]
        self._root = new_scratch_path(spark, "sandbox")
        self.table_folder = self.path("tables")

    def path(self, *parts: str) -> str:
        return join(self._root, *parts)

    def snapshot(self, table: str) -> DataFrame:
        return snapshot(self.spark, self.data_dir, table)

    def new_file(self, name: str, text: str) -> str:
        FileSystem(self.spark).create_text(self.path(name), text)
        return self.path(name)

    def database_name(self, prefix: str) -> str:
        return f"{prefix}_{self._id}"

    def create_database(self, prefix: str) -> str:
        """Create the sandbox database with this prefix if it does not exist, and return its name."""
        name = self.database_name(prefix)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :location",
            {"location": self.path(name)},
        )
        return name

    def catalog_copy(self, table: str) -> CatalogSource:
        """Register a snapshot as an external catalog table for read-only use."""
        database = self.create_database("staging")
        self.spark.catalog.createTable(
            f"{database}.{table}", self._snapshot_path(table), "parquet"
        )
        return CatalogSource(database, table)

    def mutable_copy(self, table: str) -> MutableSource:
        """Create a mutable table from a snapshot. Writes add new files and never modify the snapshot."""
        self.mutable_table(table).create(
            self.snapshot(table).schema, [self._snapshot_path(table)]
        )
        return MutableSource(self.table_folder, table)

    def empty_mutable_table(self, table: str, schema: StructType) -> MutableSource:
        self.mutable_table(table).create(schema)
        return MutableSource(self.table_folder, table)

    def mutable_table(self, table: str) -> MutableTable:
        return MutableTable(self.spark, self.table_folder, table)

    def _snapshot_path(self, table: str) -> str:
        return FileSystem(self.spark).qualify(
            snapshot_source(self.data_dir, table).folder
        )
