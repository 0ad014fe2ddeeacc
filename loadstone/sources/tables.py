"""Sources for catalog tables, mutable tables and Delta Lake tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from loadstone.errors import JobDefinitionError
from loadstone.functions.columns import table_name
from loadstone.sources.base import Source
from loadstone.storage.filesystem import join
from loadstone.storage.mutable_table import MutableTable


@dataclass(frozen=True)
class CatalogSource(Source):
    """A source that reads a catalog table, or runs a SQL query if no table is given.

    The query runs unmodified: ``database`` does not apply to it, and ``arguments`` are bound to its
    ``:NAME`` parameter markers.
    """

    database: str | None = None
    table: str | None = None
    query: str | None = None
    arguments: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        if not self.table and not self.query:
            raise JobDefinitionError("a catalog source needs a table or a query")

    def read(self, spark: SparkSession) -> DataFrame:
        if self.table:
            return spark.table(table_name(self.database, self.table))
        return spark.sql(self.query, args=dict(self.arguments))

    def is_repeatable(self, spark: SparkSession) -> bool:
        """Return True only for physical tables; queries and views may use the current time, randomness or sampling."""
        table_type = (
            self.table
            and spark.catalog.getTable(table_name(self.database, self.table)).tableType
        )
        return table_type in ("MANAGED", "EXTERNAL")


@dataclass(frozen=True)
class MutableSource(Source):
    """A snapshot of a mutable table, taken at read time."""

    folder: str
    table: str

    def read(self, spark: SparkSession) -> DataFrame:
        return MutableTable(spark, self.folder, self.table).read()

    def is_repeatable(self, spark: SparkSession) -> bool:
        return True


@dataclass(frozen=True)
class DeltaSource(Source):
    """A path-based Delta Lake table. The session must have Delta Lake installed."""

    folder: str
    table: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("delta").load(join(self.folder, self.table))
