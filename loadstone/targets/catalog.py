"""Write target for catalog tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from loadstone.errors import JobDefinitionError, MissingInputError, TargetExistsError
from loadstone.functions.columns import (
    Names,
    to_name_list,
    exclude_columns,
    quote,
    table_name,
)
from loadstone.operators.conform import conform_to_schema
from loadstone.storage.filesystem import FileSystem
from loadstone.targets.base import (
    ERROR_IF_EXISTS_MODES,
    SAVE_MODES,
    Target,
    validate_mode,
)


@dataclass(frozen=True)
class CatalogTarget(Target):
    """A table in an existing database. Without a ``mode``, the table must not exist yet.

    ``partition`` is a static partition spec that limits an overwrite to one partition, which receives
    all input rows. Empty input truncates that partition; other partitions are unaffected.
    ``add_columns`` enables schema evolution: missing columns are added to an existing table before the
    write. No data files are rewritten, and existing rows read as null in the new columns.
    """

    database: str | None
    table: str
    mode: str | None = None
    format: str = "parquet"
    partition_by: Names = ()
    partition: Mapping[str, object] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    add_columns: bool = False

    def __post_init__(self):
        validate_mode(self.mode, SAVE_MODES)
        if self.partition and self.mode != "overwrite":
            raise JobDefinitionError("a single partition can only be overwritten")

    @property
    def _name(self) -> str:
        return table_name(self.database, self.table)

    def write(self, df: DataFrame) -> None:
        catalog = df.sparkSession.catalog
        if self.database and not catalog.databaseExists(self.database):
            raise MissingInputError(f"database {self.database} does not exist")
        table_exists = catalog.tableExists(self._name)
        if table_exists and self.mode in ERROR_IF_EXISTS_MODES:
            raise TargetExistsError(f"{self._name} already exists")
        if table_exists and self.add_columns and self.mode != "ignore":
            self._add_columns_of(df)
        if not self.partition:
            self._writer(df).mode(self.mode).saveAsTable(self._name)
            return
        if not table_exists:
            self._writer(df.limit(0)).saveAsTable(self._name)
        self._overwrite_partition(df)

    def changed_folder(self, spark: SparkSession) -> str | None:
        if self.mode not in ("append", "overwrite") or not spark.catalog.tableExists(
            self._name
        ):
            return None
        metadata = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {self._name}").collect()
        }
        return (
            FileSystem(spark).qualify(metadata["Location"])
            if "Location" in metadata
            else None
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_columns = to_name_list(self.partition_by) or list(self.partition)
        writer = df.write.format(self.format).options(**self.options)
        return writer.partitionBy(*partition_columns) if partition_columns else writer

    def _add_columns_of(self, df: DataFrame) -> None:
        spark = df.sparkSession
        if new_columns := exclude_columns(df.columns, spark.table(self._name).columns):
            columns_ddl = (
                df.select(*map(quote, new_columns)).schema.toNullable().toDDL()
            )
            spark.sql(f"ALTER TABLE {self._name} ADD COLUMNS ({columns_ddl})")

    def _overwrite_partition(self, df: DataFrame) -> None:
        spark = df.sparkSession
        params = {
            f"value_{index}": value
            for index, value in enumerate(self.partition.values())
        }
        partition_spec = ", ".join(
            f"{quote(name)} = :{marker}" for name, marker in zip(self.partition, params)
        )
        insert_df = conform_to_schema(df, spark.table(self._name).schema).drop(
            *self.partition
        )
        spark.sql(
            f"INSERT OVERWRITE {self._name} PARTITION ({partition_spec}) SELECT * FROM {{rows}}",
            params,
            rows=insert_df,
        )
