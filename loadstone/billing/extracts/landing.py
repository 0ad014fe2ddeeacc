"""A sandbox that restores the landing zone: load date folders, the manifest and the schema files."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadstone.billing.sandbox import Sandbox
from loadstone.functions.text import matches_glob
from loadstone.sources import parse_schema
from loadstone.staging import ManifestEntry, parse_manifest, stage_load_date
from loadstone.staging.archive import restore_files
from loadstone.storage.filesystem import join


class LandingZone(Sandbox):
    """Sandbox for restoring and staging archived landing files.

    The manifest and schemas are control tables with one row per staged table, and are collected to the driver.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        line_table: str = "extract_lines",
        schema_table: str = "schema_files",
    ):
        super().__init__(spark, data_dir)
        self._line_table = line_table
        self._schema_table = schema_table
        self.data_folder = self.path("landing")
        self.schema_folder = self.path("schemas")

    @cached_property
    def database(self) -> str:
        return self.create_database("staging")

    @cached_property
    def schema_texts(self) -> dict[str, str]:
        return dict(
            self.snapshot(self._schema_table)
            .select("file_name", "schema_json")
            .collect()
        )

    @property
    def entries(self) -> list[ManifestEntry]:
        return parse_manifest(self._manifest_lines)

    @property
    def schemas(self) -> dict[str, StructType]:
        return {
            entry.schema_file: parse_schema(self.schema_texts[entry.schema_file])
            for entry in self.entries
        }

    def restore_schema(self, name: str) -> str:
        return self.new_file(join("schemas", name), self.schema_texts[name])

    def restore_manifest_schemas(self) -> None:
        for name in self.schemas:
            self.restore_schema(name)

    def restore_extracts(
        self, load_dates: Collection[date] | None = None, pattern: str | None = None
    ) -> None:
        """Restore the CSV extracts, optionally filtered by ``load_dates`` and the file name glob ``pattern``."""
        lines = self.snapshot(self._line_table)
        if load_dates is not None:
            lines = lines.filter(col("load_date").isin(list(load_dates)))
        if pattern:
            lines = lines.filter(matches_glob(col("file_name"), pattern))
        restore_files(lines, self.data_folder, header=True)

    def restore_order_feed(self) -> None:
        restore_files(self.snapshot("order_feed_lines"), self.data_folder, header=False)

    def stage(
        self,
        load_date: date,
        run_id: str,
        first_line: int = 1,
        last_line: int | None = None,
    ) -> list[ManifestEntry]:
        """Stage the restored files for one load date into ``database``."""
        return stage_load_date(
            self.spark,
            "billing_staging",
            self._manifest_file,
            load_date,
            self.database,
            self.data_folder,
            self.schema_folder,
            first_line=first_line,
            last_line=last_line,
            run_id=run_id,
        )

    @cached_property
    def _manifest_lines(self) -> list[tuple[int, str]]:
        return sorted(
            self.snapshot("staging_manifest").select("line_no", "line_text").collect()
        )

    @cached_property
    def _manifest_file(self) -> str:
        return self.new_file(
            "manifest.txt", "".join(f"{text}\n" for _, text in self._manifest_lines)
        )
