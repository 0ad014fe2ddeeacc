"""Write target for file-based output."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from loadstone.errors import TargetExistsError
from loadstone.functions.columns import Names, to_name_list
from loadstone.storage.filesystem import FileSystem
from loadstone.targets.base import (
    ERROR_IF_EXISTS_MODES,
    SAVE_MODES,
    Target,
    validate_mode,
)

# Options for round-tripping RFC 4180 files. By default, Spark's CSV writer trims values
# and escapes quotes with a backslash, which few other tools support.
LOSSLESS_CSV = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class FileTarget(Target):
    """Files in any format Spark supports. Without a ``mode``, the folder must not exist yet."""

    folder: str
    format: str = "parquet"
    mode: str | None = None
    partition_by: Names = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        validate_mode(self.mode, SAVE_MODES)

    def write(self, df: DataFrame) -> None:
        if self.mode in ERROR_IF_EXISTS_MODES and FileSystem(df.sparkSession).exists(
            self.folder
        ):
            raise TargetExistsError(f"{self.folder} already exists")
        writer = df.write.format(self.format).mode(self.mode).options(**self.options)
        writer.partitionBy(*to_name_list(self.partition_by)).save(str(self.folder))

    def changed_folder(self, spark: SparkSession) -> str | None:
        fs = FileSystem(spark)
        modifies_existing = self.mode in ("append", "overwrite") and fs.exists(
            self.folder
        )
        return fs.qualify(self.folder) if modifies_existing else None
