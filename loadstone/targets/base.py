"""Base interface for write targets."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from loadstone.errors import JobDefinitionError
from loadstone.storage.mutable_table import Receipt

SAVE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists", None)
ERROR_IF_EXISTS_MODES = ("error", "errorifexists", None)


class Target(ABC):
    """Base class for job outputs. Custom targets only need to implement ``write``."""

    @abstractmethod
    def write(self, df: DataFrame) -> None:
        """Write ``df`` eagerly. It may depend on scratch storage, which is freed when the run ends."""

    def write_once(self, df: DataFrame, receipt: Receipt) -> None:
        """Write ``df``, using ``receipt`` as an idempotency key if the target supports it."""
        self.write(df)

    @property
    def rereads_rows(self) -> bool:
        """Whether ``write`` evaluates its input more than once, so the input should be materialized first."""
        return False

    def changed_folder(self, spark: SparkSession) -> str | None:
        """Return the existing folder, if any, whose readers would see different data after ``write``."""
        return None


def validate_mode(mode: str | None, allowed_modes: Collection[str | None]) -> None:
    if mode not in allowed_modes:
        raise JobDefinitionError(
            f"unknown write mode {mode!r}; use one of {', '.join(filter(None, allowed_modes))}"
        )
