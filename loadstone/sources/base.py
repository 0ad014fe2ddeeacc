"""Base interface for data sources."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


class Source(ABC):
    """A data source that a job can read. Subclass it to add a custom source kind."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Return a lazy DataFrame, so that later filters and projections can be pushed down to the scan."""

    def is_repeatable(self, spark: SparkSession) -> bool:
        """Return whether a ``read`` result has the same rows on every evaluation. If not, jobs materialize it for reuse."""
        return False


@dataclass(frozen=True)
class FrameSource(Source):
    """A source that wraps an existing DataFrame."""

    frame: DataFrame

    def read(self, spark: SparkSession) -> DataFrame:
        return self.frame
