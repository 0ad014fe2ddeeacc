"""Job definitions, validated on construction so that an invalid job fails before any write."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from loadstone.errors import JobDefinitionError
from loadstone.sources import Source
from loadstone.targets import Target

# All of Spark's named storage levels, plus DEFAULT for the level used by DataFrame.cache.
CACHE_LEVELS = {
    name: level
    for name, level in vars(StorageLevel).items()
    if isinstance(level, StorageLevel)
}
CACHE_LEVELS["DEFAULT"] = StorageLevel.MEMORY_AND_DISK_DESER

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class _NamedTable:
    name: str
    _: KW_ONLY
    cache: str | None = None

    def __post_init__(self):
        if self.cache and self.cache not in CACHE_LEVELS:
            raise JobDefinitionError(
                f"unknown cache level {self.cache!r}; use one of {', '.join(CACHE_LEVELS)}"
            )


@dataclass(frozen=True)
class Input(_NamedTable):
    """A source that steps and outputs reference by name."""

    source: Source


@dataclass(frozen=True)
class Step(_NamedTable, ABC):
    """A table derived from earlier tables. Reusing a name shadows the earlier table from then on.

    A result that is merged, or written more than once, is materialized first so that every consumer
    sees the same rows. Mark the step ``repeatable`` to skip materialization when it is deterministic
    and cheap to recompute.
    """

    _: KW_ONLY
    repeatable: bool = False

    @abstractmethod
    def compute(
        self, spark: SparkSession, tables: Tables, parameters: Mapping[str, object]
    ) -> DataFrame:
        """Return the step's result."""


@dataclass(frozen=True)
class SqlStep(Step):
    """A SQL query over earlier tables. Job parameters are bound to its ``:NAME`` markers as values."""

    sql: str

    def compute(
        self, spark: SparkSession, tables: Tables, parameters: Mapping[str, object]
    ) -> DataFrame:
        return spark.sql(self.sql, args=dict(parameters))


@dataclass(frozen=True)
class PythonStep(Step):
    """A Python function, called with the session and all previously defined tables."""

    function: Callable[[SparkSession, Tables], DataFrame]

    def compute(
        self, spark: SparkSession, tables: Tables, parameters: Mapping[str, object]
    ) -> DataFrame:
        return self.function(spark, tables)


@dataclass(frozen=True)
class OperatorStep(Step):
    """A DataFrame operator, called with the ``inputs`` tables by position and ``settings`` as keyword arguments."""

    operator: Callable[..., DataFrame]
    inputs: Sequence[str]
    settings: Mapping[str, object] = field(default_factory=dict)

    def compute(
        self, spark: SparkSession, tables: Tables, parameters: Mapping[str, object]
    ) -> DataFrame:
        return self.operator(*(tables[name] for name in self.inputs), **self.settings)


@dataclass(frozen=True)
class Output:
    """A named table and its target. The run id is written to ``run_id_column`` for this target only."""

    name: str
    target: Target
    run_id_column: str | None = None


@dataclass(frozen=True)
class Job:
    """A pipeline that reads inputs, computes steps and writes outputs, each in the order given."""

    name: str
    inputs: Sequence[Input] = ()
    steps: Sequence[Step] = ()
    outputs: Sequence[Output] = ()
    parameters: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        defined_names = {entry.name for entry in self.inputs}
        for step in self.steps:
            if isinstance(step, OperatorStep):
                self._require(step.inputs, defined_names)
            defined_names.add(step.name)
        self._require([output.name for output in self.outputs], defined_names)
        if len({name.lower() for name in defined_names}) < len(defined_names):
            raise JobDefinitionError(
                f"job {self.name} has table names that differ only in case, as SQL ignores it"
            )

    def _require(self, names: Sequence[str], defined_names: set[str]) -> None:
        if undefined_names := [name for name in names if name not in defined_names]:
            raise JobDefinitionError(
                f"job {self.name} uses {', '.join(undefined_names)} without defining it first"
            )
