"""Extract, transform and load as separate calls, for pipelines whose tables are independent.

Sources, transform chains and targets are paired by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadstone.errors import JobDefinitionError
from loadstone.operators.transforms import Transform, chain
from loadstone.plans.job import Input, Job, Output
from loadstone.plans.runner import run_job
from loadstone.sources import FrameSource, Source
from loadstone.targets import Target


def extract(spark: SparkSession, sources: Sequence[Source]) -> list[DataFrame]:
    return [source.read(spark) for source in sources]


def transform(
    dfs: Sequence[DataFrame], chains: Sequence[Sequence[Transform]]
) -> list[DataFrame]:
    """Apply each chain of transforms to the corresponding DataFrame, from left to right."""
    _require_same_length(dfs, chains, "transform chains")
    return [df.transform(chain(*transforms)) for df, transforms in zip(dfs, chains)]


def load(dfs: Sequence[DataFrame], targets: Sequence[Target]) -> None:
    """Write each DataFrame to its target, in order. A target may also be one of the sources."""
    _require_same_length(dfs, targets, "targets")
    if dfs:
        inputs = [
            Input(f"table_{index}", FrameSource(df)) for index, df in enumerate(dfs)
        ]
        outputs = [Output(entry.name, target) for entry, target in zip(inputs, targets)]
        run_job(dfs[0].sparkSession, Job("load", inputs, outputs=outputs))


def _require_same_length(
    dfs: Sequence[DataFrame], items: Sequence[object], label: str
) -> None:
    if len(dfs) != len(items):
        raise JobDefinitionError(
            f"{len(dfs)} tables cannot be paired with {len(items)} {label}"
        )
