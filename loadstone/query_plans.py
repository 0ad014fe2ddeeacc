"""Helpers that inspect a DataFrame's query plan without triggering a Spark job."""

from __future__ import annotations

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from loadstone.storage.filesystem import path_of_uri

_LEAVES_WITHOUT_STORAGE = {"LocalRelation", "OneRowRelation", "Range", "CTERelationRef"}


def get_scanned_paths(df: DataFrame) -> set[str] | None:
    """Return the files and folders that ``df`` scans, including in subqueries, or None if any are unknown."""
    plan = df._jdf.queryExecution().analyzed()
    paths = set(map(path_of_uri, df.inputFiles()))
    for leaf in (
        leaf
        for subplan in [plan, *_iter_scala_seq(plan.subqueriesAll())]
        for leaf in _iter_scala_seq(subplan.collectLeaves())
    ):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            roots = leaf.relation().location().rootPaths().mkString("\0").split("\0")
            paths.update(
                re.sub(r"^(\w+):/(?!/)", r"\1:///", root) for root in roots if root
            )
        elif leaf.nodeName() not in _LEAVES_WITHOUT_STORAGE:
            return None
    return paths


def has_cartesian_join(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Cartesian product or a nested loop join."""
    return bool(
        re.search(
            "CartesianProduct|NestedLoopJoin",
            df._jdf.queryExecution().sparkPlan().toString(),
        )
    )


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return (sequence.apply(index) for index in range(sequence.size()))
