"""Flatten parent-child hierarchies of any depth, including those with cycles.

Both operators use pointer jumping. Each node points to an ancestor, and each iteration follows the
ancestors' own pointers, quadrupling the distance covered. The number of iterations is logarithmic
in the depth, and each one holds only a few rows per node, whereas a closure table of all ancestor
pairs would grow quadratically with the depth.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    posexplode,
    when,
)

from loadstone.functions.columns import Names, column, to_name_list, quote
from loadstone.operators.skew import hide_partitioning
from loadstone.storage.scratch import materialize

_JUMPS_PER_PASS = 3


def find_roots(nodes: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Return each node's ID, its ``root_id`` and its distance to the root (``n_links``). IDs must be unique.

    A root is a node whose parent is null or unknown. Both results are null for nodes in or below a cycle.
    """
    is_root = col("_up").isNull()
    state = materialize(
        _resolve_parents(nodes, id_column, parent_column, []).select(
            "_id",
            coalesce("_up", "_id").alias("_up"),
            (~is_root).cast("bigint").alias("_links"),
            is_root.alias("_done"),
        )
    )
    resolved_dfs, jump_distance = [], 1
    while True:
        resolved_dfs.append(state.filter("_done"))
        pending = state.filter("NOT _done")
        ancestors = reduce(DataFrame.union, resolved_dfs, pending).toDF(
            "_up", "_next_up", "_next_links", "_next_done"
        )
        for _ in range(_JUMPS_PER_PASS):
            pending = pending.join(ancestors, "_up").selectExpr(
                "_id",
                "_next_up AS _up",
                "_links + _next_links AS _links",
                "_next_done AS _done",
            )
        state = materialize(pending)
        jump_distance *= _JUMPS_PER_PASS + 1
        # Depths are contiguous: if the deepest level resolvable so far is empty, so are all deeper levels.
        if state.filter(col("_done") & (col("_links") == jump_distance - 1)).isEmpty():
            break
    return reduce(DataFrame.union, resolved_dfs, state).select(
        col("_id").alias(id_column),
        when(col("_done"), col("_up")).alias("root_id"),
        when(col("_done"), col("_links").cast("int")).alias("n_links"),
    )


def subtree_totals(
    nodes: DataFrame, id_column: str, parent_column: str, measures: Names
) -> DataFrame:
    """Return each node's ID with every measure summed over the node and its descendants.

    A node is counted once per subtree, so all nodes in the same cycle get the same totals.
    """
    measures = to_name_list(measures)
    base_nodes = materialize(
        _resolve_parents(nodes, id_column, parent_column, measures)
    )
    state, resolved_dfs = base_nodes.withColumn("_label", col("_id")), []
    while True:
        state = materialize(_propagate_totals(state, measures))
        progress = state.agg(
            count_distinct("_up").alias("still_reached"),
            count_if("_reached").alias("reached"),
            count_if(col("_reached") & col("_relabelled")).alias("relabelled"),
        ).first()
        only_cycles_remain = (
            progress.still_reached == progress.reached and not progress.relabelled
        )
        if only_cycles_remain or not progress.still_reached:
            break
        is_active = col("_up").isNotNull() | col("_reached")
        resolved_dfs.append(state.filter(~is_active))
        state = state.filter(is_active)

    if progress.still_reached:
        resolved_dfs += [
            state.filter("NOT _reached"),
            _compute_cycle_totals(state, base_nodes, measures),
        ]
    else:
        resolved_dfs.append(state)
    output_columns = [col("_id").alias(id_column), *map(quote, measures)]
    return reduce(DataFrame.union, (df.select(*output_columns) for df in resolved_dfs))


def _resolve_parents(
    nodes: DataFrame, id_column: str, parent_column: str, extra_columns: list[str]
) -> DataFrame:
    edge_columns = [
        column(id_column).alias("_id"),
        column(parent_column).alias("_parent"),
    ]
    children = nodes.select(*edge_columns, *map(quote, extra_columns))
    parents = nodes.select(column(id_column).alias("_up"))
    return children.join(parents, col("_parent") == col("_up"), "left").drop("_parent")


def _propagate_totals(state: DataFrame, measures: list[str]) -> DataFrame:
    """Add each node's total to the ancestors it jumps to, and advance its pointer.

    ``_reached`` marks the targets of the final jump. This set shrinks with each iteration until only
    cycle nodes remain. ``_label`` is the minimum ID on the path so far and identifies a cycle once it
    has converged. Totals within a cycle count nodes more than once and are discarded later.
    """
    ancestors = state.selectExpr(
        "_id AS _up", "_up AS _next_up", "_label AS _next_label"
    )
    paths = state.withColumn("_landings", array("_id"))
    for _ in range(_JUMPS_PER_PASS):
        paths = paths.join(ancestors, "_up", "left").selectExpr(
            "array_append(_landings, _up) AS _landings",
            "_next_up AS _up",
            "least(_label, _next_label) AS _label",
            "_next_label < _label AS _relabelled",
            *map(quote, measures),
        )
    is_start_node = col("_jump") == 0
    return (
        paths.select("*", posexplode("_landings").alias("_jump", "_id"))
        .filter(col("_id").isNotNull())
        .groupBy("_id")
        .agg(
            *(
                F.max(when(is_start_node, col(name))).alias(name)
                for name in ("_up", "_label", "_relabelled")
            ),
            (F.max("_jump") == _JUMPS_PER_PASS).alias("_reached"),
            *(F.sum(column(name)).alias(name) for name in measures),
        )
    )


def _compute_cycle_totals(
    state: DataFrame, base_nodes: DataFrame, measures: list[str]
) -> DataFrame:
    """For each node in a cycle, sum the measures over all nodes that now point into that cycle."""
    cycle_nodes = state.filter("_reached").select("_id", "_label")
    totals = (
        state.select("_id", "_up")
        .join(cycle_nodes.withColumnRenamed("_id", "_up"), "_up")
        .join(base_nodes.drop("_up"), "_id")
        .groupBy("_label")
        .agg(*(F.sum(column(name)).alias(name) for name in measures))
    )
    return cycle_nodes.join(hide_partitioning(totals), "_label")
