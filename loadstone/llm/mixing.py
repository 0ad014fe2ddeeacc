"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

At a sampling rate of 1.3, each document in a source gets one copy, plus a second with probability 0.3.
Independent Bernoulli sampling would randomly miss the target. Instead, documents are paired and
probability mass is transferred between them, preserving the pair's expected size, until one reaches
probability 0 or 1. The other is paired again, up a reduction tree whose nodes are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from loadstone.functions.columns import column
from loadstone.llm.frames import join_null_safe, unique_column_name
from loadstone.llm.tasks import map_batches, ranges, rebatch_by_group
from loadstone.operators.sequence import number_rows
from loadstone.storage.scratch import materialize

_CANDIDATE_SCHEMA = (
    "source_key long, node long, key long, size double, mass double, is_chosen boolean"
)


def compute_document_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` for every row. Null or negative sizes become 0."""
    return materialize(
        docs.select(
            "doc_id", "source", greatest(size.cast("long"), lit(0)).alias("size")
        )
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to sources round-robin, in code point order with the null source last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    numbered = number_rows(sources, "number", ["is_null", "source"], after=-1)
    return numbered.select(
        "source", lit(list(weights))[col("number") % len(weights)].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, scale: float, max_repeats: float
) -> DataFrame:
    """Allocate ``scale`` times the total size across sources by weight.

    Each target is capped at ``max_repeats`` times its source's size, and the excess is redistributed
    by weight. ``weights`` has ``source`` and ``weight`` columns; duplicate sources use their maximum
    weight. Sources without a positive weight get a target of 0. Null is treated as a regular source.
    Returns ``source``, ``n_docs``, ``source_size`` and ``target``.
    """
    totals = sizes.groupBy("source").agg(
        count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        join_null_safe(totals, source_weights, {"source": col("source")})
    )
    weight = greatest("weight", lit(0.0))
    max_target = when(weight > 0, col("source_size") * float(max_repeats)).otherwise(
        0.0
    )

    size_per_weight = 0.0
    while True:
        is_capped = max_target <= weight * size_per_weight
        remaining_budget = F.sum("source_size") * float(scale) - F.sum(
            when(is_capped, max_target).otherwise(0.0)
        )
        next_size_per_weight = sources.agg(
            remaining_budget / F.sum(when(~is_capped, weight))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.withColumn(
                "target", least(max_target, weight * size_per_weight)
            ).drop("weight")
        size_per_weight = next_size_per_weight


def plan_mix(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, fan_in: int = 1024
) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` to each row from ``compute_document_sizes``.

    ``copies`` is the source's target divided by its size, rounded up or down. One document per source
    remains undecided at the root of the tree and is rounded to the nearest integer, so a source misses
    its target by at most half its largest document. Rows with the same id and source, including nulls,
    are treated as one document. Documents of size 0 get no copies, and empty input yields an empty plan.
    The plan depends on the rows and the ``seed``, but not on row order or partitioning. Each tree node
    holds about ``fan_in`` documents, regardless of source size.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    source_key = xxhash64("source", isnull("source"))
    docs = join_null_safe(sizes, targets, {"source": col("source")}).withColumns(
        {"source_key": source_key, "key": xxhash64(lit(seed), source_key, "doc_id")}
    )
    candidates = (
        docs.filter((rate % 1 > 0) & (col("size") > 0))
        .groupBy(
            "source_key", pmod("key", ceil(col("n_docs") / fan_in)).alias("node"), "key"
        )
        .agg(
            F.sum("size").cast("double").alias("size"),
            (F.sum("size") * F.max(rate % 1)).alias("mass"),
        )
    )
    rounded_up = _round_in_tree(
        candidates, targets.agg(F.max("n_docs")).first()[0] or 0, fan_in
    )
    docs = join_null_safe(
        docs,
        rounded_up.withColumn("extra", lit(1)),
        {name: col(name) for name in rounded_up.columns},
    )
    copies = when(col("size") > 0, floor(rate) + coalesce("extra", lit(0))).otherwise(0)
    return docs.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its ``copies`` in ``plan``."""
    copies_column = unique_column_name(docs, "_copies")
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy("doc_id", "source")
        .agg(F.max("copies").alias(copies_column))
    )
    sampled_docs = join_null_safe(
        docs, copy_counts, {"doc_id": col("doc_id"), "source": col("source")}, "inner"
    )
    return sampled_docs.withColumn(
        copies_column, explode(sequence(lit(1), copies_column))
    ).select(*map(column, docs.columns))


def _round_in_tree(
    candidates: DataFrame, max_per_source: int, fan_in: int
) -> DataFrame:
    """Return ``source_key`` and ``key`` for the candidates that are rounded up."""
    partitioned = candidates.repartition("source_key", "node").sortWithinPartitions(
        "source_key", "node", "key"
    )
    node_results = materialize(
        map_batches(partitioned, _round_within_nodes, _CANDIDATE_SCHEMA)
    )
    if max_per_source <= fan_in:
        return node_results.filter("is_chosen OR 2 * mass >= size").select(
            "source_key", "key"
        )
    residuals = (
        node_results.filter("NOT is_chosen")
        .drop("is_chosen")
        .withColumn("node", floor(col("node") / fan_in))
    )
    chosen_residuals = _round_in_tree(residuals, -(-max_per_source // fan_in), fan_in)
    return (
        node_results.filter("is_chosen")
        .select("source_key", "key")
        .unionByName(chosen_residuals)
    )


def _round_within_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round each node's candidates pairwise. Yield those rounded up, plus one residual per node with its mass."""
    for batch, n_active in rebatch_by_group(batches, "source_key", "node"):
        keys = batch["key"].to_numpy().view(np.uint64)
        sizes = batch["size"].to_numpy()
        masses = batch["mass"].to_numpy().copy()
        is_chosen = np.zeros(len(batch), bool)
        is_active = np.ones(len(batch), bool)
        while n_active.max() > 1:
            active_indices = np.flatnonzero(is_active)
            pair_ends = np.flatnonzero(ranges(0, n_active) % 2)
            a = active_indices[pair_ends - 1]
            b = active_indices[pair_ends]
            max_gain_a = np.minimum(sizes[a] - masses[a], masses[b])
            max_gain_b = np.minimum(sizes[b] - masses[b], masses[a])
            # This probability preserves the expected mass of both candidates.
            a_receives = (
                _hash_to_uniform(keys[a], keys[b]) * (max_gain_a + max_gain_b)
                < max_gain_b
            )
            receiver = np.where(a_receives, a, b)
            donor = np.where(a_receives, b, a)
            pair_mass = masses[a] + masses[b]
            is_saturated = pair_mass >= sizes[receiver]
            is_chosen[receiver] = is_saturated
            is_active[np.where(is_saturated, receiver, donor)] = False
            masses[np.where(is_saturated, donor, receiver)] = (
                pair_mass - is_saturated * sizes[receiver]
            )
            n_active = (n_active + 1) // 2
        result = batch.drop_columns("mass").append_column("mass", pa.array(masses))
        yield result.append_column("is_chosen", pa.array(is_chosen)).filter(
            is_chosen | is_active
        )


def _hash_to_uniform(left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
    """Hash each pair of keys to a uniform value in [0, 1), using the SplitMix64 constants."""
    bits = left_keys * 0x9E3779B97F4A7C15 + right_keys
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return (bits >> 11) / 2**53
