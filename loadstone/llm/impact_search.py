"""Exact top-k inner product search, evaluated score-at-a-time over an impact-ordered index (Anh and Moffat, 2006).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Every block
is run against every shard, and the per-shard top-k results are merged for each query.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from loadstone.functions.columns import column
from loadstone.llm.tasks import map_cogroups, lengths_to_offsets
from loadstone.storage.scratch import materialize

_IMPACT_LEVELS = 32
# The inner product of two vectors with norms below this limit cannot overflow 64 bits.
_MAX_NORM = 3e9


def quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    """Materialize ``vec_id`` and ``vector``, quantizing each component x to floor(scale * x).

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is
    large enough that a score could overflow. Rows are deduplicated by id, keeping the minimum vector.
    """
    scaled = transform(column(vector_column), lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_rows = df.filter(
        column(id_column).isNotNull() & (squared_norm < _MAX_NORM**2)
    )
    by_id = valid_rows.groupBy(column(id_column).cast("long").alias("vec_id"))
    return materialize(
        by_id.agg(F.min(transform(scaled, lambda x: floor(x))).alias("vector"))
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 16384,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    Both inputs must have the schema returned by ``quantize_vectors``. A query never matches the vector
    with its own id, and ties are broken by the smaller id. If a query has fewer than ``k`` candidates,
    all are returned. The shorter of two vectors is zero-padded, even if it is empty.
    """
    n_shards = vectors.count() // shard_rows + 1
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    # Every shard is replicated and indexed per block, so use only as many blocks as memory and parallelism require.
    n_blocks = max(queries.count() // block_rows + 1, n_cores // n_shards)
    vector_shards = vectors.select(
        "vec_id",
        "vector",
        _hash_partition_id(n_shards).alias("shard"),
        _explode_partition_ids(n_blocks).alias("block"),
    )
    query_blocks = queries.select(
        "vec_id",
        "vector",
        _explode_partition_ids(n_shards).alias("shard"),
        _hash_partition_id(n_blocks).alias("block"),
    )
    # Each (shard, block) group is small but compute-heavy, so set the task count explicitly rather than by data size.
    n_tasks = min(
        n_shards * n_blocks * 2,
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4,
    )
    group_keys = ["shard", "block"]
    shard_top_k = map_cogroups(
        vector_shards.repartition(n_tasks, *group_keys),
        query_blocks.repartition(n_tasks, *group_keys),
        group_keys,
        partial(_search_shard, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class ImpactIndex:
    """An impact-ordered inverted index for one shard.

    Each dimension maps to two terms, one for positive and one for negative values. A posting's impact
    is its quantized magnitude. A term's postings are grouped into one segment per impact, highest first.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._step = max(1, -(-np.abs(vectors).max() // _IMPACT_LEVELS))
        signed_impacts = np.rint(vectors / self._step).astype(np.int64)
        self._rounding_errors = np.linalg.norm(
            vectors - signed_impacts * self._step, axis=1
        )
        impacts = np.hstack([signed_impacts, -signed_impacts])
        rows, terms = np.nonzero(impacts > 0)
        segments = (terms + 1) * _IMPACT_LEVELS - impacts[rows, terms]
        self._postings = rows[np.argsort(segments, kind="stable")]
        self._sizes = np.bincount(segments, minlength=impacts.shape[1] * _IMPACT_LEVELS)
        self._starts = lengths_to_offsets(self._sizes)
        self.n_postings_read = 0

    def search(
        self, query: np.ndarray, k: int, excluded_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` vectors."""
        candidates = self._possible_members(
            query, k, np.flatnonzero(self._ids != excluded_id)
        )
        ids = self._ids[candidates]
        scores = self._vectors[candidates] @ query
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def _possible_members(
        self, query: np.ndarray, k: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Score segments by descending contribution, pruning rows that cannot reach the top ``k`` until few remain."""
        contributions = np.outer(
            np.concatenate([query, -query]) * float(self._step),
            np.arange(_IMPACT_LEVELS, 0, -1),
        )
        partial_scores = np.zeros(len(self._ids))
        threshold = np.abs(contributions).max() / 4
        # Cauchy-Schwarz bound on the quantization error. The extra 1 covers floating-point rounding.
        error_bounds = np.linalg.norm(query) * (self._rounding_errors + 1)
        while len(candidates) > max(k, len(self._ids) // 16) and contributions.any():
            threshold /= 4
            segment_mask = np.abs(contributions) >= threshold
            partial_scores += self._add_up(contributions, segment_mask)
            contributions[segment_mask] = 0
            top_k = candidates[np.argpartition(partial_scores[candidates], -k)[-k:]]
            lower_bound = (self._vectors[top_k] @ query).min()
            max_remaining = contributions.max(axis=1, initial=0).sum()
            candidates = candidates[
                partial_scores[candidates] + error_bounds[candidates] + max_remaining
                >= lower_bound
            ]
        return candidates

    def _add_up(
        self, contributions: np.ndarray, segment_mask: np.ndarray
    ) -> np.ndarray:
        """Sum contributions per row. A term's selected segments are contiguous, so they are read as one slice."""
        first_segments = np.arange(
            len(contributions)
        ) * _IMPACT_LEVELS + segment_mask.argmax(axis=1)
        slices = map(
            slice,
            self._starts[first_segments].tolist(),
            self._starts[first_segments + segment_mask.sum(axis=1)].tolist(),
        )
        rows = np.concatenate([self._postings[term_slice] for term_slice in slices])
        self.n_postings_read += len(rows)
        return np.bincount(
            rows,
            np.repeat(contributions[segment_mask], self._sizes[segment_mask.ravel()]),
            minlength=len(self._ids),
        )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _search_shard(k: int, shard: pa.Table, block: pa.Table) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(shard) and len(block):
        matrix = _to_matrix(
            pa.concat_arrays([*shard["vector"].chunks, *block["vector"].chunks])
        )
        index = ImpactIndex(shard["vec_id"].to_numpy(), matrix[: len(shard)])
        for query_id, query in zip(block["vec_id"].to_numpy(), matrix[len(shard) :]):
            ids, scores = index.search(query, k, query_id)
            results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
