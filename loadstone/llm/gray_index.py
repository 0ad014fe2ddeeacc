"""Hamming distance search over 64-bit fingerprints, using a hierarchical index in Gray code order.

Neighbours in Gray code order share many bits. The index groups them into a tree and stores each
group's common bits once, in its node. A search accumulates the distance as it descends and prunes a
subtree once the threshold is exceeded (Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce", 2015).

Spark builds the top levels. If the bits are partitioned into d + 1 masks, two fingerprints within
distance d must match under at least one mask, and so share the bucket for that masked value.
Oversized buckets are split recursively in the same way, on the bits that vary within the bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    transform,
    xxhash64,
)

from loadstone.llm.frames import join_null_safe
from loadstone.llm.tasks import (
    map_batches,
    lengths_to_segment_ids,
    ranges,
    rebatch_by_group,
)
from loadstone.storage.scratch import materialize

_FAN_OUT = 4
_SEARCH_BATCH_SIZE = 1 << 15


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, bucket_rows: int = 8192
) -> DataFrame:
    """Return edges (``high``, ``low``) that span the connected components of the fingerprint similarity graph.

    Two fingerprints are adjacent if their Hamming distance is at most ``max_distance``. Values in the
    ``fingerprint`` column must be distinct. Each bucket has at most ``bucket_rows`` rows and emits
    fewer edges than it has rows, regardless of how many pairs match.
    """
    if not 0 <= max_distance < bucket_rows.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of bucket_rows"
        )
    root_bucket_df = fingerprints_df.select("fingerprint", lit(0).alias("bucket"))
    masks = (
        fingerprints_df.sparkSession.range(1)
        .select(_split_bits_into_masks(lit(-1), max_distance + 1))
        .first()[0]
    )
    bucketed_df = _divide(root_bucket_df, lit(masks).cast("array<long>"))
    partitioned_df = (
        _split_oversized_buckets(bucketed_df, max_distance, bucket_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return map_batches(
        partitioned_df, partial(_find_bucket_edges, max_distance), "high long, low long"
    ).distinct()


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected binary Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


class GrayTree:
    """Search tree over consecutive codes. A node's mask selects the bits common to its codes but not its parent's."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        set_in_all = set_in_any = codes
        self._patterns = [codes]
        self._masks = [~np.zeros_like(codes)]
        while len(set_in_all) > 1:
            group_starts = np.arange(0, len(set_in_all), _FAN_OUT)
            set_in_all = np.bitwise_and.reduceat(set_in_all, group_starts)
            set_in_any = np.bitwise_or.reduceat(set_in_any, group_starts)
            common_bits = ~(set_in_all ^ set_in_any)
            self._masks[-1] &= ~common_bits.repeat(_FAN_OUT)[: len(self._masks[-1])]
            self._patterns.append(set_in_all)
            self._masks.append(common_bits)

    def near_pairs(
        self, max_distance: int, last_candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all index pairs i < j <= ``last_candidates[i]`` within ``max_distance``, in bounded batches."""
        queries = np.flatnonzero(last_candidates > np.arange(len(self._codes)))
        stack = [
            (
                len(self._masks) - 1,
                queries,
                np.zeros_like(queries),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            height, *search_state = stack.pop()
            if len(search_state[0]) > _SEARCH_BATCH_SIZE:
                stack.append(
                    (height, *(array[_SEARCH_BATCH_SIZE:] for array in search_state))
                )
            queries, nodes, distances = (
                array[:_SEARCH_BATCH_SIZE] for array in search_state
            )
            differing_bits = (
                self._codes[queries] ^ self._patterns[height][nodes]
            ) & self._masks[height][nodes]
            distances = distances + np.bitwise_count(differing_bits)
            matches = np.flatnonzero(distances <= max_distance)
            queries = queries[matches]
            nodes = nodes[matches]
            distances = distances[matches]
            if height == 0:
                yield queries, nodes
                continue
            codes_per_child = _FAN_OUT ** (height - 1)
            child_starts = np.maximum(
                nodes * _FAN_OUT, (queries + 1) // codes_per_child
            )
            counts = (
                np.minimum(
                    (nodes + 1) * _FAN_OUT,
                    last_candidates[queries] // codes_per_child + 1,
                )
                - child_starts
            )
            stack.append(
                (
                    height - 1,
                    queries.repeat(counts),
                    ranges(child_starts, counts),
                    distances.repeat(counts),
                )
            )


def _split_bits_into_masks(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_masks`` masks."""
    all_bits = transform(
        sequence(lit(0), lit(63)), lambda n: call_function("shiftleft", expr("1L"), n)
    )
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, index: index % n_masks == mask_index)
        return aggregate(mask_bits, expr("0L"), lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(n_masks - 1)), build_mask)


def _divide(bucketed_df: DataFrame, masks: Column) -> DataFrame:
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    exploded_df = bucketed_df.withColumn("mask", explode(masks))
    return exploded_df.select(
        "fingerprint", xxhash64("bucket", "mask", masked_bits).alias("bucket")
    )


def _split_oversized_buckets(
    bucketed_df: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    varying_bits = bit_and("fingerprint").bitwiseXOR(bit_or("fingerprint"))
    oversized_df = materialize(
        bucketed_df.groupBy("bucket")
        .agg(count("*").alias("size"), varying_bits.alias("varying"))
        .filter(col("size") > bucket_rows)
        .select(
            "bucket",
            _split_bits_into_masks(col("varying"), max_distance + 1).alias("masks"),
        )
    )
    if oversized_df.isEmpty():
        return bucketed_df
    with_masks_df = materialize(
        join_null_safe(bucketed_df, oversized_df, {"bucket": col("bucket")})
    )
    split_df = _split_oversized_buckets(
        _divide(with_masks_df, col("masks")), max_distance, bucket_rows
    )
    return with_masks_df.filter("masks IS NULL").drop("masks").unionByName(split_df)


def _find_bucket_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, sizes in rebatch_by_group(batches, "bucket"):
        codes = batch["fingerprint"].to_numpy().view(np.uint64)
        codes = codes[np.lexsort((gray_rank(codes), lengths_to_segment_ids(sizes)))]
        roots = np.arange(len(codes))
        for left, right in GrayTree(codes).near_pairs(
            max_distance, np.repeat(np.cumsum(sizes) - 1, sizes)
        ):
            roots = _union_sets(roots, left, right)
        non_roots = np.flatnonzero(codes != codes[roots])
        endpoints = codes[non_roots].view(np.int64), codes[roots[non_roots]].view(
            np.int64
        )
        yield pa.record_batch(
            {"high": np.maximum(*endpoints), "low": np.minimum(*endpoints)}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find). ``roots`` maps each index to the smallest index in its set."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
