"""Tests for top-k search, checked against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from loadstone.llm.impact_search import ImpactIndex, quantize_vectors, top_k_search
from tests.llm.samples import with_conflicting_columns
from tests.support import sort_rows, collect_sorted

RNG = np.random.default_rng(0)
MATRICES = {
    "dense": RNG.normal(0, 32, (2000, 64)),
    "sparse": RNG.exponential(300, (2000, 200)) * (RNG.random((2000, 200)) < 0.1),
    "ties": RNG.integers(-1, 2, (2000, 4)),
    "one outlier": np.vstack([RNG.normal(0, 5, (500, 8)), np.full((1, 8), 10**9)]),
    "zeros": np.zeros((100, 3)),
}


def run_search(spark, rows, k, **options):
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "id long, values array<float>")
    )
    vectors = quantize_vectors(df, "id", "values", 256)
    return collect_sorted(
        top_k_search(vectors, vectors.filter("vec_id % 10 = 0"), k, **options)
    )


def reference_search(rows, k):
    vectors = {
        vec_id: [math.floor(256 * float(np.float32(x))) for x in values]
        for vec_id, values in rows
    }
    for query_id in (vec_id for vec_id in vectors if vec_id % 10 == 0):
        candidates = [
            (-sum(map(math.prod, zip(vectors[query_id], vectors[n]))), n)
            for n in vectors
            if n != query_id
        ]
        yield from (
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(sorted(candidates)[:k], start=1)
        )


@pytest.mark.parametrize("kind", MATRICES)
def test_index_search_matches_brute_force(kind):
    vectors = MATRICES[kind].astype(np.int64)
    ids = np.arange(len(vectors))[::-1]
    index = ImpactIndex(ids, vectors)
    for query_id, query in zip(ids[-40:], vectors[-40:]):
        expected = sorted(
            (-score, vec_id)
            for score, vec_id in zip(vectors @ query, ids)
            if vec_id != query_id
        )[:5]
        neighbour_ids, scores = index.search(query, 5, query_id)
        assert list(zip(-scores, neighbour_ids)) == expected


def test_search_terminates_before_reading_all_postings():
    vectors = MATRICES["dense"].astype(np.int64)
    index = ImpactIndex(np.arange(len(vectors)), vectors)
    index.search(vectors[0], 5, 0)
    assert 0 < index.n_postings_read < 0.9 * np.count_nonzero(vectors)


def test_search_across_shards_and_blocks_with_heavily_duplicated_vector(spark):
    rows = [
        (n - 30, MATRICES["dense"][n * (n % 3 > 0), :8].clip(-50, 50).tolist())
        for n in range(300)
    ]
    assert run_search(spark, rows, 5, shard_rows=70, block_rows=12) == sort_rows(
        reference_search(rows, 5)
    )


def test_handles_edge_case_vectors(spark):
    valid = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (2, []),
        (3, [1e6, 1e6, 1e6]),
        (10, [0.0, 0.0]),
        (0, [0.5, -0.001]),
    ]
    invalid = [
        (20, None),
        (30, [1.0, None]),
        (40, [math.nan]),
        (50, [-math.inf]),
        (60, [3e38]),
        (None, [1.0]),
    ]
    assert run_search(spark, valid + invalid, 5) == sort_rows(
        reference_search(valid, 5)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_empty_without_queries_or_candidates(spark, rows):
    assert run_search(spark, rows, 5) == []
