"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from loadstone.llm.gray_index import GrayTree, gray_rank, find_spanning_edges
from loadstone.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    find_near_duplicate_groups,
)
from loadstone.session import session_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    PROSE,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def reference_near_pairs(codes, max_distance):
    codes = np.asarray(codes, np.int64).view(np.uint64)
    return list(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(codes[:, None] ^ codes) <= max_distance, 1)
            )
        )
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_clustered_codes():
    """Generate random codes, a dense cluster varying in 20 bits, and a long chain of near neighbors."""
    rng = np.random.default_rng(0)
    random_codes = rng.integers(-(2**63), 2**63, 300)
    cluster = random_codes[0] ^ (rng.random((500, 20)) < 0.35) @ (
        1 << rng.permutation(64)[:20]
    )
    chain = np.bitwise_xor.accumulate(
        [np.bitwise_or.reduce(1 << rng.permutation(64)[:4]) for _ in range(60)]
    )
    return np.unique(np.concatenate([random_codes, cluster, chain]))


def test_fingerprints_match_reference_for_edge_case_and_long_texts():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c",
        "a b c d",
        "a b c d e",
        generate_text(0, 20_000),
    ]
    assert fingerprints(4, pa.array(texts)).to_pylist() == list(
        map(plain_fingerprint, texts)
    )
    assert fingerprints(4, pa.array([""])).to_pylist() == [0]


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ ranks >> 1), ranks)


@pytest.mark.parametrize("max_distance", [0, 4, 9, 64])
def test_gray_tree_finds_each_near_pair_exactly_once(max_distance):
    codes = make_clustered_codes().view(np.uint64)
    codes = codes[np.argsort(gray_rank(codes))]
    pair_batches = GrayTree(codes).near_pairs(
        max_distance, np.full(len(codes), len(codes) - 1)
    )
    assert sorted(
        pair for batch in pair_batches for pair in zip(*batch)
    ) == reference_near_pairs(codes.view(np.int64), max_distance)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    codes = make_clustered_codes().tolist()
    edges_df = find_spanning_edges(
        spark.createDataFrame([(code,) for code in codes], "fingerprint long"),
        4,
        bucket_rows=16,
    )
    expected = reference_connected_components(
        codes, [(codes[a], codes[b]) for a, b in reference_near_pairs(codes, 4)]
    )
    assert reference_connected_components(codes, edges_df.collect()) == expected


def test_groups_exact_and_near_duplicates(spark):
    words = generate_text(1, 2400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        PROSE.upper(),
        *(" ".join(words[n : n + 2000]) for n in range(0, 400, 8)),
    ]
    codes = list(map(plain_fingerprint, texts))
    components = reference_connected_components(
        range(len(texts)), reference_near_pairs(codes, 4)
    )
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, list(enumerate(texts)))), 4, 4
    )
    assert collect_sorted(groups_df) == sort_rows(
        (n, code, components[n]) for n, code in enumerate(codes)
    )
    assert len(set(components.values())) < len(set(codes))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (None, PROSE),
        (3, PROSE),
        (2, PROSE.upper()),
        (2, PROSE.upper()),
        (2, "other"),
        (None, "alone"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*rows, (8, ""), (7, None)])
    )
    deduplicated_df = drop_near_duplicates(docs_df, 4, 4)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(2, PROSE.upper()), (2, "other"), (None, "alone"), (7, None)]
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == sort_rows(
        expected
    )


def test_deduplication_shuffles_text_column_once(spark, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        drop_near_duplicates(
            make_documents(spark, [(1, PROSE), (2, PROSE)]), 4, 4
        ).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, []), 4, 4).collect() == []
