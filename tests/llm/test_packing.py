"""Tests for sequence packing. Subset sums are checked against brute force, and token IDs against the tokenizer."""

from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadstone.llm.packing import (
    assemble_sequences,
    pack_documents,
    plan_slots,
    solve_subset_sum,
)
from loadstone.llm.settings import WORD_VOCABULARY
from loadstone.llm.tokenizing import get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    reference_token_ids,
    unpack_ids,
    with_conflicting_columns,
)
from tests.support import collect_sorted

length_histograms = st.dictionaries(st.integers(1, 30), st.integers(1, 7), max_size=4)


def run_packing(docs, capacity, **options):
    return pack_documents(
        with_conflicting_columns(docs),
        get_tokenizer_path(WORD_VOCABULARY),
        1,
        capacity,
        **options
    )


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that sequence IDs and piece offsets are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == lengths[piece.sequence_id]
            and piece.length == len(unpack_ids(piece.ids)) > 0
        )
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return [lengths[sequence_id] for sequence_id in sorted(lengths)]


@settings(max_examples=300)
@given(length_histograms, st.integers(0, 60))
def test_subset_sum_is_optimal(length_counts, capacity):
    combinations = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    solution = solve_subset_sum(length_counts, capacity)
    assert sum(solution.elements()) == max(
        total for total in map(sum, combinations) if total <= capacity
    )
    assert solution <= Counter(length_counts)


def test_plan_size_is_bounded_for_large_counts():
    length_counts = {length: 10**9 // length for length in range(1, 513)}
    plan = list(plan_slots(length_counts, 512, 4))
    assigned_counts = Counter()
    for slots in plan:
        assigned_counts[slots.length] += slots.count
    assert assigned_counts == length_counts and len(plan) < 20 * 512


def test_packs_every_token_exactly_once(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 3 * n) for n in range(100))]
    docs = make_documents(spark, list(enumerate(texts)))
    result = run_packing(docs, 128, max_slack=2)
    pieces = result.sort("start").collect()
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += unpack_ids(piece.ids)
    assert ids_by_doc == {
        n: [*token_ids, 1]
        for n, token_ids in enumerate(reference_token_ids(WORD_VOCABULARY, texts))
    }
    assert all(piece.doc_tokens == len(ids_by_doc[piece.doc_id]) for piece in pieces)
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 128 and min(lengths[:-1]) >= 126
    assert collect_sorted(
        run_packing(docs.repartition(5), 128, max_slack=2)
    ) == collect_sorted(result)


@pytest.mark.parametrize(
    ("max_slack", "expected"), [(10, [6] * 7), (0, [10, 10, 10, 10, 2])]
)
def test_splits_duplicate_documents_only_when_slack_exceeds_limit(
    spark, max_slack, expected
):
    docs = make_documents(
        spark, [(1, "a b c d e")] * 6 + [(None, "a b c d e", None, None)]
    )
    assert (
        sequence_lengths(run_packing(docs, 10, max_slack=max_slack).collect())
        == expected
    )


def test_packs_document_copies_into_different_sequences(spark):
    pieces = run_packing(
        make_documents(spark, [(n, "a b c") for n in range(6)] * 2), 16
    ).collect()
    assert sequence_lengths(pieces) == [16, 16, 16]
    assert len({(piece.sequence_id, piece.doc_id) for piece in pieces}) == 12


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces = [
        (0, 1, 2, b"\2\0\0\0\3\0\0\0"),
        (0, 0, 1, b"\1\0\0\0"),
        (1, 0, 2, b"\4\0\0\0\5\0\0\0"),
    ]
    df = spark.createDataFrame(
        pieces, "sequence_id long, offset long, length long, ids binary"
    )
    first, second = assemble_sequences(df, 8, pad_id=300).sort("sequence_id").collect()
    assert (first.piece_offsets, unpack_ids(first.ids)) == (
        [0, 1],
        [1, 2, 3, 300, 300, 300, 300, 300],
    )
    assert unpack_ids(second.ids) == [4, 5]


def test_handles_empty_input(spark):
    assert run_packing(make_documents(spark, []), 16).collect() == []
