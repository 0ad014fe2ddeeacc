"""Tests that fragment-based encoding produces the same token IDs as tokenizing whole texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from loadstone.llm import tasks, tokenizing
from loadstone.llm.settings import BYTE_VOCABULARY, WORD_VOCABULARY
from loadstone.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, reference_token_ids

EDGE_CASE_FRAGMENTS = [
    *"   \n\t\r,.'aAsé1-<東\u00a0\u2003\u3000\u1680\x85\x1c\u0301İΣ",
    "'s",
    "the",
    "<|endoftext|>",
]


def encode_to_lists(encoder, texts):
    ids, counts = encoder.encode(
        pa.array(["skipped", *texts], pa.string()).fill_null("")[1:]
    )
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_splitting_into_fragments_preserves_token_ids(vocabulary):
    rng = np.random.default_rng(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choice(EDGE_CASE_FRAGMENTS, rng.integers(12)))
        for _ in range(20_000)
    ]
    encoder = TextEncoder(get_tokenizer_path(vocabulary))
    expected = reference_token_ids(vocabulary, texts)
    assert encode_to_lists(encoder, texts) == expected
    assert encode_to_lists(encoder, texts[::-1]) == expected[::-1]
    assert encode_to_lists(encoder, ["", ""]) == [[], []]


def test_small_cache_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 500)
    monkeypatch.setattr(tokenizing, "_MEMORY_SLOTS", 4)
    encoder = TextEncoder(get_tokenizer_path(BYTE_VOCABULARY))
    assert [
        encode_to_lists(encoder, [text])[0] for text in EDGE_CASE_TEXTS
    ] == reference_token_ids(BYTE_VOCABULARY, EDGE_CASE_TEXTS)


def test_falls_back_to_whole_texts_for_split_sensitive_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    assert encode_to_lists(
        TextEncoder(str(tmp_path / "prefixed.json")), ["Yes, no."]
    ) == [tokenizer.encode("Yes, no.").ids]


def test_slices_are_bounded_and_keep_texts_whole(monkeypatch):
    monkeypatch.setattr(tasks, "_SLICE_BYTES", 4)
    slices = tasks.iter_text_slices(
        pa.array(["ab", None, "cd", "e", "too long", "f"], pa.large_string())
    )
    assert [part.to_pylist() for part in slices] == [
        ["ab", "", "cd"],
        ["e"],
        ["too long"],
        ["f"],
    ]


@settings(max_examples=100)
@given(st.lists(st.integers(0, 4)), st.integers(1, 4))
def test_groups_are_never_split_between_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    sizes = [
        size for _, sizes in tasks.rebatch_by_group(batches, "key") for size in sizes
    ]
    assert sizes == [keys.count(key) for key in sorted(set(keys))]
