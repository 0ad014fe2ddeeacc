"""Lossless round-trip tests for the range coder and token store."""

import numpy as np
import pytest

from loadstone.llm import range_coder
from loadstone.llm.settings import BYTE_VOCABULARY
from loadstone.llm.token_store import (
    CorruptBlockError,
    pack_block,
    read_tokens,
    unpack_block,
    write_tokens,
)
from loadstone.llm.tokenizing import EncodedBatch, get_tokenizer_path
from loadstone.session import session_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    reference_token_ids,
    unpack_ids,
    with_conflicting_columns,
)


def bits_per_id(token_ids, vocab_size):
    payload = range_coder.encode(token_ids, vocab_size)
    assert np.array_equal(
        range_coder.decode(payload, len(token_ids), vocab_size), token_ids
    )
    return 8 * len(payload) / len(token_ids)


def round_trip_tokens(spark, output_dir, rows, **options):
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    write_tokens(
        docs_df,
        str(output_dir / "tokens"),
        get_tokenizer_path(BYTE_VOCABULARY),
        end_id=0,
        **options,
    )
    return read_tokens(spark, str(output_dir / "tokens")).sort("start").collect()


@pytest.mark.parametrize("n_ids", [1, 2, 511, 513, 20_000])
@pytest.mark.parametrize("vocabulary", [1, 3, range_coder.MAX_VOCABULARY])
def test_random_token_ids_round_trip(n_ids, vocabulary):
    assert (
        bits_per_id(
            np.random.default_rng(n_ids).integers(vocabulary, size=n_ids), vocabulary
        )
        <= 64
    )


def test_each_context_order_contributes_to_compression():
    rng = np.random.default_rng(0)
    order0_ids = rng.integers(16, size=200_000) * 1000
    order1_ids = np.tile(rng.permutation(1000), 200)
    order2_ids = np.tile(rng.integers(256, size=2500), 80)
    assert bits_per_id(order0_ids, 50_000) < 4.3
    assert bits_per_id(order1_ids, 50_000) < 0.7
    assert bits_per_id(order2_ids, 50_000) < 1.2


def test_detects_block_truncation_and_bit_flips():
    block = pack_block(
        np.array([-(2**63), 2**63 - 1]),
        EncodedBatch(np.arange(9, dtype="<u4"), np.array([4, 5])),
    )
    assert unpack_block(block)[0].tolist() == [-(2**63), 2**63 - 1]
    for offset in range(len(block)):
        for corrupt_block in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                unpack_block(corrupt_block)


def test_documents_round_trip_in_id_order_across_shards_and_blocks(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 40 * n) for n in range(30))]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = round_trip_tokens(
            spark,
            tmp_path,
            [(n * 7 - 50, text) for n, text in enumerate(texts)][::-1],
            block_tokens=1500,
        )
    expected = [[*ids, 0] for ids in reference_token_ids(BYTE_VOCABULARY, texts)]
    assert [(row.doc_id, unpack_ids(row.ids)) for row in rows] == [
        (n * 7 - 50, ids) for n, ids in enumerate(expected)
    ]
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        list(map(len, expected))
    ).tolist()
    assert (
        1
        < len(list(tmp_path.glob("tokens/*.parquet")))
        < spark.read.parquet(str(tmp_path / "tokens")).count()
    )


def test_keeps_duplicate_doc_ids_and_drops_null_doc_ids(spark, tmp_path):
    rows = round_trip_tokens(
        spark, tmp_path, [(1, "a"), (None, "b"), (1, "a"), (1, "c")]
    )
    assert [(row.doc_id, row.start) for row in rows] == [(1, 0), (1, 2), (1, 4)]


def test_handles_empty_input(spark, tmp_path):
    assert round_trip_tokens(spark, tmp_path, []) == []
