"""Tests for each corpus pipeline stage, using synthetic documents and edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from loadstone.llm.settings import WORD_VOCABULARY
from loadstone.storage.scratch import materialize
from tests.llm.samples import (
    PROSE,
    make_documents,
    generate_text,
    reference_token_ids,
    unpack_ids,
    with_conflicting_columns,
)

FOOTER = "Subscribe to our newsletter today"
CLEAN_TEXTS = {n: generate_text(n, 300) for n in range(12)}
LONG_TEXT = generate_text(99, 6000)


def test_each_stage_produces_expected_output(spark):
    rows = [
        (n, f"{text}\n{FOOTER}", "en", f"site{n % 6}")
        for n, text in CLEAN_TEXTS.items()
    ]
    rows += [(20, None), (21, "too short"), (22, " | ".join(PROSE.split()))]
    rows += [(30 + n, PROSE, "en", f"site{n}") for n in range(5)]
    rows += [(40, LONG_TEXT), (41, LONG_TEXT), (42, LONG_TEXT + " Indeed.")]
    docs = make_documents(spark, rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        stage_outputs.append(docs.sort("doc_id").collect())
    filtered, cleaned, deduplicated, mixed, pieces = stage_outputs

    assert [row.doc_id for row in filtered] == [
        *CLEAN_TEXTS,
        30,
        31,
        32,
        33,
        34,
        40,
        41,
        42,
    ]
    assert [row.doc_id for row in cleaned] == [*CLEAN_TEXTS, 30, 40, 41, 42]
    assert [row.text for row in cleaned[:12]] == [
        f"{CLEAN_TEXTS[0]}\n{FOOTER}",
        *list(CLEAN_TEXTS.values())[1:],
    ]
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert deduplicated == cleaned[:-2]
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    expected_token_counts = Counter()
    packed_token_counts = Counter()
    for row, ids in zip(
        mixed, reference_token_ids(WORD_VOCABULARY, [row.text for row in mixed])
    ):
        expected_token_counts[row.doc_id] += len(ids) + 1
    for piece in pieces:
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == expected_token_counts


@pytest.mark.parametrize(
    ("name", "expected_ids"),
    [
        ("quality_rules", {None, 3, 4}),
        ("line_dedup", {None, 1, 2, 3, 4}),
        ("simhash_near_dedup", {None, 1, 3, 4}),
        ("source_mixing", {None, 3, 4}),
        ("packing", {None, 1, 2, 3, 4}),
    ],
)
def test_stage_handles_edge_case_rows(spark, name, expected_ids):
    rows = [
        (None, PROSE),
        (1, None),
        (2, ""),
        (3, CLEAN_TEXTS[3]),
        (3, CLEAN_TEXTS[3]),
        (4, LONG_TEXT),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [(*row, None, None) for row in rows])
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    output_rows = result.collect()
    assert {row.doc_id for row in output_rows} == expected_ids
    if name != "packing":
        assert result.dtypes == docs.dtypes and set(output_rows) <= set(docs.collect())


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_writes_padded_sequences_and_rejects_existing_output_dir(spark, tmp_path):
    make_documents(spark, [(n, CLEAN_TEXTS[n]) for n in range(2)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = [str(tmp_path), str(tmp_path / "sequences"), "--pad-id", "7"]
    corpus_pipeline.main(args)
    (sequence,) = spark.read.parquet(args[1]).collect()
    assert len(sequence.piece_offsets) == 3
    assert unpack_ids(sequence.ids)[sequence.n_tokens - 1 :] == [1] + [7] * (
        2048 - sequence.n_tokens
    )
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)
