"""Tests for the quality rules, checked against a plain Python implementation of the metrics."""

import base64
import math
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from loadstone.llm.fertility import QualityBounds, calibrate_bounds, evaluate_quality
from loadstone.llm.jobs import read_table
from loadstone.llm.settings import BYTE_VOCABULARY, PIECE_MODEL
from loadstone.llm.stages import with_quality_flags
from loadstone.llm.tokenizing import get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    PROSE,
    make_documents,
    generate_text,
    reference_token_ids,
    with_conflicting_columns,
    extract_words,
)


def reference_metrics(text, n_tokens, model):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_chars = sum(map(len, words))
    pieces = model.encode(" ".join(words))
    n_collisions = sum(n * (n - 1) for n in Counter(pieces).values())
    return {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                n + k
                for n, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
        "chars_per_piece": n_chars / len(pieces) if words else None,
        "chars_per_token": n_chars / n_tokens if words else None,
        "byte_fallback_share": (
            sum(map(model.is_byte, pieces)) / len(pieces) if words else None
        ),
        "token_entropy": (
            math.log2(len(pieces) * (len(pieces) - 1) / n_collisions)
            if n_collisions
            else None
        ),
    }


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a b c x a b c",
        "a a a a",
        generate_text(1, 50_000),
    ]
    quality_df = with_quality_flags(
        with_conflicting_columns(make_documents(spark, list(enumerate(texts))))
    ).sort("doc_id")
    model = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    token_ids = reference_token_ids(
        BYTE_VOCABULARY,
        ["".join(" " + word for word in extract_words(text)) for text in texts],
    )
    for row, text, ids in zip(quality_df.collect(), texts, token_ids, strict=True):
        expected = reference_metrics(text, len(ids), model)
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and not row.out_of_band)
        assert row["odd.name"] == row["_fields"] == "mine"


def test_low_quality_texts_violate_expected_bounds(spark):
    # Synthetic low-quality texts: a table, base64 data and out-of-vocabulary characters.
    rng = random.Random(0)
    texts = [
        PROSE,
        " | ".join(PROSE.split()),
        " ".join(base64.b64encode(rng.randbytes(12)).decode() for _ in range(80)),
        " ".join(
            word + chr(0xE000 + n) * (n % 4 == 0)
            for n, word in enumerate(PROSE.split())
        ),
    ]
    quality_df = with_quality_flags(make_documents(spark, list(enumerate(texts))))
    prose, table, encoded, corrupted = quality_df.sort("doc_id").collect()
    assert prose.kept and not any(
        row.kept or row.base_failed for row in (table, encoded, corrupted)
    )
    assert table.out_of_band == ["token_entropy"]
    assert (
        "chars_per_piece" in encoded.out_of_band
        and "byte_fallback_share" in corrupted.out_of_band
    )


def test_selects_bounds_by_language_with_script_fallback(spark):
    russian = (
        "Утром в гавани было тихо, и рыбаки долго ждали первых лодок у старого причала"
    )
    rows = [
        (0, PROSE, "xx"),
        (1, PROSE, None),
        (2, russian, "ru"),
        (3, "ᚠᚢᚦ ab", None),
        (None, PROSE, "unknown"),
    ]
    bounds = {
        "xx": QualityBounds(chars_per_piece=(9, 10)),
        "Cyrillic": QualityBounds((0, 9), (9, 10), (0, 1), (0, 20)),
    }
    quality_df = evaluate_quality(
        make_documents(spark, rows),
        get_tokenizer_path(PIECE_MODEL),
        get_tokenizer_path(BYTE_VOCABULARY),
        bounds,
    )
    actual = {row.doc_id: (row.script, row.out_of_band) for row in quality_df.collect()}
    assert actual[0] == ("Latin", ["chars_per_piece"]) and actual[1] == actual[
        None
    ] == ("Latin", [])
    assert actual[2] == ("Cyrillic", ["chars_per_token"]) and actual[3][0] == "Other"


def test_quality_flags_agree_with_labels(spark, test_data):
    docs, labels = (
        read_table(spark, str(test_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    quality_df = with_quality_flags(docs.join(labels, "doc_id")).filter(
        "NOT base_failed"
    )
    pass_rates = dict(
        quality_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.998 and pass_rates[0] < 0.15


def test_calibrated_bounds_generalize_to_held_out_documents(spark, test_data):
    docs, labels = (
        read_table(spark, str(test_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    labelled_df = docs.join(labels, "doc_id").selectExpr(
        "*", "crc32(string(doc_id)) % 3 = 0 AS held_out"
    )
    calibration_df = with_quality_flags(
        labelled_df.filter("quality = 1 AND NOT held_out")
    )
    bounds = calibrate_bounds(calibration_df.filter("n_words >= 50"))
    assert {"en", "de", "fr", "Latin"} <= set(bounds)
    tokenizer_paths = get_tokenizer_path(PIECE_MODEL), get_tokenizer_path(
        BYTE_VOCABULARY
    )
    quality_df = evaluate_quality(
        labelled_df.filter("held_out"), *tokenizer_paths, bounds
    ).filter("NOT base_failed")
    pass_rates = dict(
        quality_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.15


def test_calibration_skips_small_groups_and_null_metrics(spark):
    rows = [(0, "a b", "xx"), (0, "a b", "xx"), (1, "a c", "rare"), (None, "b c", None)]
    rows += [(2, None, "rare"), (3, "", "rare")]
    bounds = calibrate_bounds(
        with_quality_flags(with_conflicting_columns(make_documents(spark, rows))),
        min_docs=2,
    )
    assert set(bounds) == {"xx", "Latin"}
    assert bounds["xx"].chars_per_piece == pytest.approx((0.975, 1.025))
    assert bounds["xx"].token_entropy == QualityBounds().token_entropy


def test_handles_empty_input(spark):
    quality_df = with_quality_flags(make_documents(spark, []))
    assert quality_df.collect() == [] and calibrate_bounds(quality_df) == {}
