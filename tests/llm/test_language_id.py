"""Tests for language identification, including a finite-difference gradient check and held-out accuracy."""

import numpy as np
import pytest

from loadstone.llm import gru, jobs
from loadstone.llm.language_id import fit_language_model, identify_languages
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

# Create a synthetic second language by substituting letters.
LATIN_TO_GREEK = str.maketrans("aeiost", "αειοστ")


def make_small_network():
    network = gru.ByteGru.random(3, 4, np.random.default_rng(0))
    return gru.ByteGru(*(weights.astype(np.float64) * 3 for weights in network))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, 50), "en") for n in range(10)] + [
        (10, None, "de"),
        (11, "123", "fr"),
        (12, "a", None),
    ]
    rows += [
        (None, generate_text(n, 3 * n).translate(LATIN_TO_GREEK), "el")
        for n in range(1, 10)
    ]
    return fit_language_model(
        with_conflicting_columns(make_documents(spark, rows * 2)), steps=40
    )


def test_gradient_matches_finite_differences():
    network = make_small_network()
    labels = np.array([2, 0])
    windows = np.array([[1, 2], [3, 1], [2, 2], [1, gru.PADDING]], np.uint8)

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[labels, :, [0, 1]].T[windows != gru.PADDING]
        ).mean()

    for weights, gradient in zip(network, network.gradient(windows, labels)):
        perturbation = np.random.default_rng(1).normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )


def test_network_uses_bidirectional_context_and_ignores_padding():
    windows = np.array(
        [[1, 2, 3, gru.PADDING], [9, 2, 3, gru.PADDING], [1, 2, 9, gru.PADDING]],
        np.uint8,
    ).T
    middle_probs = make_small_network().probabilities(windows)[0, 1]
    assert len(set(middle_probs)) == 3
    assert make_small_network().probabilities(windows[:3])[0, 1] == pytest.approx(
        middle_probs
    )


def test_held_out_accuracy(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    predictions = jobs.predicted_languages(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "documents"), "doc_id"
    )
    n_docs, accuracy = (
        predictions.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert 200 < n_docs < 300 and accuracy > 0.98


def test_prediction_uses_full_text(spark, model):
    mixed_text = generate_text(0, 10_000) + generate_text(1, 30_000).translate(
        LATIN_TO_GREEK
    )
    row = identify_languages(make_documents(spark, [(0, mixed_text)]), model).first()
    assert row.lang_pred == "el" and 0.7 < row.lang_share < 0.9


def test_prediction_ignores_symbols(spark, model):
    text_by_lang = {
        "en": generate_text(0, 30),
        "el": generate_text(0, 30).translate(LATIN_TO_GREEK),
    }
    rows = [
        (0, f"{text} {symbol * 2000}", lang)
        for lang, text in text_by_lang.items()
        for symbol in "─🙂·"
    ]
    for row in identify_languages(make_documents(spark, rows), model).collect():
        assert row.lang_pred == row.lang and row.lang_share > 0.9


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ["el", "en"]
    docs = with_conflicting_columns(
        make_documents(
            spark, [(None, text, None, None) for text in [*EDGE_CASE_TEXTS, "12 € …"]]
        )
    )
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0.49 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_share) == ("und", 0, 0)
    assert identify_languages(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], ("und", 0)), ([(1, "ja", "de")], ("de", 1))]
)
def test_handles_fewer_than_two_training_languages(spark, labelled, expected):
    row = identify_languages(
        make_documents(spark, [(0, "word")]),
        fit_language_model(make_documents(spark, labelled)),
    ).first()
    assert (row.lang_pred, row.score) == expected
