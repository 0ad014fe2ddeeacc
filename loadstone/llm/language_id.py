"""Language identification using a recurrent network that classifies every byte of a text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from loadstone.llm import gru
from loadstone.llm.frames import with_struct_fields
from loadstone.llm.tasks import lengths_to_segment_ids, make_text_udf
from loadstone.storage.scratch import materialize

UNDETERMINED = "und"

_EXAMPLES_PER_LANGUAGE = 1000
_EXCERPT_CHARS = 1024
_TRAINING_WINDOW = 48
_TRAINING_BATCH_SIZE = 96
_INFERENCE_WINDOW = 128
_MAX_SCORES_PER_BATCH = 1 << 20

# Only letters and combining marks count towards the prediction. Other non-ASCII characters become spaces first.
_LETTER_BYTE_MASK = np.array(
    [bytes([code]).isalpha() or 0x80 <= code < gru.PADDING for code in range(256)],
    np.float32,
)
_NON_ASCII_SYMBOLS = regex.compile(r"[^\x00-\x7f\p{L}\p{M}]+")


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    network: gru.ByteGru


def fit_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 8000,
    width: int = 12,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, ignoring rows where either is null or the text has no letters.

    Training uses one 1,024-character excerpt from each of up to ``max_examples`` distinct texts, capped
    at 1,000 per language. Texts are sampled by hash, round-robin across languages, so the model is
    independent of row order. All languages are weighted equally in training.
    ``width`` is the hidden state size per direction; increase it and ``steps`` for dozens of languages.
    """
    excerpts = _sample_excerpts(labelled_docs, max_examples, seed)
    languages = sorted(excerpts)
    rng = np.random.default_rng(seed)
    network = gru.ByteGru.random(len(languages), width, rng)
    if len(languages) > 1:
        excerpts_by_label = [excerpts[language] for language in languages]
        gru.train(
            network,
            [_sample_training_batch(excerpts_by_label, rng) for _ in range(steps)],
        )
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_share``, computed from ``text`` alone without a shuffle.

    The full text is processed in 128-byte windows, regardless of length. ``score`` is the predicted
    language's mean probability over all letters; ties are broken alphabetically. ``lang_share`` is
    the fraction of letters individually classified as that language, so it is low for mixed-language
    texts. Texts that are null or have no letters get ``und`` and zeros, as do all texts if the model
    has no languages. Non-ASCII symbols, such as emoji, are treated as spaces.
    """
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0), "lang_share": lit(0.0)}
        )
    return_schema = "lang_pred string, score double, lang_share double"
    predict_udf = make_text_udf(
        docs.sparkSession, partial(_predict, model), return_schema
    )
    return with_struct_fields(docs, predict_udf(when(_has_letter(), col("text"))))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_excerpts(
    labelled_docs: DataFrame, max_examples: int, seed: int
) -> Mapping[str, list[bytes]]:
    texts = labelled_docs.filter(col("lang").isNotNull() & _has_letter())
    texts = texts.select("lang", "text", xxhash64(lit(seed), "text").alias("draw"))
    text_counts = texts.groupBy("lang").agg(
        approx_count_distinct("draw").alias("n_texts")
    )
    text_counts = materialize(
        text_counts.orderBy(desc("n_texts"), "lang").limit(max_examples)
    )
    start = (
        pmod("draw", greatest(length("text") - _EXCERPT_CHARS, lit(0)) + 1).cast("int")
        + 1
    )
    sample = (
        # Downsample each language map-side to twice the required size, before a single task ranks it.
        texts.join(broadcast(text_counts), "lang")
        .filter(pmod("draw", "n_texts") < 2 * _EXAMPLES_PER_LANGUAGE)
        .select(
            "lang",
            "draw",
            substring("text", start, _EXCERPT_CHARS).cast("binary").alias("excerpt"),
        )
        .distinct()
        .withColumn(
            "turn", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("turn") <= _EXAMPLES_PER_LANGUAGE)
        .orderBy("turn", "lang")
        .limit(max_examples)
    )
    excerpts: dict[str, list[bytes]] = {}
    for row in sample.collect():
        excerpts.setdefault(row.lang, []).append(
            _replace_symbols_with_spaces(bytes(row.excerpt))
        )
    return excerpts


def _sample_training_batch(
    excerpts_by_label: list[list[bytes]], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    labels = rng.integers(len(excerpts_by_label), size=_TRAINING_BATCH_SIZE)
    crops = []
    for label, (index_fraction, offset_fraction) in zip(
        labels, rng.random((_TRAINING_BATCH_SIZE, 2))
    ):
        excerpt = excerpts_by_label[label][
            int(index_fraction * len(excerpts_by_label[label]))
        ]
        start = int(offset_fraction * max(len(excerpt) - _TRAINING_WINDOW + 1, 0))
        crops.append(excerpt[start : start + _TRAINING_WINDOW])
    return _split_into_windows(crops, _TRAINING_WINDOW)[0].T, labels


def _split_into_windows(
    contents: list[bytes], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded rows of ``size`` bytes. Return the rows and each row's text index."""
    counts = [-(-len(content) // size) for content in contents]
    padded = b"".join(
        content.ljust(count * size, bytes([gru.PADDING]))
        for content, count in zip(contents, counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, size), lengths_to_segment_ids(
        np.array(counts)
    )


def _replace_symbols_with_spaces(content: bytes) -> bytes:
    """Replace each run of non-ASCII symbols (emoji, box drawing) with a space so its bytes don't count as letters."""
    return (
        content
        if content.isascii()
        else _NON_ASCII_SYMBOLS.sub(" ", content.decode(errors="replace")).encode()
    )


def _predict(model: LanguageModel, texts: pa.StringArray) -> pa.StructArray:
    windows, text_indices = _split_into_windows(
        list(map(_replace_symbols_with_spaces, texts.cast(pa.binary()).to_pylist())),
        _INFERENCE_WINDOW,
    )
    probability_sums, label_counts = np.zeros((2, len(texts), len(model.languages)))
    batch_size = max(
        _MAX_SCORES_PER_BATCH // (_INFERENCE_WINDOW * len(model.languages)), 256
    )
    for start in range(0, len(windows), batch_size):
        batch_slice = slice(start, start + batch_size)
        byte_values = np.ascontiguousarray(windows[batch_slice].T)
        probabilities = model.network.probabilities(byte_values)
        letter_mask = _LETTER_BYTE_MASK[byte_values]
        is_top_class = probabilities == probabilities.max(axis=0)
        np.add.at(
            probability_sums,
            text_indices[batch_slice],
            (probabilities * letter_mask).sum(axis=1).T,
        )
        np.add.at(
            label_counts,
            text_indices[batch_slice],
            (is_top_class * letter_mask).sum(axis=1).T,
        )

    predicted_labels = probability_sums.argmax(axis=1)

    def get_predicted_share(sums: np.ndarray) -> np.ndarray:
        return sums[np.arange(len(texts)), predicted_labels] / np.maximum(
            sums.sum(axis=1), 1
        )

    predicted_langs = np.where(
        probability_sums.any(axis=1),
        np.array(model.languages, object)[predicted_labels],
        UNDETERMINED,
    )
    results = {
        "lang_pred": predicted_langs,
        "score": get_predicted_share(probability_sums),
        "lang_share": get_predicted_share(label_counts),
    }
    return pa.record_batch(results).to_struct_array()
