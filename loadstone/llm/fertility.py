"""Text quality filters based on tokenization statistics from public vocabularies.

Natural prose has a typical token length, rarely needs byte fallback, and uses many distinct tokens.
Encoded data and mojibake split into very short tokens, while tables and symbol spam repeat a small
set of tokens.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    percentile_approx,
    size,
    when,
)

from loadstone.functions.columns import column
from loadstone.llm.frames import with_struct_fields
from loadstone.llm.tasks import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    make_text_udf,
)
from loadstone.llm.tokenizing import piece_encoder, text_encoder
from loadstone.llm.words import prepend_space, split_words

SYMBOLS = b"#*$%&|<>"
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Han",
    "Hiragana",
    "Hangul",
)
OTHER_SCRIPT = "Other"

# Ensures a margin even for metrics that barely vary in the calibration data, as is common for byte fallback.
_MIN_RANGE = 0.1

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    "chars_per_piece double, chars_per_token double, byte_fallback_share double, token_entropy double"
)


@dataclass(frozen=True)
class QualityBounds:
    """Inclusive bounds for each quality metric. The defaults suit any language in Latin script."""

    chars_per_piece: tuple[float, float] = (1.4, 7.0)
    chars_per_token: tuple[float, float] = (1.3, 7.0)
    byte_fallback_share: tuple[float, float] = (0.0, 0.1)
    token_entropy: tuple[float, float] = (4.6, 11.0)


_ALPHABETIC_BOUNDS = QualityBounds((0.6, 6.0), (0.3, 4.0), (0.0, 0.3), (3.0, 11.0))
_SYLLABIC_BOUNDS = QualityBounds((0.4, 4.0), (0.25, 4.0), (0.0, 0.7), (3.0, 12.0))

# Keyed by language code or script. Non-Latin scripts have much lower vocabulary coverage, so their tokens are shorter.
DEFAULT_BOUNDS = {
    "de": QualityBounds(token_entropy=(5.35, 11.0)),
    "en": QualityBounds(token_entropy=(5.45, 11.0)),
    "es": QualityBounds(token_entropy=(4.9, 11.0)),
    "fr": QualityBounds(token_entropy=(5.25, 11.0)),
    "vi": _ALPHABETIC_BOUNDS,
    "Latin": QualityBounds(),
    **dict.fromkeys(
        ["Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Thai"],
        _ALPHABETIC_BOUNDS,
    ),
    **dict.fromkeys(["Han", "Hiragana", "Hangul"], _SYLLABIC_BOUNDS),
    OTHER_SCRIPT: QualityBounds((0.2, 7.0), (0.2, 7.0), (0.0, 1.0), (1.5, 12.0)),
}


def compute_text_metrics(
    docs_df: DataFrame, piece_model: str, byte_vocabulary: str
) -> DataFrame:
    """Add the following metrics over the full ``text``, in a single pass without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``script``: the script with the most letters. Ties and texts without letters follow ``SCRIPTS`` order.
    - ``chars_per_piece`` and ``chars_per_token``: ``word_chars`` per token for the SentencePiece
      ``piece_model`` and the byte-level ``byte_vocabulary``. Words are encoded as if separated by
      single spaces, so whitespace formatting has no effect.
    - ``byte_fallback_share``: the fraction of pieces that are byte fallback tokens.
    - ``token_entropy``: the negative log2 probability that two pieces are equal. Unlike Shannon
      entropy, this collision entropy (Renyi entropy of order 2) does not grow with text length.

    Null or blank texts have zero counts and null ratios. The entropy is null if no piece is repeated.
    """
    metrics_udf = make_text_udf(
        docs_df.sparkSession,
        partial(_compute_batch_metrics, piece_model, byte_vocabulary),
        _METRICS_SCHEMA,
    )
    return with_struct_fields(docs_df, metrics_udf("text"))


def evaluate_quality(
    docs_df: DataFrame,
    piece_model: str,
    byte_vocabulary: str,
    bounds_by_group: Mapping[str, QualityBounds] = DEFAULT_BOUNDS,
    language_column: str | None = "lang",
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the ``compute_text_metrics`` columns, plus ``base_failed``, ``out_of_band`` and ``kept``.

    ``base_failed`` flags texts that are too short (including null and empty texts) or too repetitive.
    ``out_of_band`` lists the metrics outside the bounds for the row's language. If the language is null
    or has no bounds, the script's bounds apply, falling back to the defaults. Null metrics always pass.
    Rows are evaluated independently, so duplicates get the same result and empty input gives empty output.
    """
    metrics_df = compute_text_metrics(docs_df, piece_model, byte_vocabulary)
    language = _language_or_null(language_column)
    group = when(language.isin(list(bounds_by_group)), language).otherwise(
        col("script")
    )
    group_checks = [
        when(group == name, _find_out_of_bounds_metrics(bounds))
        for name, bounds in bounds_by_group.items()
    ]
    n_words = col("n_words")
    return metrics_df.withColumns(
        {
            "base_failed": (n_words < min_words)
            | (100 * col("n_repeat_words") > max_repeat_percent * n_words),
            "out_of_band": array_compact(
                coalesce(*group_checks, _find_out_of_bounds_metrics(QualityBounds()))
            ),
        }
    ).withColumn("kept", ~col("base_failed") & (size("out_of_band") == 0))


def calibrate_bounds(
    reference_df: DataFrame,
    language_column: str | None = "lang",
    tail: float = 0.005,
    margin: float = 0.25,
    min_docs: int = 100,
    max_groups: int = 500,
) -> dict[str, QualityBounds]:
    """Derive bounds for ``evaluate_quality`` from the ``compute_text_metrics`` output for known-good documents.

    Bounds span the ``tail`` to ``1 - tail`` quantiles, padded on each side by ``margin`` times that
    range. Each row with at least one word counts towards its script and, if not null, its language.
    Bounds are returned for the ``max_groups`` largest groups with at least ``min_docs`` rows, so empty
    input gives an empty dict. Quantiles are approximated with sketches that are merged before the shuffle.
    """
    metric_names = list(vars(QualityBounds()))
    groups = array_distinct(
        array_compact(array(_language_or_null(language_column), "script"))
    )
    quantiles_df = (
        reference_df.filter("n_words > 0")
        .select(explode(groups).alias("group"), *metric_names)
        .groupBy("group")
        .agg(
            count("*").alias("n_docs"),
            *(
                percentile_approx(name, [tail, 1 - tail]).alias(name)
                for name in metric_names
            ),
        )
        .filter(col("n_docs") >= min_docs)
        .orderBy(desc("n_docs"), "group")
        .limit(max_groups)
    )

    def add_margin(low: float, high: float) -> tuple[float, float]:
        padding = margin * max(high - low, _MIN_RANGE)
        return max(low - padding, 0.0), high + padding

    return {
        row.group: QualityBounds(
            **{name: add_margin(*row[name]) for name in metric_names if row[name]}
        )
        for row in quantiles_df.collect()
    }


def _language_or_null(language_column: str | None) -> Column:
    return column(language_column) if language_column else lit(None).cast("string")


def _find_out_of_bounds_metrics(bounds: QualityBounds) -> Column:
    return array(
        *(
            when(~col(name).between(*limits), name)
            for name, limits in vars(bounds).items()
        )
    )


def _compute_batch_metrics(
    piece_model: str, byte_vocabulary: str, texts: pa.StringArray
) -> pa.StructArray:
    words, n_words = split_words(texts)
    encoded_words = words.dictionary_encode()
    unique_words = encoded_words.dictionary
    word_ids = encoded_words.indices.to_numpy().astype(np.int64)

    pieces = piece_encoder(piece_model).encode_fragments(unique_words).take(word_ids)
    tokens_per_word = (
        text_encoder(byte_vocabulary)
        .encode_fragments(prepend_space(unique_words))
        .counts[word_ids]
    )
    n_pieces = _sum_segments(pieces.counts, n_words)
    word_chars = _sum_segments(
        pc.utf8_length(unique_words).to_numpy()[word_ids], n_words
    )
    utf8_texts = texts.cast(pa.binary()).to_pylist()
    metrics = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in utf8_texts
        ],
        "n_dup_lines": list(map(_count_duplicate_lines, utf8_texts)),
        "n_repeat_words": _sum_segments(
            _mark_repeated_trigrams(word_ids, lengths_to_segment_ids(n_words)), n_words
        ),
        "script": list(map(_detect_dominant_script, utf8_texts)),
        "chars_per_piece": _safe_divide(word_chars, n_pieces),
        "chars_per_token": _safe_divide(
            word_chars, _sum_segments(tokens_per_word, n_words)
        ),
        "byte_fallback_share": _safe_divide(
            _sum_segments(piece_encoder(piece_model).is_byte[pieces.ids], n_pieces),
            n_pieces,
        ),
        "token_entropy": pc.log2(
            _safe_divide(
                n_pieces * (n_pieces - 1), _count_equal_pairs(pieces.ids, n_pieces)
            )
        ),
    }
    return pa.record_batch(metrics).to_struct_array()


def _sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> pa.Array:
    return pa.array(numerators / np.maximum(denominators, 1), mask=denominators == 0)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _mark_repeated_trigrams(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    vocab_size = word_ids.max(initial=0) + 1
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = text_ids[starts] * vocab_size + word_ids[starts]
    for offset in (1, 2):
        ngram_ids = (
            pa.array(ngram_ids * vocab_size + word_ids[starts + offset])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated].astype(np.int64)
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[starts[:, None] + np.arange(3)] = True
    return in_repeated_trigram


def _count_equal_pairs(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    unique_keys, counts = np.unique(
        lengths_to_segment_ids(lengths) << 32 | ids, return_counts=True
    )
    return np.bincount(unique_keys >> 32, counts * (counts - 1), minlength=len(lengths))


def _detect_dominant_script(text: bytes) -> str:
    if text.isascii():
        return SCRIPTS[0]
    script_names = (*SCRIPTS, OTHER_SCRIPT)
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    return script_names[
        np.bincount(
            _build_script_lookup()[code_points], minlength=len(script_names) + 1
        )[1:].argmax()
    ]


@lru_cache(maxsize=1)
def _build_script_lookup() -> np.ndarray:
    """Build a lookup table from code point to 1-based script ID, with 0 for non-letters."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    script_ids = np.zeros(len(all_chars), np.uint8)
    script_patterns = [rf"([\p{{L}}&&\p{{{script}}}]+)" for script in SCRIPTS]
    for match in regex.finditer(
        "|".join([*script_patterns, r"(\p{L})"]), all_chars, regex.VERSION1
    ):
        script_ids[match.start() : match.end()] = match.lastindex
    return script_ids
