"""Whitespace tokenization: a word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of all words in order, and the word count of each text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )
    return tokens.flatten().filter(is_word), counts


def prepend_space(words: pa.StringArray) -> pa.StringArray:
    return pc.binary_join_element_wise("", words, " ")
