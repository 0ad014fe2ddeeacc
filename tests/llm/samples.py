"""Sample documents and test helpers. All texts are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from loadstone.llm.tokenizing import get_tokenizer_path

PROSE = (
    "The harbour was quiet when the first boats came in, and the men who had waited since dawn walked down to meet "
    "them. Nobody expected much after a week of storms. Yet the holds were full, prices had risen in town, and by "
    "noon every cart along the quay was loaded. An old skipper said that he could remember only one such morning, "
    "forty years ago, when his father still owned two ships and a warehouse near the customs office."
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "  padded,  with gaps. \n\n And lines\r\n",
    "no\u00a0break \u2003 wide\u3000space \x85 next \x1c sep \u00a0",
    "It's we'll 'tis , . ,. a.b,c <|endoftext|> #*$%&",
    "ÉCOLE école e\u0301cole \u0301 ΟΔΟΣ İstanbul ǅ",
    "東京は晴れ 😀😀 \x00 \U0010ffff",
    "same line\nsame line\n \n \nsame line",
    "x" * 30_000,
    PROSE,
    PROSE,
]

CONFLICTING_COLUMN_NAMES = [
    *(
        "key",
        "size",
        "line",
        "lines",
        "site",
        "row",
        "rank",
        "group",
        "host",
        "rule",
        "start",
        "length",
        "ids",
    ),
    *(
        "score",
        "kept",
        "copies",
        "script",
        "origin",
        "turn",
        "fingerprint",
        "n_words",
        "n_removed_lines",
        "given",
    ),
    *(
        "_fields",
        "_own",
        "_fact",
        "_key",
        "_copy",
        "_copies",
        "_numbers",
        "_lines",
        "_owndoc_id",
        "odd.name",
    ),
]


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(PROSE.split(), k=n_words))


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples with optional trailing lang and source values."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    df = spark.createDataFrame(
        rows_with_defaults, "doc_id long, text string, lang string, source string"
    )
    return df.withColumn("n_chars", length("text").cast("long"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal or output columns."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def reference_token_ids(vocabulary: str, texts: list[str | None]) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
