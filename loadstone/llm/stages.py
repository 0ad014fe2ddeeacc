"""Pipeline stages from raw documents to packed sequences, using the production settings.

Each stage takes a DataFrame with ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, and all but
the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, struct, when

from loadstone.functions.columns import column
from loadstone.llm import mixing, settings
from loadstone.llm.fertility import evaluate_quality
from loadstone.llm.line_dedup import remove_boilerplate
from loadstone.llm.packing import pack_documents
from loadstone.llm.simhash import drop_near_duplicates
from loadstone.llm.tokenizing import get_tokenizer_path
from loadstone.llm.words import word_count
from loadstone.operators.skew import spread


def filter_by_quality(docs: DataFrame) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows are kept."""
    return (
        with_quality_flags(_isolate_columns(spread(docs), "text", "lang"))
        .filter("kept")
        .select("given.*")
    )


def strip_boilerplate(docs: DataFrame) -> DataFrame:
    """Remove lines shared by many sources from all but the first document containing them, and update ``n_chars``.

    Documents left blank by the removal are dropped. Those with no lines removed are unchanged, even if the text is null.
    """
    projected = _isolate_columns(docs, "doc_id", "text", "source")
    cleaned = remove_boilerplate(
        projected, "source", settings.BOILERPLATE_MIN_SITES, spare_first=True
    )
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("given.n_chars")).otherwise(length("text"))
    updated = col("given").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(updated.alias("given"))
        .select("given.*")
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates. Null and blank texts form one group."""
    return drop_near_duplicates(
        spread(docs), settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """Downsample or upsample each source to its target share of the words. Repeated documents keep their id.

    Null is treated as a separate source, and documents with no words are dropped.
    """
    return mixing.apply_mix(docs, build_mix_plan(docs))


def pack_sequences(docs: DataFrame) -> DataFrame:
    """Pack every row into training sequences and return the segments with their ids. Null text is treated as empty."""
    tokenizer_path = get_tokenizer_path(settings.WORD_VOCABULARY)
    return pack_documents(
        spread(docs), tokenizer_path, settings.PACKED_END_ID, settings.SEQUENCE_TOKENS
    )


def with_quality_flags(docs: DataFrame) -> DataFrame:
    return evaluate_quality(
        docs,
        get_tokenizer_path(settings.PIECE_MODEL),
        get_tokenizer_path(settings.BYTE_VOCABULARY),
    )


def build_mix_plan(docs: DataFrame) -> DataFrame:
    sizes = mixing.compute_document_sizes(docs, word_count(col("text")))
    weights = mixing.assign_cyclic_weights(sizes, settings.SOURCE_WEIGHTS)
    return mixing.plan_mix(
        sizes,
        mixing.compute_source_targets(
            sizes, weights, settings.MIX_SCALE, settings.MAX_REPEATS
        ),
    )


def _isolate_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` and nest the input row in ``given``, so an operator cannot overwrite other columns."""
    return docs.select(
        *required_cols, struct(*map(column, docs.columns)).alias("given")
    )
