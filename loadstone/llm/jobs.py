"""Jobs that run each operator on a directory of Parquet snapshots with production settings and report per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad

from loadstone.llm import settings, stages
from loadstone.llm.impact_search import quantize_vectors, top_k_search
from loadstone.llm.language_id import fit_language_model, identify_languages
from loadstone.llm.line_dedup import remove_boilerplate
from loadstone.llm.simhash import find_near_duplicate_groups
from loadstone.llm.token_store import read_tokens, write_tokens
from loadstone.llm.tokenizing import get_tokenizer_path
from loadstone.llm.url_filter import apply_url_rules
from loadstone.operators.skew import spread
from loadstone.storage.filesystem import join
from loadstone.storage.scratch import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = stages.build_mix_plan(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, tokenizer fertility and quality filter result."""
    return stages.with_quality_flags(
        spread(read_table(spark, data_dir, "documents"))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "script",
            "chars_per_piece",
            "chars_per_token",
            "byte_fallback_share",
            "token_entropy",
        ),
        array_join("out_of_band", ",").alias("out_of_band"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest matching URL rule."""
    rules = spark.createDataFrame(
        settings.URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines shared by many sources."""
    cleaned = remove_boilerplate(
        read_table(spark, data_dir, "documents"),
        "source",
        settings.BOILERPLATE_MIN_SITES,
    )
    return cleaned.select("doc_id", "text", "n_removed_lines")


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through a token store and return each one's location, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store_path = new_scratch_path(spark, "tokens")
    write_tokens(
        docs,
        store_path,
        get_tokenizer_path(settings.BYTE_VOCABULARY),
        settings.STORED_END_ID,
    )
    return with_checksum(read_tokens(spark, store_path))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a top-k search over all embeddings, using every 50th embedding as a query."""
    vectors = quantize_vectors(
        read_table(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        settings.VECTOR_SCALE,
    )
    return top_k_search(
        vectors,
        vectors.filter(col("vec_id") % settings.QUERY_ID_STEP == 0),
        settings.NEIGHBOURS,
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and its group of exact and near duplicates."""
    docs = spread(read_table(spark, data_dir, "documents"))
    groups = find_near_duplicate_groups(
        docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    return with_checksum(
        stages.pack_sequences(read_table(spark, data_dir, "documents"))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with a quarter of the documents held out, then predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", crc32(col("doc_id").cast("string")) % 4 == 2)
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(spread(docs), model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_share"
    )


def with_checksum(df: DataFrame) -> DataFrame:
    """Replace ``ids`` with its CRC-32 checksum, ``ids_crc32``."""
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
