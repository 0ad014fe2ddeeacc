"""Pipeline that turns raw documents into packed training sequences.

Each stage's output is written as Parquet to the shared scratch directory and read back by the next
stage, so losing an executor never recomputes an earlier stage. See ``loadstone.llm.stages`` for how
each stage handles nulls, duplicate rows and empty text.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from loadstone.llm import settings, stages
from loadstone.llm.jobs import read_table
from loadstone.llm.packing import assemble_sequences
from loadstone.session import build_session
from loadstone.storage.filesystem import FileSystem, escape_glob
from loadstone.storage.scratch import new_scratch_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside the tokenizer fertility bounds."""
    return stages.filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in many sources."""
    return stages.strip_boilerplate(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return stages.deduplicate_documents(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its mixing weight."""
    return stages.mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence segments, each with its token IDs and their checksum."""
    return stages.pack_sequences(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents.parquet`` of a folder through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        # Release the operators' intermediate data as soon as the stage output is written.
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(escape_glob(stage_path))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its padded training sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_folder", help="the folder that holds documents.parquet")
    parser.add_argument("output_folder", help="a folder that does not exist yet")
    parser.add_argument(
        "--pad-id",
        type=int,
        default=0,
        help="the id that fills a sequence up (default: 0)",
    )
    args = parser.parse_args(arguments)
    spark = build_session("corpus_pipeline")
    if FileSystem(spark).exists(args.output_folder):
        parser.error(f"{args.output_folder} exists already")
    segments = run(spark, args.data_folder)
    assemble_sequences(segments, settings.SEQUENCE_TOKENS, args.pad_id).write.parquet(
        args.output_folder
    )


if __name__ == "__main__":
    main()
