"""Read landed files into a line archive, and restore files from it.

A line archive is a table with one row per line of every landed file: ``load_date``, ``file_name``,
``line_no`` (1-based) and ``line_text``. It is used to validate deliveries and to restore past loads
for restaging.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)

from loadstone.staging.folders import DATE_FOLDER_GLOB, get_delivery_columns
from loadstone.storage.filesystem import FileSystem, escape_glob, join
from loadstone.storage.scratch import materialize

FILE_KEY_COLUMNS = ["load_date", "file_name"]
LINE_COLUMNS = [*FILE_KEY_COLUMNS, "line_no", "line_text"]


def read_lines(
    spark: SparkSession,
    data_folder: str,
    *,
    header: bool,
    dates: str = DATE_FOLDER_GLOB,
    pattern: str = "*",
) -> DataFrame:
    """Build a line archive from the deliveries matching ``pattern`` in the folders matching ``dates``.

    Spark reads a large file as parallel blocks, so a line number is the line's position in its block
    plus the line count of all preceding blocks. With ``header``, every part file of a delivery is
    assumed to start with the header, and only the first copy is kept.
    """
    block_keys = ["file_path", "file_block_start"]
    lines_df = materialize(
        spark.read.text(join(escape_glob(data_folder), dates, pattern)).select(
            *(f"_metadata.{name}" for name in block_keys),
            monotonically_increasing_id().alias("position"),
            "value",
        )
    )
    file_window = Window.partitionBy(*FILE_KEY_COLUMNS).orderBy(*block_keys)
    has_duplicate_header = (
        lit(header)
        & (col("file_block_start") == 0)
        & (row_number().over(file_window) > 1)
    )
    blocks_df = (
        lines_df.groupBy(*block_keys)
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        .withColumns(get_delivery_columns(spark, data_folder, col("file_path")))
        .withColumn("first", col("first") + has_duplicate_header.cast("int"))
        .withColumn("last_line_no", F.sum(expr("last - first + 1")).over(file_window))
    )
    # Materializing gives the blocks a known size, so Spark can broadcast them and avoid shuffling the lines.
    return (
        lines_df.join(materialize(blocks_df), block_keys)
        .filter("position >= first")
        .selectExpr(
            *FILE_KEY_COLUMNS,
            "last_line_no - (last - position) AS line_no",
            "value AS line_text",
        )
    )


def restore_files(
    lines_df: DataFrame,
    data_folder: str,
    *,
    header: bool,
    lines_per_part: int = 100_000,
) -> None:
    """Restore each archived file as a folder of part files, ``data_folder/<load_date>/<file_name>/part-*``.

    The layout is the same regardless of file size, and large files are written in parallel. Lines are
    written verbatim. With ``header``, each part starts with the file's first line, as in Spark's own output.
    """
    fs = FileSystem(lines_df.sparkSession)
    first_record_line = 2 if header else 1
    part_index = expr(
        f"greatest(line_no - {first_record_line}, 0) DIV {lines_per_part:d}"
    )
    parts_df = lines_df.select(*LINE_COLUMNS, part_index.alias("part"))
    if header:
        parts_df = parts_df.union(_replicate_headers(lines_df, lines_per_part))
    with fs.temporary_folder(data_folder, "_incoming") as temp_folder:
        # Spark names files by task, then by a counter, so range partitioning makes the names sort in line order.
        (
            parts_df.repartitionByRange(*FILE_KEY_COLUMNS, "part")
            .sortWithinPartitions(*FILE_KEY_COLUMNS, "part", "line_no")
            .select(*FILE_KEY_COLUMNS, "line_text")
            .write.partitionBy(*FILE_KEY_COLUMNS)
            .option("maxRecordsPerFile", lines_per_part + first_record_line - 1)
            .mode("append")
            .text(temp_folder)
        )
        for partition_path in fs.glob(temp_folder, "*/*"):
            load_date, file_name = (
                unquote(segment.partition("=")[2])
                for segment in partition_path.split("/")[-2:]
            )
            fs.move(partition_path, join(data_folder, load_date, file_name))


def _replicate_headers(lines_df: DataFrame, lines_per_part: int) -> DataFrame:
    part_starts_df = lines_df.filter(
        f"line_no > {lines_per_part + 1:d} AND (line_no - 2) % {lines_per_part:d} = 0"
    )
    later_parts_df = part_starts_df.select(
        *FILE_KEY_COLUMNS, expr(f"(line_no - 2) DIV {lines_per_part:d}").alias("part")
    )
    return (
        lines_df.filter("line_no = 1")
        .join(later_parts_df, FILE_KEY_COLUMNS)
        .select(*LINE_COLUMNS, "part")
    )
