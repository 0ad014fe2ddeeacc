"""Filter Parquet rows by file and row index, so that a join only shuffles its keys.

The join runs on keys and row positions alone. Matching positions are packed into bitmaps with one
bit per row and joined back to the scan, so the remaining columns are not shuffled.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    get,
    shiftright,
    when,
    xxhash64,
)

from loadstone.errors import LoadstoneError
from loadstone.functions.columns import Names, to_name_list, quote
from loadstone.operators.skew import hide_partitioning
from loadstone.storage.scratch import materialize

FILE_HASH_COLUMN = "_position_file"
ROW_INDEX_COLUMN = "_position_row"

_WORD_SHIFT = 6
_BLOCK_SHIFT = 10
_WORDS_PER_BLOCK = 1 << (_BLOCK_SHIFT - _WORD_SHIFT)

# About 50 MB, or 268 million rows. Larger bitmaps are materialized, and Spark picks the join strategy by size.
_MAX_BROADCAST_BLOCKS = 1 << 18


def with_positions(scan: DataFrame) -> DataFrame:
    """Add ``FILE_HASH_COLUMN`` (a hash of the file path) and ``ROW_INDEX_COLUMN`` (the row's index in that file)."""
    return scan.withColumns(
        {
            FILE_HASH_COLUMN: xxhash64("_metadata.file_path"),
            ROW_INDEX_COLUMN: col("_metadata.row_index"),
        }
    )


class ScannedFiles:
    """The files containing a scan's rows. ``uris`` maps each ``FILE_HASH_COLUMN`` value to its file URI."""

    def __init__(self, scan: DataFrame):
        max_row_indexes = scan.groupBy(col("_metadata.file_path").alias("uri")).agg(
            F.max("_metadata.row_index")
        )
        files = max_row_indexes.withColumn(FILE_HASH_COLUMN, xxhash64("uri")).collect()
        self.uris = {file_hash: uri for uri, _, file_hash in files}
        self._n_blocks = sum(
            (max_row_index >> _BLOCK_SHIFT) + 1 for _, max_row_index, _ in files
        )
        if len(self.uris) < len(files):
            raise LoadstoneError(
                "the paths of two files have the same hash; compact the table to rename them"
            )

    def join(self, scan: DataFrame, positions: DataFrame, how: str) -> DataFrame:
        """Keep (``left_semi``) or drop (``left_anti``) rows at ``positions`` in a scan of any subset of these files."""
        block_index = shiftright(ROW_INDEX_COLUMN, _BLOCK_SHIFT)
        word_index = (
            shiftright(ROW_INDEX_COLUMN, _WORD_SHIFT) % _WORDS_PER_BLOCK
        ).cast("int")
        bit_mask = expr(
            f"shiftleft(1L, CAST({ROW_INDEX_COLUMN} % {1 << _WORD_SHIFT} AS INT))"
        )
        words = [
            bit_or(when(word_index == index, bit_mask).otherwise(0))
            for index in range(_WORDS_PER_BLOCK)
        ]
        # Repartition first: sparse positions are cheaper to shuffle than each task's nearly empty partial bitmaps.
        bitmaps = (
            positions.select(
                col(FILE_HASH_COLUMN).alias("_mask_file"),
                block_index.alias("_mask_block"),
                ROW_INDEX_COLUMN,
            )
            .repartition("_mask_file", "_mask_block")
            .groupBy("_mask_file", "_mask_block")
            .agg(array(*words).alias("_mask"))
        )
        bitmaps = (
            broadcast(bitmaps)
            if self._n_blocks <= _MAX_BROADCAST_BLOCKS
            else materialize(bitmaps)
        )
        in_block = (col(FILE_HASH_COLUMN) == col("_mask_file")) & (
            block_index == col("_mask_block")
        )
        is_bit_set = get("_mask", word_index).bitwiseAND(bit_mask) != 0
        return (
            with_positions(scan)
            .join(bitmaps, in_block & is_bit_set, how)
            .drop(FILE_HASH_COLUMN, ROW_INDEX_COLUMN)
        )


def semi_join_scan(scan: DataFrame, lookup_df: DataFrame, keys: Names) -> DataFrame:
    """Semi-join a table scan to ``lookup_df``. If row positions are available, only the keys are shuffled."""
    keys = to_name_list(keys)
    lookup_df = hide_partitioning(lookup_df.select(*map(quote, keys)))
    try:
        files = ScannedFiles(scan)
    except AnalysisException:
        return scan.join(lookup_df, keys, "left_semi").select(*map(quote, scan.columns))
    return files.join(
        scan, with_positions(scan).join(lookup_df, keys, "left_semi"), "left_semi"
    )
