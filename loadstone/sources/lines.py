"""Header line removal for text file scans."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when, xxhash64


def drop_header_lines(lines_df: DataFrame) -> DataFrame:
    """Drop the first line of each file in a batch or streaming text scan, regardless of its content.

    Spark's CSV reader drops the first non-blank line, which loses a record if line 1 is blank.
    A text scan has no line numbers, so the header is detected as the first row of a file's first block.
    Only one hash per line is sent to the Python UDF; the text stays in the JVM.
    """

    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = pa.array([None], pa.int64())
        for values in batches:
            shifted = pa.concat_arrays([previous, values])
            previous = shifted[-1:]
            yield pc.not_equal(values, shifted[:-1]).fill_null(True)

    in_first_block = col("_metadata.file_block_start") == 0
    file_hash = when(in_first_block, xxhash64("_metadata.file_path"))
    # The UDF must see every line; marking it nondeterministic prevents filter pushdown past it.
    starts_block = arrow_udf(differs_from_previous, "boolean").asNondeterministic()(
        file_hash
    )
    flagged_df = lines_df.withColumns(
        {"_starts_block": starts_block, "_in_first_block": in_first_block}
    )
    return flagged_df.filter("NOT (_starts_block AND _in_first_block)").drop(
        "_starts_block", "_in_first_block"
    )
