"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from loadstone.functions.columns import column, total_order
from loadstone.llm.frames import join_null_safe, unique_column_name
from loadstone.llm.gray_index import find_spanning_edges
from loadstone.llm.tasks import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    make_text_udf,
)
from loadstone.llm.words import prepend_space, split_words
from loadstone.operators.linking import collapse_to_stars
from loadstone.storage.scratch import materialize

HASH_SEED = 42

_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A shorter
    text forms a single shingle. A fingerprint bit is set if it is set in the XXH64 of more than half
    the shingles, so a null or blank text has fingerprint 0. Fingerprints are linked if their Hamming
    distance is at most ``max_distance``. Every row is returned, with only these columns. A row with
    a null id is linked like any other, but is ignored when choosing the component id.
    """
    grouped_docs = _assign_groups(docs, shingle_words, max_distance)
    component_ids = grouped_docs.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_null_safe(grouped_docs, component_ids, {"group": col("group")}).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by ``find_near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept, with nulls last. Ties are broken by a hash of the text
    and then by the other columns. Identical rows are deduplicated.
    """
    key_col = unique_column_name(docs, "_key")
    row_num_col = unique_column_name(docs, "_copy")
    first_key = F.min(struct(isnull("doc_id"), "doc_id", "row_key"))["row_key"]
    keys_to_keep = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(first_key.alias(key_col))
    )
    return (
        docs.withColumn(key_col, _row_key())
        .withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(key_col).orderBy(*total_order(docs))),
        )
        .filter(col(row_num_col) == 1)
        .join(keys_to_keep, key_col, "left_semi")
        .select(*map(column, docs.columns))
    )


def fingerprints(shingle_words: int, texts: pa.StringArray) -> pa.Int64Array:
    words, n_words = split_words(pc.ascii_lower(texts))
    prefixed_words = prepend_space(words)
    content = prefixed_words.buffers()[2].to_pybytes()
    offsets = lengths_to_offsets(pc.binary_length(prefixed_words).to_numpy())
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.minimum(n_words - widths + 1, n_words)
    shingle_starts = ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
    spans = zip(
        memoryview(offsets[shingle_starts] + 1),
        memoryview(offsets[shingle_starts + widths.repeat(n_shingles)]),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(content[start:end], HASH_SEED) for start, end in spans),
        "<u8",
        len(shingle_starts),
    )

    bin_offsets = lengths_to_segment_ids(n_shingles) * 256
    bit_counts = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        bit_counts.append(
            np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
            @ _BITS_OF_BYTE
        )
    is_set = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def _row_key() -> Column:
    """Build a string join key. A struct key would make Spark reshuffle the texts between the window and the join."""
    return concat_ws(":", col("doc_id").cast("string"), F.hex(xxhash64("text")))


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Set ``group`` to the minimum fingerprint in each row's component, searching only distinct fingerprints."""
    fingerprint_udf = make_text_udf(
        docs.sparkSession, partial(fingerprints, shingle_words), "long"
    )
    hashed_docs = materialize(
        docs.select(
            "doc_id",
            _row_key().alias("row_key"),
            fingerprint_udf("text").alias("fingerprint"),
        )
    )
    star_edges = collapse_to_stars(
        find_spanning_edges(hashed_docs.select("fingerprint").distinct(), max_distance)
    )
    return join_null_safe(
        hashed_docs, star_edges, {"high": col("fingerprint")}
    ).withColumn("group", coalesce("low", "fingerprint"))
