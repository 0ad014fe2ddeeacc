"""Removing boilerplate: the lines that many different sites have. Only built-in functions are used.

Each line's sites are gathered in a HyperLogLog sketch, which has a fixed size however often the line
occurs and is merged before the shuffle. Only the lines whose estimate is too near the threshold to
trust have their sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from loadstone.functions.columns import column
from loadstone.llm.frames import join_null_safe, unique_column_name
from loadstone.llm.words import WHITESPACE
from loadstone.operators.skew import hide_partitioning
from loadstone.storage.scratch import materialize

_MARGIN_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site_column: str,
    min_sites: int,
    spare_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Take the lines that at least ``min_sites`` sites have out of ``text``, and add ``n_removed_lines``.

    Lines end at a line feed and are compared by a 64-bit hash, without the white space around them.
    Blank lines stay, and so does a line that one site repeats, however often. With ``spare_first``
    a line stays in the document with the least ``doc_id``, so that an article that many sites reprint
    is not lost altogether. Rows with a null site count as one site. Every row is returned, repeated
    ones too: a null text stays null, and a text that loses all its lines becomes empty.
    """
    row_key = {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}
    lines = docs.select(
        *(value.alias(name) for name, value in row_key.items()),
        xxhash64(column(site_column), column(site_column).isNull()).alias("site"),
        _lines().alias("lines"),
    )
    occurrences = materialize(
        lines.select(
            *row_key,
            "site",
            posexplode_outer(transform("lines", _hash_line)).alias("line_no", "line"),
        ).filter("line IS NOT NULL")
    )
    removed = occurrences.join(
        hide_partitioning(find_boilerplate_lines(occurrences, min_sites, sketch_bits)),
        "line",
    )
    if spare_first:
        removed = removed.filter("doc_id IS DISTINCT FROM first_doc_id")

    numbers = unique_column_name(docs, "_numbers")
    parts = unique_column_name(docs, "_lines")
    per_row = materialize(
        removed.groupBy(*row_key).agg(collect_set("line_no").alias(numbers))
    )
    remaining = array_except(sequence(lit(0), size(parts) - 1), numbers)
    shortened = array_join(
        transform(remaining, lambda line_no: col(parts)[line_no]), "\n"
    )
    return (
        join_null_safe(docs, per_row, row_key)
        .withColumn(parts, when(isnotnull(numbers), _lines()))
        .withColumn("text", when(isnull(numbers), col("text")).otherwise(shortened))
        .withColumn(
            "n_removed_lines", coalesce(array_size(numbers), lit(0)).cast("long")
        )
        .drop(numbers, parts)
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return ``line`` and ``first_doc_id`` of the lines that have at least ``min_sites`` distinct ``site`` values.

    A sketch has 2 ** ``sketch_bits`` registers. An estimate is trusted if it lies more than six
    standard errors from the threshold, which is about a tenth of it by default.
    """
    doubt = _MARGIN_STANDARD_ERRORS * 1.04 / 2 ** (sketch_bits / 2) * min_sites
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    candidates = materialize(
        occurrences.groupBy("line")
        .agg(estimate.alias("n_sites"), F.min("doc_id").alias("first_doc_id"))
        .filter(col("n_sites") >= min_sites - doubt)
    )
    is_certain = col("n_sites") > min_sites + doubt
    recounted = (
        occurrences.join(hide_partitioning(candidates.filter(~is_certain)), "line")
        .transform(hide_partitioning)
        .groupBy("line", "first_doc_id")
        .agg(count_distinct("site").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    return candidates.filter(is_certain).unionByName(recounted).drop("n_sites")


def _lines() -> Column:
    return split("text", "\n")


def _hash_line(line: Column) -> Column:
    content = btrim(line, lit(WHITESPACE))
    return when(content != "", xxhash64(content))
