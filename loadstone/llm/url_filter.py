"""URL allowlist and blocklist filtering with a sort-merge range join, for rule lists of any size.

With its host labels reversed, as in ``net.example?/en/``, a rule is a prefix of the sort keys of the
URLs it matches, so it covers an interval of the sorted keys. These intervals are either nested or
disjoint, so a single sweep over the sorted rules and URLs only needs a stack of open intervals.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    least,
    length,
    lit,
    reverse,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from loadstone.llm.frames import join_null_safe
from loadstone.llm.tasks import make_arrow_udf, map_batches
from loadstone.llm.urls import ascii_lower, url_host, url_path
from loadstone.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# This character cannot appear in a host or a path.
_SEPARATOR = "?"
_SAMPLES_PER_RANGE = 20
_RULE_SCHEMA = "struct<length: int, depth: int, rule: string, verdict: string>"


def apply_url_rules(
    rows: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each row's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence, then the one
    with more host labels, then ``block`` over ``allow``. A null rule path is treated as empty, and
    rules with no host or an unknown verdict are ignored.

    If no rule matches, ``rule`` is null and the verdict is ``default``. This includes URLs that are
    null or lack ``://``, which get an empty host and path. Duplicate rows are preserved.
    """
    parsed = rows.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    intervals = materialize(_build_rule_intervals(rules))
    max_depth = intervals.agg(F.max("rule.depth")).first()[0] or 1
    points = _build_lookup_points(
        materialize(parsed.select("host", "path").distinct()), max_depth
    )
    sorted_entries = _range_partition_entries(
        points.unionByName(intervals, allowMissingColumns=True)
    )
    best_matches = (
        map_batches(
            sorted_entries,
            _sweep_intervals,
            f"host string, path string, rule {_RULE_SCHEMA}",
        )
        .groupBy("host", "path")
        .agg(F.max("rule").alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    joined = join_null_safe(
        parsed, best_matches, {"host": col("host"), "path": col("path")}
    )
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def _reverse_host_labels(host: Column) -> Column:
    return reverse(split(host, r"\."))


def _key(labels: Column, *parts: Column) -> Column:
    return (
        concat_ws(_SEPARATOR, array_join(labels, "."), *parts)
        .cast("binary")
        .alias("key")
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    labels = _reverse_host_labels(host)
    rule_text = concat(host, path)
    return (
        rules.filter(
            (host != "")
            & ~path.contains(_SEPARATOR)
            & col("verdict").isin(ALLOW, BLOCK)
        )
        .groupBy(_key(labels, path))
        .agg(
            F.max(
                struct(length(rule_text), size(labels), rule_text, "verdict").cast(
                    _RULE_SCHEMA
                )
            ).alias("rule")
        )
    )


def _build_lookup_points(host_paths: DataFrame, max_depth: int) -> DataFrame:
    """Build a lookup key for each URL's host and every parent domain. Appending the host keeps the keys unique."""
    labels = _reverse_host_labels(col("host"))
    depths = sequence(lit(1), least(size(labels), lit(max_depth)))
    key = _key(F.slice(labels, 1, col("depth")), col("path"), col("host"))
    return host_paths.withColumn("depth", explode(depths)).select(key, "host", "path")


def _range_partition_entries(entries: DataFrame) -> DataFrame:
    """Range-partition and sort the entries by key, replicating each rule to every range its interval overlaps.

    The range boundaries come from a fixed-size sample and only affect partition balance.
    """
    spark = entries.sparkSession
    n_samples = int(spark.conf.get("spark.sql.shuffle.partitions")) * _SAMPLES_PER_RANGE
    sample = entries.select("key").orderBy(xxhash64("key")).limit(n_samples).collect()
    boundaries = sorted(bytes(row.key) for row in sample)[:: _SAMPLES_PER_RANGE // 4]
    find_ranges_udf = make_arrow_udf(
        spark, partial(_find_overlapping_ranges, boundaries), "array<int>"
    )
    exploded = entries.withColumn("ranges", find_ranges_udf("key")).withColumn(
        "range", explode("ranges")
    )
    belongs_in_range = col("rule").isNotNull() | (col("range") == col("ranges")[0])
    return (
        exploded.filter(belongs_in_range)
        .drop("ranges")
        .repartition("range")
        .sortWithinPartitions("range", "key")
    )


def _find_overlapping_ranges(cuts: list[bytes], keys: pa.Array) -> pa.Array:
    ranges_per_key = []
    for key in keys.to_pylist():
        range_ids = [bisect_right(cuts, key)]
        while range_ids[-1] < len(cuts) and cuts[range_ids[-1]].startswith(key):
            range_ids.append(range_ids[-1] + 1)
        ranges_per_key.append(range_ids)
    return pa.array(ranges_per_key, pa.list_(pa.int32()))


def _sweep_intervals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each lookup point that falls within an interval, with the rule of its innermost interval."""
    open_intervals: list[tuple[bytes, dict]] = []
    for batch in batches:
        innermost_rules = []
        for key, rule in zip(batch["key"].to_pylist(), batch["rule"].to_pylist()):
            while open_intervals and not key.startswith(open_intervals[-1][0]):
                open_intervals.pop()
            innermost_rules.append(
                open_intervals[-1][1] if open_intervals and rule is None else None
            )
            if rule is not None:
                open_intervals.append((key, rule))
        matched_rules = pa.array(innermost_rules, batch["rule"].type)
        yield batch.select(["host", "path"]).append_column(
            "rule", matched_rules
        ).filter(matched_rules.is_valid())
