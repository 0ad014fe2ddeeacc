"""Group members that are linked by a shared value, directly or transitively.

The groups are connected components, found by alternating the large-star and small-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of any length converges in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode

from loadstone.functions.columns import column
from loadstone.operators.skew import hide_partitioning
from loadstone.storage.scratch import materialize


def linked_groups(rows: DataFrame, member: str, link: str) -> DataFrame:
    """Return each distinct member with its ``group_id`` (the component's minimum member) and ``group_size``.

    Null link values do not connect members.
    """
    pairs = rows.select(
        column(member).alias("high"), column(link).alias("link")
    ).filter(col("high").isNotNull())
    star_edges = collapse_to_stars(_build_edges_to_min_member(pairs))
    group_sizes = star_edges.groupBy(col("low").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        pairs.select("high")
        .distinct()
        .join(star_edges, "high", "left")
        .withColumn("group_id", coalesce("low", "high"))
        .join(hide_partitioning(group_sizes), "group_id", "left")
        .select(
            col("high").alias(member),
            "group_id",
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _build_edges_to_min_member(pairs: DataFrame) -> DataFrame:
    """Connect each member to the minimum member sharing its link value, avoiding an edge for every pair."""
    distinct_pairs = pairs.distinct()
    link_stats = distinct_pairs.groupBy("link").agg(
        F.min("high").alias("low"), count("*").alias("n_holders")
    )
    return (
        distinct_pairs.join(
            hide_partitioning(link_stats.filter("n_holders > 1")), "link"
        )
        .filter("high > low")
        .select("high", "low")
        .distinct()
    )


def collapse_to_stars(edges: DataFrame) -> DataFrame:
    """Reduce distinct edges with ``high`` > ``low`` to one edge from each node to its component's minimum node."""
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return hide_partitioning(
        edges.groupBy(col("high").alias(node_column)).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's minimum neighbour, if it has a smaller one."""
    joined = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether the edges form a star forest, where every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("end").alias("first_end")
    )
    return degrees.filter("first_end = 0 AND degree > 1").isEmpty()
