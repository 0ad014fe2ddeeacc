"""Tests for source mixing with dependent rounding."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadstone.llm import mixing, stages
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    extract_words,
)
from tests.support import collect_sorted

SIZES_SCHEMA = "doc_id long, source string, size long"
TARGETS_SCHEMA = "source string, n_docs long, source_size long, target double"


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = spark.createDataFrame(
        [(name,) for name in ["b", None, "😀", "\uffff", "B", "b"]], "source string"
    )
    assert dict(mixing.assign_cyclic_weights(sources, [5, 2, 1]).collect()) == {
        "B": 5,
        "b": 2,
        "\uffff": 1,
        "😀": 5,
        None: 2,
    }


def test_redistributes_excess_from_capped_sources(spark):
    sizes = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 40), (3, None, 50), (4, "empty", 0), (5, "c", 0)],
        SIZES_SCHEMA,
    )
    weights = spark.createDataFrame(
        [("a", 5), ("b", 2), (None, 1), ("empty", 9)], "source string, weight int"
    )

    def compute_targets(scale):
        return dict(
            mixing.compute_source_targets(sizes, weights, scale, max_repeats=2)
            .select("source", "target")
            .collect()
        )

    assert compute_targets(1.5) == pytest.approx(
        {"a": 20, "b": 80, None: 50, "empty": 0, "c": 0}
    )
    assert compute_targets(9) == {"a": 20, "b": 80, None: 100, "empty": 0, "c": 0}


def test_multilevel_rounding_meets_targets_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    rows = [
        (n, "hot" if n % 3 else "cold", int(rng.integers(1, 200))) for n in range(1500)
    ]
    totals = {
        source: sum(size for _, doc_source, size in rows if doc_source == source)
        for source in ("hot", "cold")
    }
    target_sizes = {"hot": 1.37 * totals["hot"], "cold": 0.25 * totals["cold"]}
    targets = spark.createDataFrame(
        [(name, 1000, totals[name], target_sizes[name]) for name in totals],
        TARGETS_SCHEMA,
    )
    sizes = spark.createDataFrame(rows, SIZES_SCHEMA)
    plan = mixing.plan_mix(sizes, targets, fan_in=10)
    assert dict(
        plan.groupBy("source").agg(F.sum(plan.size * plan.copies)).collect()
    ) == pytest.approx(target_sizes, abs=100)
    assert set(collect_sorted(plan.select("source", "copies"))) == {
        ("hot", 1),
        ("hot", 2),
        ("cold", 0),
        ("cold", 1),
    }
    assert collect_sorted(
        mixing.plan_mix(sizes.repartition(7), targets, fan_in=10)
    ) == collect_sorted(plan)


def test_sampling_rate_is_independent_of_document_size(spark):
    sizes = spark.range(30_000).selectExpr(
        "id AS doc_id", "'a' AS source", "bigint(pow(10, id % 3)) AS size"
    )
    targets = spark.createDataFrame(
        [("a", 30_000, 1_110_000, 333_000.0)], TARGETS_SCHEMA
    )
    sampling_rates = dict(
        mixing.plan_mix(sizes, targets).groupBy("size").avg("copies").collect()
    )
    assert sampling_rates == pytest.approx({1: 0.3, 10: 0.3, 100: 0.3}, abs=0.02)


def test_handles_edge_case_rows(spark):
    rows = [
        (n, text, None, [None, "a", "b"][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "no id", None, "a"),
        (50, "twice over", None, "b"),
        (50, "twice over", None, "b"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    plan = stages.build_mix_plan(docs)
    plan_rows = plan.collect()
    expected_sizes = Counter(
        (doc_id, len(extract_words(text))) for doc_id, text, _, _ in rows
    )
    assert Counter((row.doc_id, row.size) for row in plan_rows) == expected_sizes
    assert all(0 <= row.copies <= (2 if row.size else 0) for row in plan_rows)
    mixed = mixing.apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    expected_copies = Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed.collect()) == expected_copies


def test_handles_empty_input(spark):
    assert stages.build_mix_plan(make_documents(spark, [])).collect() == []
