"""Tests for hierarchies and connected components against pure-Python graph traversal."""

import random
from collections import Counter

import pytest

from loadstone.operators.hierarchy import find_roots, subtree_totals
from loadstone.operators.linking import linked_groups
from tests.support import sort_rows, collect_sorted


def make_chain(nodes, top=None):
    nodes = list(nodes)
    return dict(zip(nodes, [*nodes[1:], top]))


def shuffled_ids(count):
    return random.Random(0).sample(range(count), count)


HIERARCHY_CASES = {
    "empty": {},
    "flat": {1: None, 2: 99},
    "depth_at_a_pass_boundary": make_chain(range(17)),
    "long_chain": make_chain(shuffled_ids(300), top=-1),
    "long_loop_with_tail": make_chain(shuffled_ids(150), top=shuffled_ids(150)[50]),
    "short_loops_and_trees": {0: 0, 1: 0}
    | make_chain(range(2, 6), 2)
    | make_chain(range(10, 26), 10)
    | make_chain(range(30, 70)),
    "random": dict(enumerate(random.Random(3).choices(range(-3, 200), k=200))),
}


def get_ancestor_path(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


@pytest.mark.parametrize("shape", HIERARCHY_CASES)
def test_roots_and_depths(spark, shape):
    parents = HIERARCHY_CASES[shape]
    paths = [get_ancestor_path(parents, node) for node in parents]
    expected = [
        (p[0], None, None) if parents[p[-1]] in parents else (p[0], p[-1], len(p) - 1)
        for p in paths
    ]
    nodes_df = spark.createDataFrame(list(parents.items()), "id INT, parent INT")
    assert collect_sorted(find_roots(nodes_df, "id", "parent")) == sort_rows(expected)


@pytest.mark.parametrize("shape", HIERARCHY_CASES)
def test_subtree_totals(spark, shape):
    parents = HIERARCHY_CASES[shape]
    expected = Counter()
    for node in parents:
        expected.update(dict.fromkeys(get_ancestor_path(parents, node), node + 1))
    nodes_df = spark.createDataFrame(
        [(*edge, edge[0] + 1) for edge in parents.items()],
        "id INT, parent INT, weight INT",
    )
    assert collect_sorted(
        subtree_totals(nodes_df, "id", "parent", "weight")
    ) == sort_rows(expected.items())


LINK_CASES = {
    "empty": [],
    "nulls_link_nothing": [(1, None), (2, None), (None, 5), (3, 5), (3, 5)],
    "long_chain": [
        (member, position + step)
        for position, member in enumerate(shuffled_ids(200))
        for step in (0, 1)
    ],
    "one_link_for_all": [(member, 0) for member in range(100)],
    "random": list(
        zip(
            random.Random(1).choices(range(150), k=200),
            random.Random(2).choices(range(150), k=200),
        )
    ),
}


@pytest.mark.parametrize("shape", LINK_CASES)
def test_linked_groups(spark, shape):
    rows = [row for row in LINK_CASES[shape] if row[0] is not None]
    components = {member: {member} for member, _ in rows}
    for shared_link in {link for _, link in rows} - {None}:
        merged = set().union(
            *(components[member] for member, link in rows if link == shared_link)
        )
        components.update(dict.fromkeys(merged, merged))
    result_df = linked_groups(
        spark.createDataFrame(LINK_CASES[shape], "member INT, link INT"),
        "member",
        "link",
    )
    assert collect_sorted(result_df) == sort_rows(
        (member, min(component), len(component))
        for member, component in components.items()
    )
