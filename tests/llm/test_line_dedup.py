"""Tests for boilerplate removal, checked against exact distinct site counts per line."""

import random
from collections import defaultdict

import pytest

from loadstone.llm.line_dedup import remove_boilerplate
from loadstone.llm.words import WHITESPACE
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import sort_rows, collect_sorted


def reference_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, _, source in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(WHITESPACE)].add(source)
    sites_by_line[""] = set()
    for doc_id, text, _, _ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITESPACE)]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def run_line_dedup(spark, rows, min_sites, **options):
    result = remove_boilerplate(
        with_conflicting_columns(make_documents(spark, rows)),
        "source",
        min_sites,
        **options,
    )
    return collect_sorted(result.select("doc_id", "text", "n_removed_lines"))


@pytest.mark.parametrize("sketch_bits", [7, 12])
def test_site_counts_are_exact_near_threshold(spark, sketch_bits):
    rng = random.Random(0)
    lines_by_site = defaultdict(list)
    for n_sites in [1, 50, *range(190, 211), 390]:
        for site in rng.sample(range(400), n_sites):
            lines_by_site[site].append(f"on {n_sites} sites")
    rows = [
        (site, "\n".join(lines), "en", f"site{site}")
        for site, lines in lines_by_site.items()
    ]
    assert run_line_dedup(spark, rows, 200, sketch_bits=sketch_bits) == sort_rows(
        reference_line_dedup(rows, 200)
    )


def test_handles_edge_case_rows(spark):
    rows = [(n, text, None, f"site{n % 2}") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, "menu\nbody\n\n menu\r", None, None),
        (20, "other\nmenu", None, "a"),
        (None, "first\nsecond\nmenu", None, "a"),
        (None, "menu", None, "a"),
        *[(21, "own footer\nown footer", None, "a")] * 3,
        (22, "\n".join(f"line {n}\nmenu" for n in range(20_000)), None, "b"),
    ]
    assert run_line_dedup(spark, rows, 2) == sort_rows(reference_line_dedup(rows, 2))


def test_optionally_keeps_duplicate_line_in_first_document(spark):
    rows = [(n, f"story\nby {n}", "en", f"site{n}") for n in (3, 1, 2)]
    assert run_line_dedup(spark, rows, 3, spare_first=True) == [
        (1, "story\nby 1", 0),
        (2, "by 2", 1),
        (3, "by 3", 1),
    ]


def test_handles_empty_input(spark):
    assert run_line_dedup(spark, [], 2) == []
