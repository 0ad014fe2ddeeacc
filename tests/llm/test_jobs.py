"""Tests for the corpus jobs on snapshot data."""

import zlib

import numpy as np
import pytest

from loadstone.llm import expected, jobs, settings
from tests.llm.samples import make_documents, reference_token_ids
from tests.llm.test_simhash import (
    reference_near_pairs,
    reference_connected_components,
    plain_fingerprint,
)
from tests.support import assert_matches_sql, sort_rows, collect_sorted, run_sql


@pytest.fixture
def texts(test_data):
    return [
        text
        for (text,) in run_sql(
            "SELECT text FROM documents ORDER BY doc_id", test_data / "sf0.001"
        )[1]
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.page_verdicts, expected.PAGE_FILTER_RESULTS),
        (jobs.texts_without_boilerplate, expected.TEXTS_WITHOUT_BOILERPLATE),
        (jobs.nearest_embeddings, expected.NEAREST_EMBEDDINGS),
    ],
    ids=["urls", "lines", "neighbours"],
)
def test_job_matches_reference_sql(spark, test_data, job, sql):
    assert_matches_sql(job(spark, str(test_data / "sf0.01")), sql, test_data / "sf0.01")


def test_stored_token_digests(spark, test_data, texts):
    offset, digests = 0, []
    for doc_id, ids in enumerate(reference_token_ids(settings.BYTE_VOCABULARY, texts)):
        digests.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        offset += len(ids) + 1
    assert collect_sorted(
        jobs.stored_token_digests(spark, str(test_data / "sf0.001"))
    ) == sort_rows(digests)


def test_duplicate_groups(spark, test_data, texts):
    fingerprints = list(map(plain_fingerprint, texts))
    components = reference_connected_components(
        range(len(texts)), reference_near_pairs(fingerprints, settings.MAX_BIT_DISTANCE)
    )
    groups = [
        (doc_id, f"{fingerprint % 2**64:016x}", components[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    assert collect_sorted(
        jobs.duplicate_groups(spark, str(test_data / "sf0.001"))
    ) == sort_rows(groups)


@pytest.mark.parametrize(
    "job",
    [
        jobs.source_mix,
        jobs.quality_verdicts,
        jobs.texts_without_boilerplate,
        jobs.stored_token_digests,
        jobs.duplicate_groups,
        jobs.packed_piece_digests,
        jobs.predicted_languages,
    ],
)
def test_job_handles_all_null_text(spark, tmp_path, job):
    make_documents(spark, [(n, None, None, None) for n in range(3)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(row.doc_id for row in job(spark, str(tmp_path)).collect()) == [
        0,
        1,
        2,
    ]
