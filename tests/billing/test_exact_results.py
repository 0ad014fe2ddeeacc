"""Compare each job's output with its independently written reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadstone.billing.reports.jobs import port_clashes
from loadstone.session import session_settings
from tests.billing.cases import EXACT_RESULTS
from tests.support import assert_matches_sql

# Use a time zone with DST, and a row threshold low enough to trigger hot-key handling on tiny tables.
EDGE_CASE_SETTINGS = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.loadstone.minPieceRows": 2,
}


@pytest.fixture(scope="module", params=["snapshots", "awkward_tables"])
def comparisons(request, spark, test_data, awkward_dir):
    """Run the selected jobs concurrently, since a single job on small tables leaves most cores idle."""
    folder, settings = (
        (test_data / "sf0.001", {})
        if request.param == "snapshots"
        else (awkward_dir, EDGE_CASE_SETTINGS)
    )
    selected_jobs = {
        item.callspec.params.get("job")
        for item in request.session.items
        if hasattr(item, "callspec")
    }

    def check_job(job):
        assert_matches_sql(job(spark, str(folder)), EXACT_RESULTS[job], folder)

    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(check_job, job)
            for job in EXACT_RESULTS
            if job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXACT_RESULTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


@pytest.mark.parametrize("crowded_above", [0, 1_000])
def test_both_port_conflict_strategies_match_reference_sql(
    spark, awkward_dir, crowded_above
):
    assert_matches_sql(
        port_clashes(spark, str(awkward_dir), crowded_above),
        EXACT_RESULTS[port_clashes],
        awkward_dir,
    )
