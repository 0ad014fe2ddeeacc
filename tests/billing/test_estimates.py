"""Check that jobs with approximate results stay within their documented tolerances."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import expr, lit

from loadstone.billing.audits import jobs as audits
from loadstone.billing.rules.churn import score_contracts
from loadstone.billing.rules.jobs import score_churn_risk
from loadstone.billing.sandbox import snapshot
from tests.support import run_sql


@pytest.fixture(params=["snapshots", "awkward"])
def folder(request, test_data, awkward_dir):
    return awkward_dir if request.param == "awkward" else test_data / "sf0.1"


def test_volume_estimates_are_within_five_percent(spark, folder):
    _, exact_counts = run_sql(
        """SELECT load_date, count(*), count(DISTINCT co_id), count(DISTINCT co_id || '/' || cd_seqno),
                  count(DISTINCT cd_sm_num)
           FROM device_changes GROUP BY 1 ORDER BY 1""",
        folder,
    )
    expected = [
        (*row[:2], *(pytest.approx(count, rel=0.05, abs=2) for count in row[2:]))
        for row in exact_counts
    ]
    assert (
        sorted(audits.estimate_load_volumes(spark, str(folder)).collect()) == expected
    )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    _, rows = run_sql(
        """SELECT load_date, list_sort(list(epoch(load_date) - epoch(date_trunc('second', upd_timestamp))))
           FROM device_changes WHERE upd_timestamp IS NOT NULL GROUP BY 1""",
        folder,
    )
    lags = dict(rows)
    estimates = audits.estimate_load_lags(spark, str(folder)).collect()
    assert sorted(row[:2] for row in estimates) == [
        (day, pct) for day in sorted(lags) for pct in (50, 90, 99)
    ]
    for day, pct, n_rows, lag in estimates:
        min_rank = bisect_left(lags[day], lag) + 1
        max_rank = bisect_right(lags[day], lag)
        tolerance = 0.005 * n_rows + 1
        assert n_rows == len(lags[day]) and min_rank <= max_rank
        assert min_rank - tolerance <= n_rows * pct / 100 <= max_rank + tolerance


def test_hot_contracts_match_min_share_threshold(spark, folder):
    _, counts = run_sql(
        "SELECT co_id, count(*) FROM device_changes WHERE co_id IS NOT NULL GROUP BY 1",
        folder,
    )
    min_count = 0.002 * sum(count for _, count in counts)
    actual = audits.find_hot_contracts(spark, str(folder), min_share=0.002).collect()
    assert dict(actual) == {
        contract: count for contract, count in counts if count >= min_count
    }


def test_churn_scores_meet_min_auc_on_test_split(spark, test_data):
    folder = str(test_data / "sf0.01")
    contracts_df = snapshot(spark, folder, "service_contracts")
    scored_rows = (
        score_churn_risk(spark, folder).join(contracts_df, "co_id", "full").collect()
    )
    assert all(0 <= row.churn_score <= 1 for row in scored_rows)
    test_rows = [row for row in scored_rows if row.split_name == "test"]
    neg_scores, pos_scores = (
        sorted(row.churn_score for row in test_rows if row.churned == label)
        for label in (0, 1)
    )
    u_statistic = (
        sum(
            bisect_left(neg_scores, score) + bisect_right(neg_scores, score)
            for score in pos_scores
        )
        / 2
    )
    assert u_statistic / len(neg_scores) / len(pos_scores) >= 0.70


def test_holdout_labels_do_not_leak_into_scores(spark, awkward_dir):
    contracts_df = snapshot(spark, str(awkward_dir), "service_contracts")
    flipped_df = contracts_df.withColumn(
        "churned", expr("IF(co_id % 5 = 0, 1 - churned, churned)")
    )
    scores, flipped_scores = (
        dict(score_contracts(df).drop("split_name").collect())
        for df in (contracts_df, flipped_df)
    )
    assert len(scores) == contracts_df.count() and scores == pytest.approx(
        flipped_scores
    )


@pytest.mark.parametrize("label", [None, 1])
def test_scores_all_contracts_when_labels_are_null_or_single_class(
    spark, awkward_dir, label
):
    contracts_df = snapshot(spark, str(awkward_dir), "service_contracts").withColumn(
        "churned", lit(label).cast("int")
    )
    assert (
        score_contracts(contracts_df).filter("churn_score BETWEEN 0 AND 1").count()
        == contracts_df.count()
    )
