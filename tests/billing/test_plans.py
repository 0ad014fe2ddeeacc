"""Tests for the physical plans of the report jobs."""

import inspect
import re

import pytest

from loadstone.billing.reports import jobs as reports
from loadstone.session import session_settings

REPORTS = [
    function
    for name, function in inspect.getmembers(reports, inspect.isfunction)
    if function.__module__ == reports.__name__ and not name.startswith("_")
]


@pytest.fixture
def plan_of(spark, test_data, capsys):
    """Return a function that captures a report's physical plan with automatic broadcast joins disabled."""

    def explain(report):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            report(spark, str(test_data / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_plan_has_no_cross_join_broadcast_or_python_udf(plan_of, report):
    assert not re.findall("Cartesian|NestedLoop|Broadcast|Python", plan_of(report))


def test_timestamp_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(upd_timestamp",
        plan_of(reports.operator_shutoffs),
    )


def test_unused_nested_fields_are_pruned(plan_of):
    assert "address:struct<city:string>>" in plan_of(reports.enriched_changes)


def test_window_group_limit_applies_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of(reports.newest_devices_per_contract)
    )
