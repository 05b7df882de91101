"""Tests that every report with a reference SQL query matches that query's result."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwise.queries import all_reports
from tests.comparing import assert_matches_sql

REPORTS = all_reports()
SQL = {
    name: sql
    for name, report in REPORTS.items()
    if (sql := getattr(sys.modules[report.__module__], f"{name.upper()}_SQL", None))
}


def compare(spark, name, folder):
    result = REPORTS[name](spark, folder)
    assert_matches_sql(result, SQL[name], folder)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.fixture(scope="module", params=["small_shop", "awkward_shop", "empty_shop"])
def comparisons(spark, request):
    """Compare the selected reports on one dataset, concurrently to save time, and return futures by report name."""
    folder = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, spark, name, folder) for name in selected}


@pytest.mark.parametrize("name", SQL)
def test_report_matches_reference_sql(comparisons, name):
    comparisons[name].result()
