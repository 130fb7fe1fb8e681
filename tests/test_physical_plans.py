"""Tests that report physical plans include the expected optimizations and avoid operators that scale poorly."""

import re

import pytest

from claimlens.catalog import get_all_queries, get_package_queries

REPORT_AREAS = (
    "plans.analytics",
    "plans.views",
    "plans.dashboard",
    "plans.fraud",
    "plans.quality",
    "plans.patterns",
)
REPORTS = [name for package in REPORT_AREAS for name in get_package_queries(package)]


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain(query_name):
        get_all_queries()[query_name](spark, str(data_dir / "sf0.001")).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_non_equi_joins_python_udfs_and_description_scans(plan, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|ReadSchema.*description",
        plan(name),
    )


def test_filters_are_pushed_down_to_scans(plan):
    assert "EqualTo(status,Fraud Suspected)" in plan("investigation_queue")
    assert "GreaterThanOrEqual(claim_date,2022-01-01)" in plan("claims_summary")


def test_dashboard_query_prunes_unused_customer_view_columns(plan):
    assert not re.search("premium_amount|count.distinct|Window", plan("tier_exposure"))


def test_top_n_queries_apply_limit_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("top_customers")
    assert "WindowGroupLimit" in plan("regional_hotspots")
