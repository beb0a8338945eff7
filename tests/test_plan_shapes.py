"""Test physical plan properties that matter at scale but are not visible in results on small datasets."""

import inspect
import re

import pytest

from tallyframe.operators import joins
from tallyframe.plans.ads import queries as ads
from tallyframe.plans.passengers import queries as passengers
from tallyframe.plans.staff import queries as staff
from tallyframe.plans.taxi import queries as taxi
from tests.support import assert_rows, get_executed_plan, rows, disable_broadcast_joins

REPORT_QUERIES = [
    query
    for module in (ads, staff, taxi)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
]


def by_name(query):
    return query.__name__


@pytest.mark.parametrize("query", REPORT_QUERIES, ids=by_name)
def test_reports_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    spark, data_dir, query
):
    with disable_broadcast_joins(spark):
        plan = query(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.mark.parametrize(
    "query",
    [
        ads.ad_features,
        ads.ad_training_set,
        ads.ads_approx_unique_daily,
        ads.ads_click_before_view,
        ads.ads_ctr_by_video,
        ads.ads_ctr_by_video_platform,
        ads.ads_ctr_quantile,
        ads.ads_ctr_summary,
        ads.ads_never_viewed,
        ads.ads_revenue_split,
        passengers.passenger_profile,
        staff.employee_filter_counts,
        taxi.taxi_describe,
    ],
    ids=by_name,
)
def test_source_table_is_scanned_once(spark, data_dir, query):
    assert get_executed_plan(query(spark, data_dir)).count("FileScan") == 1


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (ads.ads_day_activity, "EqualTo(event_date,2019-04-05)"),
        (ads.ads_ctr_quantile, "EqualTo(event_date,2019-04-04)"),
        (ads.ads_drilldown, "EqualTo(ad_id,112583)"),
        (taxi.taxi_payment_means, "EqualTo(payment_type,Cash)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, query, condition):
    assert condition in get_executed_plan(query(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [ads.ads_top_ctr, staff.employee_top_names, taxi.taxi_longest_trip],
    ids=by_name,
)
def test_top_k_avoids_global_sort(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_top_clicked_history_uses_broadcast_join(spark, data_dir):
    with disable_broadcast_joins(spark):
        assert "BroadcastHashJoin" in get_executed_plan(
            ads.ads_top_clicked_history(spark, data_dir)
        )


@pytest.mark.parametrize(
    "query",
    [ads.ads_never_viewed_events, ads.ads_tracking_audit, staff.office_companies],
    ids=by_name,
)
def test_join_results_are_unchanged_with_broadcast_disabled(
    spark, any_data_dir, query, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    expected = rows(query(spark, any_data_dir))
    with disable_broadcast_joins(spark):
        assert_rows(query(spark, any_data_dir), expected)
