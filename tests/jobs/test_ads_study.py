"""Test that the study reuses summaries across reports and matches results computed directly from the event log."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from tallyframe.jobs import ads_study
from tallyframe.plans.ads import rates, revenue, traffic
from tallyframe.plans.ads.queries import BASELINE_DAY, SPIKE_AD_ID, SPIKE_DAY
from tallyframe.plans.ads.summaries import filter_by_day
from tallyframe.sources.folders import stored
from tallyframe.sources.tables import table_path
from tests.support import assert_rows, get_executed_plan, make_table, rows

OTHER_DAY = date(2019, 4, 9)


def make_event(event, ad_id, day=None, platform=None, second=None, **extra_fields):
    event_time = None if second is None else datetime(2019, 4, 1, 0, 0, second)
    return {
        "event": event,
        "ad_id": ad_id,
        "event_date": day,
        "platform": platform,
        "event_time": event_time,
        **extra_fields,
    }


# Synthetic data: nulls in every key, duplicate rows, unknown event types and ads whose attributes change.
EDGE_CASE_EVENTS = [
    {},
    *(
        make_event(event, ad_id, day, platform, second=7)
        for event in ("view", "view", "click", "View", None)
        for ad_id in (None, 1, SPIKE_AD_ID)
        for day in (None, BASELINE_DAY, SPIKE_DAY, OTHER_DAY)
        for platform in (None, "", "ios")
    ),
    *(
        make_event("click", 2, SPIKE_DAY, "web", 3, has_video=has_video)
        for has_video in (0, 1, 1, None)
    ),
    make_event(
        "click", 3, OTHER_DAY, "web", 1, has_video=0, ad_cost_type="CPC", ad_cost=2.5
    ),
    make_event(
        "view", 3, OTHER_DAY, "web", 2, has_video=1, ad_cost_type="CPM", ad_cost=300.0
    ),
    make_event(
        "click", 4, OTHER_DAY, "web", 5, has_video=0, ad_cost_type="CPC", ad_cost=-1.0
    ),
    make_event("hide", 4, OTHER_DAY, "web", 5, has_video=1),
    make_event("view", 4, OTHER_DAY, "android", 6),
    make_event(None, 5, date(2019, 4, 10), campaign_union_id=8, ad_cost=4.0),
    make_event("view", 6, date(2019, 4, 11), ad_cost_type="CPM", ad_cost=0.0),
    make_event("click", None, SPIKE_DAY, "web", 0, campaign_union_id=9),
    # More than ten ads are clicked on the spike day, and the ads with fewer clicks span more platforms.
    *(
        make_event("click", ad_id, SPIKE_DAY, platform)
        for ad_id in range(10, 20)
        for platform in ("ios", "web")
    ),
    *[make_event("click", 20, SPIKE_DAY, "web")] * 3,
]


def write_export(spark, tmp_path, records):
    make_table(spark, "ads_data", records).coalesce(1).write.parquet(
        f"{tmp_path}/export"
    )
    return f"{tmp_path}/export"


def test_study_scans_export_eight_times_for_all_reports(
    spark, data_dir, tmp_path, monkeypatch
):
    scans = []
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(writer, path):
        leaves = writer._df._jdf.queryExecution().optimizedPlan().collectLeaves()
        scans.extend(
            leaves.apply(i).relation().location().rootPaths().head().getName()
            for i in range(leaves.size())
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans_and_write)
    ads_study.run(spark, table_path(data_dir, "ads_data"), str(tmp_path))
    assert scans.count("ads_data.parquet") == 8
    assert {report_dir.name for report_dir in tmp_path.iterdir()} == set(
        ads_study.REPORTS
    )


@pytest.mark.parametrize(
    "records", [EDGE_CASE_EVENTS, [{}] * 2, []], ids=["odd", "nulls", "empty"]
)
def test_written_reports_match_reports_computed_from_raw_events(
    spark, tmp_path, records
):
    path = write_export(spark, tmp_path, records)
    ads_study.run(spark, path, f"{tmp_path}/out")
    for name, build_report in ads_study.REPORTS.items():
        actual = spark.read.parquet(f"{tmp_path}/out/{name}")
        expected = build_report(spark.read.parquet(path))
        assert actual.dtypes == expected.dtypes
        assert_rows(actual, expected)


def test_days_with_equal_revenue_tie_regardless_of_platform_mix(spark, tmp_path):
    records = [
        make_event("click", 1, day, platform, ad_cost_type="CPC", ad_cost=cost)
        for day, platforms in [
            (BASELINE_DAY, ["ios", "web", "web"]),
            (SPIKE_DAY, ["ios", "ios", "web"]),
        ]
        for platform, cost in zip(platforms, [0.1, 0.2, 0.3])
    ]
    result = ads_study.run(
        spark, write_export(spark, tmp_path, records), f"{tmp_path}/out"
    ).first()
    assert (result.best_date, result.best_profit) == (BASELINE_DAY, 0.1 + 0.2 + 0.3)


def test_revenue_split_omits_same_days_for_summary_and_raw_events(spark):
    events = make_table(spark, "ads_data", EDGE_CASE_EVENTS)
    expected = rows(revenue.revenue_split(events, all_days=True))
    assert (
        rows(revenue.revenue_split(revenue.summarize_revenue(events), all_days=True))
        == expected
    )


def test_summary_with_matching_grouping_keys_is_not_reshuffled(spark):
    events = make_table(spark, "ads_data", EDGE_CASE_EVENTS)
    summary = stored(
        traffic.summarize_traffic(events, ["event_date", "ad_id"]), "summary"
    )
    assert "Exchange" not in get_executed_plan(
        rates.compute_ctr(filter_by_day(summary, SPIKE_DAY))
    )
