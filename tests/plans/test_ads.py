import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyframe.plans.ads import (
    features,
    platforms,
    queries,
    revenue,
    tracking,
    traffic,
)
from tests.support import assert_rows, connect_duckdb, make_table, rows


def day(day_of_month):
    return date(2019, 4, day_of_month)


def at(second):
    return datetime(2019, 4, 1, 0, 0, second)


def make_ad_event(event, ad_id, second=None, **fields):
    return {
        "event": event,
        "ad_id": ad_id,
        "event_time": None if second is None else at(second),
        **fields,
    }


@pytest.fixture
def ads(spark):
    return lambda *records: make_table(spark, "ads_data", list(records))


def test_click_first_checks_require_strictly_earlier_click(ads):
    events_df = ads(
        *(make_ad_event("click", ad_id, 5) for ad_id in (1, 2, 3, 4, 5)),
        make_ad_event("view", 1, 6),
        make_ad_event("view", 2, 5),
        make_ad_event("hide", 3, 5),
        make_ad_event("view", 3, 9),
        make_ad_event("view", 4),
        make_ad_event(None, 5, 1),
    )
    assert rows(tracking.click_before_view(events_df)) == [
        (1, at(5), at(6)),
        (3, at(5), at(9)),
    ]
    assert_rows(
        tracking.first_event_click(events_df),
        [(ad_id, None, "click") for ad_id in (1, 4, 5)],
    )


def test_never_viewed_ignores_views_with_null_ad_id(ads):
    events_df = ads(
        make_ad_event("view", None),
        make_ad_event("View", 1, platform="web"),
        *[make_ad_event("click", 1, platform="")] * 2,
        make_ad_event(None, 2),
        make_ad_event("click", 3, platform="web"),
        make_ad_event("view", 3, platform="ios"),
    )
    assert_rows(tracking.never_viewed(events_df), [(1, ",web", 3), (2, "", 0)])
    assert_rows(
        tracking.never_viewed_events(events_df).select("platform"),
        [("web",), ("",), ("",), (None,)],
    )


def test_click_audit_matches_only_views_on_same_platform(ads):
    cpc_fields = {"ad_cost_type": "CPC", "ad_cost": 2.0, "event_date": day(2)}
    events_df = ads(
        make_ad_event("view", 1, 5, event_date=day(1)),
        *(make_ad_event("click", 1, second, **cpc_fields) for second in (4, 4, 5)),
        make_ad_event(
            "click", 1, 9, platform="web", **cpc_fields | {"ad_cost_type": "CPM"}
        ),
    )
    assert_rows(
        tracking.audit_click_tracking(events_df),
        [(day(2), None, 3, 2, 1, 4.0), (day(2), "web", 1, 1, 1, 0.0)],
    )


def test_ad_attributes_come_from_single_earliest_event(ads):
    events_df = ads(
        make_ad_event(
            "click", 1, None, ad_cost_type="CPC", target_audience_count=1, has_video=1
        ),
        make_ad_event(
            "click",
            1,
            2,
            ad_cost_type=None,
            target_audience_count=2,
            has_video=1,
            event_date=day(1),
        ),
        make_ad_event(
            "view",
            1,
            2,
            ad_cost_type="CPM",
            target_audience_count=None,
            has_video=0,
            event_date=day(2),
        ),
        make_ad_event(
            "click",
            1,
            3,
            ad_cost_type="CPC",
            target_audience_count=4,
            has_video=1,
            event_date=day(2),
        ),
        make_ad_event("click", 2),
    )
    assert_rows(
        features.ad_features(events_df),
        [(1, 3, 3.0, 1, 0, None, 0), (2, 1, None, 0, 0, None, None)],
    )
    assert_rows(
        features.build_training_set(events_df), [(1, None, 0, 1, 0, None, 3, 3.0)]
    )


def test_revenue_split_omits_days_with_one_revenue_type_by_default(ads):
    events_df = ads(
        make_ad_event("view", 1, event_date=day(1), ad_cost_type="CPM", ad_cost=500.0),
        make_ad_event("click", 1, event_date=day(1), ad_cost_type="CPC", ad_cost=-3.0),
    )
    assert rows(revenue.daily_revenue(events_df)) == [(day(1), -2.5)]
    assert rows(revenue.revenue_split(events_df)) == []
    assert rows(revenue.revenue_split(events_df, all_days=True)) == [
        (day(1), 0.5, 0.0, 0.5)
    ]


def test_unknown_platform_lowers_view_share_total(ads):
    events_df = ads(
        *(
            make_ad_event("view", 1, platform=name)
            for name in ("ios", "ios", "web", "iOS", None)
        )
    )
    assert rows(platforms.view_shares(events_df)) == [(0.5, 0.0, 0.25, 0.75)]


def test_spike_attribution_uses_earliest_peak_day_and_ranks_ads_by_increase(ads):
    events_df = ads(
        *[make_ad_event("click", 1, event_date=day(1))] * 3,
        *[make_ad_event("click", 1, event_date=day(2), platform="web")] * 3,
        make_ad_event("click", 2, event_date=day(2)),
        *[make_ad_event("click", 2, event_date=day(3))] * 4,
        *[make_ad_event("click", None, event_date=day(3))] * 9,
    )
    expected = [(2, day(2), 1, 0, 0.25, 0, True), (1, day(2), 3, 3, 0.75, 1, False)]
    assert rows(traffic.spike_attribution(events_df)) == expected


def test_approx_distinct_counts_are_within_tolerance(spark, any_data_dir):
    exact_counts = connect_duckdb(any_data_dir).execute(
        """SELECT if(grouping(event_date) = 1, 'all', 'day'), event_date,
                  count(*), count(DISTINCT ad_id), count(DISTINCT campaign_union_id)
           FROM ads_data GROUP BY ROLLUP (event_date)"""
    )
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.03) for row in exact_counts.fetchall()
    }
    assert {
        row[:3]: row[3:]
        for row in rows(queries.ads_approx_unique_daily(spark, any_data_dir))
    } == expected


def test_approx_distinct_counts_are_within_tolerance_when_sketches_saturate(spark):
    events_df = spark.range(600_000).select(
        F.date_add(F.lit(day(1)), (F.col("id") % 2).cast("int")).alias("event_date"),
        F.col("id").alias("ad_id"),
        F.lit(None).cast("bigint").alias("campaign_union_id"),
    )
    for row in traffic.approximate_unique_counts(events_df).collect():
        assert (row.unique_ads, row.unique_campaigns) == (
            pytest.approx(row.row_count, rel=0.03),
            0,
        )


def test_approx_quantiles_are_within_one_percent_rank_error(spark, any_data_dir):
    daily_ctrs = connect_duckdb(any_data_dir).execute(
        """SELECT event_date, list(clicks / views ORDER BY clicks / views)
           FROM (SELECT event_date, count(*) FILTER (event = 'click') AS clicks,
                        count(*) FILTER (event = 'view') AS views
                 FROM ads_data GROUP BY event_date, ad_id)
           WHERE views > 0 GROUP BY event_date"""
    )
    ctrs_by_date = dict(daily_ctrs.fetchall())
    actual = rows(queries.ads_approx_ctr_quantiles(spark, any_data_dir))
    assert {row[:2] for row in actual} == {
        (event_date, len(ctrs)) for event_date, ctrs in ctrs_by_date.items()
    }
    for event_date, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95), estimates):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert (
                ctrs_by_date[event_date][min_rank - 1]
                <= estimate
                <= ctrs_by_date[event_date][max_rank - 1]
            )
