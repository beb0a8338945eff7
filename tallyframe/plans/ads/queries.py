"""Clickstream queries over the ``ads_data`` table in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.ads import features, platforms, rates, revenue, tracking, traffic
from tallyframe.sources.tables import read_table

# Default incident for the reports: the day before a traffic spike, the spike day, and the ad that caused it.
BASELINE_DAY = date(2019, 4, 4)
SPIKE_DAY = date(2019, 4, 5)
SPIKE_AD_ID = 112583


def ads_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, views and clicks per day."""
    return traffic.daily_traffic(_read_ads(spark, data_dir))


def ads_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of ads and campaigns."""
    return traffic.unique_counts(_read_ads(spark, data_dir))


def ads_approx_unique_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of ads and campaigns, per day and overall."""
    return traffic.approximate_unique_counts(_read_ads(spark, data_dir))


def ads_day_activity(
    spark: SparkSession, data_dir: str, day: date = SPIKE_DAY
) -> DataFrame:
    """Return per-ad activity on ``day``, sorted by event count descending."""
    return traffic.day_activity(_read_ads(spark, data_dir), day)


def ads_platform_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and clicks per day and platform."""
    return traffic.platform_traffic(_read_ads(spark, data_dir))


def ads_drilldown(
    spark: SparkSession, data_dir: str, ad_id: int = SPIKE_AD_ID
) -> DataFrame:
    """Count one ad's clicks and views per day and platform."""
    return traffic.drilldown(_read_ads(spark, data_dir), ad_id)


def ads_top_clicked_history(
    spark: SparkSession, data_dir: str, day: date = SPIKE_DAY
) -> DataFrame:
    """Return daily event counts for the ten most-clicked ads on ``day``."""
    return traffic.top_clicked_history(_read_ads(spark, data_dir), day)


def ads_spike_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten ads with the largest click increase on the peak click day."""
    return traffic.spike_attribution(_read_ads(spark, data_dir))


def ads_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's share of total views."""
    return platforms.view_shares(_read_ads(spark, data_dir))


def ads_platform_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's share of daily views."""
    return platforms.view_shares(_read_ads(spark, data_dir), by=["event_date"])


def ads_top_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ads by CTR."""
    return rates.top_rates(_read_ads(spark, data_dir))


def ads_ctr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median CTR of clicked ads."""
    return rates.rate_summary(_read_ads(spark, data_dir))


def ads_ctr_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CTR for ads with and without video."""
    return rates.rates_by_video(_read_ads(spark, data_dir))


def ads_ctr_by_video_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CTR for ads with and without video, per platform."""
    return rates.rates_by_video_and_platform(_read_ads(spark, data_dir))


def ads_ctr_quantile(
    spark: SparkSession, data_dir: str, day: date = BASELINE_DAY
) -> DataFrame:
    """Return the 95th percentile of per-ad CTR on ``day``."""
    return rates.compute_ctr_quantile(_read_ads(spark, data_dir), day, 0.95).toDF("q95")


def ads_approx_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and 95th percentile CTR per day."""
    return rates.approximate_daily_quantiles(_read_ads(spark, data_dir))


def ads_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, highest first."""
    return revenue.daily_revenue(_read_ads(spark, data_dir))


def ads_revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split daily revenue into view and click revenue."""
    return revenue.revenue_split(_read_ads(spark, data_dir))


def ads_campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad count, traffic, CTR and revenue per campaign."""
    return revenue.build_campaign_report(_read_ads(spark, data_dir))


def ads_never_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ads that have events but no views."""
    return tracking.never_viewed(_read_ads(spark, data_dir))


def ads_never_viewed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events for ads with no views."""
    return tracking.never_viewed_events(_read_ads(spark, data_dir))


def ads_click_before_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ads that were clicked before their first view."""
    return tracking.click_before_view(_read_ads(spark, data_dir))


def ads_first_event_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (ad, platform) pairs whose first event is a click."""
    return tracking.first_event_click(_read_ads(spark, data_dir))


def ads_first_event_click_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ads whose first event is a click on at least one platform."""
    return tracking.first_event_click_count(_read_ads(spark, data_dir))


def ads_tracking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and cost of clicks with no prior view, per day and platform."""
    return tracking.audit_click_tracking(_read_ads(spark, data_dir))


def ad_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active days per ad."""
    return features.count_active_days(_read_ads(spark, data_dir))


def ad_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks, views and CTR per ad. CTR is null for ads with no views."""
    return rates.compute_ctr(
        _read_ads(spark, data_dir).dropna(subset="ad_id"), min_views=0
    )


def ad_cost_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPM and CPC flags for each ad's initial cost type."""
    return features.ad_features(_read_ads(spark, data_dir)).select(
        "ad_id", "cpm", "cpc"
    )


def ad_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct audience size and video flag combinations per ad."""
    return features.get_distinct_attributes(_read_ads(spark, data_dir))


def ad_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of features per ad."""
    return features.ad_features(_read_ads(spark, data_dir))


def ad_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled training set for the CTR model."""
    return features.build_training_set(_read_ads(spark, data_dir))


def _read_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ads_data")
