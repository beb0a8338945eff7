"""Data quality checks for ad tracking: every click should be preceded by a view.

Event order is determined by comparing two conditional minimums. This needs only a hash aggregate, so a
high-traffic ad is reduced to one row per task before the shuffle and its events are never sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numeric import sum_or_zero
from tallyframe.operators.joins import is_hot_key, lookup_join, materialize_if_large
from tallyframe.operators.ranking import ascending
from tallyframe.plans.ads.events import (
    click_revenue,
    count_clicks,
    count_events,
    count_views,
    is_click,
    is_view,
)
from tallyframe.plans.ads.summaries import summarize

AD_PLATFORM_KEYS = ("ad_id", "platform")


def summarize_by_ad(ads: DataFrame) -> DataFrame:
    """Summarize each ad's click and view counts, first click and view times, and non-view count (``fact_rows``)."""
    non_views = F.count_if(_is_non_view_event()).alias("fact_rows")
    return summarize(
        ads,
        ["ad_id"],
        count_clicks(),
        count_views(),
        _first_click_time(),
        _first_view_time(),
        non_views,
    )


def never_viewed(ads: DataFrame) -> DataFrame:
    """Return ads with no views, with their sorted platforms and event count."""
    platform_counts = (
        _drop_null_ad_ids(ads)
        .groupBy(*AD_PLATFORM_KEYS)
        .agg(count_views(), count_events())
    )
    # Collect only platforms with no views so the lists stay empty for normally viewed ads.
    unviewed_platforms = F.collect_list(
        F.when(F.col("count_views") == 0, F.col("platform"))
    )
    return (
        platform_counts.groupBy("ad_id")
        .agg(
            F.array_join(F.sort_array(unviewed_platforms), ",").alias("platforms_list"),
            F.sum("count_events").alias("number_misclicks"),
            F.sum("count_views").alias("count_views"),
        )
        .filter(F.col("count_views") == 0)
        .drop("count_views")
    )


def never_viewed_events(ads: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Return the raw events of ads with no views, for root cause analysis.

    Pass a precomputed ``find_never_viewed_rows`` result as ``rows`` to avoid rescanning ``ads``.
    """
    if rows is None:
        rows = find_never_viewed_rows(ads, summarize_by_ad(ads))
    return rows.drop("ad_id", "event")


def find_never_viewed_rows(ads: DataFrame, summary: DataFrame) -> DataFrame:
    """Return ``never_viewed_events`` plus ``ad_id`` and ``event``, given events and their ``summarize_by_ad``."""
    valid_events = _drop_null_ad_ids(ads)
    is_unviewed = F.col("count_views") == 0
    ad_counts = _drop_null_ad_ids(summary).select("ad_id", "count_views", "fact_rows")
    unviewed_or_hot_ads = materialize_if_large(
        ad_counts.filter(is_unviewed | is_hot_key())
    )
    # Filter out views before the join: they make up most of the events and can never match.
    candidates = valid_events.filter(_is_non_view_event()).select(
        "ad_id",
        "event",
        "event_time",
        "ad_cost",
        "ad_cost_type",
        "platform",
        "target_audience_count",
        "client_union_id",
        "campaign_union_id",
        "has_video",
    )
    unviewed_ad_ids = unviewed_or_hot_ads.filter(is_unviewed).select("ad_id")
    return lookup_join(
        candidates,
        unviewed_ad_ids,
        ["ad_id"],
        "left_semi",
        key_sizes=unviewed_or_hot_ads,
    )


def click_before_view(ads: DataFrame) -> DataFrame:
    """Return viewed ads whose first click strictly precedes their first view, sorted by first click time."""
    first_times = summarize_by_ad(_drop_null_ad_ids(ads)).select(
        "ad_id", "first_click", "first_view"
    )
    return ascending(
        first_times.filter(F.col("first_click") < F.col("first_view")),
        "first_click",
        "ad_id",
    )


def first_event_times(ads: DataFrame) -> DataFrame:
    """Return the first click and first non-click times per ad and platform. Supports streaming input."""
    return (
        ads.filter(F.col("event").isNotNull() & F.col("event_time").isNotNull())
        .groupBy(*AD_PLATFORM_KEYS)
        .agg(_first_click_time(), _first_event_time(~is_click()).alias("first_other"))
    )


def starting_with_click(first_times: DataFrame) -> DataFrame:
    """Filter ``first_event_times`` output to rows where a click comes first, excluding ties with other events."""
    is_click_first = F.col("first_other").isNull() | (
        F.col("first_click") < F.col("first_other")
    )
    return first_times.filter(F.col("first_click").isNotNull() & is_click_first)


def first_event_click(ads: DataFrame) -> DataFrame:
    """Return (ad, platform) pairs whose first event is a click, whether or not a view follows."""
    pairs = starting_with_click(first_event_times(ads))
    return pairs.select(*AD_PLATFORM_KEYS, F.lit("click").alias("first_event"))


def first_event_click_count(
    ads: DataFrame, pairs: DataFrame | None = None
) -> DataFrame:
    """Count ads whose first event is a click on at least one platform.

    Pass a precomputed ``first_event_click`` result as ``pairs`` to avoid rescanning ``ads``.
    """
    if pairs is None:
        pairs = first_event_click(ads)
    return pairs.agg(F.count_distinct("ad_id").alias("count_bugs"))


def audit_click_tracking(ads: DataFrame) -> DataFrame:
    """Report total clicks, suspect clicks, affected ads and suspect click cost per day and platform.

    A click is suspect if the same ad and platform has no view at or before the click time, on any date.
    Rows with a null ad ID or event time are ignored.
    """
    valid_events = _drop_null_ad_ids(ads).filter(F.col("event_time").isNotNull())
    pairs = valid_events.groupBy(*AD_PLATFORM_KEYS).agg(
        _first_click_time(), _first_view_time(), count_clicks().alias("fact_rows")
    )
    # A pair can only have suspect clicks if its first click is suspect, so limit the lookup to those few pairs.
    has_tracking_error = F.col("first_click").isNotNull() & _is_before_first_view(
        "first_click"
    )
    key_stats = materialize_if_large(pairs.filter(has_tracking_error | is_hot_key()))
    clicks = valid_events.filter(is_click()).select(
        *AD_PLATFORM_KEYS, "event_date", "event_time", click_revenue().alias("charge")
    )
    is_suspect = has_tracking_error & _is_before_first_view("event_time")
    return (
        lookup_join(
            clicks,
            key_stats.filter(has_tracking_error),
            AD_PLATFORM_KEYS,
            "left",
            key_sizes=key_stats,
        )
        .groupBy("event_date", "platform")
        .agg(
            F.count("*").alias("count_clicks"),
            F.count_if(is_suspect).alias("suspect_clicks"),
            F.count_distinct(F.when(is_suspect, F.col("ad_id"))).alias("suspect_ads"),
            sum_or_zero(F.when(is_suspect, F.col("charge"))).alias("suspect_cost"),
        )
    )


def _first_event_time(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("event_time")))


def _first_click_time() -> Column:
    return _first_event_time(is_click()).alias("first_click")


def _first_view_time() -> Column:
    return _first_event_time(is_view()).alias("first_view")


def _is_before_first_view(time_col: str) -> Column:
    return F.col("first_view").isNull() | (F.col(time_col) < F.col("first_view"))


def _is_non_view_event() -> Column:
    return ~is_view() | F.col("event").isNull()


def _drop_null_ad_ids(ads: DataFrame) -> DataFrame:
    return ads.filter(F.col("ad_id").isNotNull())
