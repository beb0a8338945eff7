"""Traffic volume metrics and spike attribution."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numeric import sum_or_zero
from tallyframe.operators.ranking import ascending, sort_descending, most_frequent
from tallyframe.plans.ads.events import (
    count_clicks,
    count_events,
    count_views,
    is_click,
)
from tallyframe.plans.ads.summaries import is_summary, filter_by_day, summarize
from tallyframe.sources.inline import create_inline_df

# 2^14 registers give an 8 KB sketch with a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def summarize_traffic(ads: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a summary of event, view and click counts per ``by`` group."""
    return summarize(ads, by, count_events(), count_views(), count_clicks())


def daily_traffic(ads: DataFrame) -> DataFrame:
    """Count events, views and clicks per ``event_date``."""
    return summarize_traffic(ads, ["event_date"]).select(
        "event_date", "count_events", "count_views", "count_clicks"
    )


def unique_counts(ads: DataFrame) -> DataFrame:
    """Return exact distinct counts of ads and campaigns."""
    return ads.agg(
        F.count_distinct("ad_id").alias("unique_ads"),
        F.count_distinct("campaign_union_id").alias("unique_campaigns"),
    )


def approximate_unique_counts(
    ads: DataFrame, precision_bits: int = HLL_PRECISION_BITS
) -> DataFrame:
    """Estimate distinct ad and campaign counts per day (scope ``day``) and overall (scope ``all``).

    Only HyperLogLog sketches are shuffled. The overall row is computed by merging the daily sketches.
    """
    daily_sketches = ads.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("ad_id", precision_bits).alias("ads"),
        F.hll_sketch_agg("campaign_union_id", precision_bits).alias("campaigns"),
    )
    overall_sketches = daily_sketches.agg(
        sum_or_zero(F.col("row_count")).alias("row_count"),
        F.hll_union_agg("ads", allowDifferentLgConfigK=True).alias("ads"),
        F.hll_union_agg("campaigns", allowDifferentLgConfigK=True).alias("campaigns"),
    )
    combined_df = daily_sketches.withColumn("scope", F.lit("day")).unionByName(
        overall_sketches.withColumn("scope", F.lit("all")), allowMissingColumns=True
    )
    return combined_df.select(
        "scope",
        "event_date",
        "row_count",
        F.hll_sketch_estimate("ads").alias("unique_ads"),
        F.hll_sketch_estimate("campaigns").alias("unique_campaigns"),
    )


def day_activity(ads: DataFrame, day: date) -> DataFrame:
    """Count events, views and clicks per ad on ``day``, sorted by event count descending."""
    ad_counts = summarize_traffic(filter_by_day(ads, day), ["ad_id"]).select(
        "ad_id",
        F.col("count_events").alias("total_interactions"),
        F.col("count_views").alias("total_views"),
        F.col("count_clicks").alias("total_clicks"),
    )
    return sort_descending(ad_counts, "total_interactions", "ad_id")


def platform_traffic(ads: DataFrame) -> DataFrame:
    """Count views and clicks per day and platform, sorted by platform and then date."""
    by = ["event_date", "platform"]
    platform_counts = summarize_traffic(ads, by).select(
        *by, "count_views", "count_clicks"
    )
    return ascending(platform_counts, "platform", "event_date")


def drilldown(ads: DataFrame, ad_id: int) -> DataFrame:
    """Count one ad's clicks and views per day and platform."""
    traffic = platform_traffic(ads.filter(F.col("ad_id") == ad_id))
    return traffic.select("event_date", "platform", "count_clicks", "count_views")


def top_clicked_ads(ads: DataFrame, day: date, k: int = 10) -> DataFrame:
    """Return the ``k`` most-clicked ads on ``day``, with their counts in ``clicks``."""
    has_clicks, weight_col = (
        (F.col("count_clicks") > 0, "count_clicks")
        if is_summary(ads)
        else (is_click(), None)
    )
    clicks = filter_by_day(ads, day).filter(has_clicks & F.col("ad_id").isNotNull())
    return most_frequent(clicks, "ad_id", "clicks", k, weight_col)


def top_clicked_history(ads: DataFrame, day: date, k: int = 10) -> DataFrame:
    """Return daily event counts across all dates for the ``k`` most-clicked ads on ``day``."""
    # Broadcast at most k rows to avoid skew: a shuffle join would send all of the top ads' events to k tasks.
    top_ads = F.broadcast(top_clicked_ads(ads, day, k))
    by = ["event_date", "ad_id"]
    history = summarize_traffic(ads.join(top_ads, "ad_id", "left_semi"), by).select(
        *by, "count_events"
    )
    return ascending(history, "ad_id", "event_date")


def spike_attribution(ads: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` ads with the largest day-over-day click increase on the peak click day.

    ``is_new`` flags ads first seen that day. Rows with a null date or ad ID are ignored.
    """
    valid_events = ads.filter(
        F.col("event_date").isNotNull() & F.col("ad_id").isNotNull()
    )
    clicks = valid_events.filter(is_click())
    # Collect the spike date and top k ads as literals to enable partition pruning in later scans.
    spike_date, total_clicks = most_frequent(
        clicks, "event_date", "clicks", 1
    ).first() or (None, 0)
    day = F.lit(spike_date).cast("date")
    is_spike_day = F.col("event_date") == day
    ad_stats = (
        clicks.filter(F.col("event_date").between(F.date_sub(day, 1), day))
        .groupBy("ad_id")
        .agg(
            day.alias("spike_date"),
            F.count_if(is_spike_day).alias("spike_clicks"),
            F.count_if(~is_spike_day).alias("previous_clicks"),
            F.try_divide(F.count_if(is_spike_day), F.lit(total_clicks)).alias(
                "click_share"
            ),
            F.count_distinct(F.when(is_spike_day, F.col("platform"))).alias(
                "platforms"
            ),
        )
        .filter(F.col("spike_clicks") > 0)
    )
    top_ads = sort_descending(
        ad_stats, F.col("spike_clicks") - F.col("previous_clicks"), "ad_id"
    ).take(k)

    prior_events = valid_events.filter(
        (F.col("event_date") < day)
        & F.col("ad_id").isin([row.ad_id for row in top_ads])
    )
    is_new = ~F.array_contains(
        prior_events.agg(F.collect_set("ad_id")).scalar(), F.col("ad_id")
    )
    return create_inline_df(
        ads.sparkSession, top_ads, ad_stats.schema.toDDL()
    ).withColumn("is_new", is_new)
