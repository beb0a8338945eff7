"""Ad revenue reports. Revenue is computed from each row's cost and cost type, without rounding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ranking import sort_descending
from tallyframe.plans.ads.events import (
    click_revenue,
    count_clicks,
    count_views,
    ctr,
    profit,
    view_revenue,
)
from tallyframe.plans.ads.summaries import is_summary, summarize


def summarize_revenue(ads: DataFrame) -> DataFrame:
    """Build a summary that ``daily_revenue`` and ``revenue_split`` accept in place of raw events.

    Groups by date only: finer subtotals would change floating-point rounding and could break ties between days.
    """
    return summarize(
        ads,
        ["event_date"],
        profit(),
        F.count_if(_has_positive_cost()).alias("count_priced"),
        *_revenue_aggregates()
    )


def daily_revenue(ads: DataFrame) -> DataFrame:
    """Return daily revenue, highest first. Negative costs reduce the total."""
    daily_df = summarize(ads, ["event_date"], profit()).select("event_date", "profit")
    return sort_descending(daily_df, "profit", "event_date")


def revenue_split(ads: DataFrame, all_days: bool = False) -> DataFrame:
    """Return daily view and click revenue, highest total first, from rows with a date and a positive cost.

    Days with only one revenue type are excluded unless ``all_days`` is set, which fills the other with 0.
    """
    revenue_columns = ["view_profit", "click_profit"]
    has_price = F.col("count_priced") > 0 if is_summary(ads) else _has_positive_cost()
    priced_df = ads.filter(F.col("event_date").isNotNull() & has_price)
    daily_df = summarize(priced_df, ["event_date"], *_revenue_aggregates()).select(
        "event_date", *revenue_columns
    )
    if all_days:
        daily_df = daily_df.withColumns(
            {name: F.coalesce(name, F.lit(0.0)) for name in revenue_columns}
        )
    totals = daily_df.withColumn(
        "total_profit", F.col("view_profit") + F.col("click_profit")
    )
    return sort_descending(
        totals.filter(F.col("total_profit").isNotNull()), "total_profit", "event_date"
    )


def build_campaign_report(ads: DataFrame) -> DataFrame:
    """Return ad count, traffic, CTR and revenue per advertiser and campaign."""
    campaign_keys = ["client_union_id", "campaign_union_id"]
    return (
        ads.groupBy(*campaign_keys)
        .agg(
            F.count_distinct("ad_id").alias("unique_ads"),
            count_views(),
            count_clicks(),
            profit(),
        )
        .select(
            *campaign_keys, "unique_ads", "count_views", "count_clicks", ctr(), "profit"
        )
    )


def _has_positive_cost() -> Column:
    return F.col("ad_cost") > 0


def _revenue_aggregates() -> list[Column]:
    return [
        F.sum(F.when(_has_positive_cost(), view_revenue())).alias("view_profit"),
        F.sum(F.when(_has_positive_cost(), click_revenue())).alias("click_profit"),
    ]
