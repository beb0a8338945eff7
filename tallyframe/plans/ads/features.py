"""Per-ad model features, computed in a single scan of the clickstream with no joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numeric import flag
from tallyframe.plans.ads.events import count_clicks, count_views, ctr, is_cpc, is_cpm

# Ad attributes denormalized onto every event, listed in tie-breaking order for equal timestamps.
AD_ATTRIBUTE_COLUMNS = ("ad_cost_type", "target_audience_count", "has_video")

FEATURE_INPUT_COLUMNS = (
    "ad_id",
    "event_date",
    "event_time",
    "event",
    *AD_ATTRIBUTE_COLUMNS,
)
TRAINING_INPUT_COLUMNS = (*FEATURE_INPUT_COLUMNS, "ad_cost")


def ad_features(ads: DataFrame) -> DataFrame:
    """Return active days, CTR, cost type flags, audience size and the video flag for each ad."""
    return _build_ad_profiles(ads, AD_ATTRIBUTE_COLUMNS).select(
        "ad_id",
        "day_count",
        ctr(),
        flag(is_cpm()).alias("cpm"),
        flag(is_cpc()).alias("cpc"),
        "target_audience_count",
        "has_video",
    )


def build_training_set(ads: DataFrame) -> DataFrame:
    """Build the CTR model's features and ``ctr`` label for each ad with at least one view."""
    return (
        _build_ad_profiles(ads, (*AD_ATTRIBUTE_COLUMNS, "ad_cost"))
        .filter(F.col("count_views") > 0)
        .select(
            "ad_id",
            "target_audience_count",
            "has_video",
            flag(is_cpm()).alias("is_cpm"),
            flag(is_cpc()).alias("is_cpc"),
            "ad_cost",
            "day_count",
            ctr(),
        )
    )


def count_active_days(ads: DataFrame) -> DataFrame:
    """Count distinct event dates per ad, counting null as one date."""
    ad_days = (
        ads.filter(F.col("ad_id").isNotNull()).select("ad_id", "event_date").distinct()
    )
    return ad_days.groupBy("ad_id").agg(F.count("*").alias("day_count"))


def get_distinct_attributes(ads: DataFrame) -> DataFrame:
    """Return distinct audience size and video flag combinations per ad. Edited ads have multiple rows."""
    return (
        ads.filter(F.col("ad_id").isNotNull())
        .select("ad_id", "target_audience_count", "has_video")
        .distinct()
    )


def _build_ad_profiles(ads: DataFrame, attribute_columns: Sequence[str]) -> DataFrame:
    """Aggregate views, clicks and active days per ad, taking ``attribute_columns`` from its earliest row."""
    # Selecting the earliest row forces a sort aggregate. Pre-aggregate to one row per ad, day and attribute
    # combination with a hash aggregate so that only those rows are sorted.
    daily_stats = (
        ads.filter(F.col("ad_id").isNotNull())
        .groupBy("ad_id", "event_date", *attribute_columns)
        .agg(count_views(), count_clicks(), F.min("event_time").alias("event_time"))
    )
    profiles = daily_stats.groupBy("ad_id").agg(
        F.sum("count_views").alias("count_views"),
        F.sum("count_clicks").alias("count_clicks"),
        # The set size is bounded by the number of dates. The struct stops collect_set from dropping a null date.
        F.size(F.collect_set(F.struct("event_date"))).cast("bigint").alias("day_count"),
        F.min(_nulls_last_sort_key("event_time", *attribute_columns)).alias("earliest"),
    )
    return profiles.withColumns(
        {name: F.col("earliest")[name] for name in attribute_columns}
    ).drop("earliest")


def _nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct that sorts by ``columns`` in order, with nulls last."""
    return F.struct(
        *(
            field
            for name in columns
            for field in (F.isnull(name).alias(f"no_{name}"), name)
        )
    )
