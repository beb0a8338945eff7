"""Pre-aggregated summaries that let multiple reports share one scan of the clickstream.

Reports built on ``summarize`` accept a summary in place of raw events, provided it contains the report's measures
and its grouping keys include every column the report groups or filters by. A summary may be persisted and filtered,
but it must keep its keys as the leading columns and have one row per group.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker column that separates a summary's grouping keys from its measures.
_SUMMARY_MARKER = "_is_summary"


def summarize(ads: DataFrame, by: Sequence[str], *measures: Column) -> DataFrame:
    """Aggregate events to one row per ``by`` group with the given ``measures``.

    If ``ads`` is already a summary, it keeps its existing measures. It is returned unchanged if its keys match
    ``by``, and is otherwise rolled up by summing, which is only valid for additive measures (counts and sums).
    """
    marker = F.lit(True).alias(_SUMMARY_MARKER)
    if not is_summary(ads):
        return ads.groupBy(*by).agg(marker, *measures)
    key_count = ads.columns.index(_SUMMARY_MARKER)
    if ads.columns[:key_count] == list(by):
        return ads
    return ads.groupBy(*by).agg(
        marker, *(F.sum(name).alias(name) for name in ads.columns[key_count + 1 :])
    )


def is_summary(ads: DataFrame) -> bool:
    """Return whether ``ads`` is the output of ``summarize`` rather than raw events."""
    return _SUMMARY_MARKER in ads.columns


def filter_by_day(ads: DataFrame, day: date) -> DataFrame:
    """Filter to ``day`` and drop the date column, so a summary by date and ad becomes a summary by ad."""
    return ads.filter(F.col("event_date") == day).drop("event_date")
