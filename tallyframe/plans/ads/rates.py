"""Click-through rate (CTR) and its distribution. Ads are weighted equally, regardless of traffic."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.quantiles import exact_quantile
from tallyframe.operators.ranking import ascending, sort_descending
from tallyframe.plans.ads.events import count_clicks, count_views, ctr
from tallyframe.plans.ads.summaries import filter_by_day, summarize

# Each ad gets a separate CTR per platform and, if its video flag changed, per flag value.
PLACEMENT_KEYS = ("ad_id", "has_video", "platform")


def compute_ctr(
    ads: DataFrame,
    by: Sequence[str] = ("ad_id",),
    min_views: int = 1,
    min_clicks: int = 0,
) -> DataFrame:
    """Compute clicks, views and CTR for each ``by`` group that meets ``min_views`` and ``min_clicks``."""
    return (
        summarize(ads, by, count_clicks(), count_views())
        .filter(
            (F.col("count_views") >= min_views) & (F.col("count_clicks") >= min_clicks)
        )
        .select(*by, "count_clicks", "count_views", ctr())
    )


def top_rates(ads: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` ads by CTR among those with both views and clicks."""
    return sort_descending(compute_ctr(ads, min_clicks=1), "ctr", "ad_id").limit(k)


def rate_summary(ads: DataFrame) -> DataFrame:
    """Compute the mean and exact median CTR of ads with both views and clicks."""
    return exact_quantile(compute_ctr(ads, min_clicks=1), "ctr", 0.5).toDF(
        "ctr_mean", "ctr_median"
    )


def rates_by_video(ads: DataFrame) -> DataFrame:
    """Compute the mean and exact median CTR with and without video, including zero CTRs."""
    return ascending(_summarize_placement_ctr(ads, ["has_video"]), "has_video")


def rates_by_video_and_platform(ads: DataFrame) -> DataFrame:
    """Compute the ``rates_by_video`` statistics per platform."""
    return ascending(
        _summarize_placement_ctr(ads, ["has_video", "platform"]),
        "platform",
        "has_video",
    )


def compute_ctr_quantile(ads: DataFrame, day: date, level: float = 0.95) -> DataFrame:
    """Compute the exact CTR ``quantile`` for ads viewed on ``day``, including zero CTRs."""
    ctr_df = compute_ctr(filter_by_day(ads, day))
    return exact_quantile(ctr_df, "ctr", level).select("quantile")


def approximate_daily_quantiles(
    ads: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate the daily median and 95th percentile CTR. ``relative_error`` sets the rank error and sketch size."""
    quantiles = F.percentile_approx("ctr", [0.5, 0.95], round(1 / relative_error))
    return (
        compute_ctr(ads, by=["event_date", "ad_id"])
        .groupBy("event_date")
        .agg(
            F.count("*").alias("rated_ads"),
            quantiles[0].alias("q50"),
            quantiles[1].alias("q95"),
        )
    )


def _summarize_placement_ctr(ads: DataFrame, by: Sequence[str]) -> DataFrame:
    return exact_quantile(compute_ctr(ads, PLACEMENT_KEYS), "ctr", 0.5, by).toDF(
        *by, "ctr_avg", "ctr_median"
    )
