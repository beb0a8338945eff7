"""Share of views by platform."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numeric import sum_or_zero
from tallyframe.plans.ads.events import is_view
from tallyframe.plans.ads.summaries import is_summary

# The platforms that ads are sold on.
PLATFORMS = ("ios", "android", "web")


def view_shares(
    ads: DataFrame, by: Sequence[str] = (), platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Compute each platform's share of views, overall or per ``by`` group, excluding null platforms.

    ``check_total`` is the sum of the shares. A value below 1 means the data contains unlisted platforms.
    """
    has_views, views = (
        (F.col("count_views") > 0, F.col("count_views"))
        if is_summary(ads)
        else (is_view(), F.lit(1))
    )

    def count_views_if(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, views))

    total_views = count_views_if(F.col("platform").isNotNull())
    shares = {
        name: F.try_divide(count_views_if(F.col("platform") == name), total_views)
        for name in platforms
    }
    return (
        ads.filter(has_views)
        .groupBy(*by)
        .agg(
            *(share.alias(name) for name, share in shares.items()),
            sum(shares.values()).alias("check_total")
        )
    )
