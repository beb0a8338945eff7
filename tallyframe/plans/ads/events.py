"""Column expressions for views, clicks and revenue, shared by batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.numeric import sum_or_zero

# CPM is priced per thousand views; CPC is priced per click.
IMPRESSIONS_PER_MILLE = 1000


def is_view() -> Column:
    """Return whether the event is a view (impression)."""
    return F.col("event") == "view"


def is_click() -> Column:
    """Return whether the event is a click."""
    return F.col("event") == "click"


def is_cpm() -> Column:
    """Return whether the ad uses cost-per-mille (CPM) pricing."""
    return F.col("ad_cost_type") == "CPM"


def is_cpc() -> Column:
    """Return whether the ad uses cost-per-click (CPC) pricing."""
    return F.col("ad_cost_type") == "CPC"


def view_revenue() -> Column:
    """Return the revenue for a CPM view, or null for any other row."""
    return F.when(is_view() & is_cpm(), F.col("ad_cost") / IMPRESSIONS_PER_MILLE)


def click_revenue() -> Column:
    """Return the revenue for a CPC click, or null for any other row."""
    return F.when(is_click() & is_cpc(), F.col("ad_cost"))


def count_events() -> Column:
    """Count rows with a non-null event type."""
    return F.count("event").alias("count_events")


def count_views() -> Column:
    """Count view events."""
    return F.count_if(is_view()).alias("count_views")


def count_clicks() -> Column:
    """Count click events."""
    return F.count_if(is_click()).alias("count_clicks")


def profit() -> Column:
    """Sum view and click revenue, defaulting to 0."""
    return sum_or_zero(F.coalesce(view_revenue(), click_revenue())).alias("profit")


def ctr() -> Column:
    """Compute CTR from a row's click and view counts. The result is null with no views and may exceed 1."""
    return F.try_divide("count_clicks", "count_views").alias("ctr")
