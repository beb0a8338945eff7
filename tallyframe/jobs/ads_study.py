"""Run the full clickstream analysis on an export, write its twenty reports and summarize the findings."""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.concurrency import map_concurrently
from tallyframe.operators.ranking import sort_descending
from tallyframe.plans.ads import platforms, rates, revenue, tracking, traffic
from tallyframe.plans.ads.events import count_clicks, count_views
from tallyframe.plans.ads.queries import BASELINE_DAY, SPIKE_AD_ID, SPIKE_DAY
from tallyframe.plans.ads.summaries import summarize
from tallyframe.session import job_session
from tallyframe.sources.folders import require_paths_absent, stored
from tallyframe.sources.inline import create_inline_df
from tallyframe.sources.tables import read_as_table

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "ads_daily": traffic.daily_traffic,
    "ads_unique_counts": traffic.unique_counts,
    "ads_day_activity": partial(traffic.day_activity, day=SPIKE_DAY),
    "ads_platform_daily": traffic.platform_traffic,
    "ads_drilldown": partial(traffic.drilldown, ad_id=SPIKE_AD_ID),
    "ads_top_clicked_history": partial(traffic.top_clicked_history, day=SPIKE_DAY),
    "ads_top_ctr": rates.top_rates,
    "ads_ctr_summary": rates.rate_summary,
    "ads_ctr_by_video": rates.rates_by_video,
    "ads_ctr_by_video_platform": rates.rates_by_video_and_platform,
    "ads_ctr_quantile": lambda ads: rates.compute_ctr_quantile(
        ads, BASELINE_DAY, 0.95
    ).toDF("q95"),
    "ads_daily_revenue": revenue.daily_revenue,
    "ads_revenue_split": revenue.revenue_split,
    "ads_platform_share": platforms.view_shares,
    "ads_platform_share_daily": partial(platforms.view_shares, by=["event_date"]),
    "ads_never_viewed": tracking.never_viewed,
    "ads_never_viewed_events": tracking.never_viewed_events,
    "ads_click_before_view": tracking.click_before_view,
    "ads_first_event_click": tracking.first_event_click,
    "ads_first_event_click_count": tracking.first_event_click_count,
}

_FINDINGS_SCHEMA = """
    unique_ads bigint, never_viewed_ads bigint, early_click_ads bigint, peak_date date, peak_clicks bigint,
    best_date date, best_profit double"""


def run(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Write each report as Parquet to a new ``output_dir/<name>`` and return the ``summarize_findings`` result.

    The first two input columns may be named ``date`` and ``time``. A missing column fails the job before any write.
    """
    require_paths_absent(spark, *(f"{output_dir}/{name}" for name in REPORTS))
    ads = read_as_table(spark, input_path, "ads_data")
    report_inputs = _materialize_report_inputs(ads)

    def write_report(name: str, **tables: DataFrame) -> None:
        REPORTS[name](**tables).write.parquet(f"{output_dir}/{name}")

    map_concurrently(
        spark, lambda name: write_report(name, **report_inputs[name]), report_inputs
    )
    write_report(
        "ads_first_event_click_count",
        ads=ads,
        pairs=spark.read.parquet(f"{output_dir}/ads_first_event_click"),
    )
    return summarize_findings(spark, output_dir)


def summarize_findings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Summarize the saved reports in one row: total and anomalous ad counts, and the peak click and profit dates."""

    def read_report(name: str) -> DataFrame:
        return spark.read.parquet(f"{output_dir}/{name}")

    def find_peak_day(name: str, metric: str) -> tuple:
        daily_df = (
            read_report(name)
            .filter(F.col("event_date").isNotNull())
            .select("event_date", metric)
        )
        return sort_descending(daily_df, metric, "event_date").first() or (None, None)

    summary_row = (
        read_report("ads_unique_counts").first().unique_ads,
        read_report("ads_never_viewed").count(),
        read_report("ads_click_before_view").count(),
        *find_peak_day("ads_daily", "count_clicks"),
        *find_peak_day("ads_daily_revenue", "profit"),
    )
    return create_inline_df(spark, [summary_row], _FINDINGS_SCHEMA)


def _materialize_report_inputs(ads: DataFrame) -> dict[str, dict[str, DataFrame]]:
    """Materialize shared intermediate tables and return a mapping from report name to its input DataFrames.

    Each per-ad summary has only the grouping keys and metrics its reports need. A single wide summary would
    save scans, but would need more memory per task to build and re-aggregate.
    """
    spark = ads.sparkSession
    materialize = partial(stored, purpose="ads-study")
    summaries = [
        tracking.summarize_by_ad(ads),
        summarize(ads, rates.PLACEMENT_KEYS, count_clicks(), count_views()),
        traffic.summarize_traffic(
            ads.filter(F.col("event_date").isin(BASELINE_DAY, SPIKE_DAY)),
            ["event_date", "ad_id"],
        ),
        revenue.summarize_revenue(ads),
    ]
    ad_summary, placement_summary, spike_summary, revenue_summary = map_concurrently(
        spark, materialize, summaries
    )
    top_ad_ids = [
        row.ad_id for row in traffic.top_clicked_ads(spike_summary, SPIKE_DAY).collect()
    ]
    daily_summary, never_viewed_df = map_concurrently(
        spark,
        materialize,
        [
            _build_daily_summary(ads, [SPIKE_AD_ID, *top_ad_ids]),
            tracking.find_never_viewed_rows(ads, ad_summary),
        ],
    )
    return {
        "ads_unique_counts": {"ads": ads},
        "ads_first_event_click": {"ads": ads},
        "ads_ctr_by_video": {"ads": placement_summary},
        "ads_ctr_by_video_platform": {"ads": placement_summary},
        "ads_top_ctr": {"ads": ad_summary},
        "ads_ctr_summary": {"ads": ad_summary},
        "ads_click_before_view": {"ads": ad_summary},
        "ads_day_activity": {"ads": spike_summary},
        "ads_ctr_quantile": {"ads": spike_summary},
        "ads_never_viewed": {"ads": never_viewed_df},
        "ads_never_viewed_events": {"ads": ads, "rows": never_viewed_df},
        "ads_daily": {"ads": daily_summary},
        "ads_platform_daily": {"ads": daily_summary},
        "ads_drilldown": {"ads": daily_summary},
        "ads_top_clicked_history": {"ads": daily_summary},
        "ads_platform_share": {"ads": daily_summary},
        "ads_platform_share_daily": {"ads": daily_summary},
        "ads_daily_revenue": {"ads": revenue_summary},
        "ads_revenue_split": {"ads": revenue_summary},
    }


def _build_daily_summary(ads: DataFrame, tracked_ad_ids: list[int]) -> DataFrame:
    """Aggregate traffic by date, platform and ad. Ads not in ``tracked_ad_ids`` are grouped under a null ``ad_id``."""
    ad_id = F.when(F.col("ad_id").isin(tracked_ad_ids), F.col("ad_id"))
    return traffic.summarize_traffic(
        ads.withColumn("ad_id", ad_id), ["event_date", "platform", "ad_id"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the clickstream, as Parquet")
    parser.add_argument("output", help="the folder that receives one folder per report")
    args = parser.parse_args(argv)
    with job_session("clickstream study") as spark:
        run(spark, args.input, args.output).show(vertical=True)


if __name__ == "__main__":
    main()
