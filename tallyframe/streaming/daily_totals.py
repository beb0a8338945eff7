"""Incrementally aggregate daily ad traffic and revenue. The state is one row per day."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.plans.ads.events import count_clicks, count_events, count_views, profit
from tallyframe.session import job_session
from tallyframe.streaming.feed import (
    FileStreamSource,
    build_stream_parser,
    source_from_args,
)
from tallyframe.streaming.upsert import UpsertTable

# Each task shuffles one row per day regardless of input size, so more partitions would only add empty files.
STATE_PARTITIONS = 2


def start(
    spark: SparkSession, source: FileStreamSource, table_dir: str
) -> StreamingQuery:
    """Read the clickstream from ``source`` and upsert the updated daily totals into ``table_dir``."""
    source = replace(
        source, state_partitions=source.state_partitions or STATE_PARTITIONS
    )
    ads = source.read(
        spark, "ads_data", ["event_date", "event", "ad_cost_type", "ad_cost"]
    )
    totals = ads.groupBy("event_date").agg(
        count_events(), count_views(), count_clicks(), profit()
    )
    return get_daily_totals_table(spark, table_dir).follow(source, totals)


def get_daily_totals_table(spark: SparkSession, table_dir: str) -> UpsertTable:
    """Return the upsert table that stores the daily totals."""
    return UpsertTable(spark, table_dir, ["event_date"])


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the daily totals as of the last completed batch."""
    return get_daily_totals_table(spark, table_dir).read()


def main(argv: list[str] | None = None) -> None:
    args = build_stream_parser(__doc__, "the folder of the daily table").parse_args(
        argv
    )
    with job_session("daily totals stream") as spark:
        start(spark, source_from_args(args), args.output).awaitTermination()


if __name__ == "__main__":
    main()
