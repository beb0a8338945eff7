"""Alert on (ad, platform) pairs whose first event is a click, and retract alerts invalidated by late events.

The state is two timestamps per pair, kept in RocksDB. Each batch writes only the updated pairs that have a click.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.plans.ads.tracking import (
    AD_PLATFORM_KEYS,
    first_event_times,
    starting_with_click,
)
from tallyframe.session import job_session
from tallyframe.streaming.feed import (
    FileStreamSource,
    build_stream_parser,
    source_from_args,
)
from tallyframe.streaming.upsert import UpsertTable


def start(
    spark: SparkSession, source: FileStreamSource, alert_dir: str
) -> StreamingQuery:
    """Read the clickstream from ``source`` and maintain the active alerts in ``alert_dir``."""
    ads = source.read(
        spark, "ads_data", [*AD_PLATFORM_KEYS, "event", "event_time"], large_state=True
    )
    return get_alert_table(spark, alert_dir).follow(
        source, first_event_times(ads).dropna(subset="first_click")
    )


def get_alert_table(spark: SparkSession, alert_dir: str) -> UpsertTable:
    """Return the upsert table that stores the alerts."""
    return UpsertTable(spark, alert_dir, AD_PLATFORM_KEYS, retain=starting_with_click)


def read_alerts(spark: SparkSession, alert_dir: str) -> DataFrame:
    """Return the active alerts as of the last completed batch."""
    return (
        get_alert_table(spark, alert_dir)
        .read()
        .select(*AD_PLATFORM_KEYS, "first_click")
    )


def main(argv: list[str] | None = None) -> None:
    args = build_stream_parser(__doc__, "the folder of the alert table").parse_args(
        argv
    )
    with job_session("click alerts stream") as spark:
        start(spark, source_from_args(args), args.output).awaitTermination()


if __name__ == "__main__":
    main()
