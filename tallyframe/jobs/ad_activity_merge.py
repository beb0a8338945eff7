"""Incrementally update per-ad activity features by merging in new days of the clickstream.

A delivery is the batch of rows for one event date; rows with a null date form their own delivery. Each table
version is published atomically with a manifest of its merged deliveries, so an interrupted run cannot lose
or double-count a delivery.
"""

import argparse
import json
import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.ads.events import count_clicks, count_views, ctr
from tallyframe.session import job_session
from tallyframe.sources.folders import read_text_file, create_scratch_dir, write_note
from tallyframe.sources.inline import create_inline_df
from tallyframe.sources.tables import read_columns, read_table
from tallyframe.sources.versions import VersionedDirectory

log = logging.getLogger(__name__)

INPUT_COLUMNS = ("ad_id", "event_date", "event_time", "event")

# Only mergeable aggregates are stored; CTR is derived at read time.
_STORED_SCHEMA = "ad_id bigint, count_views bigint, count_clicks bigint, day_count bigint, first_seen timestamp_ntz"
_DELIVERY_MANIFEST = "_deliveries.json"

DeliveryDate = str | None


def merge_deliveries(ads: DataFrame, table_dir: str) -> list[DeliveryDate]:
    """Merge the unprocessed deliveries in ``ads`` into the table and return their ISO dates.

    Every delivery in ``ads`` must be complete. Passing the entire log is fine: already merged dates are
    skipped by partition pruning.
    """
    spark = ads.sparkSession
    table = VersionedDirectory(spark, table_dir)
    merged_dates = list_merged_deliveries(spark, table_dir)
    new_events = ads.filter(_not_in_deliveries(merged_dates))
    dates_df = (
        new_events.select("event_date")
        .distinct()
        .select(F.col("event_date").cast("string"))
    )
    new_dates = sorted((date for (date,) in dates_df.collect()), key=str)
    if new_dates:
        with table.new_version() as version_dir:
            _merge_aggregates(
                _read_stored(table).unionByName(_aggregate_daily_activity(new_events))
            ).write.parquet(version_dir)
            write_note(
                spark,
                f"{version_dir}/{_DELIVERY_MANIFEST}",
                json.dumps(merged_dates + new_dates),
            )
    log.info("merged %d new deliveries into %s", len(new_dates), table_dir)
    return new_dates


def list_merged_deliveries(spark: SparkSession, table_dir: str) -> list[DeliveryDate]:
    """Return the delivery dates recorded in the current version's manifest."""
    version_dir = VersionedDirectory(spark, table_dir).current()
    return (
        []
        if version_dir is None
        else json.loads(read_text_file(spark, f"{version_dir}/{_DELIVERY_MANIFEST}"))
    )


def read_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the feature table: views, clicks, CTR, active days and first event time per ad."""
    aggregates = _read_stored(VersionedDirectory(spark, table_dir))
    return aggregates.select(
        "ad_id", "count_views", "count_clicks", ctr(), "day_count", "first_seen"
    )


def run(spark: SparkSession, input_path: str, table_dir: str) -> list[DeliveryDate]:
    """Merge new deliveries from the Parquet data at ``input_path``."""
    return merge_deliveries(read_columns(spark, input_path, INPUT_COLUMNS), table_dir)


def ad_features_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table from ``data_dir``: backfill dates before the latest, then merge the rest incrementally."""
    ads = read_table(spark, data_dir, "ads_data")
    table_dir = create_scratch_dir(spark, "ad-activity")
    latest_date = ads.agg(F.max("event_date").cast("string")).first()[0]
    merge_deliveries(
        ads.filter(F.col("event_date") < F.lit(latest_date).cast("date")), table_dir
    )
    merge_deliveries(ads, table_dir)
    return read_activity(spark, table_dir)


def _not_in_deliveries(deliveries: Collection[DeliveryDate]) -> Column:
    event_date = F.col("event_date")
    is_new_date = event_date.isNotNull() & ~event_date.isin(
        [F.lit(date).cast("date") for date in deliveries if date]
    )
    return is_new_date if None in deliveries else is_new_date | event_date.isNull()


def _read_stored(table: VersionedDirectory) -> DataFrame:
    return (
        table.read(_STORED_SCHEMA)
        if table.current()
        else create_inline_df(table.spark, [], _STORED_SCHEMA)
    )


def _aggregate_daily_activity(ads: DataFrame) -> DataFrame:
    return (
        ads.filter(F.col("ad_id").isNotNull())
        .groupBy("ad_id", "event_date")
        .agg(
            count_views(),
            count_clicks(),
            F.lit(1).alias("day_count"),
            F.min("event_time").alias("first_seen"),
        )
        .drop("event_date")
    )


def _merge_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("count_views", "count_clicks", "day_count")
    )
    return partial_aggregates.groupBy("ad_id").agg(
        *sums, F.min("first_seen").alias("first_seen")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="one or more whole days of the clickstream, as Parquet"
    )
    parser.add_argument("table", help="the folder of the feature table")
    args = parser.parse_args(argv)
    with job_session("ad activity merge") as spark:
        run(spark, args.input, args.table)


if __name__ == "__main__":
    main()
