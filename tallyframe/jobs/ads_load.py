"""Validate a raw clickstream, write it partitioned by date, and quarantine invalid rows.

Each load is written to ``table/version=N/event_date=<day>`` and ``quarantine/version=N/event_date=<day>`` without a
shuffle, and both are published atomically. Readers see the latest load for each date: reloading a date supersedes
its partition in both areas and leaves other dates unchanged. Rows with a null date form a single partition.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.concurrency import map_concurrently
from tallyframe.plans.ads.events import is_click, is_view
from tallyframe.session import job_session
from tallyframe.sources.folders import children, create_scratch_dir, write_note
from tallyframe.sources.inline import create_inline_df
from tallyframe.sources.tables import SCHEMAS, require_schema, table_path
from tallyframe.sources.versions import VersionedDirectory

TABLE, QUARANTINE = "table", "quarantine"

_AREA_SCHEMAS = {
    TABLE: SCHEMAS["ads_data"],
    QUARANTINE: f"{SCHEMAS['ads_data']}, status string",
}


def row_status() -> Column:
    """Return ``loaded`` for a valid row, otherwise its first rejection reason."""
    return (
        F.when(F.col("event_date").isNull(), "no_date")
        .when(F.col("ad_id").isNull(), "no_ad")
        .when(is_view() | is_click(), "loaded")
        .otherwise("bad_event")
    )


def run(spark: SparkSession, input_path: str, store: str) -> None:
    """Load the Parquet clickstream at ``input_path`` into the ``store`` directory."""
    ads = spark.read.parquet(input_path)
    require_schema(ads, SCHEMAS["ads_data"])
    is_valid = row_status() == "loaded"
    dfs_by_area = {
        TABLE: ads.filter(is_valid),
        QUARANTINE: ads.filter(~is_valid).withColumn("status", row_status()),
    }
    with VersionedDirectory(spark, f"{store}/{TABLE}").new_version() as version_dir:

        def write_area(area: str) -> None:
            dfs_by_area[area].write.partitionBy("event_date").parquet(
                _area_version_path(version_dir, store, area), mode="append"
            )

        # Reserve the version number first, so quarantined rows from a failed run cannot leak into the next run.
        write_note(spark, f"{version_dir}/_STARTED")
        map_concurrently(spark, write_area, dfs_by_area)


def read_loaded(spark: SparkSession, store: str) -> DataFrame:
    """Read the valid rows. Filtering on ``event_date`` enables partition pruning."""
    return _read_area(spark, store, TABLE)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Read the quarantined rows, with the rejection reason in ``status``."""
    return _read_area(spark, store, QUARANTINE)


def build_load_report(spark: SparkSession, store: str) -> DataFrame:
    """Count loaded and quarantined rows by date and status."""
    combined_df = (
        read_loaded(spark, store)
        .withColumn("status", F.lit("loaded"))
        .unionByName(read_quarantine(spark, store))
    )
    return combined_df.groupBy("event_date", "status").agg(
        F.count("*").alias("row_count")
    )


def replaced_folders(spark: SparkSession, store: str) -> list[str]:
    """List superseded partition paths. Only these are safe to delete: old versions may contain active partitions."""
    return [
        path
        for _, *older_loads in _list_loads_by_day(spark, store)
        for load in older_loads
        for path in load.values()
    ]


def ads_partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clickstream in ``data_dir`` into a new store and return the load report."""
    store = create_scratch_dir(spark, "ads-load")
    run(spark, table_path(data_dir, "ads_data"), store)
    return build_load_report(spark, store)


def _area_version_path(version_dir: str, store: str, area: str) -> str:
    return f"{store}/{area}/{version_dir.rpartition('/')[2]}"


def _list_loads_by_day(spark: SparkSession, store: str) -> list[list[dict[str, str]]]:
    """List the loads for each date, newest first, as mappings from area to partition path."""
    loads: dict[str, dict[str, dict[str, str]]] = {}
    for version_dir in VersionedDirectory(spark, f"{store}/{TABLE}").published():
        for area in _AREA_SCHEMAS:
            area_dir = _area_version_path(version_dir, store, area)
            for partition in children(spark, area_dir):
                if partition.startswith("event_date="):
                    loads.setdefault(partition, {}).setdefault(version_dir, {})[
                        area
                    ] = f"{area_dir}/{partition}"
    return [list(by_version.values()) for by_version in loads.values()]


def _read_area(spark: SparkSession, store: str, area: str) -> DataFrame:
    paths = [
        latest_load[area]
        for latest_load, *_ in _list_loads_by_day(spark, store)
        if area in latest_load
    ]
    empty_df = create_inline_df(spark, [], _AREA_SCHEMAS[area])
    if not paths:
        return empty_df
    reader = spark.read.schema(_AREA_SCHEMAS[area]).option(
        "basePath", f"{store}/{area}"
    )
    return reader.parquet(*paths).select(*empty_df.columns)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the raw clickstream, as Parquet")
    parser.add_argument("store", help="the folder of the table and its quarantine")
    args = parser.parse_args(argv)
    with job_session("ads load") as spark:
        run(spark, args.input, args.store)


if __name__ == "__main__":
    main()
