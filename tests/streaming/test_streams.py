import os
import time
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyframe.jobs.ctr_predict import read_predictions
from tallyframe.plans.ads import revenue, tracking, traffic
from tallyframe.sources.tables import COLUMN_ALIASES, SchemaError, read_table
from tallyframe.sources.versions import VersionedDirectory
from tallyframe.streaming import click_alerts, daily_totals, upsert
from tallyframe.streaming.feed import FileStreamSource
from tests.support import assert_rows, make_table


@pytest.fixture
def feed(tmp_path):
    return FileStreamSource(
        f"{tmp_path}/arrivals", f"{tmp_path}/checkpoint", files_per_batch=1
    )


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


def append_to_feed(feed, df, files=1):
    df.repartition(files).write.mode("append").parquet(feed.folder)


def at(second):
    return datetime(2019, 4, 1, 0, 0, second)


def test_streaming_totals_match_batch_reports(
    spark, data_dir, feed, output, monkeypatch
):
    monkeypatch.setattr(upsert, "CHANGES_PER_SNAPSHOT", 1)
    ads_df = read_table(spark, data_dir, "ads_data")
    append_to_feed(feed, ads_df, files=3)
    daily_totals.start(spark, feed, output).awaitTermination()
    totals_df = daily_totals.read_totals(spark, output)
    assert_rows(totals_df.drop("profit"), traffic.daily_traffic(ads_df))
    assert_rows(totals_df.select("event_date", "profit"), revenue.daily_revenue(ads_df))
    assert sorted(path.name for path in Path(output).iterdir()) == [
        "version=3",
        "version=4",
        "version=5",
    ]
    assert daily_totals.get_daily_totals_table(spark, output).replaced_folders() == [
        f"{output}/version={n}" for n in (4, 3)
    ]
    assert (
        len(list(Path(feed.checkpoint_dir).glob("state/0/[0-9]*")))
        == daily_totals.STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_polling_stream_stays_active_and_processes_new_files(spark, feed, output):
    view_event_df = make_table(spark, "ads_data", [{"event": "view"}])
    append_to_feed(feed, view_event_df)
    query = daily_totals.start(spark, replace(feed, poll_seconds=1), output)
    try:
        query.processAllAvailable()
        append_to_feed(feed, view_event_df)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert daily_totals.read_totals(spark, output).first().count_views == 2


def test_batch_replay_after_upsert_is_idempotent(spark, feed, output, monkeypatch):
    def upsert_then_fail(table, updates_df, original_upsert=upsert.UpsertTable.upsert):
        original_upsert(table, updates_df)
        raise OSError("stopped after the upsert")

    day = date(2019, 4, 1)
    events_df = make_table(
        spark, "ads_data", [{"event": "view"}, {"event": "click", "event_date": day}]
    )
    append_to_feed(feed, events_df)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after"
    ):
        patch.setattr(upsert.UpsertTable, "upsert", upsert_then_fail)
        daily_totals.start(spark, feed, output).awaitTermination()

    append_to_feed(feed, events_df.filter("event = 'view'"))
    daily_totals.main([feed.folder, output, feed.checkpoint_dir])
    assert_rows(
        daily_totals.read_totals(spark, output),
        [(None, 2, 2, 0, 0.0), (day, 1, 0, 1, 0.0)],
    )


def test_backfill_file_with_old_mtime_is_counted_once_across_restarts(
    spark, feed, output
):
    view_event_df = make_table(
        spark, "ads_data", [{"event": "view", "event_date": date(2019, 4, 1)}]
    )
    append_to_feed(feed, view_event_df)
    daily_totals.start(spark, feed, output).awaitTermination()
    existing_files = set(Path(feed.folder).glob("*.parquet"))
    append_to_feed(feed, view_event_df.withColumnsRenamed(COLUMN_ALIASES))
    [backfill_file] = set(Path(feed.folder).glob("*.parquet")) - existing_files
    os.utime(backfill_file, (time.time() - 30 * 86_400,) * 2)
    for _ in range(2):
        daily_totals.start(spark, feed, output).awaitTermination()
        assert_rows(
            daily_totals.read_totals(spark, output), [(date(2019, 4, 1), 2, 2, 0, 0.0)]
        )


def test_missing_required_column_raises_schema_error(spark, feed, output):
    append_to_feed(feed, make_table(spark, "ads_data", [{}]).drop("event_time"))
    with pytest.raises(SchemaError, match="event_time"):
        click_alerts.start(spark, feed, output)


def test_batch_writes_only_affected_alerts_and_uses_rocksdb_state_store(
    spark, feed, output
):
    clicks = [
        {"ad_id": ad_id, "event": "click", "event_time": at(5)} for ad_id in range(50)
    ]
    for events in (
        clicks,
        [{"ad_id": ad_id, "event": "view", "event_time": at(1)} for ad_id in (7, 99)],
    ):
        append_to_feed(feed, make_table(spark, "ads_data", events))
        query = click_alerts.start(spark, feed, output)
        query.awaitTermination()
    assert [
        row.ad_id for row in VersionedDirectory(spark, output).read().collect()
    ] == [7]
    assert click_alerts.read_alerts(spark, output).count() == 49
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )


def test_late_events_update_and_retract_alerts_after_restart(spark, feed, output):
    def ingest_and_get_alerts(*events):
        records = [
            {"ad_id": ad_id, "event": event, "event_time": at(second)}
            for ad_id, event, second in events
        ]
        append_to_feed(feed, make_table(spark, "ads_data", records))
        click_alerts.main([feed.folder, output, feed.checkpoint_dir])
        return {
            row.ad_id: row.first_click.second
            for row in click_alerts.read_alerts(spark, output).collect()
        }

    initial_clicks = [(ad_id, "click", 5) for ad_id in (None, 1, 2, 3)]
    assert ingest_and_get_alerts(*initial_clicks, (4, "view", 5), (5, "view", 5)) == {
        None: 5,
        1: 5,
        2: 5,
        3: 5,
    }
    late_events = [
        (None, "view", 4),
        (1, "click", 2),
        (2, "hide", 5),
        (4, "click", 6),
        (5, "click", 4),
    ]
    assert ingest_and_get_alerts(*late_events) == {1: 2, 3: 5, 5: 4}


def test_streaming_alerts_match_batch_report(spark, data_dir, feed, output):
    ads_df = read_table(spark, data_dir, "ads_data")
    append_to_feed(feed, ads_df, files=3)
    click_alerts.start(spark, feed, output).awaitTermination()
    alerts_df = click_alerts.read_alerts(spark, output)
    assert_rows(
        alerts_df.drop("first_click"),
        tracking.first_event_click(ads_df).drop("first_event"),
    )
