import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyframe.jobs import ad_activity_merge, ad_features, ads_load, ads_study
from tallyframe.plans.ads import queries
from tallyframe.sources.tables import (
    COLUMN_ALIASES,
    SchemaError,
    read_table,
    table_path,
)
from tests.support import assert_rows, get_executed_plan, make_table

FIRST, SECOND = date(2019, 4, 1), date(2019, 4, 2)


def stored(spark, path, records):
    make_table(spark, "ads_data", records).write.parquet(str(path))
    return str(path)


def test_feature_job_split_ignores_row_order_and_never_overwrites(
    spark, data_dir, tmp_path
):
    read_table(spark, data_dir, "ads_data").repartition(3).write.parquet(
        f"{tmp_path}/shuffled"
    )
    ad_features.main([table_path(data_dir, "ads_data"), f"{tmp_path}/a"])
    ad_features.main([f"{tmp_path}/shuffled", f"{tmp_path}/b"])
    for split in ("train", "test"):
        assert_rows(
            spark.read.parquet(f"{tmp_path}/a/{split}"),
            spark.read.parquet(f"{tmp_path}/b/{split}"),
        )
    with pytest.raises(FileExistsError):
        ad_features.main([f"{tmp_path}/shuffled", f"{tmp_path}/a"])


def test_feature_job_reports_missing_column(spark, tmp_path):
    make_table(spark, "ads_data", []).drop("has_video").write.parquet(f"{tmp_path}/in")
    with pytest.raises(SchemaError, match="has_video"):
        ad_features.run(spark, f"{tmp_path}/in", f"{tmp_path}/out")


def test_reload_replaces_only_affected_partitions_in_table_and_quarantine(
    spark, tmp_path
):
    view = {"ad_id": 1, "event": "view", "platform": " télé", "ad_cost": -1.5}
    valid = [view | {"event_date": FIRST}] * 2
    rejected = [
        view,
        {"event_date": SECOND},
        view | {"event_date": SECOND, "event": "click "},
    ]
    raw_dir = stored(spark, tmp_path / "raw", valid + rejected)
    store_dir = f"{tmp_path}/store"
    for _ in range(2):
        ads_load.main([raw_dir, store_dir])
        expected = [
            (FIRST, "loaded", 2),
            (None, "no_date", 1),
            (SECOND, "no_ad", 1),
            (SECOND, "bad_event", 1),
        ]
        assert_rows(ads_load.build_load_report(spark, store_dir), expected)
    assert_rows(
        ads_load.read_quarantine(spark, store_dir).drop("status"),
        make_table(spark, "ads_data", rejected),
    )

    repaired = [view | {"event_date": SECOND}]
    ads_load.run(spark, stored(spark, tmp_path / "repaired", repaired), store_dir)
    assert_rows(
        ads_load.build_load_report(spark, store_dir),
        [(FIRST, "loaded", 2), (None, "no_date", 1), (SECOND, "loaded", 1)],
    )
    replaced_partitions = [
        path.removeprefix(store_dir)
        for path in ads_load.replaced_folders(spark, store_dir)
    ]
    assert sorted(replaced_partitions) == [
        f"/quarantine/version=1/event_date={SECOND}",
        "/quarantine/version=1/event_date=__HIVE_DEFAULT_PARTITION__",
        f"/quarantine/version=2/event_date={SECOND}",
        f"/table/version=1/event_date={FIRST}",
    ]
    version_df = spark.read.parquet(f"{store_dir}/table/version=2")
    assert version_df.count() == len(valid) and "status" not in version_df.columns

    loaded_df = ads_load.read_loaded(spark, store_dir)
    assert_rows(loaded_df, make_table(spark, "ads_data", valid + repaired))
    assert re.search(
        r"PartitionFilters: \[[^]]*event_date",
        get_executed_plan(loaded_df.filter(F.col("event_date") == FIRST)),
    )


def test_interrupted_load_does_not_leak_quarantined_rows_into_retry(
    spark, tmp_path, monkeypatch
):
    def interrupt_after_quarantine_write(_, write, __):
        write(ads_load.QUARANTINE)
        raise KeyboardInterrupt

    raw_dir = stored(spark, tmp_path / "raw", [{"event_date": FIRST}])
    store_dir = f"{tmp_path}/store"
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ads_load, "map_concurrently", interrupt_after_quarantine_write)
        ads_load.run(spark, raw_dir, store_dir)
    assert ads_load.build_load_report(spark, store_dir).collect() == []
    ads_load.run(spark, raw_dir, store_dir)
    assert_rows(ads_load.build_load_report(spark, store_dir), [(FIRST, "no_ad", 1)])


def test_study_writes_same_reports_for_export_with_column_aliases(
    spark, data_dir, tmp_path
):
    export_df = read_table(spark, data_dir, "ads_data").withColumnsRenamed(
        COLUMN_ALIASES
    )
    export_df.drop("time").write.parquet(f"{tmp_path}/incomplete")
    with pytest.raises(SchemaError, match="event_time"):
        ads_study.run(spark, f"{tmp_path}/incomplete", f"{tmp_path}/out")
    export_df.write.parquet(f"{tmp_path}/export")
    ads_study.main([f"{tmp_path}/export", f"{tmp_path}/out"])
    assert len(ads_study.REPORTS) == 20
    for name in ads_study.REPORTS:
        actual = spark.read.parquet(f"{tmp_path}/out/{name}")
        expected = getattr(queries, name)(spark, data_dir)
        assert actual.dtypes == expected.dtypes
        assert_rows(actual, expected)


def test_load_rejects_column_type_mismatch(spark, tmp_path):
    make_table(spark, "ads_data", []).withColumn("ad_id", F.lit("7")).write.parquet(
        f"{tmp_path}/in"
    )
    with pytest.raises(SchemaError, match="ad_id: expected bigint, found string"):
        ads_load.run(spark, f"{tmp_path}/in", f"{tmp_path}/store")


@pytest.fixture
def log(spark):
    events = [
        (FIRST, 1, "view"),
        (FIRST, 1, "view"),
        (SECOND, 1, "click"),
        (SECOND, 2, "hide"),
        (None, 1, None),
    ]
    return make_table(
        spark,
        "ads_data",
        [dict(zip(["event_date", "ad_id", "event"], event)) for event in events],
    )


ACTIVITY = [(1, 2, 1, 0.5, 3, None), (2, 0, 0, None, 1, None)]


@pytest.mark.parametrize(
    "order", [(FIRST, SECOND, FIRST, None), (None, SECOND, None, FIRST)]
)
def test_merge_is_idempotent_and_order_independent(spark, log, tmp_path, order):
    merged_days = [
        ad_activity_merge.merge_deliveries(
            log.filter(F.col("event_date").eqNullSafe(day)), str(tmp_path)
        )
        for day in order
    ]
    assert [len(days) for days in merged_days] == [1, 1, 0, 1]
    assert_rows(ad_activity_merge.read_activity(spark, str(tmp_path)), ACTIVITY)


def test_merge_interrupted_before_commit_is_applied_once_on_retry(
    spark, log, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    ad_activity_merge.merge_deliveries(
        log.filter(F.col("event_date") == FIRST), str(tmp_path)
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ad_activity_merge, "write_note", interrupt)
        ad_activity_merge.merge_deliveries(log, str(tmp_path))
    assert ad_activity_merge.merge_deliveries(log, str(tmp_path)) == [
        "2019-04-02",
        None,
    ]
    assert_rows(ad_activity_merge.read_activity(spark, str(tmp_path)), ACTIVITY)


def test_merge_prunes_already_merged_partitions(spark, log, tmp_path):
    log.write.partitionBy("event_date").parquet(f"{tmp_path}/log")
    ad_activity_merge.merge_deliveries(
        log.filter(F.col("event_date") == SECOND), f"{tmp_path}/table"
    )
    for file in (tmp_path / "log" / f"event_date={SECOND}").glob("*.parquet"):
        file.write_bytes(b"corrupted on purpose for the test")
    ad_activity_merge.main([f"{tmp_path}/log", f"{tmp_path}/table"])
    assert_rows(ad_activity_merge.read_activity(spark, f"{tmp_path}/table"), ACTIVITY)
