from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyframe.sources import folders
from tallyframe.sources.versions import VersionedDirectory
from tests.support import rows, settings


def test_scratch_dirs_are_created_under_configured_shared_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {folders.SHARED_DIR_SETTING: str(tmp_path)}):
            scratch_dirs = {
                Path(folders.create_scratch_dir(spark, "work")) for _ in range(2)
            }
    assert len(scratch_dirs) == 2 and scratch_dirs == set(tmp_path.iterdir())


def test_get_shared_dir_raises_on_cluster_when_not_configured():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=folders.SHARED_DIR_SETTING):
        folders.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_data_size_counts_only_data_files(spark, tmp_path):
    (tmp_path / "inner").mkdir()
    for name, size in {
        "a.csv": 3,
        "inner/b.csv": 4,
        "_SUCCESS": 50,
        ".hidden": 60,
    }.items():
        (tmp_path / name).write_bytes(b"x" * size)
    assert folders.get_data_size_bytes(spark, str(tmp_path)) == 7


def test_read_ignores_uncommitted_version(spark, tmp_path):
    versioned_dir = VersionedDirectory(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versioned_dir.read()
    versioned_dir.write(spark.range(1))
    with pytest.raises(KeyboardInterrupt), versioned_dir.new_version() as path:
        spark.range(10, 11).write.parquet(path)
        raise KeyboardInterrupt
    assert rows(versioned_dir.read()) == [(0,)]

    versioned_dir.write(versioned_dir.read().selectExpr("id + 5 AS id"))
    assert rows(versioned_dir.read()) == [(5,)]


def test_cleanup_deletes_only_versions_created_by_same_writer(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    first_writer = VersionedDirectory(spark, str(tmp_path))
    second_writer = VersionedDirectory(spark, str(tmp_path))
    for writer in [first_writer] + [second_writer] * 10:
        with writer.new_version():
            pass
    second_writer.discard_own_versions(keep=2)
    assert {path.name for path in tmp_path.iterdir()} == {
        "notes.txt",
        "version=1",
        "version=10",
        "version=11",
    }
    assert second_writer.current().endswith("version=11")
