from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spatewatch.storage import dated_table, merged_table
from spatewatch.storage.commits import CommitLog
from spatewatch.storage.dated_table import DatePartitionedTable
from spatewatch.storage.files import OwnedFolder
from spatewatch.storage.outputs import OutputFolder
from spatewatch.storage.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_folder,
    scratch_scope,
)
from tests.support import make_df, settings, collect_sorted_tuples

SCHEMA = "day date, value int"
JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)


@pytest.fixture
def table(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA, "day")
    table.append(make_df(spark, [(JANUARY, 1), (FEBRUARY, None)], SCHEMA), batch=4)
    return table


def test_upsert_rewrites_only_affected_partitions_and_preserves_snapshots(spark, table):
    snapshot_df = table.read()
    table.upsert(make_df(spark, [(FEBRUARY, 2)], SCHEMA), ["day"])
    assert collect_sorted_tuples(table.read()) == [(JANUARY, 1), (FEBRUARY, 2)]
    assert collect_sorted_tuples(snapshot_df) == [(JANUARY, 1), (FEBRUARY, None)]
    assert table.changed_since(1) == (2, ["2024-02-01"])
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "period=2024-02-01"
    ]
    assert table.last_batch() == 4


def test_appends_beyond_folder_limit_trigger_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(dated_table, "MAX_FOLDERS", 2)
    for value in (2, 3):
        table.append(make_df(spark, [(JANUARY, value)], SCHEMA))
    january_df = table.read(["2024-01-01"])
    assert collect_sorted_tuples(january_df, "value") == [(1,), (2,), (3,)]
    assert len(january_df.inputFiles()) == 1


def test_merge_on_read_deduplicates_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    def get_max_per_day(df):
        return df.groupBy("day").agg(F.max("value").alias("value"))

    monkeypatch.setattr(merged_table, "CHANGES_PER_COMPACTION", 3)
    table = merged_table.MergeOnReadTable(
        spark, str(tmp_path), SCHEMA, "day", get_max_per_day
    )
    stored_counts = []
    for rows in (
        [(JANUARY, 1), (JANUARY, 5), (FEBRUARY, 1)],
        [(JANUARY, 2)],
        [(JANUARY, 3)],
    ):
        table.upsert(make_df(spark, rows, SCHEMA))
        assert collect_sorted_tuples(table.read()) == [(JANUARY, 5), (FEBRUARY, 1)]
        stored_counts.append(table.versions.read().count())
    assert stored_counts == [2, 3, 2]


def test_failed_write_leaves_table_unchanged(table):
    def failing_transform(df):
        return df.withColumn("value", F.raise_error("lost executor").cast("int"))

    with pytest.raises(Exception, match="lost executor"):
        table.rewrite(["2024-01-01"], failing_transform, batch=5)
    assert collect_sorted_tuples(table.read()) == [(JANUARY, 1), (FEBRUARY, None)]
    assert table.last_batch() == 4


def test_unseen_uses_null_safe_equality(spark, table):
    df = make_df(spark, [(JANUARY, 1), (JANUARY, None), (FEBRUARY, None)], SCHEMA)
    assert collect_sorted_tuples(table.unseen(df, ["day", "value"])) == [
        (JANUARY, None)
    ]


def test_commit_log_returns_latest_record_and_rejects_stale_writer(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for version in range(12):
        assert log.latest() == (version, {"n": version} if version else {})
        log.append({"n": version + 1})
    with pytest.raises(FileExistsError):
        log.append({}, after=log.at(3))


def test_output_is_replaced_only_on_success_and_previous_version_is_retained(
    spark, tmp_path
):
    output = OutputFolder(spark, str(tmp_path))
    output.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="lost executor"):
        output.write(
            "numbers", spark.range(3).filter(F.raise_error("lost executor").isNull())
        )
    assert output.read("numbers").count() == 3

    assert output.write("numbers", output.read("numbers").filter("id > 0")).count() == 2
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 3


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "someone_elses").mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_DIR: tmp_path}), scratch_scope(spark):
            assert materialize(spark.range(3), "numbers").count() == 3
            assert list(tmp_path.glob("*/numbers-*/*.parquet"))
    assert [entry.name for entry in tmp_path.iterdir()] == ["someone_elses"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_folder(spark, "anything")


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
