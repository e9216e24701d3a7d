"""Test atomic table writes, scratch tables and the shared directory."""

from datetime import date
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from footfall.files import Location
from footfall.scratch import materialize, scratch_tables
from footfall.session import new_work_dir, release_work_dirs, get_shared_dir
from footfall.settings import RETENTION_S
from footfall.sinks.daily import DailyTable, IncrementalTable
from footfall.sinks.retention import RetentionPolicy
from footfall.sinks.tables import AppendTable, SnapshotTable
from footfall.streaming.runner import make_sum_transform
from tests.support import configured

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
HITS_SCHEMA = "day DATE, hits BIGINT"


def ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    return spark.range(8).filter(
        F.assert_true(F.col("id") < 7, "made to fail").isNull()
    )


def test_append_is_idempotent_per_load(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "table", "id BIGINT")
    assert ids(table.read()) == []
    table.append(spark.range(2), 0)
    table.append(spark.range(9), 0)
    table.append(spark.range(1, 3), "next")
    assert ids(table.read()) == [0, 1, 1, 2]
    assert ids(table.read("next")) == [1, 2]


def test_failed_append_commits_nothing_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id BIGINT")
    with pytest.raises(Exception, match="made to fail"):
        table.append(make_failing_df(spark), "load")
    assert ids(table.read()) == []
    table.append(spark.range(2), "load")
    assert ids(table.read()) == [0, 1]


@pytest.mark.parametrize("name", ["", "a/b", "a b", "*"])
def test_append_rejects_path_unsafe_load_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="load name"):
        AppendTable(spark, tmp_path, "id BIGINT").append(spark.range(1), name)


def test_snapshot_is_replaced_atomically(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, "id BIGINT")
    table.publish(spark.range(2), ["first"])
    old_snapshot_df = table.read()
    with pytest.raises(Exception, match="made to fail"):
        table.publish(make_failing_df(spark), ["first", "second"])
    assert (ids(table.read()), table.loads()) == ([0, 1], ["first"])
    table.publish(spark.range(5, 6))
    assert ids(SnapshotTable(spark, tmp_path, "id BIGINT").read()) == [5]
    assert ids(old_snapshot_df) == [0, 1]


def test_superseded_versions_expire_unless_written_by_another_run(spark, tmp_path):
    def publish_and_list_versions(retention_s):
        SnapshotTable(spark, tmp_path, "id BIGINT", retention_s=retention_s).publish(
            spark.range(2)
        )
        return sorted(
            int(path.name.removeprefix("version=")) for path in tmp_path.iterdir()
        )

    spark.range(1).write.parquet(f"{tmp_path}/version=0")
    assert publish_and_list_versions(600) == [0, 1]
    assert publish_and_list_versions(600) == [0, 1, 2]
    assert publish_and_list_versions(0) == [0, 3]


def make_single_hit_df(spark, day):
    return spark.range(1, numPartitions=1).select(
        F.lit(day).alias("day"), F.expr("1L AS hits")
    )


def collect_hits_by_day(df):
    return dict(df.groupBy("day").sum("hits").collect())


def test_incremental_table_compacts_batches_and_prunes_by_day(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(IncrementalTable, "FAN_IN", 3)
    with configured(spark, RETENTION_S, 0):
        table = IncrementalTable(
            spark, tmp_path, HITS_SCHEMA, make_sum_transform("hits")
        )
    dir_counts = []
    for batch_id in range(10):
        table.append(
            make_single_hit_df(spark, TUESDAY if batch_id % 2 else MONDAY), batch_id
        )
        dir_counts.append(len(list(tmp_path.iterdir())))
    table.append(make_single_hit_df(spark, MONDAY), 4)
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert (table.read().count(), collect_hits_by_day(table.read())) == (
        3,
        {MONDAY: 5, TUESDAY: 5},
    )
    assert table.last_batches() == {MONDAY: 8, TUESDAY: 9}
    (monday_file,) = table.read([MONDAY]).inputFiles()
    assert f"day={MONDAY}" in monday_file


@pytest.mark.parametrize("step", [(Location, "size"), (RetentionPolicy, "replaced")])
def test_compaction_crash_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, step
):
    monkeypatch.setattr(IncrementalTable, "FAN_IN", 2)
    table = IncrementalTable(spark, tmp_path, HITS_SCHEMA, make_sum_transform("hits"))
    table.append(make_single_hit_df(spark, MONDAY), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(*step, Mock(side_effect=OSError("made to fail")))
        table.append(make_single_hit_df(spark, MONDAY), 1)
    reopened_table = IncrementalTable(
        spark, tmp_path, HITS_SCHEMA, make_sum_transform("hits")
    )
    for batch_id in (1, 2, 3):
        reopened_table.append(make_single_hit_df(spark, MONDAY), batch_id)
        assert collect_hits_by_day(reopened_table.read()) == {MONDAY: batch_id + 1}
    assert reopened_table.read().count() == 1


def test_daily_table_rewrites_only_changed_partitions(spark, tmp_path):
    with configured(spark, RETENTION_S, 0):
        table = DailyTable(spark, tmp_path, HITS_SCHEMA)
    table.replace(
        make_single_hit_df(spark, MONDAY).union(make_single_hit_df(spark, TUESDAY)),
        {MONDAY: 0, TUESDAY: 0},
    )
    monday_files = table.read([MONDAY]).inputFiles()
    table.replace(
        make_single_hit_df(spark, TUESDAY).union(make_single_hit_df(spark, TUESDAY)),
        {TUESDAY: 1},
    )
    assert collect_hits_by_day(table.read()) == {MONDAY: 1, TUESDAY: 2}
    table.replace(table.no_rows(), {TUESDAY: 2})
    assert table.read().inputFiles() == monday_files
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=0",
        "version=2",
    ]


def test_release_work_dirs_removes_only_current_run_dirs(spark):
    file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
    with TemporaryDirectory(prefix="table-", dir=file.parents[1]) as other_run_dir:
        release_work_dirs(spark)
        assert Path(other_run_dir).exists() and not file.parent.exists()


def test_scratch_tables_use_shared_dir_and_are_deleted_on_exit(spark):
    with scratch_tables(spark) as materialize_scratch:
        scratch_df = materialize_scratch(spark.range(3))
        file = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
        assert ids(scratch_df) == [0, 1, 2]
        assert file.is_relative_to(get_shared_dir(spark).removeprefix("file:"))
    assert not file.exists()


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_work_dirs_use_configured_shared_dir_on_cluster():
    work_dir = new_work_dir(make_cluster_session("hdfs:///shared/"), "job")
    assert work_dir.startswith("hdfs:///shared/footfall/job-")


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session(None))
