import pytest

from cellar.session import checkpoint_root, work_dir
from cellar.sources.tables import (has_mark, latest_snapshot_path, list_snapshots, mark, new_snapshot_id,
                                   publish_snapshot)
from cellar.streaming.sources import stream_path


def test_work_dirs_are_new_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_snapshots_are_write_once_and_newest_wins(spark, tmp_path):
    root = str(tmp_path / "t")
    df = spark.createDataFrame([(1,)], "x int")
    first = publish_snapshot(df, root, new_snapshot_id("2026-03-13"))
    second = publish_snapshot(df.union(df), root, new_snapshot_id("2026-03-14"))
    assert len(list_snapshots(spark, root)) == 2
    assert latest_snapshot_path(spark, root) == second
    assert latest_snapshot_path(spark, root, before="2026-03-14") == first
    assert latest_snapshot_path(spark, root, before="2026-03-13") is None
    with pytest.raises(Exception):
        publish_snapshot(df, root, first.rsplit("=", 1)[1])
    assert not has_mark(spark, second, "_SET")
    mark(spark, second, "_SET")
    assert has_mark(spark, second, "_SET")


def test_stream_path_turns_a_file_into_a_glob(spark, tables, tmp_path):
    assert stream_path(spark, str(tmp_path)) == str(tmp_path)
    f = f"{tables}/messages.parquet"
    assert stream_path(spark, f) == f"{tables}/messages.parque[t]"
