"""Loading the named input tables and publishing snapshot folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete snapshots under ``root`` (those with a _SUCCESS marker), sorted."""
    fs, hpath = _fs_and_path(spark, root)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("snapshot="):
            if fs.exists(child.suffix("/_SUCCESS")):
                names.append(child.getName().split("=", 1)[1])
    return sorted(names)


def snapshot_path(root: str, snapshot_id: str) -> str:
    return f"{root.rstrip('/')}/snapshot={snapshot_id}"


def new_snapshot_id(label: str) -> str:
    """A snapshot id that sorts by ``label`` first and then by the time it was made."""
    import datetime as dt

    return f"{label}.{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"


def publish_snapshot(df: DataFrame, root: str, snapshot_id: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the complete snapshot ``snapshot_id`` of the table at ``root``.

    Each snapshot is a new folder that is never overwritten, so readers of an
    older snapshot are never disturbed; readers take the newest folder that
    carries a _SUCCESS marker.
    """
    path = snapshot_path(root, snapshot_id)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Leave an empty marker file ``name`` in ``folder`` (a property of a written snapshot)."""
    fs, hpath = _fs_and_path(spark, f"{folder.rstrip('/')}/{name}")
    fs.create(hpath, True).close()


def has_mark(spark: SparkSession, folder: str, name: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/{name}")


def latest_snapshot_path(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """Path of the newest complete snapshot, optionally the newest one older than ``before``."""
    names = [n for n in list_snapshots(spark, root) if before is None or n < before]
    return snapshot_path(root, names[-1]) if names else None


def read_latest_snapshot(spark: SparkSession, root: str, before: str | None = None) -> DataFrame | None:
    """The newest complete snapshot, optionally the newest one older than ``before``."""
    names = [n for n in list_snapshots(spark, root) if before is None or n < before]
    if not names:
        return None
    return spark.read.parquet(snapshot_path(root, names[-1]))
