"""An archive stored in buckets by merge key, of which a merge rewrites only those that change.

Each published snapshot lists the current folder of every bucket. A merge writes
new folders for the buckets that its changes fall into and lists all others as they are, so
its cost follows the day's changes and not the archive. Older snapshots stay readable.
The archive is a set: rows equal in every column are kept once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators.archive import archive_incremental, changed_rows
from cellar.sources.tables import list_snapshots, new_snapshot_id, publish_snapshot, snapshot_path

BUCKETS = 64
#: A snapshot has a row for each bucket, and one without a bucket that says what its run did.
_LISTING = "bucket int, folder string, rows bigint, changes bigint, removed bigint"


def bucket_of(rows: DataFrame, key: str, buckets: int = BUCKETS) -> Column:
    """The bucket of each row by its key. Rows without a key, which never match another's, are spread by all their columns."""
    spread = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(F.xxhash64(key))
    return F.pmod(spread, F.lit(buckets)).cast("int")


def _write(rows: DataFrame, key: str, folder: str, buckets: int) -> list[tuple[int, str, int]]:
    """Write rows by bucket; returns (bucket, folder, rows), at most one for each bucket."""
    spark = rows.sparkSession
    placed = rows.withColumn("_bucket", bucket_of(rows, key, buckets))
    placed.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(folder)
    sizes = spark.read.schema(placed.schema).parquet(folder).groupBy("_bucket").count().collect()
    return [(r["_bucket"], f"{folder}/_bucket={r['_bucket']}", r["count"]) for r in sizes]


def _publish(spark: SparkSession, root: str, label: str, parts: list[tuple[int, str, int]], changes: int, removed: int) -> None:
    listing = [(*p, None, None) for p in parts] + [(None, label, sum(p[2] for p in parts), changes, removed)]
    publish_snapshot(spark.createDataFrame(listing, _LISTING).coalesce(1), root, new_snapshot_id(label))


def _parts(spark: SparkSession, root: str) -> list[tuple[int, str, int]]:
    """The buckets of the newest snapshot."""
    listing = spark.read.schema(_LISTING).parquet(snapshot_path(root, list_snapshots(spark, root)[-1]))
    return [tuple(r)[:3] for r in listing.where("bucket IS NOT NULL").collect()]


def _read(spark: SparkSession, schema, parts: Iterable[tuple[int, str, int]]) -> DataFrame:
    folders = [p[1] for p in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def create(rows: DataFrame, root: str, key: str, label: str = "0000-00-00", buckets: int = BUCKETS) -> None:
    """Start an archive under ``root`` with the distinct ``rows``."""
    parts = _write(rows.distinct(), key, f"{root}/parts/{new_snapshot_id(label)}", buckets)
    _publish(rows.sparkSession, root, label, parts, 0, 0)


def read(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows of the newest snapshot."""
    return _read(spark, schema, _parts(spark, root))


def merge(changes: DataFrame, root: str, key: str, label: str, buckets: int = BUCKETS) -> None:
    """Replace the archived rows that share a key with a change by the changes, and publish the result as ``label``.

    Rows without a key are only added. Buckets without changes are neither read nor written.
    """
    spark = changes.sparkSession
    before = _parts(spark, root)
    per_bucket = changes.groupBy(bucket_of(changes, key, buckets).alias("bucket")).count().collect()  # at most one row each
    touched = {r["bucket"] for r in per_bucket}
    if not touched:
        _publish(spark, root, label, before, 0, 0)
        return
    old = _read(spark, changes.schema, [p for p in before if p[0] in touched])
    removed = old.join(changes.select(key).dropna().distinct(), key, "left_semi").count()
    merged = archive_incremental(old, changes, key, archive_is_distinct=True)
    new = _write(merged, key, f"{root}/parts/{new_snapshot_id(label)}", buckets)
    _publish(spark, root, label, [p for p in before if p[0] not in touched] + new, sum(r["count"] for r in per_bucket), removed)


def backfill(source: DataFrame, root: str, key: str, days: Iterable[str], buckets: int = BUCKETS) -> DataFrame:
    """Merge each day's changes of ``source`` in order, and report (day, changes, removed, archive_rows).

    A day that has a snapshot is finished and isn't merged again, so after a failure the next call goes on
    where the last one stopped.
    """
    spark, days = source.sparkSession, sorted(days)
    for day in days:
        if not any(s.split(".")[0] == day for s in list_snapshots(spark, root)):
            merge(changed_rows(source, day), root, key, day, buckets)
    newest = {s.split(".")[0]: snapshot_path(root, s) for s in list_snapshots(spark, root)}
    runs = spark.read.schema(_LISTING).parquet(*[newest[d] for d in days]).where("bucket IS NULL")
    return runs.select(F.col("folder").alias("day"), "changes", "removed", F.col("rows").alias("archive_rows"))
