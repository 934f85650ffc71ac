"""Archiving an operational table and merging its daily changes.

The archive is a Parquet table with the source's schema. A merge publishes a
new snapshot: the day's changed rows plus the archived rows whose merge key did
not change, as a set (identical rows collapse). It is not an upsert: several
changed rows with one key all survive, and null keys never match, so archived
rows with a null key always stay. Source deletes are not propagated.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.sources.tables import path_exists


def day_bounds(run_date: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """[start, end) of a UTC calendar day."""
    day = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def changed_rows(source: DataFrame, run_date: str | None = None, time_col: str = "last_update_time",
                 predicate: str | Column | None = None) -> DataFrame:
    """The delta of a run: rows whose ``time_col`` falls on ``run_date`` (UTC), or a caller's predicate.

    The day test is a half-open range on the raw column, so it reaches the
    Parquet scan as pushed filters; a null time never qualifies.
    """
    if predicate is not None:
        return source.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
    start, end = day_bounds(run_date)
    c = F.col(time_col)
    return source.where((c >= F.lit(start)) & (c < F.lit(end)))


def ensure_table(spark: SparkSession, schema_source: DataFrame, path: str) -> None:
    """Create an empty Parquet table with the source's schema when ``path`` does not exist yet."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema_source.schema).write.mode("errorifexists").parquet(path)


def archive_full(spark: SparkSession, source: DataFrame, archive_path: str) -> DataFrame:
    """Append every source row to the archive, creating it from the source schema if missing.

    Nothing is merged: a rerun appends all rows again. Returns the archive read back.
    """
    ensure_table(spark, source, archive_path)
    archive_schema = spark.read.parquet(archive_path).schema
    source.select(*[F.col(f.name) for f in archive_schema.fields]).write.mode("append").parquet(archive_path)
    return spark.read.schema(archive_schema).parquet(archive_path)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], mode: str = "append") -> None:
    """Write ``df`` partitioned by ``partition_cols``.

    The rebalance hint shuffles rows by the partition values and lets adaptive
    execution split a hot value over several tasks and merge small values, so
    files come out near the advisory size instead of one per value and input
    split.
    """
    df.hint("rebalance", *partition_cols).write.mode(mode).partitionBy(*partition_cols).parquet(path)


def archive_snapshot(spark: SparkSession, source: DataFrame, archive_path: str, run_date: str,
                     partition_col: str = "daytime") -> DataFrame:
    """Append a full copy of ``source`` under the partition ``partition_col = run_date``.

    Other dates stay as they are; returns the partition of ``run_date`` read back. Each task writes
    the rows it has read, without a shuffle.
    """
    stamped = source.withColumn(partition_col, F.lit(run_date))
    stamped.write.mode("append").partitionBy(partition_col).parquet(archive_path)
    return (spark.read.schema(stamped.schema).parquet(archive_path)
            .where(F.col(partition_col) == F.lit(run_date)))


def resolve_column(df: DataFrame, name: str) -> str:
    """The column of ``df`` whose name equals ``name`` ignoring case."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"no column named {name!r} (ignoring case) in {df.columns}")


def archive_by_partition(spark: SparkSession, source: DataFrame, archive_path: str,
                         predicate: str | Column, partition_key: str) -> DataFrame:
    """Append the rows matching ``predicate``, partitioned by one of the source's own columns.

    The partition column is matched ignoring case and moved last. Returns the
    rows appended, in the archive's column order.
    """
    key = resolve_column(source, partition_key)
    ordered = source.select(*[c for c in source.columns if c != key], key)
    rows = ordered.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
    write_partitioned(rows, archive_path, [key])
    return rows


def archive_incremental(archive: DataFrame, changes: DataFrame, key: str | list[str],
                        archive_is_distinct: bool = False) -> DataFrame:
    """Changed rows UNION the archived rows whose key matches no change.

    Positional set union with the changes' column names: rows identical in
    every column collapse, null keys never match. The change keys are reduced
    to distinct values first, so a hot key costs one row on that side; the
    adaptive planner broadcasts them when the day's changes are small.

    When the archive is known to hold no repeated rows (every snapshot this
    merge publishes), a kept archived row cannot equal a change (its key is
    not a changed key), so only the changes and the null-key rows need
    de-duplicating and the archive itself is never shuffled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    change_keys = changes.select(*keys).dropna().distinct()
    kept = archive.join(change_keys, keys, "left_anti").select(*archive.columns)
    if not archive_is_distinct:
        return changes.union(kept).distinct()
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    keyed_changes = changes.where(~any_null).distinct()
    null_rows = changes.where(any_null).union(kept.where(any_null)).distinct()
    return keyed_changes.union(kept.where(~any_null)).union(null_rows)


def merge_audit(spark: SparkSession, archive: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """How a merge changes the archive: rows inserted, updated, replaced and kept.

    inserted/updated count changes whose key has no / some archived row;
    replaced/kept count archived rows whose key has some / no change. All four
    actions are reported, with 0 where nothing qualifies.
    """
    change_keys = changes.select(key).dropna().distinct()
    # Keys present on both sides; a subset of the (small) change keys.
    matched = archive.select(key).join(change_keys, key, "left_semi").distinct().withColumn("_m", F.lit(True))
    change_side = (changes.select(key).join(matched, key, "left")
                   .select(F.when(F.col("_m"), "updated").otherwise("inserted").alias("action")))
    archive_side = (archive.select(key).join(matched, key, "left")
                    .select(F.when(F.col("_m"), "replaced").otherwise("kept").alias("action")))
    counts = change_side.unionByName(archive_side).groupBy("action").agg(F.count(F.lit(1)).alias("rows"))
    actions = spark.createDataFrame([(a,) for a in ("inserted", "updated", "replaced", "kept")], "action string")
    return (actions.join(counts, "action", "left")
            .select("action", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """SQL UNION: positional, whole-row duplicates removed (nulls equal), names and types of ``a``."""
    return a.union(b.select(*[F.col(bc).cast(af.dataType).alias(af.name)
                              for bc, af in zip(b.columns, a.schema.fields)])).distinct()


def unarchived(source: DataFrame, archive: DataFrame, key: str | list[str]) -> DataFrame:
    """Source rows (repeats kept) whose key matches no archived key; null keys always survive."""
    keys = [key] if isinstance(key, str) else list(key)
    return source.join(archive.select(*keys).dropna().distinct(), keys, "left_anti").select(*source.columns)


def changed_columns(archive: DataFrame, changes: DataFrame, key: str, version_col: str) -> DataFrame:
    """For each change whose ``key`` has an archived row: the columns that differ from the newest
    archived version (greatest ``version_col``, then greatest row in column order; nulls lowest),
    compared null-safely.

    The archive is first reduced to one row per key (a partial aggregate), so
    the comparison is a one-to-one join.
    """
    others = [c for c in changes.columns if c != key]
    newest = F.max(F.struct(F.col(version_col).alias("_version"), *[F.col(c) for c in others])).alias("_a")
    latest = archive.where(F.col(key).isNotNull()).groupBy(key).agg(newest)
    diffs = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_a.{c}")), F.lit(c)) for c in others]),
                     lambda x: x.isNotNull())
    return changes.join(latest, key).select(*changes.columns, diffs.alias("changed_columns"))


def reconcile(source: DataFrame, archive: DataFrame, row_id: str) -> DataFrame:
    """Compare a whole archive with its source: one row per id with ``status`` and ``copies``, its number of archived rows.

    An id is ``missing`` from the archive, ``deleted`` at the source, ``current`` if some archived row
    equals the source's in every column (nulls equal), else ``stale``. Equal rows of both sides are first
    counted together, then the ids. Both counts use one shuffle by id.
    """
    side = lambda rows, in_source: rows.select(*source.columns, F.lit(in_source).alias("_source"))
    both = side(source, 1).union(side(archive, 0)).repartition(row_id)
    rows = both.groupBy(*source.columns).agg(F.sum("_source").alias("_source"), F.sum(1 - F.col("_source")).alias("_archive"))
    ids = rows.groupBy(row_id).agg(F.max("_source").alias("_source"), F.sum("_archive").cast("bigint").alias("copies"),
                                   F.max((F.col("_source") > 0) & (F.col("_archive") > 0)).alias("_same"))
    status = (F.when(F.col("copies") == 0, "missing").when(F.col("_source") == 0, "deleted")
              .when(F.col("_same"), "current").otherwise("stale"))
    return ids.select(row_id, status.alias("status"), "copies")
