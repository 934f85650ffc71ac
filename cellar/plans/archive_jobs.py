"""Archive jobs over ``user_stats`` (the operational table) and ``stat_archive``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.operators import archive as A
from cellar.operators import bucketed_archive
from cellar.session import work_dir
from cellar.sources.tables import (has_mark, latest_snapshot_path, mark, new_snapshot_id, publish_snapshot,
                                  read_table)

DISTINCT_MARK = "_DISTINCT_ROWS"

RUN_DATE = "2026-03-14"
MERGE_KEY = "user_id"

CHANGES_OF_RUN_DATE_SQL = """
SELECT * FROM user_stats
WHERE last_update_time >= TIMESTAMPTZ '2026-03-14 00:00:00+00'
  AND last_update_time <  TIMESTAMPTZ '2026-03-15 00:00:00+00'
"""

MERGED_ARCHIVE_SQL = f"""
WITH changes AS ({CHANGES_OF_RUN_DATE_SQL})
SELECT * FROM changes
UNION
SELECT * FROM stat_archive a
WHERE NOT EXISTS (SELECT 1 FROM changes c WHERE c.user_id = a.user_id)
"""

ARCHIVE_AFTER_FULL_LOAD_SQL = """
SELECT * FROM stat_archive UNION ALL SELECT * FROM user_stats
"""

DAILY_SNAPSHOT_PARTITION_SQL = """
SELECT *, '2026-03-14' AS daytime FROM user_stats
"""

ROWS_ARCHIVED_BY_PARTITION_SQL = """
SELECT id, user_id, join_hand_up_count, hand_up_count, join_vies_answer_count,
       vies_answer_count, create_time, last_update_time, cc_id
FROM user_stats
WHERE last_update_time >= TIMESTAMPTZ '2026-03-10 00:00:00+00'
"""

MERGE_AUDIT_COUNTS_SQL = f"""
WITH changes AS ({CHANGES_OF_RUN_DATE_SQL}),
archived_keys AS (SELECT DISTINCT user_id FROM stat_archive WHERE user_id IS NOT NULL),
change_keys AS (SELECT DISTINCT user_id FROM changes WHERE user_id IS NOT NULL),
labelled AS (
  SELECT CASE WHEN user_id IN (SELECT user_id FROM archived_keys) THEN 'updated' ELSE 'inserted' END AS action
  FROM changes
  UNION ALL
  SELECT CASE WHEN user_id IN (SELECT user_id FROM change_keys) THEN 'replaced' ELSE 'kept' END
  FROM stat_archive)
SELECT a.action, CAST(count(l.action) AS BIGINT) AS rows
FROM (VALUES ('inserted'), ('updated'), ('replaced'), ('kept')) a(action)
LEFT JOIN labelled l ON l.action = a.action
GROUP BY a.action
"""

ARCHIVE_UNION_DISTINCT_SQL = """
SELECT * FROM stat_archive UNION SELECT * FROM user_stats
"""

UNARCHIVED_USERS_SQL = """
SELECT * FROM user_stats u
WHERE NOT EXISTS (SELECT 1 FROM stat_archive a WHERE a.user_id = u.user_id)
"""


def merge_into_archive(spark: SparkSession, source: DataFrame, archive_root: str, run_date: str,
                       key: str = MERGE_KEY, initial: str | None = None) -> DataFrame:
    """One run of the incremental archive.

    Reads the newest snapshot older than ``run_date``; when there is none, the
    existing archive table at ``initial`` is read in place (not copied), or an
    empty table with the source schema is created. Merges the run date's changes into it,
    publishes the result as a new snapshot labelled ``run_date`` and reads it
    back. A rerun of the same date starts again from the snapshot before that
    date, so it publishes the same rows.
    """
    previous_path = latest_snapshot_path(spark, archive_root, before=run_date) or initial
    if previous_path is None:
        previous, distinct = spark.createDataFrame([], source.schema), True
    else:
        previous = spark.read.schema(source.schema).parquet(previous_path)
        distinct = has_mark(spark, previous_path, DISTINCT_MARK)
    changes = A.changed_rows(source, run_date)
    merged = A.archive_incremental(previous.select(*source.columns), changes, key, archive_is_distinct=distinct)
    path = publish_snapshot(merged, archive_root, new_snapshot_id(run_date))
    # Every merged snapshot is a set, which lets the next merge skip de-duplicating the archive.
    mark(spark, path, DISTINCT_MARK)
    return spark.read.schema(source.schema).parquet(path)


def incremental_archive_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the run date's user_stats changes into stat_archive by user_id; publish and read back."""
    # The archive written by earlier runs is read in place as the state before the run date.
    return merge_into_archive(spark, read_table(spark, tables_dir, "user_stats"), work_dir(spark, "stat_archive"),
                              RUN_DATE, initial=f"{tables_dir.rstrip('/')}/stat_archive.parquet")


def archive_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all user_stats rows to the archive (which starts as stat_archive)."""
    path = work_dir(spark, "archive_full")
    source = read_table(spark, tables_dir, "user_stats")
    read_table(spark, tables_dir, "stat_archive").select(*source.columns).write.parquet(path)
    return A.archive_full(spark, source, path)


def archive_daily_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a full copy of user_stats under daytime = run date."""
    return A.archive_snapshot(spark, read_table(spark, tables_dir, "user_stats"),
                              work_dir(spark, "archive_daily"), RUN_DATE)


def archive_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append rows updated since 2026-03-10 to an archive partitioned by cc_id (named 'CC_ID')."""
    path = work_dir(spark, "archive_by_cc")
    rows = A.archive_by_partition(spark, read_table(spark, tables_dir, "user_stats"), path,
                                  "last_update_time >= TIMESTAMP '2026-03-10 00:00:00'", "CC_ID")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def archive_merge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of inserted, updated, replaced and kept rows for the run date's merge."""
    changes = A.changed_rows(read_table(spark, tables_dir, "user_stats"), RUN_DATE)
    return A.merge_audit(spark, read_table(spark, tables_dir, "stat_archive"), changes, MERGE_KEY)


def archive_union_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of stat_archive and user_stats together."""
    return A.union_distinct(read_table(spark, tables_dir, "user_stats"),
                            read_table(spark, tables_dir, "stat_archive"))


def unarchived_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_stats rows whose user_id never occurs in stat_archive."""
    return A.unarchived(read_table(spark, tables_dir, "user_stats"),
                        read_table(spark, tables_dir, "stat_archive"), MERGE_KEY)


def status_report(snapshot: DataFrame) -> DataFrame:
    """Order count and exact total price per o_orderstatus (null is its own group).

    Each price is rounded half-up to cents as decimal(18,2) before the exact sum.
    """
    from pyspark.sql import functions as F

    price = F.col("o_totalprice").cast("decimal(18,2)")
    return (snapshot.groupBy("o_orderstatus")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum(price).cast("decimal(18,2)").alias("total_price")))


def merge_orders_and_report(spark: SparkSession, archive_path: str, changes: DataFrame,
                            snapshot_root: str) -> DataFrame:
    """Merge ``changes`` into the orders archive at ``archive_path`` by o_orderkey, publish, report by status."""
    archive = spark.read.parquet(archive_path)
    merged = A.archive_incremental(archive, changes.select(*archive.columns), "o_orderkey")
    path = publish_snapshot(merged, snapshot_root, new_snapshot_id("orders"))
    return status_report(spark.read.parquet(path))


CHANGED_COLUMNS_SQL = f"""
WITH changes AS ({CHANGES_OF_RUN_DATE_SQL}),
a AS (SELECT * FROM stat_archive WHERE user_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_update_time DESC NULLS LAST,
                                 id DESC NULLS LAST, cc_id DESC NULLS LAST, join_hand_up_count DESC NULLS LAST,
                                 hand_up_count DESC NULLS LAST, join_vies_answer_count DESC NULLS LAST,
                                 vies_answer_count DESC NULLS LAST, create_time DESC NULLS LAST,
                                 last_update_time DESC NULLS LAST) = 1)
SELECT c.*, list_filter([
    CASE WHEN c.id IS DISTINCT FROM a.id THEN 'id' END,
    CASE WHEN c.cc_id IS DISTINCT FROM a.cc_id THEN 'cc_id' END,
    CASE WHEN c.join_hand_up_count IS DISTINCT FROM a.join_hand_up_count THEN 'join_hand_up_count' END,
    CASE WHEN c.hand_up_count IS DISTINCT FROM a.hand_up_count THEN 'hand_up_count' END,
    CASE WHEN c.join_vies_answer_count IS DISTINCT FROM a.join_vies_answer_count THEN 'join_vies_answer_count' END,
    CASE WHEN c.vies_answer_count IS DISTINCT FROM a.vies_answer_count THEN 'vies_answer_count' END,
    CASE WHEN c.create_time IS DISTINCT FROM a.create_time THEN 'create_time' END,
    CASE WHEN c.last_update_time IS DISTINCT FROM a.last_update_time THEN 'last_update_time' END],
  lambda x: x IS NOT NULL) AS changed_columns
FROM changes c JOIN a ON a.user_id = c.user_id
"""


def archive_changed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each run-date change of an archived user_id: which columns differ from the newest archived row."""
    changes = A.changed_rows(read_table(spark, tables_dir, "user_stats"), RUN_DATE)
    return A.changed_columns(read_table(spark, tables_dir, "stat_archive"), changes, MERGE_KEY, "last_update_time")

RECONCILED_IDS_SQL = """
WITH u AS (SELECT id, cc_id, user_id, join_hand_up_count, hand_up_count, join_vies_answer_count, vies_answer_count,
                  create_time, last_update_time FROM user_stats),
a AS (SELECT id, cc_id, user_id, join_hand_up_count, hand_up_count, join_vies_answer_count, vies_answer_count,
             create_time, last_update_time FROM stat_archive),
n AS (SELECT id, count(*) AS copies FROM a GROUP BY id),
same AS (SELECT DISTINCT id FROM (SELECT * FROM u INTERSECT SELECT * FROM a))
SELECT coalesce(u.id, n.id) AS id,
       CASE WHEN n.id IS NULL THEN 'missing' WHEN u.id IS NULL THEN 'deleted'
            WHEN u.id IN (SELECT id FROM same) THEN 'current' ELSE 'stale' END AS status,
       coalesce(n.copies, 0) AS copies
FROM u FULL JOIN n ON u.id = n.id
"""


def archive_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which user_stats rows the archive lacks, holds outdated or still keeps after their deletion."""
    return A.reconcile(read_table(spark, tables_dir, "user_stats"), read_table(spark, tables_dir, "stat_archive"), "id")


MISSED_DAYS = [f"2026-03-{d:02}" for d in range(8, 15)]


def archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge seven missed days of user_stats changes into the archive, one published run each, and report the runs."""
    root = work_dir(spark, "archive_buckets")
    source = read_table(spark, tables_dir, "user_stats")
    bucketed_archive.create(read_table(spark, tables_dir, "stat_archive").select(*source.columns), root, MERGE_KEY)
    return bucketed_archive.backfill(source, root, MERGE_KEY, MISSED_DAYS)
