import pytest

from cellar.operators import archive as A
from cellar.plans import archive_jobs as J
from tests.oracle import assert_same


def test_incremental_merge_matches_sql(spark, tables):
    assert_same(J.incremental_archive_merge(spark, tables), tables, J.MERGED_ARCHIVE_SQL)


def test_merge_is_idempotent(spark, tables):
    from cellar.session import work_dir
    from cellar.sources.tables import read_table, publish_snapshot

    root = work_dir(spark, "idem")
    publish_snapshot(read_table(spark, tables, "stat_archive"), root, "0000-00-00")
    src = read_table(spark, tables, "user_stats")
    once = J.merge_into_archive(spark, src, root, J.RUN_DATE)
    twice = J.merge_into_archive(spark, src, root, J.RUN_DATE)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_full_load(spark, tables):
    assert_same(J.archive_full_load(spark, tables), tables, J.ARCHIVE_AFTER_FULL_LOAD_SQL)


def test_daily_snapshot(spark, tables):
    df = J.archive_daily_snapshot(spark, tables)
    assert dict(df.dtypes)["daytime"] == "string"
    assert_same(df, tables, J.DAILY_SNAPSHOT_PARTITION_SQL)


def test_by_partition(spark, tables):
    df = J.archive_by_partition(spark, tables)
    assert df.columns[-1] == "cc_id"
    assert_same(df, tables, J.ROWS_ARCHIVED_BY_PARTITION_SQL)


def test_audit(spark, tables):
    assert_same(J.archive_merge_audit(spark, tables), tables, J.MERGE_AUDIT_COUNTS_SQL)


def test_union_and_unarchived(spark, tables):
    assert_same(J.archive_union_distinct(spark, tables), tables, J.ARCHIVE_UNION_DISTINCT_SQL)
    assert_same(J.unarchived_users(spark, tables), tables, J.UNARCHIVED_USERS_SQL)


def test_merge_odd_rows(spark):
    # Small made-up rows: shared keys, a null key, exact repeats.
    schema = "id long, user_id string, n int"
    archive = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", 1), (3, None, 1), (4, "c", 1)], schema)
    changes = spark.createDataFrame([(1, "a", 5), (9, "a", 6), (5, None, 2), (5, None, 2)], schema)
    got = sorted(A.archive_incremental(archive, changes, "user_id").collect())
    assert got == sorted([(1, "a", 5), (9, "a", 6), (5, None, 2), (2, "b", 1), (3, None, 1), (4, "c", 1)])


def test_merge_on_distinct_snapshot_equals_full_union(spark, tables):
    from cellar.session import work_dir
    from cellar.sources.tables import publish_snapshot, read_table

    root = work_dir(spark, "chain")
    publish_snapshot(read_table(spark, tables, "stat_archive"), root, "0000-00-00")
    src = read_table(spark, tables, "user_stats")
    first = J.merge_into_archive(spark, src, root, "2026-03-13")
    second = J.merge_into_archive(spark, src, root, "2026-03-14")
    full = A.archive_incremental(first, A.changed_rows(src, "2026-03-14"), "user_id")
    assert second.exceptAll(full).count() == 0 and full.exceptAll(second).count() == 0
    assert second.count() == second.distinct().count()


def test_distinct_archive_path_with_null_keys(spark):
    # Made-up rows: a null-key change equal to an archived null-key row collapses.
    schema = "id long, user_id string, n int"
    archive = spark.createDataFrame([(3, None, 1), (2, "b", 1), (4, "c", 1)], schema)
    changes = spark.createDataFrame([(3, None, 1), (7, "b", 2), (7, "b", 2), (8, None, 5)], schema)
    fast = sorted(A.archive_incremental(archive, changes, "user_id", archive_is_distinct=True).collect(), key=repr)
    slow = sorted(A.archive_incremental(archive, changes, "user_id").collect(), key=repr)
    assert fast == slow


def test_changed_columns(spark, tables):
    assert_same(J.archive_changed_columns(spark, tables), tables, J.CHANGED_COLUMNS_SQL)


@pytest.mark.parametrize("job,sql", [
    (J.incremental_archive_merge, J.MERGED_ARCHIVE_SQL),
    (J.archive_full_load, J.ARCHIVE_AFTER_FULL_LOAD_SQL),
    (J.archive_daily_snapshot, J.DAILY_SNAPSHOT_PARTITION_SQL),
    (J.archive_by_partition, J.ROWS_ARCHIVED_BY_PARTITION_SQL),
    (J.archive_merge_audit, J.MERGE_AUDIT_COUNTS_SQL),
    (J.archive_union_distinct, J.ARCHIVE_UNION_DISTINCT_SQL),
    (J.unarchived_users, J.UNARCHIVED_USERS_SQL),
    (J.archive_changed_columns, J.CHANGED_COLUMNS_SQL),
])
def test_jobs_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), odd_tables, sql)
