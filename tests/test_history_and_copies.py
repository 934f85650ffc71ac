"""Versions over time, archives in buckets, comparisons and chosen cells, against SQL and small made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cellar.operators import bucketed_archive, cells, keyed
from cellar.plans import archive_jobs, cell_jobs, keyed_jobs
from tests.oracle import assert_same, rows_of_spark

CASES = [
    (archive_jobs.archive_reconcile, archive_jobs.RECONCILED_IDS_SQL),
    (keyed_jobs.keyed_history, keyed_jobs.POPULATION_HISTORY_SQL),
    (cell_jobs.cells_get_columns, cell_jobs.CHOSEN_COLUMNS_SQL),
    (cell_jobs.cells_scan_reverse, cell_jobs.REVERSE_SCAN_SQL),
    (cell_jobs.cells_family_time_ranges, cell_jobs.NEWEST_IN_FAMILY_RANGES_SQL),
    (cell_jobs.table_to_cells, cell_jobs.USER_CELLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, os.path.join(data_root, folder)), os.path.join(data_root, folder), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_equals_merging_plain_sets(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/user_stats.parquet").collect()]
    columns = spark.read.parquet(f"{tables}/user_stats.parquet").columns
    user, changed = columns.index("user_id"), columns.index("last_update_time")
    archive = {tuple(r) for r in spark.read.parquet(f"{tables}/stat_archive.parquet").select(*columns).collect()}
    want = []
    for day in archive_jobs.MISSED_DAYS:
        new = [r for r in rows if r[changed] and f"{r[changed]:%Y-%m-%d}" == day]
        gone = {r for r in archive if r[user] in {x[user] for x in new} - {None}}
        archive = archive - gone | set(new)
        want.append((day, len(new), len(gone), len(archive)))
    assert sorted(tuple(r) for r in archive_jobs.archive_backfill(spark, tables).collect()) == want


def test_a_merge_leaves_other_buckets_alone(spark, tmp_path):
    root, schema = str(tmp_path), "id bigint, user_id string, last_update_time timestamp"
    day = lambda d: dt.datetime(2026, 3, d, 12, tzinfo=dt.timezone.utc)
    old = [(i, f"u{i}", day(1)) for i in range(500)] + [(900, None, day(1))] * 2
    source = spark.createDataFrame([(1000, "u7", day(2)), (1001, None, day(3)), (1002, "u7", day(3))], schema)
    bucketed_archive.create(spark.createDataFrame(old, schema), root, "user_id")
    before = dict(p[:2] for p in bucketed_archive._parts(spark, root))
    report = bucketed_archive.backfill(source.where("id = 1000"), root, "user_id", ["2026-03-02"])
    assert [tuple(r) for r in report.collect()] == [("2026-03-02", 1, 1, 501)]
    after = dict(p[:2] for p in bucketed_archive._parts(spark, root))
    assert len(before) > 50 and sum(after[b] != before[b] for b in before) == 1
    # A later call goes on with the days that have no snapshot.
    report = bucketed_archive.backfill(source, root, "user_id", ["2026-03-02", "2026-03-03", "2026-03-04"])
    assert sorted(tuple(r) for r in report.collect()) == [
        ("2026-03-02", 1, 1, 501), ("2026-03-03", 2, 1, 502), ("2026-03-04", 0, 0, 502)]
    found = [r.id for r in bucketed_archive.read(spark, root, source.schema).collect()]
    assert sorted(found) == sorted({*range(500), 900, 1001, 1002} - {7})
    # Repeating a run changes nothing.
    bucketed_archive.merge(source.where("id > 1000"), root, "user_id", "2026-03-05")
    assert sorted(r.id for r in bucketed_archive.read(spark, root, source.schema).collect()) == sorted(found)


def test_history_read_as_of_a_moment(spark, tables):
    versions = keyed_jobs.keyed_history(spark, tables)
    base, changes = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("city_population", "population_changes"))
    now, _ = keyed.apply_changes(base, changes, keyed_jobs.POP_KEY, "seq")
    assert rows_of_spark(versions.where("valid_to IS NULL").select(*base.columns)) == rows_of_spark(now)
    first = keyed.as_of(versions, F.lit(dt.datetime(2000, 1, 1))).select(*base.columns)
    assert rows_of_spark(first) == rows_of_spark(base)


def test_a_copy_that_differs_is_refused(spark):
    table = spark.createDataFrame([(1, "a", None), (2, None, 5)], "id bigint, name string, n int")
    mapping = {"name": ("f", b"name"), "n": ("f", b"n")}
    made = cells.from_table(table, "id", mapping, 5)
    cells.check_copy(table, cells.to_typed_rows(made, "id", mapping, table.schema), "id")
    for broken in (made.where("value <> CAST('a' AS BINARY)"), made.withColumn("value", F.lit(b"6"))):
        with pytest.raises(ValueError, match="differs"):
            cells.check_copy(table, cells.to_typed_rows(broken, "id", mapping, table.schema), "id")
