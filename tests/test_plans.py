"""Physical-plan properties: filters and projections reach the scan, limits run before shuffles,
and built-in jobs carry no Python evaluation."""

import contextlib
import io

import pytest

from cellar.operators import archive as A
from cellar.operators import cells as W
from cellar.operators.relational import running_agg
from cellar.plans import cell_jobs, function_jobs, keyed_jobs, search_jobs
from cellar.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_change_filter_is_pushed(spark, tables):
    changes = A.changed_rows(read_table(spark, tables, "user_stats"), "2026-03-14")
    p = plan(changes)
    assert "PushedFilters: [IsNotNull(last_update_time), GreaterThanOrEqual(last_update_time" in p


def test_key_range_is_pushed(spark, tables):
    p = plan(keyed_jobs.keyed_range_scan(spark, tables))
    assert "GreaterThanOrEqual(state,JM)" in p and "LessThan(state,QX)" in p


def test_prefix_scan_uses_key_range(spark, tables):
    p = plan(cell_jobs.cells_prefix_scan(spark, tables))
    assert "GreaterThanOrEqual(row_key" in p


def test_projection_is_pruned(spark, tables):
    p = plan(search_jobs.search_term(spark, tables))
    assert "ReadSchema: struct<id:string,body_t:string>" in p


def test_version_limit_before_shuffle(spark, tables):
    p = plan(cell_jobs.cells_versions(spark, tables))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_latest_per_key_is_partially_aggregated(spark, tables):
    p = plan(keyed_jobs.keyed_upsert(spark, tables))
    assert p.count("HashAggregate") + p.count("ObjectHashAggregate") + p.count("SortAggregate") >= 2


@pytest.mark.parametrize("job", [
    function_jobs.md5_hex, function_jobs.json_fields, function_jobs.clean_cast, search_jobs.search_proximity,
    search_jobs.search_phrase, cell_jobs.cells_to_table, cell_jobs.cells_delete, keyed_jobs.keyed_apply_changes,
])
def test_builtin_jobs_have_no_python(spark, tables, job):
    p = plan(job(spark, tables))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_merge_on_a_set_skips_the_archive_shuffle(spark, tables):
    archive = read_table(spark, tables, "stat_archive")
    changes = A.changed_rows(read_table(spark, tables, "user_stats"), "2026-03-14")

    def depths(text):
        lines = text.splitlines()
        first = lambda needle: next(len(x) - len(x.lstrip(" :+-")) for x in lines if needle in x)
        return first("LeftAnti"), first("Exchange hashpartitioning(join_vies_answer_count")

    anti, full_row = depths(plan(A.archive_incremental(archive, changes, "user_id")))
    assert anti > full_row  # the archive's anti-join feeds the shuffle of every row
    anti, full_row = depths(plan(A.archive_incremental(archive, changes, "user_id", archive_is_distinct=True)))
    assert anti < full_row  # the archive streams straight to the output


def test_deletes_move_all_cells_once(spark, tables):
    """Without broadcasts, the scan of the cells feeds one shuffle, which both branches of the plan read."""
    cells, deletes = read_table(spark, tables, "cells"), read_table(spark, tables, "cell_mutations").where(
        "op LIKE 'delete%' AND NOT (op = 'delete_column' AND ts IS NULL)")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        p = plan(W.delete(cells, deletes, versions_of=cells.limit(0)))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    lines = p.splitlines()
    # Scans that read values are those of the whole cells; that of cells without a row key has no shuffle.
    scans = [i for i, x in enumerate(lines) if "FileScan" in x and "cells.parquet" in x and "value" in x.split("ReadSchema")[1]]
    shuffled = [i for i in scans if "IsNull(row_key)" not in lines[i]]
    assert len(shuffled) == 1 and "ReusedExchange" in p


def test_running_totals_do_not_shuffle_the_rows_again(spark):
    """What earlier partitions add is joined to the rows where they are."""
    rows = spark.range(1000).selectExpr("id % 7 AS g", "id AS o", "id AS v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        p = plan(running_agg(rows, ["g"], ["o"], "v", "sum", partitions=6))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
