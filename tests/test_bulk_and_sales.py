"""Sorted cell files, reports beside the table of their time, and sales by place, against SQL and small made-up rows."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from cellar.operators import cells, keyed
from cellar.plans import sales_jobs


def test_files_of_a_region_follow_each_other(spark, tmp_path):
    """One row key holds most cells, so its files must be cut within the row."""
    r = random.Random(4)
    rows = [(r.choice([b"hot"] * 8 + [b"a", b"ho", b"\xff\x01"]), r.choice(["", "a/b"]), bytes([r.randrange(256)]), r.randrange(-9, 9), b"v%d" % i)
            for i in range(4000)]
    table = spark.createDataFrame(rows, "row_key binary, family string, qualifier binary, ts bigint, value binary")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files = cells.write_sorted_files(table, [b"\x80", b"b"], str(tmp_path / "out")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    best = {}
    for key, family, qualifier, ts, value in rows:
        place = ((key >= b"b") + (key >= b"\x80"), family, key, qualifier, -ts)
        best[place] = max(value, best.get(place, b""))
    want, position = [], {}
    for region, family, key, qualifier, age in sorted(best):
        n = position[region, family] = position.get((region, family), 0) + 1
        want.append((region, family, n, key, qualifier, -age, best[region, family, key, qualifier, age]))
    got = sorted(tuple(bytes(x) if isinstance(x, bytearray) else x for x in row)
                 for row in cells.read_sorted_files(spark, str(tmp_path / "out")).collect())
    assert got == want
    assert sum(f.cells for f in files) == len(want)
    assert sum(f.first_key == f.last_key == b"hot" and f.family == "" for f in files) > 1
    for f in files:
        of_file = [row for row in want if row[:2] == (f.region, f.family) and f.start < row[2] <= f.start + f.cells]
        assert (of_file[0][3], of_file[-1][3], len(of_file)) == (f.first_key, f.last_key, f.cells)


def test_no_cells_give_no_files(spark, tmp_path):
    none = spark.createDataFrame([], "row_key binary, family string, qualifier binary, ts bigint, value binary")
    assert cells.write_sorted_files(none, [b"b"], str(tmp_path / "out")).count() == 0
    assert cells.read_sorted_files(spark, str(tmp_path / "out")).count() == 0


def test_the_highest_number_by_then_decides(spark):
    """Changes carry times out of the order of their numbers; keys, ops and times may be null."""
    r = random.Random(5)
    at = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(hours=n)
    base = [("a", 1), ("b", None), (None, 3)]
    changes = [(i, r.choice([" upsert", "DELETE", "other", None]), r.choice(["a", "a", "b", "c", None]), r.choice([None, i]), at(r.randrange(12)))
               for i in range(40)]
    moments = [(i, r.choice(["a", "b", "c", "d", None]), at(r.randrange(-1, 13))) for i in range(80)] + [(80, "a", None)]
    got = keyed.beside_moments(
        spark.createDataFrame(moments, "id int, k string, t timestamp"), spark.createDataFrame(base, "k string, n int"),
        spark.createDataFrame(changes + changes[:9], "seq int, op string, k string, n int, t timestamp"), "k", "seq", "t").collect()
    want = []
    for i, k, t in moments:
        row = next(((True, n) for key, n in base if key == k), (False, None))
        for _, op, key, n, when in changes:
            if t and key == k and when <= t and op in (" upsert", "DELETE"):
                row = (op == " upsert", n)
        there = row[0] and k is not None and t is not None
        want.append((i, there, row[1] if there else None))
    assert sorted((x.id, x.in_table, x.held.n if x.held else None) for x in got) == want


def test_moments_of_only_a_key_and_a_time(spark):
    at = dt.datetime(2026, 1, 1)
    got = keyed.beside_moments(
        spark.createDataFrame([(at, "a"), (at, "a"), (None, "a"), (at, None)], "t timestamp, k string"),
        spark.createDataFrame([("a", 1), (None, 2)], "k string, n int"),
        spark.createDataFrame([], "seq int, op string, k string, n int, t timestamp"), "k", "seq", "t")
    assert got.columns == ["t", "k", "in_table", "held"]
    assert sorted(map(str, (tuple(x)[:3] for x in got.collect()))) == sorted(map(str, [
        (at, "a", True), (at, "a", True), (None, "a", False), (at, None, False)]))


def test_lines_without_a_place_or_price_still_count(spark):
    nan = float("nan")
    lines = spark.createDataFrame(
        [(1, 10.005, 0.1), (1, 10.005, 0.1), (2, nan, 0.0), (2, 5.0, None), (3, 7.0, 0.0), (4, 1.0, 0.5), (9, 2.0, 0.0)],
        "l_orderkey bigint, l_extendedprice double, l_discount double")
    day = lambda y: dt.datetime(y, 12, 31)
    orders = spark.createDataFrame([(1, 1, day(2024)), (2, 1, day(2025)), (3, None, day(2025)), (4, 8, None)],
                                   "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp")
    report = sales_jobs.sales_report(
        lines, orders, spark.createDataFrame([(1, 5)], "c_custkey bigint, c_nationkey int"),
        spark.createDataFrame([(5, "N", 6)], "n_nationkey int, n_name string, n_regionkey int"),
        spark.createDataFrame([(6, "R")], "r_regionkey int, r_name string"))
    d = Decimal
    assert {tuple(x) for x in report.collect()} == {
        ("year", "R", "N", 2024, 2, 1, d("18.0180")), ("year", "R", "N", 2025, 2, 1, d("0.0000")),
        ("year", None, None, 2025, 1, 0, d("7.0000")), ("year", None, None, None, 2, 1, d("2.5000")),
        ("nation", "R", "N", None, 4, 1, d("18.0180")), ("nation", None, None, None, 3, 1, d("9.5000")),
        ("region", "R", None, None, 4, 1, d("18.0180")), ("region", None, None, None, 3, 1, d("9.5000")),
        ("total", None, None, None, 7, 2, d("27.5180"))}
