"""Ranked search, store cleanup, visits and class activity, against SQL and small made-up rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from cellar.operators import objects
from cellar.operators.relational import sessions
from cellar.sources.tables import latest_snapshot_path


@pytest.mark.parametrize("part", [1, 3, 1000])
def test_sessions_equal_a_walk_through_each_users_events(spark, part):
    r = random.Random(part)
    rows = [(r.choice("aab"), r.choice([r.randrange(-90, 400), r.randrange(0, 90)])) for _ in range(200)]
    rows += [("c", -2**63), ("c", 2**63 - 1), ("d", -10), ("d", 0), ("d", 10)]
    got = sessions(spark.createDataFrame(rows, "user string, t bigint"), "user", "t", 10, {"n": F.count(F.lit(1))}, part)
    want = []
    for user, t in sorted(rows):
        if want and want[-1][0] == user and t - want[-1][2] <= 10:
            want[-1][2:] = [t, want[-1][3] + 1]
        else:
            want.append([user, t, t, 1])
    assert sorted(list(x) for x in got.collect()) == want


def test_a_clean_store_has_nothing_to_remove(spark, tables, tmp_path):
    catalog, blobs = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("objects", "object_blobs"))
    now = F.to_timestamp(F.lit("2026-03-10 00:00:00"))
    removals = objects.cleanup(catalog, blobs, now)
    assert {r.kind for r in removals.select("kind").distinct().collect()} == {"object", "file"}
    path = objects.publish_clean_store(catalog, blobs, removals, str(tmp_path), "a")
    assert latest_snapshot_path(spark, str(tmp_path)) == path
    left, files = spark.read.parquet(f"{path}/objects"), spark.read.parquet(f"{path}/object_blobs")
    assert objects.cleanup(left, files, now).count() == 0
    assert left.count() + files.count() + removals.count() == catalog.count() + blobs.count()
