"""Late messages, time zones and malformed texts must not change or lose results."""

import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellar.functions import scalar as S
from cellar.functions.udfs import scalar_udf
from cellar.operators import archive, objects, search
from cellar.plans import archive_jobs, udf_jobs
from cellar.sources.files import parse_documents, quoted_text_load


def test_run_date_is_utc_in_any_zone(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/user_stats.parquet")
    want = archive.changed_rows(rows, "2026-03-14").count()
    try:
        os.environ["TZ"] = "Asia/Shanghai"
        time.tzset()
        assert archive.changed_rows(rows, "2026-03-14").count() == want
        assert archive_jobs.archive_merge_audit(spark, small_tables).count() > 0
    finally:
        os.environ["TZ"] = "UTC"
        time.tzset()


@pytest.mark.parametrize("text, number", [("12", 12), ("-7", -7), ("12\n", None), ("\n12", None), ("1 2", None), ("", None)])
def test_integer_text_is_exact(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(S.strict_integer("t")).first()[0] == number


def test_only_whole_json_objects_count(spark):
    # Malformed on purpose.
    texts = ['{"c1":"a"}', "{'c1':'a'}", '{"c1":"a"} tail', '{"c1":"a"},{"c1":"b"}', "[]", "5", "", None, '{"c1":5}', "{}"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r.i: (r.f and r.f.c1, r.x) for r in df.select("i", S.json_fields("t", {"c1": "string"}).alias("f"),
                                                            S.json_text("t", "c1").alias("x")).collect()}
    assert found == {0: ("a", "a"), 8: ("5", None), **{i: (None, None) for i in (1, 2, 3, 4, 5, 6, 7, 9)}}
    kept, rejected = parse_documents(df.select("t"), "t", "c1 string")
    assert kept.count() == 3 and rejected.count() == 7


def test_function_of_one_column(spark):
    twice = scalar_udf(lambda: lambda x: pd.Series(x) * 2, "bigint")
    assert [r[0] for r in spark.range(3).select(twice("id")).collect()] == [0, 2, 4]


def test_first_create_of_a_bucket_counts(spark):
    columns = "name string, region string, owner string, created timestamp"
    new = spark.sql("SELECT * FROM VALUES ('a', 'r2', 'o', timestamp'2026-01-02'), ('a', 'r1', 'o', timestamp'2026-01-01') "
                    "AS t(name, region, owner, created)")
    registry, _ = objects.apply_bucket_changes(spark.createDataFrame([], columns), spark.createDataFrame([], "bucket string"), new, ["x"])
    assert [r.region for r in registry.collect()] == ["r1"]


def test_last_document_of_an_id_counts(spark):
    batch = spark.createDataFrame([("1", "old", 1), ("1", "new", 2)], "id string, body_t string, seq int")
    loaded = search.add_documents(batch.drop("seq").limit(0), batch, ["body_t"], order="seq").collect()
    assert [r.body_t for r in loaded] == ["new"]


def test_separator_is_plain_text(spark, tmp_path):
    (tmp_path / "x.txt").write_text('"a"|"1"\n')
    got = quoted_text_load(spark, str(tmp_path / "x.txt"), [(0, "k", "string"), (1, "n", "bigint")], sep="|").collect()
    assert [tuple(r) for r in got] == [("a", 1)]


def test_fingerprint_keeps_all_digits_beside_nulls(spark):
    fingerprint = scalar_udf(lambda: udf_jobs.fingerprint_setup(["bigint"]), "string")
    big = spark.createDataFrame([(2**60 + 1,), (2**60 + 2,), (None,)], "n bigint").coalesce(1)
    got = [r[0] for r in big.select(fingerprint(*udf_jobs.exact_arguments({"n": "bigint"}))).collect()]
    alone = big.where(f"n = {2**60 + 1}").select(fingerprint(*udf_jobs.exact_arguments({"n": "bigint"}))).first()[0]
    assert len(set(got)) == 3 and alone == got[0]
