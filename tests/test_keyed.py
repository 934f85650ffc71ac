import pytest
from pyspark.sql import functions as F

from cellar.operators import keyed as K
from cellar.plans import keyed_jobs as J
from tests.oracle import assert_same


CASES = [
    (J.keyed_upsert, J.LAST_UPSERT_PER_KEY_SQL),
    (J.keyed_apply_changes, J.CHANGES_APPLIED_SQL),
    (J.keyed_delete, J.ROWS_AFTER_DELETE_SQL),
    (J.keyed_lookup, J.REQUESTED_ROWS_SQL),
    (J.keyed_range_scan, J.KEY_RANGE_ROWS_SQL),
    (J.keyed_update, J.UPDATED_USERS_SQL),
    (J.keyed_upsert_columns, J.PARTIAL_UPSERT_SQL),
    (J.covering_index_lookup, J.POPULATION_2001_SQL),
    (J.query_by_example, J.EXAMPLE_QX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_jobs_match_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_jobs_match_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), odd_tables, sql)


def test_upsert_is_idempotent_and_keys_unique(spark, tables):
    once = J.keyed_upsert(spark, tables)
    ups = spark.read.parquet(f"{tables}/population_changes.parquet").where(K.normalized_op("op") == "UPSERT")
    twice = K.upsert(once, ups, J.POP_KEY, "seq")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.groupBy(*J.POP_KEY).count().where("count > 1").count() == 0


def test_population_fixture(spark):
    base = spark.createDataFrame([("NY", "New York", 8143197), ("CA", "Los Angeles", 3844829)],
                                 "state string, city string, population bigint")
    ups = spark.createDataFrame([("CA", "San Jose", 912332, 1), ("CA", "San Jose", 10000000, 2)],
                                "state string, city string, population bigint, seq long")
    out = {(r.state, r.city): r.population for r in K.upsert(base, ups, ["state", "city"], "seq").collect()}
    assert out[("CA", "San Jose")] == 10000000 and len(out) == 3
    ex = K.query_by_example(base, {"state": "NY", "city": "New York", "population": None}).collect()
    assert [r.population for r in ex] == [8143197]
    assert K.query_by_example(base, {"state": None}).count() == 2


def test_apply_changes_rejects(spark, tables):
    final, rejects = J.apply_population_changes(spark, tables)
    ops = {r.op for r in rejects.collect()}
    assert all(o is None or o.strip().upper() not in ("UPSERT", "DELETE") for o in ops)


def test_salted_write(spark, tables):
    df = J.salted_write(spark, tables)
    pop = spark.read.parquet(f"{tables}/city_population.parquet")
    assert df.drop("salt").exceptAll(pop).count() == 0 and pop.exceptAll(df.drop("salt")).count() == 0
    assert df.where("salt < 0 OR salt > 3").count() == 0
    assert df.groupBy("state", "city").agg(F.countDistinct("salt").alias("n")).where("n > 1").count() == 0


def test_range_scan_bounds(spark):
    df = spark.createDataFrame([("A", "x"), ("B", "a"), ("B", "z"), ("C", "a")], "s string, c string")
    got = lambda lo, hi: sorted(tuple(r) for r in K.range_scan(df, ["s", "c"], lo, hi).collect())
    assert got(["B", None], ["C", None]) == [("B", "a"), ("B", "z")]
    assert got(["B", "b"], None) == [("B", "z"), ("C", "a")]
    assert got(None, ["B", "z"]) == [("A", "x"), ("B", "a")]


def test_lookup_through_index(spark, tables, tmp_path):
    pop = spark.read.parquet(f"{tables}/city_population.parquet")
    path = K.build_covering_index(pop, ["population"], ["state", "city"], str(tmp_path / "idx"))
    value = pop.where("population IS NOT NULL").first().population
    got = sorted(tuple(r) for r in K.lookup_through_index(spark, path, {"population": value}, pop,
                                                          ["state", "city"]).collect())
    want = sorted(tuple(r) for r in pop.where(F.col("population") == value).collect())
    assert got == want and got
