import pytest
from pyspark.errors import AnalysisException

from cellar.plans import source_jobs as J
from cellar.sources import catalog as C
from cellar.sources import files as FS
from cellar.sources import hashes as H
from tests.oracle import assert_same


CASES = [
    (J.external_table_register, J.POPULATION_SQL),
    (J.sql_over_view, J.STATE_TOTALS_SQL),
    (J.parquet_roundtrip, J.CELLS_SQL),
    (J.partitioned_insert, J.CHANGES_BY_OP_SQL),
    (J.document_append, J.KV_DOCUMENTS_SQL),
    (J.hash_write, J.POPULATION_HASHES_SQL),
    (J.hash_scan, J.HASHES_CITY_0_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_jobs_match_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_jobs_match_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), odd_tables, sql)


def test_parquet_refuses_existing_folder(spark, tables, tmp_path):
    cells = spark.read.parquet(f"{tables}/cells.parquet")
    path = str(tmp_path / "c")
    first = FS.parquet_roundtrip(spark, cells, path)
    n = first.count()
    with pytest.raises(AnalysisException):
        FS.parquet_roundtrip(spark, cells, path)
    assert spark.read.parquet(path).count() == n


def test_catalog_columns(spark, tables):
    got = {(r.table_name, r.column_name): (r.ordinal, r.data_type) for r in J.catalog_columns(spark, tables).collect()}
    assert got[("user_stats", "id")] == (0, "bigint")
    assert got[("user_stats", "hand_up_count")] == (4, "int")
    assert got[("cells", "row_key")] == (0, "binary")
    assert got[("city_population", "population")] == (2, "bigint")
    assert got[("user_stats", "create_time")] == (7, "timestamp")
    assert {t for t, _ in got} == {"user_stats", "city_population", "cells"}
    assert len(got) == 9 + 3 + 5


def test_table_lifecycle(spark, tables):
    rows = {r.table_name: r for r in J.table_lifecycle(spark, tables).collect()}
    n = spark.read.parquet(f"{tables}/city_population.parquet").count()
    assert set(rows) == {"population", "population_by_state", "scratch"}
    assert rows["population"].rows == n and rows["population_by_state"].rows == n and rows["scratch"].rows == 0
    assert [c.column_name for c in rows["population"].columns] == ["state", "city", "population", "note"]


def test_partition_overwrite_odd_cases(spark, tmp_path):
    ns = C.fresh_namespace(spark, "odd", str(tmp_path))
    t = f"{ns}.t"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "v int, pt string")
    C.create_table(spark, t, df, partition_by=["pt"])
    empty = spark.createDataFrame([], "v int")
    out = sorted(tuple(r) for r in C.partition_overwrite(spark, empty, t, {"pt": "a"}).collect())
    assert out == [(2, "b")]
    with pytest.raises(ValueError):
        C.partition_overwrite(spark, empty, t, {"pt": "zz"}, create=False)
    out = sorted(tuple(r) for r in C.partition_overwrite(spark, spark.createDataFrame([(9,)], "v int"), t,
                                                         {"pt": "c"}).collect())
    assert out == [(2, "b"), (9, "c")]


def test_hash_scan_odd_fields(spark):
    # Made-up hashes: a non-numeric integer field and a key outside the pattern.
    hashes = spark.createDataFrame([("t:1", {"a": "1", "b": "x"}, None), ("t:2", {"a": "z"}, None),
                                    ("u:1", {"a": "5"}, None)], H.HASH_SCHEMA)
    got = sorted((tuple(r) for r in H.scan(hashes, "t:*", "a bigint, b string").collect()), key=repr)
    assert got == [(1, "x"), (None, None)]


def test_insert_values_and_exists(spark, tmp_path):
    ns = C.fresh_namespace(spark, "vals", str(tmp_path))
    name = f"{ns}.store_sales"
    assert not C.table_exists(spark, name)
    out = C.table_insert_values(spark, name, "item string, qty int, price decimal(7,2)",
                                [("a", 1, __import__("decimal").Decimal("2.50")), ("b", None, None)])
    assert C.table_exists(spark, name)
    assert sorted(tuple(r) for r in out.collect() if r.qty) == [("a", 1, __import__("decimal").Decimal("2.50"))]
    assert out.count() == 2


def test_hash_scan_infers_string_columns(spark):
    hashes = spark.createDataFrame([("t:1", {"a": "1", "b": "x"}, None), ("t:2", {"c": "z"}, None),
                                    ("u:1", {"d": "5"}, None)], H.HASH_SCHEMA)
    out = H.scan(hashes, "t:*")
    assert out.columns == ["a", "b", "c"]
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted([("1", "x", None), (None, None, "z")], key=repr)


def test_external_mapping_never_replaces_a_managed_table(spark, tables, tmp_path):
    ns = C.fresh_namespace(spark, "guard", str(tmp_path))
    managed = f"{ns}.kept"
    C.create_table(spark, managed, spark.createDataFrame([(1,)], "x int"))
    with pytest.raises(ValueError):
        C.external_table(spark, managed, "parquet", f"{tables}/city_population.parquet")
    assert spark.table(managed).count() == 1
    ext = f"{ns}.ext"
    C.external_table(spark, ext, "parquet", f"{tables}/population_changes.parquet")
    again = C.external_table(spark, ext, "parquet", f"{tables}/city_population.parquet")
    assert again.count() == spark.read.parquet(f"{tables}/city_population.parquet").count()
    assert spark.read.parquet(f"{tables}/population_changes.parquet").count() > 0


def test_drops_only_what_was_made_here(spark, tmp_path):
    ns = C.fresh_namespace(spark, "drops", str(tmp_path))
    mine = f"{ns}.mine"
    C.create_table(spark, mine, spark.createDataFrame([(1,)], "x int"))
    spark.sql(f"CREATE TABLE {ns}.other (x INT) USING parquet")
    with pytest.raises(ValueError):
        C.drop_table(spark, f"{ns}.other")
    C.drop_table(spark, mine)
    assert not C.table_exists(spark, mine) and C.table_exists(spark, f"{ns}.other")
    with pytest.raises(ValueError):
        C.drop_namespace(spark, "default")
