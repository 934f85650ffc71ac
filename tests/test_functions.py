import json

import pytest

from cellar.functions import scalar as S
from cellar.plans import function_jobs as J
from tests.oracle import assert_same


CASES = [
    (J.md5_hex, J.TITLE_MD5_SQL),
    (J.md5_unpadded, J.TITLE_MD5_UNPADDED_SQL),
    (J.split_fields, J.POPULATION_FIELDS_SQL),
    (J.clean_cast, J.POPULATION_CLEANED_SQL),
    (J.compose_key, J.POPULATION_KEYS_SQL),
    (J.json_fields, J.USER_EVENT_FIELDS_SQL),
    (J.add_constant, J.POPULATION_PLUS_SQL),
    (J.range_map, J.STOCK_RANGE_MAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_jobs_match_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_jobs_match_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), odd_tables, sql)


def test_md5_examples(spark):
    df = spark.createDataFrame([("a",), (None,)], "t string")
    got = df.select(S.md5_hex("t").alias("h"), S.md5_unpadded("t").alias("u")).collect()
    assert got[0].h == "0cc175b9c0f1b6a831c399e269772661"
    assert got[0].u == "cc175b9c0f1b6a831c399e269772661"
    assert got[1].h is None and got[1].u is None


def test_clean_cast_odd_text(spark):
    # Made-up field texts: padded, quoted, non-numeric and empty.
    df = spark.createDataFrame([(" 12",), ("12x",), ('"7"',), ("\t-3 ",), (None,), ("",)], "t string")
    assert [r[0] for r in df.select(S.clean_cast("t")).collect()] == [12, None, 7, -3, None, None]


def test_json_fields_odd_text(spark):
    # Made-up payloads: string-typed number, truncated JSON, an array, padded text.
    rows = [('{"event_time":"15","user_id":" u "}',), ('{"event_time":1',), ("[1,2]",), ('{"event_time":2.5}',)]
    df = spark.createDataFrame(rows, "t string")
    ev = S.json_fields("t", {"event_time": "bigint", "user_id": "string"})
    got = [tuple(r) for r in df.select(ev.getField("event_time"), ev.getField("user_id")).collect()]
    assert got == [(15, " u "), (None, None), (None, None), (None, None)]


def test_json_encode_round_trip(spark, tables):
    df = J.json_encode(spark, tables)
    buckets = {r.name: r for r in spark.read.parquet(f"{tables}/buckets.parquet").collect()}
    for r in df.collect():
        want = {k: getattr(buckets[r.name], k) for k in ("name", "region", "owner")
                if getattr(buckets[r.name], k) is not None}
        assert json.loads(r.json) == want


def test_bytes_columns_decode_like_python(spark, tables):
    got = J.bytes_columns(spark, tables).collect()
    cells = spark.read.parquet(f"{tables}/cells.parquet").collect()
    want = sorted((c.row_key.hex(), bytes(c.qualifier).decode("utf-8", "replace"),
                   bytes(c.value).decode("utf-8", "replace"), c.ts) for c in cells)
    assert sorted(tuple(r) for r in got) == want


def test_bytes_to_text_replaces_bad_bytes(spark):
    # Made-up bytes with a deliberately invalid UTF-8 sequence.
    df = spark.createDataFrame([(bytearray(b"ok\xff\x00"),), (bytearray(b""),)], "b binary")
    assert [r[0] for r in df.select(S.bytes_to_text("b")).collect()] == ["ok�\x00", ""]
