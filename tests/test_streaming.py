import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellar.plans import stream_jobs as J
from tests.oracle import assert_same


CASES = [
    (J.stream_messages_decode, J.DECODED_MESSAGES_SQL),
    (J.stream_json_logs, J.JSON_LOGS_SQL),
    (J.stream_shard_records, J.SHARD_RECORDS_SQL),
    (J.stream_word_count_running, J.RUNNING_WORD_COUNTS_SQL),
    (J.stream_sliding_count, J.SLIDING_COUNTS_SQL),
    (J.stream_window_join, J.WINDOW_JOIN_SQL),
    (J.stream_json_to_cells, J.CURRENT_JSON_CELLS_SQL),
    (J.stream_population_upsert, J.POPULATION_AFTER_STREAM_SQL),
    (J.stream_event_upsert, J.UPSERTED_EVENTS_SQL),
    (J.stream_words_to_parquet, J.WORD_ROWS_SQL),
    (J.stream_rows_to_table, J.POPULATION_ROWS_SQL),
    (J.stream_offset_audit, J.OFFSET_RANGES_SQL),
    (J.stream_word_count_batch, J.WINDOWED_WORD_COUNTS_SQL),
    (J.stream_text_to_cells, J.TEXT_CELLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_stream_jobs_match_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_stream_jobs_match_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), odd_tables, sql)


def _distinct_texts(spark, tables, topic):
    m = spark.read.parquet(f"{tables}/messages.parquet").where(F.col("topic") == topic) \
        .dropDuplicates(["topic", "partition", "offset"])
    return m.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("t")).collect()


def java_split(s, sep=" "):
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_word_count_batch_brute_force(spark, tables):
    want = Counter()
    for r in _distinct_texts(spark, tables, "word_lines"):
        if r.t is None:
            continue
        start = int(r.timestamp.timestamp()) // 10 * 10
        for w in java_split(r.t):
            want[(start, w)] += 1
    got = {(int(r.window_start.timestamp()), r.word): r["count"]
           for r in J.stream_word_count_batch(spark, tables).collect()}
    assert got == dict(want)


def test_text_to_cells_brute_force(spark, tables):
    want = {}
    for r in _distinct_texts(spark, tables, "cell_lines"):
        f = (r.t or "").split()
        if len(f) < 3:
            continue
        delta = r.timestamp - __import__("datetime").datetime(1970, 1, 1)
        ts = (delta.days * 86400 + delta.seconds) * 1000 + delta.microseconds // 1000
        for q, v in (("col1", f[1]), ("col2", f[2])):
            k = (f[0].encode(), q.encode(), ts)
            if k not in want or (r.partition, r.offset) > want[k][0]:
                want[k] = ((r.partition, r.offset), v.encode())
    got = {(bytes(r.row_key), bytes(r.qualifier), r.ts): bytes(r.value)
           for r in J.stream_text_to_cells(spark, tables).collect()}
    assert got == {k: v for k, (_, v) in want.items()}


def test_click_counts_brute_force(spark, tables):
    import json

    want = Counter()
    for r in _distinct_texts(spark, tables, "asset_clicks"):
        try:
            o = json.loads(r.t)
        except (TypeError, ValueError):
            continue
        if isinstance(o, dict) and o.get("asset") is not None:
            want[str(o["asset"])] += 1
    got = {r.asset: r["count"] for r in J.stream_click_counts(spark, tables).collect()}
    assert got == dict(want)
    assert all(r.key == "click:" + r.asset and r.expires_at is not None
               for r in J.stream_click_counts(spark, tables).collect())


def test_rekey_relay(spark, tables):
    out = J.stream_rekey_relay(spark, tables).collect()
    src = _distinct_texts(spark, tables, "user_events")
    assert len(out) == len(src)
    assert all(re.fullmatch(r"key:[0-9]+", r.key) for r in out)
    assert Counter(bytes(r.value) if r.value is not None else None for r in out) == \
        Counter(r.t.encode() if r.t is not None else None for r in src)


def test_batch_sql(spark, tables):
    out = J.stream_batch_sql(spark, tables)
    assert set(out.columns) >= {"state", "messages", "total_population", "batch_id"}
    assert out.agg(F.sum("messages")).collect()[0][0] > 0
