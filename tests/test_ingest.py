"""Streams that keep running, and results that are compacted while they do."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cellar.functions import scalar
from cellar.streaming import ingest
from cellar.streaming.sinks import  run_side_by_side
from cellar.streaming.sources import message_stream

LOG = "topic string, value string, partition int, offset bigint"
#: Made-up messages, and whether their topic accepts them.
MESSAGES = [
    ("user_events", '{"user_id":"u","event_time":"5"}', True), ("user_events", '{"user_id":7,"event_time":5}', False),
    ("user_events", '{"user_id":"u","event_time":5.0}', False), ("user_events", '{"user_id":"u","event_time":5}] tail', False),
    ("asset_clicks", '{"asset":"a"}', True), ("asset_clicks", '["a"]', False), ("kv_json", '{"key":"k","value":null}', False),
    ("kv_json", '{"key":"k","value":""}', True), ("log_json", "{}", True), ("log_json", "{} {}", False), ("log_json", None, False),
    ("population", "a,b, 5\t,x", True), ("population_b", "a,b", False), ("population", "a,b,99999999999999999999", False),
    ("cell_lines", "\ta  b c", True), ("cell_lines", "a b ", False), ("shard_records", ",", True), ("shard_records", "a", False),
    ("word_lines", "", True), ("word_lines", None, False), ("surprise", "x", False), ("007", "x", False),
]


def land(spark, rows, folder):
    made = spark.createDataFrame(rows, LOG).select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic", "partition", "offset",
        F.timestamp_seconds("offset").alias("timestamp"))
    made.coalesce(1).write.mode("append").parquet(folder)


def test_ingest_runs_until_stopped_and_resumes(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    rows = [(topic, value, 0, i) for i, (topic, value, _) in enumerate(MESSAGES)]
    land(spark, rows[:8], landing)
    query = ingest.start(message_stream(spark, landing), root, every="1 second")
    query.processAllAvailable()
    assert query.isActive and ingest.topic_report(spark, root).agg(F.sum("messages")).first()[0] == 8
    land(spark, rows[6:15], landing)  # two of them once more
    query.processAllAvailable()
    query.stop()
    land(spark, rows[15:], landing)
    query = ingest.start(message_stream(spark, landing), root, every="1 second")
    query.processAllAvailable()
    query.stop()
    want = {}
    for topic, _, good in MESSAGES:
        n, a, r = want.get(topic, (0, 0, 0))
        want[topic] = (n + 1, a + good, r + (not good))
    assert {r.topic: tuple(r)[1:] for r in ingest.topic_report(spark, root).collect()} == want
    assert [bytes(r.value) for r in ingest.topic_table(spark, root, "kv_json").collect()] == [b'{"key":"k","value":""}']
    assert all(f"topic={t}" in os.listdir(f"{root}/tables/accepted=true") for t in ("population", "word_lines"))
    reasons = {r.offset: r.reason for r in ingest.rejects(spark, root).collect()}
    assert len(reasons) == sum(not good for *_, good in MESSAGES) and reasons[3] == "not a JSON object"


def test_one_failed_stream_stops_the_others(spark, tmp_path):
    land(spark, [("word_lines", "a", 0, 0)], str(tmp_path / "landing"))
    stream = lambda: message_stream(spark, str(tmp_path / "landing"))
    writers = {str(tmp_path / "good"): stream().writeStream.format("noop"),
               str(tmp_path / "bad"): stream().select(F.raise_error(F.lit("broken"))).writeStream.format("noop")}
    with pytest.raises(StreamingQueryException, match="broken"):
        run_side_by_side(writers)
    assert not spark.streams.active


@pytest.mark.parametrize("text", ['{"c1":"a"}] tail', '{"c1":"a"},{"c1":"b"}', '{"c1":"a"} {}', '{"c1":"a",}', "[{}]", "null", "", None,
                                  "{'c1':'a'}", '{"c1":"a"', '{"c1":"a"}', ' {"c1":{"x":[1]}} ', "{}", '{"c1":5}'])
def test_json_is_strict(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(
        scalar.json_fields("t", {"c1": "string"}).alias("f"), scalar.is_json_object("t").alias("o"), scalar.json_text("t", "c1").alias("s")).first()
    try:
        want = json.loads(text or "")
    except ValueError:
        want = None
    good = isinstance(want, dict)
    assert row.o == good == (row.f is not None)
    assert row.s == (want["c1"] if good and isinstance(want.get("c1"), str) else None)
