"""Transforms over the message log, shared by batch and streaming jobs.

A message row follows Spark's Kafka source: key, value (bytes), topic,
partition, offset, timestamp. A redelivered message repeats its
(topic, partition, offset), so that triple identifies a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.functions.scalar import bytes_to_text, strict_integer, strip_space, variant_text, with_json_object

MESSAGE_ID = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies count once.

    This is dropDuplicates written as an aggregate. A plan that uses the result twice then
    computes what follows only once, since Spark doesn't see that two dropDuplicates are the same.
    """
    others = [F.first(c).alias(c) for c in messages.columns if c not in MESSAGE_ID]
    return messages.groupBy(*MESSAGE_ID).agg(F.lit(1).alias("_one"), *others).select(*messages.columns)


def of_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic (a pushed-down equality on the scan)."""
    return messages.where(F.col("topic") == F.lit(topic))


def topic_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Distinct messages of one topic with the value decoded as text in ``text``."""
    return distinct_messages(of_topic(messages, topic)).withColumn("text", F.col("value").cast("string"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, timestamp and key/value decoded as UTF-8 text."""
    return messages.select(
        "topic", "partition", "offset", "timestamp",
        bytes_to_text("key").alias("key_text"),
        bytes_to_text("value").alias("value_text"),
    )


#: Fields of a user event. Those of any type are texts only if the JSON value is one.
_EVENT = T.StructType([T.StructField("event_time", T.StringType()), *[
    T.StructField(c, T.VariantType()) for c in ("user_id", "device_id", "event_name", "prod_id")]])


def user_events(messages: DataFrame) -> DataFrame:
    """The events in messages with a text user_id, with all texts trimmed.

    Adds event_time (null unless it is an integer or a text that holds one), user_id, device_id, event_name and
    prod_id to timestamp, partition and offset. Messages that are no such JSON object are left out.
    """
    texts = ("user_id", "device_id", "event_name", "prod_id")
    event = with_json_object(F.col("value").cast("string"), _EVENT, lambda e: F.struct(
        strict_integer(e["event_time"]).alias("event_time"), *[strip_space(variant_text(e[c])).alias(c) for c in texts]))
    # As a generated column it is parsed once; filters on a plain one would each parse the text again.
    return messages.select("timestamp", "partition", "offset", F.explode(F.array(event)).alias("_e")).where("_e.user_id IS NOT NULL").select(
        "timestamp", "partition", "offset", "_e.*")
