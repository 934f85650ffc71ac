"""One stream that keeps the message log in a table for each topic.

Every message is judged by the form that its topic requires. Accepted ones go to
the topic's own table, the others to a table of rejects with the reason. All tables of a micro-batch are
written by one job, in folders of that batch, so a batch that is repeated after
a failure replaces its own rows. Redelivered messages are stored as they come and left out on reading: the stream keeps no
memory of message ids, and runs for as long as it likes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cellar.functions.scalar import fields_on_whitespace, strict_integer, strip_space, variant_text, with_json_object
from cellar.sources.tables import path_exists
from cellar.streaming.messages import distinct_messages
from cellar.streaming.sinks import run_until_stopped

STORED = ("key binary, value binary, partition int, offset bigint, timestamp timestamp, reason string, "
          "accepted boolean, topic string, batch_id bigint")
_JSON = T.StructType([T.StructField("event_time", T.StringType()), *[
    T.StructField(c, T.VariantType()) for c in ("user_id", "asset", "key", "value")]])


def rejection(topic: str = "topic", value: str = "value") -> Column:
    """Why a message is malformed for its topic, or null if it isn't."""
    text, name = F.col(value).cast("string"), F.col(topic)
    fields = F.split(text, ",", -1)
    has_text = lambda o, field: variant_text(o[field]).isNotNull()
    # True if the object has the fields of its topic; null if there is no object.
    complete = with_json_object(text, _JSON, lambda o: (
        F.when(name == "user_events", has_text(o, "user_id") & strict_integer(o["event_time"]).isNotNull())
        .when(name == "asset_clicks", has_text(o, "asset"))
        .when(name == "kv_json", has_text(o, "key") & has_text(o, "value")).otherwise(True)))
    wrong = lambda ok, reason: F.when(~F.coalesce(ok, F.lit(False)), reason)
    return (F.when(F.col(value).isNull(), "no value")
            .when(name.isin("user_events", "asset_clicks", "kv_json", "log_json"), F.coalesce(
                F.when(complete.isNull(), "not a JSON object"), wrong(complete, "a field is missing or of the wrong type")))
            .when(name.isin("population", "population_b"), wrong(
                (F.size(fields) >= 3) & strict_integer(strip_space(F.get(fields, 2))).isNotNull(), "not state,city,integer"))
            .when(name == "cell_lines", wrong(F.size(fields_on_whitespace(text)) >= 3, "fewer than three fields"))
            .when(name == "shard_records", wrong(F.size(fields) >= 2, "fewer than two fields"))
            .when(name == "word_lines", F.lit(None))
            .otherwise("unknown topic"))


def start(stream: DataFrame, root: str, every: str = "10 seconds") -> StreamingQuery:
    """Keep storing the messages of ``stream`` under ``root`` until the returned query is stopped.

    Started again with the same ``root``, it goes on after the last complete batch.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        judged = batch.withColumn("reason", rejection()).withColumn("accepted", F.col("reason").isNull())
        (judged.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "accepted", "topic")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("accepted", "topic", "batch_id").parquet(f"{root}/tables"))

    return run_until_stopped(stream.writeStream.foreachBatch(store), f"{root}/checkpoint", every)


def _stored(spark: SparkSession, root: str) -> DataFrame:
    folder = f"{root}/tables"
    return spark.read.schema(STORED).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], STORED)


def topic_table(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """The accepted messages of a topic, once each. Only its own folder is read."""
    rows = _stored(spark, root).where(F.col("accepted") & (F.col("topic") == topic))
    return distinct_messages(rows).drop("reason", "accepted", "batch_id")


def rejects(spark: SparkSession, root: str) -> DataFrame:
    """All malformed messages, once each, with the ``reason``."""
    return distinct_messages(_stored(spark, root).where(~F.col("accepted"))).drop("accepted", "batch_id")


def topic_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic the number of messages, accepted and rejected ones. Redelivered messages count once."""
    once = distinct_messages(_stored(spark, root).select("topic", "partition", "offset", "accepted"))
    return once.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), F.count_if("accepted").alias("accepted"),
                                     F.count_if(~F.col("accepted")).alias("rejected"))
