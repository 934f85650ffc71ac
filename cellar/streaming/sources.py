"""Streaming sources for the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.sources.tables import _fs_and_path


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder or glob as is; a single file as a glob matching only it."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def message_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """The message log as a stream of (key, value, topic, partition, offset, timestamp).

    ``fmt="kafka"`` subscribes to a broker with ``options`` (for example
    subscribe, startingOffsets=earliest, maxOffsetsPerTrigger); any file format
    reads a landing folder of message files, ``max_files_per_trigger`` capping
    each micro-batch.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select("key", "value", "topic", "partition", "offset",
                                    F.col("timestamp").cast("timestamp"))
    schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    stream = reader.load(stream_path(spark, path))
    return stream.withColumn("timestamp", F.col("timestamp").cast("timestamp"))
