"""Relational databases over JDBC: parallel reads and batched appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, props: dict | None = None, fetch_size: int = 100,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table with the schema the database reports.

    With a numeric ``partition_column`` the read is split into
    ``num_partitions`` id ranges; the first and last ranges are open-ended, so
    rows outside the bounds are neither lost nor repeated. Filters on the frame
    are pushed to the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (props or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def jdbc_append(df: DataFrame, url: str, table: str, props: dict | None = None, batch_size: int = 1000) -> None:
    """Append rows in batches (one connection per partition); a retried task may insert its rows again."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size)
    for k, v in (props or {}).items():
        writer = writer.option(k, v)
    writer.save()
