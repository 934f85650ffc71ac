"""Source and sink jobs: catalog tables, views, Parquet, partitions, JSON documents, hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.session import work_dir
from cellar.sources import catalog as C
from cellar.sources import files as FS
from cellar.sources import hashes as H
from cellar.sources.tables import read_table
from cellar.streaming.messages import topic_messages

POPULATION_SQL = "SELECT * FROM city_population"

STATE_TOTALS_SQL = """
SELECT state, count(*) AS cities, CAST(sum(population) AS BIGINT) AS total_population
FROM city_population GROUP BY state
"""

CELLS_SQL = "SELECT * FROM cells"

CHANGES_BY_OP_SQL = "SELECT seq, state, city, population, changed_at, op FROM population_changes"

KV_DOCUMENTS_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", decode(value) AS v FROM messages WHERE topic = 'kv_json')
SELECT json_extract_string(v, '$.key') AS key, json_extract_string(v, '$.value') AS value
FROM m WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT'
"""

POPULATION_HASHES_SQL = """
SELECT 'population:' || city AS key,
       map_from_entries(list_filter([{'k': 'state', 'v': state}, {'k': 'city', 'v': city},
                                     {'k': 'population', 'v': CAST(population AS VARCHAR)}],
                                    lambda e: e.v IS NOT NULL)) AS fields
FROM city_population
"""

HASHES_CITY_0_SQL = r"SELECT state, city, population FROM city_population WHERE city LIKE 'city\_0%' ESCAPE '\'"


def _namespace(spark: SparkSession, prefix: str) -> str:
    return C.fresh_namespace(spark, prefix, work_dir(spark, "warehouse"))


def external_table_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map city_population's Parquet folder as ext_population (replacing an older mapping) and query it."""
    ns = _namespace(spark, "ext")
    name = f"{ns}.ext_population"
    # An older mapping of the same name to other data must not leak into the new one.
    C.external_table(spark, name, "parquet", f"{tables_dir}/population_changes.parquet")
    C.external_table(spark, name, "parquet", f"{tables_dir}/city_population.parquet")
    return spark.sql(f"SELECT * FROM {name}")


def sql_over_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities and total population per state through the view population_view."""
    return C.sql_over_view(spark, read_table(spark, tables_dir, "city_population"), "population_view",
                           "SELECT state, count(*) AS cities, sum(population) AS total_population "
                           "FROM population_view GROUP BY state")


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cells written to a new Parquet folder and read back."""
    return FS.parquet_roundtrip(spark, read_table(spark, tables_dir, "cells"), work_dir(spark, "cells_copy"))


def partitioned_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """population_changes inserted into a table partitioned by op (one folder per op value)."""
    ns = _namespace(spark, "parts")
    table = f"{ns}.changes_by_op"
    spark.sql(f"CREATE TABLE {table} (seq BIGINT, state STRING, city STRING, population BIGINT, "
              f"changed_at TIMESTAMP, op STRING) USING parquet PARTITIONED BY (op)")
    changes = read_table(spark, tables_dir, "population_changes")
    FS.partitioned_insert(spark, changes.select("seq", "state", "city", "population", "changed_at", "op"), table)
    return spark.table(table)


def document_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kv_json message values parsed as documents and appended to a JSON collection."""
    msgs = topic_messages(read_table(spark, tables_dir, "messages"), "kv_json")
    docs, rejected = FS.parse_documents(msgs, "text", "key string, value string")
    target = work_dir(spark, "kv_documents")
    FS.document_append(docs, target)
    return FS.document_scan(spark, target, "key string, value string")


def hash_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """city_population stored as hashes population:<city>."""
    path = work_dir(spark, "hashes")
    H.write_hashes(H.to_hashes(read_table(spark, tables_dir, "city_population"), "population", "city"), path)
    return spark.read.parquet(path).select("key", "fields")


def hash_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashes of city_population read back by the glob population:city_0* as typed columns."""
    path = work_dir(spark, "hashes")
    H.write_hashes(H.to_hashes(read_table(spark, tables_dir, "city_population"), "population", "city"), path)
    return H.scan(spark.read.parquet(path), "population:city_0*",
                  "state string, city string, population bigint")


def table_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a namespace and tables from city_population, add a column, truncate and drop one,
    and report each remaining table's row count and columns."""
    ns = _namespace(spark, "life")
    pop = read_table(spark, tables_dir, "city_population")
    C.create_table(spark, f"{ns}.population", pop)
    C.add_columns(spark, f"{ns}.population", {"note": "STRING"})
    C.create_table(spark, f"{ns}.population_by_state", pop, partition_by=["state"])
    C.create_table(spark, f"{ns}.scratch", pop)
    C.truncate_table(spark, f"{ns}.scratch")
    C.create_table(spark, f"{ns}.dropped", pop)
    C.drop_table(spark, f"{ns}.dropped")
    counts = None
    for t in ("population", "population_by_state", "scratch"):
        c = spark.table(f"{ns}.{t}").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(t))
        counts = c if counts is None else counts.unionByName(c)
    columns = C.catalog_columns(spark, ns).groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "column_name", "data_type"))).alias("columns"))
    return counts.join(columns, "table_name").select("table_name", "rows", "columns")


def catalog_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of a new namespace holding user_stats, city_population and cells."""
    ns = _namespace(spark, "listing")
    for t in ("user_stats", "city_population", "cells"):
        C.external_table(spark, f"{ns}.{t}", "parquet", f"{tables_dir}/{t}.parquet")
    read_table(spark, tables_dir, "buckets").createOrReplaceTempView("not_a_table")
    return C.catalog_columns(spark, ns, "*")
