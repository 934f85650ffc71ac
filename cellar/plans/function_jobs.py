"""Column-function jobs: fingerprints, field splitting, casts, keys, JSON and bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions import scalar as S
from cellar.sources.tables import read_table
from cellar.streaming.messages import topic_messages

TITLE_MD5_SQL = "SELECT id, md5(title_t) AS md5 FROM search_docs"

TITLE_MD5_UNPADDED_SQL = """
SELECT id, CASE WHEN title_t IS NULL THEN NULL
                ELSE coalesce(nullif(ltrim(md5(title_t), '0'), ''), '0') END AS md5
FROM search_docs
"""

_POPULATION_PIECES = """
WITH m AS (SELECT DISTINCT "partition", "offset", string_split(decode(value), ',') AS s
           FROM messages WHERE topic = 'population')
"""

POPULATION_FIELDS_SQL = _POPULATION_PIECES + """
SELECT "partition", "offset", s[1] AS state, s[2] AS city,
       CASE WHEN regexp_full_match(s[3], '-?[0-9]+') THEN TRY_CAST(s[3] AS BIGINT) END AS population
FROM m
"""

POPULATION_CLEANED_SQL = _POPULATION_PIECES + """,
c AS (SELECT "partition", "offset", s[3] AS raw,
             replace(regexp_replace(s[3], '^\\s+|\\s+$', '', 'g'), '"', '') AS t FROM m)
SELECT "partition", "offset", raw,
       CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS value
FROM c
"""

POPULATION_KEYS_SQL = "SELECT state, city, 'pop:' || state || ':' || city AS key FROM city_population"

USER_EVENT_FIELDS_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", decode(value) AS v FROM messages WHERE topic = 'user_events'),
j AS (SELECT "partition", "offset",
             CASE WHEN json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS o FROM m)
SELECT "partition", "offset",
       CASE WHEN regexp_full_match(json_extract_string(o, '$.event_time'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(o, '$.event_time') AS BIGINT) END AS event_time,
       json_extract_string(o, '$.user_id') AS user_id,
       json_extract_string(o, '$.device_id') AS device_id,
       json_extract_string(o, '$.event_name') AS event_name,
       json_extract_string(o, '$.prod_id') AS prod_id
FROM j
"""

POPULATION_PLUS_SQL = "SELECT state, city, population + 1000 AS population_plus FROM city_population"

STOCK_RANGE_MAP_SQL = """
SELECT id, CASE WHEN stock_i IS NULL THEN NULL WHEN stock_i BETWEEN 0 AND 15 THEN -1 ELSE 1 END AS mapped
FROM search_docs
"""


def md5_hex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: id and the 32-digit MD5 of its title."""
    docs = read_table(spark, tables_dir, "search_docs")
    return docs.select("id", S.md5_hex("title_t").alias("md5"))


def md5_unpadded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: id and the MD5 of its title printed without leading zeros."""
    docs = read_table(spark, tables_dir, "search_docs")
    return docs.select("id", S.md5_unpadded("title_t").alias("md5"))


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population messages split on commas into state, city and a strictly parsed population."""
    msgs = topic_messages(read_table(spark, tables_dir, "messages"), "population")
    return msgs.select("partition", "offset",
                       *S.split_fields("text", ",", [("state", "string"), ("city", "string"),
                                                     ("population", "bigint")]))


def clean_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The third field of population messages, raw and cleaned into a bigint."""
    msgs = topic_messages(read_table(spark, tables_dir, "messages"), "population")
    raw = F.get(F.split("text", ",", -1), 2)
    return msgs.select("partition", "offset", raw.alias("raw"), S.clean_cast(raw).alias("value"))


def compose_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the form pop:<state>:<city>."""
    pop = read_table(spark, tables_dir, "city_population")
    return pop.select("state", "city", S.compose_key(["state", "city"], ":", "pop:").alias("key"))


USER_EVENT_FIELDS = {"event_time": "bigint", "user_id": "string", "device_id": "string",
                     "event_name": "string", "prod_id": "string"}


def json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of user-event JSON messages; event_time accepted as a number or numeric string."""
    msgs = topic_messages(read_table(spark, tables_dir, "messages"), "user_events")
    ev = S.json_fields("text", USER_EVENT_FIELDS)
    return msgs.select("partition", "offset", *[ev.getField(f).alias(f) for f in USER_EVENT_FIELDS])


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bucket packed as a JSON object of name, region and owner (nulls left out)."""
    buckets = read_table(spark, tables_dir, "buckets")
    return buckets.select("name", S.json_encode(["name", "region", "owner"]).alias("json"))


def bytes_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells with the row key in hex and qualifier and value decoded as UTF-8."""
    cells = read_table(spark, tables_dir, "cells")
    return cells.select(S.bytes_to_hex("row_key").alias("row_key_hex"),
                        S.bytes_to_text("qualifier").alias("qualifier_text"),
                        S.bytes_to_text("value").alias("value_text"), "ts")


def add_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """population + 1000 over the whole population table."""
    pop = read_table(spark, tables_dir, "city_population")
    return pop.select("state", "city", S.add_constant("population", 1000).alias("population_plus"))


def range_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """stock_i mapped to -1 inside [0, 15] and 1 outside."""
    docs = read_table(spark, tables_dir, "search_docs")
    return docs.select("id", S.range_map("stock_i", 0, 15, -1, 1).cast("int").alias("mapped"))
