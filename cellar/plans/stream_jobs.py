"""Streaming jobs over the message log, read as a file stream of ``messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.session import work_dir
from cellar.sources import catalog as C
from cellar.sources.tables import read_table
from cellar.streaming import jobs as S
from cellar.streaming.sources import message_stream

_DISTINCT = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages)
"""

_TEXT = _DISTINCT + """, t AS (SELECT *, decode(value) AS text FROM m WHERE topic = '{topic}')
"""

_VALID_POP = """
SELECT *, string_split(text, ',') AS s FROM t
WHERE len(string_split(text, ',')) >= 3
  AND regexp_full_match(regexp_replace(string_split(text, ',')[3], '^\\s+|\\s+$', '', 'g'), '-?[0-9]+')
"""

DECODED_MESSAGES_SQL = _DISTINCT + """
SELECT topic, "partition", "offset", "timestamp", decode(key) AS key_text, decode(value) AS value_text FROM m
"""

SHARD_RECORDS_SQL = _TEXT.format(topic="shard_records") + """
SELECT "partition" AS shard, "offset",
       CASE WHEN len(string_split(text, ',')) >= 2
            THEN string_split(text, ',')[1] || ',' || string_split(text, ',')[2] END AS record
FROM t
"""

SLIDING_COUNTS_SQL = _TEXT.format(topic="population") + """,
s AS (SELECT epoch("timestamp") AS e FROM t),
w AS (SELECT CAST(floor(e / 10) * 10 - k * 10 AS BIGINT) AS ws FROM s, range(0, 6) r(k))
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end, count(*) AS count
FROM w GROUP BY ws
"""

WINDOW_JOIN_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages),
v AS (SELECT topic, "partition", "offset", string_split(decode(value), ',') AS s,
             CAST(floor(epoch("timestamp") / 10) * 10 AS BIGINT) AS t
      FROM m WHERE topic IN ('population', 'population_b') AND value IS NOT NULL),
ok AS (SELECT *, TRY_CAST(regexp_replace(s[3], '^\\s+|\\s+$', '', 'g') AS BIGINT) AS pop FROM v
       WHERE len(s) >= 3 AND regexp_full_match(regexp_replace(s[3], '^\\s+|\\s+$', '', 'g'), '-?[0-9]+'))
SELECT l.s[1] AS state, l."partition" AS left_partition, l."offset" AS left_offset, l.s[2] AS left_city,
       l.pop AS left_population, r."partition" AS right_partition, r."offset" AS right_offset,
       r.s[2] AS right_city, r.pop AS right_population
FROM ok l JOIN ok r ON l.s[1] = r.s[1] AND l.t BETWEEN r.t - 50 AND r.t
WHERE l.topic = 'population' AND r.topic = 'population_b'
"""

POPULATION_AFTER_STREAM_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages WHERE topic = 'population'),
v AS (SELECT "timestamp", "partition", "offset", string_split(decode(value), ',') AS s FROM m WHERE value IS NOT NULL),
ok AS (SELECT s[1] AS state, s[2] AS city, TRY_CAST(regexp_replace(s[3], '^\\s+|\\s+$', '', 'g') AS BIGINT) AS population,
              "timestamp", "partition", "offset" FROM v
       WHERE len(s) >= 3 AND regexp_full_match(regexp_replace(s[3], '^\\s+|\\s+$', '', 'g'), '-?[0-9]+')),
w AS (SELECT state, city, population FROM ok
      QUALIFY row_number() OVER (PARTITION BY state, city ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)
SELECT * FROM w
UNION ALL
SELECT * FROM city_population c WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.state = c.state AND w.city = c.city)
"""

POPULATION_ROWS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages WHERE topic = 'population'),
v AS (SELECT string_split(decode(value), ',') AS s FROM m WHERE value IS NOT NULL)
SELECT s[1] AS state, s[2] AS city, TRY_CAST(regexp_replace(s[3], '^\\s+|\\s+$', '', 'g') AS BIGINT) AS population
FROM v WHERE len(s) >= 3 AND regexp_full_match(regexp_replace(s[3], '^\\s+|\\s+$', '', 'g'), '-?[0-9]+')
"""

OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS count
FROM messages GROUP BY topic, "partition"
"""


def _stream(spark: SparkSession, tables_dir: str):
    return message_stream(spark, f"{tables_dir}/messages.parquet")


def stream_messages_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message once, keys and values as text, through a checkpointed stream."""
    return S.messages_decode(spark, _stream(spark, tables_dir), work_dir(spark, "decode_stream"))


def stream_json_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """c1 and c2 of log_json records; other values routed to rejects."""
    return S.json_logs(spark, _stream(spark, tables_dir), work_dir(spark, "json_logs"))


def stream_shard_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all shards as 'field1,field2'."""
    return S.shard_records(spark, _stream(spark, tables_dir), work_dir(spark, "shard_records"))


STATE_BATCH_TOTALS = ("SELECT state, count(*) AS messages, sum(population) AS total_population "
                      "FROM population_batch GROUP BY state")


def stream_batch_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch SQL over parsed population messages: messages and population per state."""
    return S.batch_sql(spark, _stream(spark, tables_dir), work_dir(spark, "batch_sql"), STATE_BATCH_TOTALS)


def stream_word_count_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 10-second window of message time."""
    return S.word_count_batch(spark, _stream(spark, tables_dir), work_dir(spark, "word_windows"))


def stream_word_count_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word totals over the whole stream."""
    return S.word_count_running(spark, _stream(spark, tables_dir), work_dir(spark, "word_totals"))


def stream_sliding_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population messages per one-minute window sliding every 10 seconds."""
    return S.sliding_count(spark, _stream(spark, tables_dir), work_dir(spark, "sliding"))


def stream_window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """population_b records joined to population records of the same state from the last six 10-second steps."""
    return S.window_join(spark, _stream(spark, tables_dir), _stream(spark, tables_dir), work_dir(spark, "window_join"))


def stream_text_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cell_lines as cells cf1:col1 and cf1:col2."""
    return S.text_to_cells(spark, _stream(spark, tables_dir), work_dir(spark, "text_cells"))


def stream_json_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kv_json records as the current cf1:col1 cell per row key."""
    return S.json_to_cells(spark, _stream(spark, tables_dir), work_dir(spark, "json_cells"))


def stream_population_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """city_population after upserting the population stream."""
    return S.population_upsert(spark, read_table(spark, tables_dir, "city_population"), _stream(spark, tables_dir),
                               work_dir(spark, "population_stream"))


def stream_event_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User events upserted by (event_time, user_id)."""
    return S.event_upsert(spark, _stream(spark, tables_dir), work_dir(spark, "event_upsert"))


def stream_words_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word rows appended to a Parquet folder by the file sink, read back."""
    return S.words_to_parquet(spark, _stream(spark, tables_dir), work_dir(spark, "words_parquet"))


def stream_rekey_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_events values relayed under keys key:<n>."""
    return S.rekey_relay(spark, _stream(spark, tables_dir), work_dir(spark, "relay"))


def stream_rows_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid population messages inserted into a SQL table, read back."""
    root = work_dir(spark, "rows_to_table")
    ns = C.fresh_namespace(spark, "stream_rows", f"{root}/warehouse")
    table = f"{ns}.population_rows"
    spark.sql(f"CREATE TABLE {table} (state STRING, city STRING, population BIGINT) USING parquet")
    return S.rows_to_table(spark, _stream(spark, tables_dir), root, table)


def stream_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running click counts per asset in hashes click:<asset>."""
    return S.click_counts(spark, _stream(spark, tables_dir), work_dir(spark, "clicks"))


def stream_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset ranges and counts per (topic, partition), summed over micro-batches."""
    return S.offset_audit(spark, _stream(spark, tables_dir), work_dir(spark, "offset_audit"))


JSON_LOGS_SQL = _TEXT.format(topic="log_json") + """
SELECT "partition", "offset", json_extract_string(text, '$.c1') AS c1, json_extract_string(text, '$.c2') AS c2
FROM t WHERE json_valid(text) AND json_type(text::JSON) = 'OBJECT'
"""

RUNNING_WORD_COUNTS_SQL = _TEXT.format(topic="word_lines") + """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(text, ' ')) AS word FROM t WHERE text IS NOT NULL)
GROUP BY word
"""

WORD_ROWS_SQL = _TEXT.format(topic="word_lines") + """
SELECT unnest(string_split(text, ' ')) AS name, '1' AS counts, [1, 2, 3] AS intarray FROM t WHERE text IS NOT NULL
"""

CURRENT_JSON_CELLS_SQL = _TEXT.format(topic="kv_json") + """,
j AS (SELECT *, json_extract_string(text, '$.key') AS k, json_extract_string(text, '$.value') AS v FROM t
      WHERE json_valid(text) AND json_type(text::JSON) = 'OBJECT')
SELECT encode(k) AS row_key, epoch_us("timestamp") // 1000 AS ts, encode(v) AS value FROM j
WHERE k IS NOT NULL AND v IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY k ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

UPSERTED_EVENTS_SQL = _TEXT.format(topic="user_events") + """,
j AS (SELECT *, CASE WHEN json_valid(text) AND json_type(text::JSON) = 'OBJECT' THEN text::JSON END AS o FROM t),
e AS (SELECT "timestamp", "partition", "offset",
             CASE WHEN regexp_full_match(json_extract_string(o, '$.event_time'), '-?[0-9]+')
                  THEN TRY_CAST(json_extract_string(o, '$.event_time') AS BIGINT) END AS event_time,
             regexp_replace(json_extract_string(o, '$.user_id'), '^\\s+|\\s+$', '', 'g') AS user_id,
             regexp_replace(json_extract_string(o, '$.device_id'), '^\\s+|\\s+$', '', 'g') AS device_id,
             regexp_replace(json_extract_string(o, '$.event_name'), '^\\s+|\\s+$', '', 'g') AS event_name,
             regexp_replace(json_extract_string(o, '$.prod_id'), '^\\s+|\\s+$', '', 'g') AS prod_id
      FROM j)
SELECT event_time, user_id, device_id, event_name, prod_id FROM e
WHERE event_time IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_time, user_id
                           ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""


def stream_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-arrival audit per (topic, partition) kept by a stream over the message log."""
    return S.late_arrivals(spark, _stream(spark, tables_dir), work_dir(spark, "late_arrivals"))


WINDOWED_WORD_COUNTS_SQL = _TEXT.format(topic="word_lines") + """,
p AS (SELECT "partition", "offset", "timestamp", text, unnest(string_split(text, ' ')) AS piece,
             unnest(range(len(string_split(text, ' ')))) AS pos FROM t WHERE text IS NOT NULL),
l AS (SELECT "partition", "offset", max(pos) FILTER (WHERE piece <> '') AS last FROM p GROUP BY "partition", "offset"),
w AS (SELECT p.* FROM p JOIN l ON l."partition" = p."partition" AND l."offset" = p."offset"
      WHERE p.pos <= l.last OR (p.text = '' AND p.pos = 0))
SELECT to_timestamp(floor(epoch("timestamp") / 10) * 10) AS window_start,
       to_timestamp(floor(epoch("timestamp") / 10) * 10 + 10) AS window_end, piece AS word, count(*) AS count
FROM w GROUP BY 1, 2, 3
"""


TEXT_CELLS_SQL = _TEXT.format(topic="cell_lines") + """,
f AS (SELECT "partition", "offset", epoch_us("timestamp") // 1000 AS ts,
             list_filter(regexp_split_to_array(text, '\\s+'), lambda x: x <> '') AS f
      FROM t WHERE text IS NOT NULL),
c AS (SELECT f[1] AS rk, 'col1' AS q, f[2] AS v, ts, "partition", "offset" FROM f WHERE len(f) >= 3
      UNION ALL
      SELECT f[1], 'col2', f[3], ts, "partition", "offset" FROM f WHERE len(f) >= 3)
SELECT encode(rk) AS row_key, 'cf1' AS family, encode(q) AS qualifier, ts, encode(v) AS value FROM c
QUALIFY row_number() OVER (PARTITION BY rk, q, ts ORDER BY "partition" DESC, "offset" DESC) = 1
"""
