"""Keyed-table jobs over city_population (key state, city), its change log, and user_stats (key id)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import keyed as K
from cellar.session import work_dir
from cellar.sources.tables import read_table

POP_KEY = ["state", "city"]

LAST_UPSERT_PER_KEY_SQL = """
WITH w AS (SELECT state, city, population FROM population_changes WHERE upper(trim(op)) = 'UPSERT'
           QUALIFY row_number() OVER (PARTITION BY state, city ORDER BY seq DESC) = 1)
SELECT * FROM w
UNION ALL
SELECT * FROM city_population c WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.state = c.state AND w.city = c.city)
"""

CHANGES_APPLIED_SQL = """
WITH v AS (SELECT *, upper(trim(op)) AS o FROM population_changes WHERE upper(trim(op)) IN ('UPSERT', 'DELETE')),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY state, city ORDER BY seq DESC) = 1)
SELECT state, city, population FROM l WHERE o = 'UPSERT'
UNION ALL
SELECT * FROM city_population c WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.state = c.state AND l.city = c.city)
"""

ROWS_AFTER_DELETE_SQL = """
SELECT * FROM city_population c
WHERE NOT EXISTS (SELECT 1 FROM population_changes p
                  WHERE upper(trim(p.op)) = 'DELETE' AND p.state = c.state AND p.city = c.city)
"""

REQUESTED_ROWS_SQL = """
SELECT * FROM city_population c
WHERE EXISTS (SELECT 1 FROM population_changes p WHERE p.state = c.state AND p.city = c.city)
"""

KEY_RANGE_ROWS_SQL = """
SELECT * FROM city_population
WHERE state >= 'JM' AND (state < 'QX' OR (state = 'QX' AND city < 'city_000000500'))
"""

UPDATED_USERS_SQL = """
SELECT id, cc_id, user_id,
       CASE WHEN user_id = 'user000000007' THEN 0 ELSE join_hand_up_count END AS join_hand_up_count,
       CASE WHEN user_id = 'user000000007' THEN hand_up_count + 1 ELSE hand_up_count END AS hand_up_count,
       join_vies_answer_count, vies_answer_count, create_time,
       CASE WHEN user_id = 'user000000007' THEN TIMESTAMPTZ '2026-03-14 00:00:00+00'
            ELSE last_update_time END AS last_update_time
FROM user_stats
"""

PARTIAL_UPSERT_SQL = """
WITH b AS (SELECT id, hand_up_count FROM stat_archive
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_update_time DESC NULLS LAST,
                                                       hand_up_count DESC NULLS LAST) = 1)
SELECT coalesce(u.id, b.id) AS id, u.cc_id, u.user_id, u.join_hand_up_count,
       CASE WHEN b.id IS NOT NULL THEN b.hand_up_count ELSE u.hand_up_count END AS hand_up_count,
       u.join_vies_answer_count, u.vies_answer_count, u.create_time, u.last_update_time
FROM user_stats u FULL OUTER JOIN b ON u.id = b.id
"""

POPULATION_2001_SQL = "SELECT population, state, city FROM city_population WHERE population = 2001"

EXAMPLE_QX_SQL = "SELECT * FROM city_population WHERE state = 'QX'"


def _pop(spark, tables_dir):
    return read_table(spark, tables_dir, "city_population")


def _changes(spark, tables_dir):
    return read_table(spark, tables_dir, "population_changes")


def keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """city_population after the UPSERT changes; the highest seq per key wins."""
    ch = _changes(spark, tables_dir)
    ups = ch.where(K.normalized_op("op") == "UPSERT")
    return K.upsert(_pop(spark, tables_dir), ups, POP_KEY, "seq")


def keyed_upsert_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_stats with hand_up_count replaced from stat_archive's latest row per id."""
    batch = read_table(spark, tables_dir, "stat_archive").select("id", "hand_up_count", "last_update_time")
    return K.upsert_columns(read_table(spark, tables_dir, "user_stats"), batch, "id",
                            ["last_update_time", "hand_up_count"], ["hand_up_count"])


def keyed_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UPDATE user_stats SET join_hand_up_count = 0, hand_up_count + 1, last_update_time WHERE user_id = hot user."""
    users = read_table(spark, tables_dir, "user_stats")
    return K.update(users, F.col("user_id") == "user000000007", {
        "join_hand_up_count": F.lit(0),
        "hand_up_count": F.col("hand_up_count") + 1,
        "last_update_time": F.lit(dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)),
    })


def keyed_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """city_population without the keys of DELETE changes."""
    dels = _changes(spark, tables_dir).where(K.normalized_op("op") == "DELETE")
    return K.delete(_pop(spark, tables_dir), dels, POP_KEY)


def keyed_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """city_population rows for the keys named in the change log."""
    return K.lookup(_pop(spark, tables_dir), _changes(spark, tables_dir), POP_KEY)


def apply_population_changes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return K.apply_changes(_pop(spark, tables_dir), _changes(spark, tables_dir), POP_KEY, "seq")


def keyed_apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final city_population after the ordered upserts and deletes; rejected ops are written aside."""
    final, rejects = apply_population_changes(spark, tables_dir)
    rejects.select("seq", "op", "state", "city").write.parquet(work_dir(spark, "population_rejects"))
    return final


def keyed_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys from (JM, minimum) inclusive to (QX, city_000000500) exclusive."""
    return K.range_scan(_pop(spark, tables_dir), POP_KEY, ["JM", None], ["QX", "city_000000500"])


def covering_index_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a covering index on population and look up population = 2001 from it."""
    path = K.build_covering_index(_pop(spark, tables_dir), ["population"], ["state", "city"],
                                  work_dir(spark, "population_index"))
    return K.lookup_covering_index(spark, path, {"population": 2001})


def salted_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """city_population written in 4 salt buckets of its key, read back with the salt."""
    path = K.salted_write(_pop(spark, tables_dir), POP_KEY, 4, work_dir(spark, "population_salted"))
    return spark.read.schema("state string, city string, population bigint, salt int").parquet(path)


def query_by_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows matching the example (state QX, city and population unset)."""
    return K.query_by_example(_pop(spark, tables_dir), {"state": "QX", "city": None, "population": None})

POPULATION_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) *, upper(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) AS o FROM population_changes),
s AS (SELECT state, city, population, NULL::BIGINT AS seq, NULL::TIMESTAMPTZ AS t, true AS starts FROM city_population
      UNION ALL
      SELECT state, city, population, seq, changed_at, o = 'UPSERT' FROM c WHERE o IN ('UPSERT', 'DELETE')),
v AS (SELECT *, lead(t) OVER w AS valid_to, CAST(count_if(starts) OVER w AS INT) AS version FROM s
      WINDOW w AS (PARTITION BY state, city ORDER BY seq NULLS FIRST))
SELECT state, city, version, population, t AS valid_from, valid_to FROM v WHERE starts
"""


def keyed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that each city's population has had, with the time in which it held."""
    return K.history(read_table(spark, tables_dir, "city_population"), read_table(spark, tables_dir, "population_changes"),
                     POP_KEY, "seq", "changed_at")
