"""Wide-column jobs over ``cells`` and the ordered mutation batch ``cell_mutations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import cells as W
from cellar.session import work_dir
from cellar.sources.tables import new_snapshot_id, publish_snapshot, read_table

NOW_MS = 1773619200000  # 2026-03-16 00:00 UTC: "now" for writes without a timestamp

_NEWEST = """
n AS (SELECT * FROM cells
      QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) = 1)
"""

_INT = "CASE WHEN regexp_full_match(decode({v}), '-?[0-9]+') THEN TRY_CAST(decode({v}) AS BIGINT) END"

CELLS_AFTER_PUTS_SQL = """
WITH p AS (SELECT row_key, family, qualifier, coalesce(ts, 1773619200000) AS ts, value, seq
           FROM cell_mutations WHERE op = 'put'),
w AS (SELECT row_key, family, qualifier, ts, value FROM p
      QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY seq DESC) = 1)
SELECT * FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.row_key = c.row_key AND w.family = c.family
                  AND w.qualifier = c.qualifier AND w.ts = c.ts)
UNION ALL SELECT * FROM w
"""

CELL_TABLE_SQL = f"""
WITH {_NEWEST}
SELECT k.row_key,
  max(CASE WHEN n.family = 'info' AND n.qualifier = 'name'::BLOB THEN decode(n.value) END) AS name,
  max(CASE WHEN n.family = 'info' AND n.qualifier = 'city'::BLOB THEN decode(n.value) END) AS city,
  max(CASE WHEN n.family = 'stat' AND n.qualifier = 'visits'::BLOB THEN {_INT.format(v='n.value')} END) AS visits,
  max(CASE WHEN n.family = 'stat' AND n.qualifier = 'score'::BLOB THEN {_INT.format(v='n.value')} END) AS score
FROM (SELECT DISTINCT row_key FROM cells) k LEFT JOIN n ON n.row_key = k.row_key
GROUP BY k.row_key
"""

ROW_EXISTS_SQL = """
SELECT seq, row_key, row_key IN (SELECT row_key FROM cells) AS "exists" FROM cell_mutations
"""

FIRST_SCAN_PAGE_SQL = """
WITH h AS (SELECT * FROM cells WHERE row_key >= '0000000000'::BLOB AND row_key < '0000001000'::BLOB
           AND family = 'stat'),
k AS (SELECT DISTINCT row_key FROM h ORDER BY row_key LIMIT 50)
SELECT row_key, family, qualifier, ts, value FROM h WHERE row_key IN (SELECT row_key FROM k)
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) = 1
"""

PREFIX_FF_SQL = r"SELECT * FROM cells WHERE row_key >= '\xFF'::BLOB"

STAT_VERSIONS_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS INT)
       AS version
FROM cells WHERE family = 'stat' AND ts >= 1772668800000 AND ts < 1773100800000
QUALIFY version <= 3
"""

HIST_COLUMN_SLICE_SQL = """
WITH n AS (SELECT * FROM cells WHERE family = 'hist'
           QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC, value DESC) = 1)
SELECT row_key, family, qualifier, ts, value FROM n
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY qualifier) BETWEEN 3 AND 5
"""

HIGH_SCORE_ROWS_SQL = f"""
SELECT * FROM cells WHERE row_key IN (
  SELECT row_key FROM cells WHERE family = 'stat' AND qualifier = 'score'::BLOB
  AND {_INT.format(v='value')} >= 900000)
"""

CELLS_AFTER_DELETES_SQL = r"""
WITH d AS (SELECT * FROM cell_mutations WHERE op LIKE 'delete\_%' ESCAPE '\'),
newest_ts AS (SELECT row_key, family, qualifier, max(ts) AS ts FROM cells GROUP BY ALL)
SELECT * FROM cells c WHERE NOT EXISTS (
  SELECT 1 FROM d WHERE d.row_key = c.row_key AND (
    (d.op = 'delete_row' AND (d.ts IS NULL OR c.ts <= d.ts)) OR
    (d.op = 'delete_family' AND d.family = c.family AND (d.ts IS NULL OR c.ts <= d.ts)) OR
    (d.op = 'delete_family_version' AND d.family = c.family AND c.ts = d.ts) OR
    (d.op = 'delete_columns' AND d.family = c.family AND d.qualifier = c.qualifier
       AND (d.ts IS NULL OR c.ts <= d.ts)) OR
    (d.op = 'delete_column' AND d.family = c.family AND d.qualifier = c.qualifier AND
       c.ts = coalesce(d.ts, (SELECT n.ts FROM newest_ts n WHERE n.row_key = c.row_key
                              AND n.family = c.family AND n.qualifier = c.qualifier)))))
"""

INCREMENT_RESULTS_SQL = f"""
WITH r AS (SELECT seq, row_key, family, qualifier,
                  CASE WHEN value IS NULL THEN 1 ELSE {_INT.format(v='value')} END AS amount
           FROM cell_mutations WHERE op = 'increment'),
{_NEWEST},
s AS (SELECT row_key, family, qualifier, coalesce({_INT.format(v='value')}, 0) AS start FROM n)
SELECT r.seq, r.row_key, r.family, r.qualifier,
       CAST(coalesce(s.start, 0) + sum(r.amount) OVER (PARTITION BY r.row_key, r.family, r.qualifier
            ORDER BY r.seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS result
FROM r LEFT JOIN s ON s.row_key = r.row_key AND s.family = r.family AND s.qualifier = r.qualifier
"""

APPENDED_VALUES_SQL = f"""
WITH a AS (SELECT row_key, family, qualifier, list(coalesce(value, ''::BLOB) ORDER BY seq) AS parts
           FROM cell_mutations WHERE op = 'append' GROUP BY ALL),
{_NEWEST}
SELECT a.row_key, a.family, a.qualifier,
       coalesce(n.value, ''::BLOB) || list_reduce(a.parts, lambda x, y: x || y) AS value
FROM a LEFT JOIN n ON n.row_key = a.row_key AND n.family = a.family AND n.qualifier = a.qualifier
"""

CHECK_RESULTS_SQL = f"""
WITH r AS (SELECT seq, row_key, condition.family AS cf, condition.qualifier AS cq,
                  condition.compare_op AS cop, condition.expected AS e
           FROM cell_mutations WHERE op = 'check_and_put'),
{_NEWEST}
SELECT r.seq,
  CASE WHEN r.e IS NULL THEN n.value IS NULL
       WHEN n.value IS NULL THEN false
       WHEN r.cop = 'LESS' THEN n.value < r.e
       WHEN r.cop = 'LESS_OR_EQUAL' THEN n.value <= r.e
       WHEN r.cop = 'EQUAL' THEN n.value = r.e
       WHEN r.cop = 'NOT_EQUAL' THEN n.value <> r.e
       WHEN r.cop = 'GREATER_OR_EQUAL' THEN n.value >= r.e
       WHEN r.cop = 'GREATER' THEN n.value > r.e
       ELSE false END AS applied
FROM r LEFT JOIN n ON n.row_key = r.row_key AND n.family = r.cf AND n.qualifier = r.cq
"""

RETAINED_CELLS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS v
           FROM cells)
SELECT row_key, family, qualifier, ts, value, CAST(v AS INT) AS version FROM r
WHERE (family = 'info' AND v <= 1) OR (family = 'stat' AND v <= 3)
   OR (family = 'hist' AND v <= 5 AND (ts >= 1773619200000 - 604800000 OR v <= 1))
"""

WITHOUT_HIST_SQL = "SELECT * FROM cells WHERE family <> 'hist'"

REGION_SPLITS = [b"0000000100", b"0100000000", b"\xff"]

SPLIT_RANGE_SIZES_SQL = r"""
WITH c AS (SELECT *, CAST(row_key >= '0000000100'::BLOB AS INT) + CAST(row_key >= '0100000000'::BLOB AS INT)
                     + CAST(row_key >= '\xFF'::BLOB AS INT) AS range_id FROM cells),
g AS (SELECT range_id, count(DISTINCT row_key) AS rows, count(*) AS cells, sum(octet_length(value)) AS value_bytes
      FROM c GROUP BY range_id),
r AS (SELECT * FROM (VALUES (0, NULL, '0000000100'::BLOB), (1, '0000000100'::BLOB, '0100000000'::BLOB),
                            (2, '0100000000'::BLOB, '\xFF'::BLOB), (3, '\xFF'::BLOB, NULL)) t(range_id, start_key, end_key))
SELECT r.range_id, r.start_key, r.end_key, CAST(coalesce(g.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(g.cells, 0) AS BIGINT) AS cells, CAST(coalesce(g.value_bytes, 0) AS BIGINT) AS value_bytes
FROM r LEFT JOIN g ON g.range_id = r.range_id
"""

SCAN_PAGES_SQL = """
SELECT row_key, CAST((row_number() OVER (ORDER BY row_key) - 1) // 100 + 1 AS INT) AS page, cells
FROM (SELECT row_key, count(*) AS cells FROM cells GROUP BY row_key)
"""

CELLS_PER_DAY_SQL = """
SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS day, count(*) AS cells, count(DISTINCT row_key) AS rows
FROM cells GROUP BY day
"""


def _cells(spark, tables_dir):
    return read_table(spark, tables_dir, "cells")


def _mutations(spark, tables_dir, op: str | None = None):
    m = read_table(spark, tables_dir, "cell_mutations")
    return m if op is None else m.where(F.col("op") == op)


def _publish(spark, cells: DataFrame, name: str) -> DataFrame:
    path = publish_snapshot(cells, work_dir(spark, name), new_snapshot_id("cells"))
    return spark.read.parquet(path)


def cells_put(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cells after the batch's puts."""
    return W.put(_cells(spark, tables_dir), _mutations(spark, tables_dir, "put"), NOW_MS)


CATALOG = {
    "name": ("info", b"name", "string"),
    "city": ("info", b"city", "string"),
    "visits": ("stat", b"visits", "bigint"),
    "score": ("stat", b"score", "bigint"),
}


def cells_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cells as a typed table: name, city (info) and visits, score (stat)."""
    return W.to_table(_cells(spark, tables_dir), CATALOG)


def cells_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each mutation row, whether its row key has any cell."""
    req = _mutations(spark, tables_dir).select("seq", "row_key")
    return W.exists(_cells(spark, tables_dir), req).select("seq", "row_key", "exists")


def cells_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stat cells of the first 50 rows in [0000000000, 0000001000)."""
    return W.scan(_cells(spark, tables_dir), b"0000000000", b"0000001000", "stat", 50)


def cells_prefix_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of rows whose key starts with 0xFF."""
    return W.prefix_scan(_cells(spark, tables_dir), b"\xff")


def cells_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 3 newest stat versions per column within 2026-03-05 .. 2026-03-10."""
    return W.versions(_cells(spark, tables_dir), 3, time_range=(1772668800000, 1773100800000), family="stat")


def cells_column_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """hist qualifiers ranked 3 to 5 per row, newest version each."""
    return W.column_slice(_cells(spark, tables_dir), "hist", 2, 3)


def cells_filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rows holding a stat:score of at least 900000."""
    pred = (F.col("family") == "stat") & (F.col("qualifier") == W.blit(b"score")) & (W.decimal_value() >= 900000)
    return W.filter_rows(_cells(spark, tables_dir), pred)


def cells_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cells after every delete of the batch."""
    dels = _mutations(spark, tables_dir).where(F.col("op").startswith("delete_"))
    return W.delete(_cells(spark, tables_dir), dels)


def cells_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each increment's result; final values are written as new cell versions."""
    cells = _cells(spark, tables_dir)
    results = W.increment(cells, _mutations(spark, tables_dir, "increment"))
    final = (results.groupBy(*W.COLUMN).agg(F.max_by("result", "seq").alias("r"))
             .select(*W.COLUMN, F.lit(NOW_MS).alias("ts"), F.col("r").cast("string").cast("binary").alias("value")))
    final.write.parquet(work_dir(spark, "increment_cells"))
    return results


def cells_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New values of appended columns; written as new cell versions."""
    values = W.append(_cells(spark, tables_dir), _mutations(spark, tables_dir, "append"))
    path = work_dir(spark, "append_cells")
    values.select(*W.COLUMN, F.lit(NOW_MS).alias("ts"), "value").write.parquet(path)
    return spark.read.parquet(path).select(*W.COLUMN, "value")


def cells_check_and_put(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each conditional put applies; the applied puts are written into a new cell snapshot."""
    cells = _cells(spark, tables_dir)
    checked = W.check(cells, _mutations(spark, tables_dir, "check_and_put"))
    path = work_dir(spark, "checked")
    checked.select("seq", "row_key", "family", "qualifier", "ts", "value", "applied").write.parquet(path)
    checked = spark.read.parquet(path)
    publish_snapshot(W.put(cells, checked.where("applied"), NOW_MS), work_dir(spark, "cells_checked"),
                     new_snapshot_id("cells"))
    return checked.select("seq", "applied")


def cells_mutate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cells after the whole ordered mutation batch, published as one snapshot."""
    return _publish(spark, W.mutate_rows(_cells(spark, tables_dir), _mutations(spark, tables_dir), NOW_MS),
                    "cells_mutated")


RETENTION = {
    "info": {"max_versions": 1},
    "stat": {"max_versions": 3},
    "hist": {"max_versions": 5, "ttl_ms": 7 * 24 * 3600 * 1000, "min_versions": 1},
}


def cells_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells kept by the per-family version and time-to-live policies as of 2026-03-16."""
    return W.retention(_cells(spark, tables_dir), RETENTION, NOW_MS)


def cells_drop_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cells without the hist family."""
    return W.drop_family(_cells(spark, tables_dir), "hist")


def cells_split_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the four ranges cut by 0000000100, 0100000000 and 0xFF."""
    return W.split_ranges(spark, _cells(spark, tables_dir), REGION_SPLITS)


def cells_balanced_split_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15 split keys cutting the row keys into 16 nearly equal ranges."""
    return W.balanced_split_keys(_cells(spark, tables_dir), 16)


def cells_scan_all_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row key with its page in a walk of 100-row scans and its cell count."""
    return W.scan_pages(_cells(spark, tables_dir), 100)


def cells_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell versions and distinct rows per UTC day."""
    return W.per_day(_cells(spark, tables_dir))


def get_requested_rows(spark: SparkSession, cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Newest info cells for each (position, row_key) request."""
    return W.get_rows(cells, requests, "info")


ROW_SIZES_SQL = """
SELECT row_key, count(DISTINCT family) AS families, count(DISTINCT (family, qualifier)) AS columns,
       count(*) AS versions, CAST(sum(octet_length(value)) AS BIGINT) AS value_bytes
FROM cells GROUP BY row_key
"""


def cells_row_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row key: families, columns, versions and value bytes."""
    return W.row_sizes(_cells(spark, tables_dir))

_WANTED_COLUMNS = "(family = 'info' AND qualifier = 'name'::BLOB) OR (family = 'stat' AND qualifier = 'score'::BLOB) OR family = 'hist'"

CHOSEN_COLUMNS_SQL = f"""
WITH {_NEWEST},
r AS (SELECT row_key, list({{'family': family, 'qualifier': qualifier, 'ts': ts, 'value': value}} ORDER BY family, qualifier) AS cells
      FROM n WHERE {_WANTED_COLUMNS} GROUP BY row_key)
SELECT m.seq, m.row_key, coalesce(r.cells, []) AS cells FROM cell_mutations m LEFT JOIN r ON r.row_key = m.row_key
"""

REVERSE_SCAN_SQL = f"""
WITH {_NEWEST}
SELECT dense_rank() OVER (ORDER BY row_key DESC) AS position, row_key, family, qualifier, ts, value FROM n
WHERE row_key > '0000000010'::BLOB AND ((family = 'info' AND qualifier = 'city'::BLOB) OR family = 'stat')
"""

NEWEST_IN_FAMILY_RANGES_SQL = """
SELECT row_key, family, qualifier, ts, value FROM cells
WHERE CASE family WHEN 'info' THEN ts >= 1772409600000 AND ts < 1772928000000
                  WHEN 'hist' THEN ts >= 1773100800000 AND ts < 1773273600000
                  ELSE ts >= 1772668800000 AND ts < 1773100800000 END
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) = 1
"""


def cells_get_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two columns and a whole family of every row that the mutation batch names."""
    requests = read_table(spark, tables_dir, "cell_mutations").select("seq", "row_key")
    return W.get_columns(read_table(spark, tables_dir, "cells"), requests, [("info", b"name"), ("stat", b"score"), ("hist", None)])


def cells_scan_reverse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city and all counters of each row, from the last row key down to the eleventh."""
    return W.scan_reverse(read_table(spark, tables_dir, "cells"), [("info", b"city"), ("stat", None)], stop=b"0000000010")


def cells_family_time_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest cells of 5 to 9 March; of family info, those of 2 to 7 March, and of hist, those of 10 and 11 March."""
    return W.newest_in_ranges(read_table(spark, tables_dir, "cells"), (1772668800000, 1773100800000),
                              {"info": (1772409600000, 1772928000000), "hist": (1773100800000, 1773273600000)})


USER_CELLS = {
    **{c: ("info", c.encode()) for c in ("cc_id", "user_id", "create_time", "last_update_time")},
    **{c: ("stat", c.encode()) for c in ("join_hand_up_count", "hand_up_count", "join_vies_answer_count", "vies_answer_count")}}

USER_CELLS_SQL = " UNION ALL ".join(
    f"SELECT CAST(id AS VARCHAR)::BLOB AS row_key, '{f}' AS family, '{c}'::BLOB AS qualifier, 1773619200000 AS ts, "
    + (f"encode(CAST(epoch_us({c}) AS VARCHAR))" if c.endswith("_time") else f"encode(CAST({c} AS VARCHAR))")
    + f" AS value FROM user_stats WHERE {c} IS NOT NULL" for c, (f, _) in USER_CELLS.items())


def table_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write user_stats as cells, and check that the stored cells give the same rows again."""
    table = read_table(spark, tables_dir, "user_stats")
    root = work_dir(spark, "user_cells")
    path = publish_snapshot(W.from_table(table, "id", USER_CELLS, NOW_MS), root, new_snapshot_id("load"))
    cells = spark.read.parquet(path)
    W.check_copy(table, W.to_typed_rows(cells, "id", USER_CELLS, table.schema), "id")
    return cells


BULK_LOADED_CELLS_SQL = r"""
WITH c AS (SELECT row_key, family, qualifier, ts, max(value) AS value FROM cells GROUP BY ALL)
SELECT CAST(row_key >= '0000000100'::BLOB AS INT) + CAST(row_key >= '0100000000'::BLOB AS INT)
       + CAST(row_key >= '\xFF'::BLOB AS INT) AS region, family,
       row_number() OVER (PARTITION BY region, family ORDER BY row_key, qualifier, ts DESC) AS position, row_key, qualifier, ts, value
FROM c
"""


def cells_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all cells as sorted files per region and family, and load them again."""
    path = work_dir(spark, "cell_files")
    W.write_sorted_files(_cells(spark, tables_dir), REGION_SPLITS, path)
    return W.read_sorted_files(spark, path)
