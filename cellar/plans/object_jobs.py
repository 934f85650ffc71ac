"""Object-catalog jobs over objects, object_blobs, object_uploads and buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import objects as O
from cellar.session import work_dir
from cellar.sources.tables import read_table

ACCEPTED_TIERS_SQL = r"""
SELECT upload_id, length AS size,
       CASE WHEN length < 2465792 THEN 'inline' ELSE 'file' END AS tier,
       CAST(CASE WHEN length < 2465792 THEN octet_length(content) ELSE 0 END AS BIGINT) AS inline_bytes
FROM object_uploads
WHERE length > 0 AND tag IS NOT NULL AND NOT regexp_full_match(tag, '\s*') AND length <= 512000000
"""

TAG_A_OBJECTS_SQL = """
SELECT o.key, lower(hex(o.key)) AS key_hex, o.name, o.size,
       CASE WHEN o.tier = 'file' THEN b.content ELSE o.content END AS content
FROM objects o LEFT JOIN object_blobs b ON b.path = o.path
WHERE o.bucket = 'bkt-lismarven' AND starts_with(o.key, 'bkt-lismarven_a')
  AND (o.tier <> 'file' OR b.path IS NOT NULL)
"""

CATALOG_WITHOUT_TMP_SQL = "SELECT bucket, key, tag, size, tier FROM objects WHERE tag <> 'tmp'"

ORPHAN_BLOBS_SQL = """
SELECT path, CAST(octet_length(content) AS BIGINT) AS bytes FROM object_blobs b
WHERE NOT EXISTS (SELECT 1 FROM objects o WHERE o.path = b.path)
"""

MISSING_PAYLOADS_SQL = """
SELECT bucket, key, path, size FROM objects o
WHERE tier = 'file' AND NOT EXISTS (SELECT 1 FROM object_blobs b WHERE b.path = o.path)
"""

BUCKET_USAGE_SQL = """
WITH o AS (SELECT o.*, b.path IS NULL AS no_blob FROM objects o
           LEFT JOIN (SELECT DISTINCT path FROM object_blobs) b ON b.path = o.path)
SELECT k.name, CAST(count(o.key) AS BIGINT) AS objects,
       CAST(coalesce(sum(o.size), 0) AS BIGINT) AS total_size,
       CAST(coalesce(sum(o.size) FILTER (WHERE o.tier = 'inline'), 0) AS BIGINT) AS inline_size,
       CAST(count(*) FILTER (WHERE o.tier = 'file') AS BIGINT) AS file_objects,
       CAST(count(*) FILTER (WHERE o.tier = 'file' AND o.no_blob) AS BIGINT) AS missing_files
FROM buckets k LEFT JOIN o ON o.bucket = k.name
GROUP BY k.name
"""


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def objects_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every upload: accepted records are appended to the catalog, rejected uploads to a
    rejects table with their reason; returns both, one row per upload."""
    records = O.ingest(_t(spark, tables_dir, "object_uploads"))
    root = work_dir(spark, "ingest")
    accepted = records.where(F.col("reject_reason").isNull()) \
        .select("upload_id", "bucket", "key", "tag", "name", "size", "ttl", "created", "content")
    rejected = records.where(F.col("reject_reason").isNotNull()) \
        .select("upload_id", "bucket", "tag", "name", "size", "ttl", "created", "reject_reason")
    accepted.write.mode("append").parquet(f"{root}/catalog")
    rejected.write.mode("append").parquet(f"{root}/rejects")
    cols = ["upload_id", "bucket", "tag", "name", "size", "ttl", "created", "key", "reject_reason"]
    catalog = spark.read.schema(accepted.schema).parquet(f"{root}/catalog") \
        .withColumn("reject_reason", F.lit(None).cast("string"))
    rejects = spark.read.schema(rejected.schema).parquet(f"{root}/rejects").withColumn("key", F.lit(None).cast("string"))
    return catalog.select(*cols).unionByName(rejects.select(*cols))


def objects_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier accepted uploads by size; file-tier payloads are written to a blob table keyed by path."""
    accepted = O.ingest(_t(spark, tables_dir, "object_uploads")).where(F.col("reject_reason").isNull())
    tiered = O.tier(accepted)
    root = work_dir(spark, "tiered")
    catalog, blobs = O.split_tiers(tiered)
    blobs.write.parquet(f"{root}/blobs")
    catalog.write.parquet(f"{root}/catalog")
    out = spark.read.parquet(f"{root}/catalog")
    inline_bytes = F.when(F.col("tier") == "inline", F.length("content")).otherwise(0).cast("bigint")
    return out.select("upload_id", "size", "tier", inline_bytes.alias("inline_bytes"))


def objects_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects of bkt-lismarven under the key prefix bkt-lismarven_a, with resolved content."""
    return O.by_tag(_t(spark, tables_dir, "objects"), _t(spark, tables_dir, "object_blobs"), "bkt-lismarven", "a")


def get_objects(spark: SparkSession, objects: DataFrame, blobs: DataFrame, requests: DataFrame) -> DataFrame:
    """Objects for (bucket, key) requests with existence and resolved content."""
    return O.get(objects, blobs, requests)


def objects_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog after deleting tag 'tmp' objects; blob paths left behind are listed aside."""
    kept, left_behind = O.delete(_t(spark, tables_dir, "objects"), F.col("tag") == "tmp")
    left_behind.write.parquet(work_dir(spark, "left_behind_blobs"))
    return kept.select("bucket", "key", "tag", "size", "tier")


def objects_orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blob paths that no catalog row points to."""
    return O.orphan_files(_t(spark, tables_dir, "objects"), _t(spark, tables_dir, "object_blobs"))


def objects_missing_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-tier catalog rows whose blob is gone."""
    return O.missing_payloads(_t(spark, tables_dir, "objects"), _t(spark, tables_dir, "object_blobs")) \
        .select("bucket", "key", "path", "size")



def objects_bucket_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered bucket: object count, stored bytes by tier and missing payload files."""
    return O.bucket_usage(_t(spark, tables_dir, "buckets"), _t(spark, tables_dir, "objects"),
                          _t(spark, tables_dir, "object_blobs"))


EXPIRED_OBJECTS_SQL = """
SELECT bucket, key, created, ttl, make_timestamp(epoch_us(created) + CAST(ttl AS BIGINT) * 1000) AS expired_at
FROM objects
WHERE ttl IS NOT NULL AND epoch_us(created) + CAST(ttl AS BIGINT) * 1000 <= epoch_us(TIMESTAMPTZ '2026-03-16 00:00:00+00')
"""


def objects_expired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose time-to-live has run out by 2026-03-16 00:00 UTC (the TTL is kept as metadata)."""
    return O.expired(_t(spark, tables_dir, "objects"), F.lit(dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc))) \
        .select("bucket", "key", "created", "ttl", "expired_at")


STORE_REMOVALS_SQL = """
WITH o AS (SELECT *, coalesce(epoch_us(created) + CAST(ttl AS BIGINT) * 1000 <= epoch_us(TIMESTAMPTZ '2026-03-10 00:00:00+00'), false) AS old
           FROM objects),
j AS (SELECT *, CASE WHEN old THEN 'expired'
                     WHEN tier = 'file' AND (path IS NULL OR path NOT IN (SELECT path FROM object_blobs)) THEN 'missing_payload' END AS reason
      FROM o)
SELECT 'object' AS kind, key AS name, reason, CAST(coalesce(octet_length(content), 0) AS BIGINT) AS bytes FROM j WHERE reason IS NOT NULL
UNION ALL
SELECT 'file', path, CASE WHEN path IN (SELECT path FROM j WHERE old AND path IS NOT NULL) THEN 'expired' ELSE 'orphan' END,
       CAST(coalesce(octet_length(content), 0) AS BIGINT)
FROM object_blobs WHERE path NOT IN (SELECT path FROM j WHERE reason IS NULL AND path IS NOT NULL)
"""


def objects_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the object store without what had expired or lost its other half by 10 March, and list what was removed."""
    objects, blobs = read_table(spark, tables_dir, "objects"), read_table(spark, tables_dir, "object_blobs")
    as_of = F.lit(dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc))
    path = O.publish_clean_store(objects, blobs, O.cleanup(objects, blobs, as_of), work_dir(spark, "object_store"), "clean")
    return spark.read.parquet(f"{path}/removals")
