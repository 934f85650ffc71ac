import re

import pytest
from pyspark.sql import functions as F

from cellar.operators import objects as O
from cellar.plans import object_jobs as J
from tests.oracle import assert_same


CASES = [
    (J.objects_tier, J.ACCEPTED_TIERS_SQL),
    (J.objects_by_tag, J.TAG_A_OBJECTS_SQL),
    (J.objects_delete, J.CATALOG_WITHOUT_TMP_SQL),
    (J.objects_orphan_files, J.ORPHAN_BLOBS_SQL),
    (J.objects_missing_payloads, J.MISSING_PAYLOADS_SQL),
    (J.objects_bucket_usage, J.BUCKET_USAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_jobs_match_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_jobs_match_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), odd_tables, sql)


def test_ingest(spark, tables):
    rows = J.objects_ingest(spark, tables).collect()
    uploads = {r.upload_id: r for r in spark.read.parquet(f"{tables}/object_uploads.parquet").collect()}
    assert len(rows) == len(uploads)
    keys = [r.key for r in rows if r.key is not None]
    assert len(keys) == len(set(keys))
    for r in rows:
        u = uploads[r.upload_id]
        if u.length == 0:
            want = "empty"
        elif u.tag is None or not u.tag.strip():
            want = "blank_tag"
        elif u.length > 512000000:
            want = "too_large"
        else:
            want = None
        assert r.reject_reason == want
        assert (r.name, r.size, r.ttl, r.created) == (u.file_name, u.length, 3600000, u.uploaded_at)
        if want is None:
            assert re.fullmatch(re.escape(f"{u.bucket}_{u.tag}_") + "[0-9a-f]{32}", r.key)
        else:
            assert r.key is None
    again = {r.upload_id: r.key for r in J.objects_ingest(spark, tables).collect()}
    assert again == {r.upload_id: r.key for r in rows}


def test_tier_threshold_edges(spark):
    # Made-up objects around the inline limit.
    df = spark.createDataFrame([("b", "k1", O.INLINE_LIMIT - 1), ("b", "k2", O.INLINE_LIMIT)],
                               "bucket string, key string, size long")
    got = {r.key: (r.tier, r.path) for r in O.tier(df).collect()}
    assert got == {"k1": ("inline", None), "k2": ("file", "/data/objects/b/k2")}


def test_files_as_uploads(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"hello")
    (tmp_path / "b.txt").write_bytes(b"")
    up = O.uploads_from_files(spark, str(tmp_path), "bkt", "docs")
    got = {r.file_name: (r.length, bytes(r.content)) for r in up.collect()}
    # Spark's file listing leaves out zero-length files.
    assert got == {"a.txt": (5, b"hello")}
    reasons = {r.name: r.reject_reason for r in O.ingest(up).collect()}
    assert reasons == {"a.txt": None}


def test_expired(spark, tables):
    assert_same(J.objects_expired(spark, tables), tables, J.EXPIRED_OBJECTS_SQL)


def test_tier_round_trip_returns_every_payload(spark):
    # Made-up uploads on both sides of a small inline limit, one with a missing blob.
    rows = [(i, "bkt", "a" if i % 2 else "ab", f"f{i}.bin", bytes([i]) * (i * 3 + 1), i * 3 + 1,
             __import__("datetime").datetime(2026, 3, 1)) for i in range(1, 9)]
    uploads = spark.createDataFrame(rows, "upload_id long, bucket string, tag string, file_name string, "
                                          "content binary, length long, uploaded_at timestamp")
    accepted = O.ingest(uploads).where("reject_reason IS NULL")
    catalog, blobs = O.split_tiers(O.tier(accepted, threshold=10))
    assert catalog.where("tier = 'file' AND content IS NOT NULL").count() == 0
    listed = {r.name: bytes(r.content) for r in O.by_tag(catalog, blobs, "bkt", "a").collect()}
    assert listed == {f"f{i}.bin": bytes([i]) * (i * 3 + 1) for i in range(1, 9)}
    some_path = catalog.where("tier = 'file'").first().path
    fewer = O.by_tag(catalog, blobs.where(F.col("path") != some_path), "bkt", "a").count()
    assert fewer == 7
    missing = O.missing_payloads(catalog, blobs.where(F.col("path") != some_path)).collect()
    assert [r.path for r in missing] == [some_path]
