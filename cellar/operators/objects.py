"""A size-tiered object catalog as batch jobs over a catalog table and a blob table.

Catalog rows: bucket, key, tag, name, size, ttl, created, tier, content, path.
Small objects keep their bytes inline; large ones live in a blob table keyed
by path. Payload joins never shuffle the blob table: the needed paths are
selected first (a small side the adaptive planner can broadcast), and blobs
are only streamed past them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.scalar import strip_space
from cellar.sources.tables import mark, new_snapshot_id, snapshot_path

INLINE_LIMIT = 2465792          # objects of this size or more go to the file tier
MAX_UPLOAD = 512000000          # uploads above this many bytes are rejected
DEFAULT_TTL_MS = 3600000        # time-to-live recorded on new objects

CATALOG_COLUMNS = ["bucket", "key", "tag", "name", "size", "ttl", "created", "tier", "content", "path"]


def reject_reason(length: str | Column = "length", tag: str | Column = "tag", max_size: int = MAX_UPLOAD) -> Column:
    """First failing check: 'empty', 'blank_tag', 'too_large'; null when the upload is accepted."""
    n = F.col(length) if isinstance(length, str) else length
    t = F.col(tag) if isinstance(tag, str) else tag
    return (F.when(n == 0, "empty")
            .when(t.isNull() | (strip_space(t) == ""), "blank_tag")
            .when(n > max_size, "too_large"))


def object_key(bucket: Column, tag: Column, identity: list[Column]) -> Column:
    """bucket_tag_<32 hex digits>, the digits a digest of the upload's identity (stable on a rerun)."""
    digest = F.md5(F.concat_ws("\u0000", *[c.cast("string") for c in identity]))
    return F.concat_ws("_", bucket, tag, digest)


def ingest(uploads: DataFrame, ttl_ms: int = DEFAULT_TTL_MS, max_size: int = MAX_UPLOAD) -> DataFrame:
    """Validate uploads and describe them as catalog records with a rejection reason.

    Accepted rows get a key; rejected rows keep a null key and their reason.
    """
    reason = reject_reason("length", "tag", max_size)
    return uploads.select(
        "upload_id", "bucket", "tag", F.col("file_name").alias("name"), F.col("length").alias("size"),
        F.lit(ttl_ms).cast("int").alias("ttl"), F.col("uploaded_at").alias("created"),
        F.when(reason.isNull(), object_key(F.col("bucket"), F.col("tag"), [F.col("upload_id")])).alias("key"),
        reason.alias("reject_reason"), "content",
    )


def uploads_from_files(spark: SparkSession, path: str, bucket: str, tag: str, glob: str | None = None) -> DataFrame:
    """Read a folder of files as uploads (one row per file) with Spark's binaryFile source.

    Spark's file listing skips zero-length files, so empty files never become
    uploads here; uploads from other sources still go through the 'empty' check.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    return files.select(
        F.xxhash64("path").alias("upload_id"), F.lit(bucket).alias("bucket"), F.lit(tag).alias("tag"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"), "content",
        F.col("length").alias("length"), F.col("modificationTime").alias("uploaded_at"),
    )


def tier(objects: DataFrame, threshold: int = INLINE_LIMIT, root: str = "/data/objects") -> DataFrame:
    """Place objects inline (size < threshold) or in the file tier with path root/bucket/key.

    File-tier rows keep their bytes in ``content`` until ``split_tiers`` moves them to the blob table.
    """
    inline = F.col("size") < threshold
    return objects.withColumn("tier", F.when(inline, "inline").otherwise("file")) \
        .withColumn("path", F.when(inline, F.lit(None).cast("string"))
                    .otherwise(F.concat_ws("/", F.lit(root.rstrip("/")), "bucket", "key")))


def split_tiers(tiered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalog rows with content only for inline objects, blob rows (path, content) for file objects)."""
    blobs = tiered.where(F.col("tier") == "file").select("path", "content")
    catalog = tiered.withColumn("content", F.when(F.col("tier") == "inline", F.col("content")))
    return catalog, blobs


def resolve_content(objects: DataFrame, blobs: DataFrame, keep_missing: bool) -> DataFrame:
    """Add ``resolved``: inline bytes, or the blob at the object's path for file-tier objects.

    File objects whose blob is missing are dropped, or kept with null content
    when ``keep_missing``. Only the blobs of the given objects are read past.
    """
    files = objects.where(F.col("tier") == "file")
    needed = blobs.join(files.select("path").distinct(), "path", "left_semi") \
        .select("path", F.col("content").alias("resolved"))
    how = "left" if keep_missing else "inner"
    file_rows = files.join(needed, "path", how)
    inline_rows = objects.where(F.col("tier") != "file").withColumn("resolved", F.col("content"))
    return inline_rows.unionByName(file_rows)


def by_tag(objects: DataFrame, blobs: DataFrame, bucket: str, tag: str, exact: bool = False) -> DataFrame:
    """Objects of ``bucket`` whose key starts with bucket_tag (or, with ``exact``, whose tag equals ``tag``),
    with content from either tier and the key in hex; file objects without a blob are skipped."""
    prefix = f"{bucket}_{tag}"
    cond = (F.col("bucket") == bucket) & F.col("key").startswith(prefix)
    if exact:
        cond = cond & (F.col("tag") == tag)
    hits = resolve_content(objects.where(cond), blobs, keep_missing=False)
    return hits.select("key", F.lower(F.hex("key")).alias("key_hex"), "name", "size",
                       F.col("resolved").alias("content"))


def get(objects: DataFrame, blobs: DataFrame, requests: DataFrame, with_content: bool = True) -> DataFrame:
    """One row per (bucket, key) request: exists, metadata and (optionally) resolved content."""
    found = objects.join(requests.select("bucket", "key").distinct(), ["bucket", "key"], "left_semi")
    if with_content:
        found = resolve_content(found, blobs, keep_missing=True)
    else:
        found = found.withColumn("resolved", F.lit(None).cast("binary"))
    found = found.select("bucket", "key", "name", "size", "created", "resolved", F.lit(True).alias("_found"))
    return requests.join(found, ["bucket", "key"], "left").select(
        "bucket", "key", F.coalesce("_found", F.lit(False)).alias("exists"), "name", "size", "created",
        F.col("resolved").alias("content"))


def delete(objects: DataFrame, doomed: Column) -> tuple[DataFrame, DataFrame]:
    """(catalog without the matching objects, blob paths of deleted file objects, now without a row).

    The blobs themselves are left in place.
    """
    gone = objects.where(F.coalesce(doomed, F.lit(False)))
    kept = objects.where(~F.coalesce(doomed, F.lit(False)))
    left_behind = (gone.where(F.col("tier") == "file").select("path").where(F.col("path").isNotNull())
                   .join(kept.select("path"), "path", "left_anti").distinct())
    return kept, left_behind


def orphan_files(objects: DataFrame, blobs: DataFrame) -> DataFrame:
    """Blob paths that no catalog row points to, with their size in bytes."""
    referenced = objects.select("path").where(F.col("path").isNotNull()).distinct()
    return blobs.join(referenced, "path", "left_anti").select("path", F.length("content").cast("bigint").alias("bytes"))


def missing_payloads(objects: DataFrame, blobs: DataFrame) -> DataFrame:
    """File-tier catalog rows whose path has no blob (reads only the blob paths)."""
    return objects.where(F.col("tier") == "file").join(blobs.select("path"), "path", "left_anti")


def apply_bucket_changes(buckets: DataFrame, objects: DataFrame, creates: DataFrame,
                         drops: list[str]) -> tuple[DataFrame, DataFrame]:
    """(registry after creates and drops, catalog without the dropped buckets' objects).

    A create whose name exists changes nothing (first write wins); of several creates of one
    name the one with the earliest ``created`` counts.
    """
    rest = [c for c in creates.columns if c not in ("name", "created")]
    first = creates.groupBy("name").agg(F.min(F.struct("created", *rest)).alias("_first"))
    new = first.select("name", "_first.*").join(buckets.select("name"), "name", "left_anti").select(*buckets.columns)
    registry = buckets.unionByName(new).where(~F.col("name").isin(drops))
    catalog = objects.where(~F.col("bucket").isin(drops))
    return registry, catalog


def bucket_counts(registry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Registry rows with the number of catalog objects in each bucket."""
    counts = catalog.groupBy(F.col("bucket").alias("name")).agg(F.count(F.lit(1)).alias("objects"))
    return registry.join(counts, "name", "left").withColumn("objects", F.coalesce("objects", F.lit(0)).cast("bigint"))


def expired(objects: DataFrame, as_of: Column) -> DataFrame:
    """Objects whose time-to-live (ms after ``created``) has run out at ``as_of``; a null ttl never expires."""
    expires = F.timestamp_micros(F.unix_micros("created") + F.col("ttl").cast("bigint") * 1000)
    return objects.where(F.col("ttl").isNotNull() & (expires <= as_of)).withColumn("expired_at", expires)


def bucket_usage(buckets: DataFrame, objects: DataFrame, blobs: DataFrame) -> DataFrame:
    """Per registered bucket: objects, total and inline bytes, file objects and file objects without a blob."""
    with_blob = blobs.select("path").distinct().withColumn("_has_blob", F.lit(True))
    o = objects.select("bucket", "size", "tier", "path").join(with_blob, "path", "left")
    is_file = F.col("tier") == "file"
    usage = o.groupBy(F.col("bucket").alias("name")).agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").alias("total_size"),
        F.sum(F.when(F.col("tier") == "inline", F.col("size"))).alias("inline_size"),
        F.count_if(is_file).alias("file_objects"),
        F.count_if(is_file & F.col("_has_blob").isNull()).alias("missing_files"))
    cols = ["objects", "total_size", "inline_size", "file_objects", "missing_files"]
    return buckets.select("name").join(usage, "name", "left").select(
        "name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def cleanup(objects: DataFrame, blobs: DataFrame, as_of: Column) -> DataFrame:
    """What a cleaned store lacks: (kind, name, reason, bytes) of each object and file to remove.

    Objects go once they have ``expired``, and file-tier objects without a file as ``missing_payload``. Then
    files go that no remaining object has: as ``expired`` if an expired object had them, else as ``orphan``.
    Only paths and sizes are compared; contents stay where they are.
    """
    expires = F.unix_micros("created") + F.col("ttl").cast("bigint") * 1000
    catalog = objects.select("key", "tier", "path", F.coalesce(F.length("content"), F.lit(0)).cast("bigint").alias("bytes"),
                             F.coalesce(expires <= F.unix_micros(as_of), F.lit(False)).alias("expired"))
    files = blobs.select("path", F.coalesce(F.length("content"), F.lit(0)).cast("bigint").alias("bytes"))
    stored = files.select("path", F.lit(True).alias("stored")).distinct()
    judged = catalog.join(stored, "path", "left").withColumn(
        "reason", F.when(F.col("expired"), "expired").when((F.col("tier") == "file") & F.col("stored").isNull(), "missing_payload"))
    uses = judged.where("path IS NOT NULL").groupBy("path").agg(
        F.max(F.col("reason").isNull()).alias("used"), F.max("expired").alias("had_expired"))
    unused = files.join(uses, "path", "left").where(~F.coalesce("used", F.lit(False)))
    return judged.where("reason IS NOT NULL").select(F.lit("object").alias("kind"), F.col("key").alias("name"), "reason", "bytes").union(
        unused.select(F.lit("file"), "path", F.when(F.col("had_expired"), "expired").otherwise("orphan"), "bytes"))


def publish_clean_store(objects: DataFrame, blobs: DataFrame, removals: DataFrame, root: str, label: str) -> str:
    """Write catalog and files without the ``removals`` as one new state of the store, and return its folder.

    The state is complete, and found by ``latest_snapshot_path``, only once both tables are written. So readers see
    either both as they were or both clean.
    """
    spark, path = objects.sparkSession, snapshot_path(root, new_snapshot_id(label))
    gone = lambda kind, column: removals.where(F.col("kind") == kind).select(F.col("name").alias(column))
    objects.join(gone("object", "key"), "key", "left_anti").select(*objects.columns).write.parquet(f"{path}/objects")
    blobs.join(gone("file", "path"), "path", "left_anti").select(*blobs.columns).write.parquet(f"{path}/object_blobs")
    removals.write.parquet(f"{path}/removals")
    mark(spark, path, "_SUCCESS")
    return path
