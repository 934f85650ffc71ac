"""A key-value hash store as a table: key STRING, fields MAP<STRING,STRING>, expires_at TIMESTAMP."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.functions.scalar import strict_integer

HASH_SCHEMA = "key string, fields map<string,string>, expires_at timestamp"


def spark_schema(ddl: str) -> T.StructType:
    """A StructType from a DDL column list such as 'a bigint, b string'."""
    return T.StructType.fromDDL(ddl)


def to_hashes(df: DataFrame, table: str, key_col: str, expires_at: Column | None = None) -> DataFrame:
    """Each row as a hash under ``table:<key value>``; fields hold every column as text, nulls left out."""
    pairs = []
    for c in df.columns:
        pairs += [F.lit(c), F.col(c).cast("string")]
    fields = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    return df.select(F.concat(F.lit(f"{table}:"), F.col(key_col).cast("string")).alias("key"),
                     fields.alias("fields"),
                     (expires_at if expires_at is not None else F.lit(None).cast("timestamp")).alias("expires_at"))


def glob_to_like(pattern: str) -> str:
    """A key glob ('*' any run, '?' one character) as a LIKE pattern."""
    out = []
    for ch in pattern:
        out.append({"*": "%", "?": "_", "%": "\\%", "_": "\\_", "\\": "\\\\"}.get(ch, ch))
    return "".join(out)


def infer_schema(hashes: DataFrame, key_pattern: str) -> T.StructType:
    """String columns for every field name used by the matching hashes, sorted by name.

    Only the distinct field names reach the driver.
    """
    hits = hashes.where(F.col("key").like(glob_to_like(key_pattern)))
    names = sorted(r[0] for r in hits.select(F.explode(F.map_keys("fields"))).distinct().collect())
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def scan(hashes: DataFrame, key_pattern: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Hashes whose key matches the glob, their fields typed by ``schema`` (inferred as strings when
    omitted); a missing or bad field is null."""
    if schema is None:
        st = infer_schema(hashes, key_pattern)
    else:
        st = spark_schema(schema) if isinstance(schema, str) else schema
    hits = hashes.where(F.col("key").like(glob_to_like(key_pattern)))
    cols = []
    for f in st.fields:
        raw = F.try_element_at(F.col("fields"), F.lit(f.name))
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            cols.append(strict_integer(raw, f.dataType.simpleString()).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(raw.alias(f.name))
        else:
            cols.append(raw.try_cast(f.dataType).alias(f.name))
    return hits.select(*cols)


def write_hashes(hashes: DataFrame, path: str, mode: str = "append") -> None:
    """Store hashes as Parquet under ``path``."""
    hashes.write.mode(mode).parquet(path)


def current_hashes(hashes: DataFrame) -> DataFrame:
    """The latest write per key when the store holds several versions (by expires_at)."""
    return hashes.groupBy("key").agg(F.max_by(F.struct("fields", "expires_at"), "expires_at").alias("_h")) \
        .select("key", "_h.fields", "_h.expires_at")
