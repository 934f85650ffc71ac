"""Weighted rendezvous hashing of record keys over shards.

Every (key, shard) pair has a pseudo-random score scaled by the shard's weight,
and a record goes to the shard with its highest score. Adding a shard moves
only the records whose score for the new shard is the highest, so nothing moves
between the old ones. The whole assignment is one column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _scored(key: Column, shard: int, weight: float) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
    uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(2**53))
    return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(-shard).alias("minus_shard"))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based) of a record key; shard ``i`` receives a share of keys proportional to ``weights[i]``.

    Keys are compared as text, so a key keeps its shard when its column changes
    type. A null key is one more key value. Ties go to the lower shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    if len(weights) == 1:
        return F.lit(0)
    best = F.greatest(*[_scored(key, i, w) for i, w in enumerate(weights)])
    return (-best["minus_shard"]).cast("int")


def number_within(df: DataFrame, shard: str, spread_by: Sequence[str], name: str = "slot",
                  segments: int = 1024) -> DataFrame:
    """Add ``name``: a gapless 0-based position of each row within its ``shard`` value.

    A shard may hold a large part of the corpus, so its rows are dealt by a hash
    of ``spread_by`` into ``segments`` parts that are numbered in parallel and
    shifted by the sizes of the parts before them. Only those sizes, at most
    shards x segments rows, are broadcast. Columns outside ``spread_by`` are not
    read for the sizes. Rows that are equal in all of ``spread_by`` are numbered
    in an unspecified order.
    """
    segment = F.pmod(F.xxhash64(F.lit("segment"), *[F.col(c) for c in spread_by]), F.lit(segments)).cast("int")
    cut = df.withColumn("_segment", segment)
    sizes = cut.groupBy(F.col(shard).alias("_shard"), F.col("_segment").alias("_part")).agg(
        F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("_shard").orderBy("_part")) - F.col("_rows")
    starts = sizes.select("_shard", "_part", before.alias("_start"))
    place = F.row_number().over(Window.partitionBy(shard, "_segment").orderBy(*spread_by))
    numbered = cut.withColumn("_place", place)
    joined = numbered.join(F.broadcast(starts), (numbered[shard] == starts["_shard"])
                           & (numbered["_segment"] == starts["_part"]))
    return joined.select(*[numbered[c] for c in df.columns if c != name],
                         (F.col("_start") + F.col("_place") - 1).cast("long").alias(name))


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Place every document in one of ``shards`` equally weighted shards by its ``doc_id``.

    Returns one row per input row: doc_id, size (UTF-8 bytes of the text plus 8
    for the length header), text_crc32, law, shard, slot (gapless within the
    shard) and grown_shard (the shard if there were one more). A null text
    counts as empty; rows that repeat a doc_id share its shard and keep slots of
    their own; an empty table gives an empty result.
    """
    key = F.col("doc_id")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        key, (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(key, [1.0] * shards).alias("shard"),
        rendezvous_shard(key, [1.0] * (shards + 1)).alias("grown_shard"), F.col("source"), F.col("n_chars"))
    return number_within(rows, "shard", ["doc_id", "source", "n_chars"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
