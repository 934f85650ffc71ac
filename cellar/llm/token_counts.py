"""Token counts by source, language and tokenizer, kept up to date by changes.

A batch of changes adds the counts of new texts and takes away those of old ones, so
a corpus is never counted again. Each batch is committed as one new snapshot that holds
the totals and the names of all batches in them; a batch that is already
among these changes nothing, so that a failed job can simply run again.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.batches import by_text_size
from cellar.sources.tables import new_snapshot_id, publish_snapshot, read_latest_snapshot

#: How the tokenizers of rank files cut a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern above knows it, in a run so long that the tokenizer can't search it.
_LONG_SPACE = re.compile(r"(?<![\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000])"
                         r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint, batch string"


@functools.lru_cache(maxsize=4)
def _encoding(name: str, ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(name, pat_str=WORDS, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """The number of tokens in a text, with any length of white space.

    A run of white space is one word, but for its last character if something follows, which goes with that. So very long runs are
    encoded as words of their own.
    """
    count = at = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        count += len(encoding.encode_ordinary(text[at:run.start()])) + len(encoding._encode_single_piece(text[run.start():end]))
        at = end
    return count + len(encoding.encode_ordinary(text[at:]))


def signed_texts(changes: DataFrame) -> DataFrame:
    """(sign, source, lang, text) of changes given as (op, source, lang, text, old_source, old_lang, old_text).

    An ``insert`` adds the new text, a ``delete`` takes the old one away, and a
    ``revise`` does both. Case and white space around the op don't matter; rows with another op or none are ignored.
    """
    op = F.lower(F.trim("op"))
    side = lambda sign, prefix: F.struct(F.lit(sign).alias("sign"), *[F.col(prefix + c).alias(c) for c in ("source", "lang", "text")])
    sides = (F.when(op == "insert", F.array(side(1, ""))).when(op == "delete", F.array(side(-1, "old_")))
             .when(op == "revise", F.array(side(1, ""), side(-1, "old_"))))
    return changes.select(F.explode(sides).alias("x")).select("x.*")


def count_changes(texts: DataFrame, tokenizers: Mapping[str, bytes]) -> DataFrame:
    """What rows of (sign, source, lang, text) add to the number of documents and tokens, per source, language and tokenizer.

    ``tokenizers`` maps the name of each tokenizer version to the content of its
    rank file. Texts are counted whole, and strings of special tokens as plain text. A null text has no tokens but is a document; null
    sources and languages are groups of their own.
    """
    shared = texts.sparkSession.sparkContext.broadcast(dict(tokenizers))  # a megabyte each

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {name: _encoding(name, ranks) for name, ranks in shared.value.items()}
        for batch in by_text_size(batches, "text"):
            found = [t or "" for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            kept = [batch.column(batch.schema.get_field_index(c)) for c in ("sign", "source", "lang")]
            for name, encoding in known.items():
                counts = [count_tokens(encoding, t) for t in found]
                yield pa.RecordBatch.from_arrays([*kept, pa.array([name] * len(found)), pa.array(counts, pa.int64())],
                                                 names=["sign", "source", "lang", "tokenizer", "tokens"])

    counted = texts.select(F.col("sign").cast("int").alias("sign"), "source", "lang", "text").mapInArrow(
        run, "sign int, source string, lang string, tokenizer string, tokens bigint")
    return counted.groupBy("source", "lang", "tokenizer").agg(
        F.sum(F.col("sign").cast("long")).alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))


def commit(texts: DataFrame, root: str, batch: str, tokenizers: Mapping[str, bytes]) -> bool:
    """Add a batch of (sign, source, lang, text) to the totals stored under ``root``, unless it is in them already.

    Returns whether it was added. One job at a time may commit to a store.
    """
    spark = texts.sparkSession
    before = read_latest_snapshot(spark, root)
    if before is not None and not before.where(F.col("batch") == batch).isEmpty():
        return False
    new = count_changes(texts, tokenizers).withColumn("batch", F.lit(None).cast("string"))
    new = new.unionByName(spark.createDataFrame([(None, None, None, 0, 0, batch)], _TOTALS))
    rows = new if before is None else before.unionByName(new)
    # The groups are few; rows that name a batch are kept as they are.
    totals = rows.groupBy("source", "lang", "tokenizer", "batch").agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    publish_snapshot(totals.where("batch IS NOT NULL OR documents <> 0 OR tokens <> 0"), root, new_snapshot_id("counts"))
    return True


def totals(spark: SparkSession, root: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) of everything committed under ``root``."""
    found = read_latest_snapshot(spark, root)
    found = spark.createDataFrame([], _TOTALS) if found is None else found
    return found.where("batch IS NULL").select("source", "lang", "tokenizer", "documents", "tokens")
