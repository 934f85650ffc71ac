"""The operators bound to the named tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import (bpe, decontamination, filter_audit, html_text, merkle, neighbours, quality, sharding, shingle_join,
                        token_counts, toxicity, warc)
from cellar.session import work_dir
from cellar.sources.tables import read_table


def word_tokenizer(folder: str | None = None) -> str:
    """The definition of the lower-case word tokenizer in ``folder`` (by default, that which TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return the token count and digests of both."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(documents, word_tokenizer())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 24 shards by its id."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"), shards=24)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record in the session's shared folder and list what the archives hold."""
    folder = work_dir(spark, "page-archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.stored_pages(warc.read_archives(spark, folder, payloads=False))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with the number of edits between them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def label_grades(labels: DataFrame) -> DataFrame:
    """Ratings from the two labels: 0 for poor texts, 1 for good but toxic ones, 2 for good ones; null if a label is."""
    return labels.select("doc_id", (F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                                    .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)).alias("grade"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that may well be of the best grade, with their expected grade and that probability."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    chosen = quality.select(documents, label_grades(read_table(spark, tables_dir, "labels")))
    return chosen.select("doc_id", "expected_grade", F.element_at("tails", -1).alias("best_grade_probability"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return shingle_join.similar_groups(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to each one whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_history(documents: DataFrame) -> dict[str, DataFrame]:
    """Batches of changes, by name, that lead to ``documents``.

    The first load lacks a tenth of them, has drafts of another tenth and a third tenth twice. The
    second batch inserts what is missing, revises the drafts and deletes the second copies.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(10))
    draft = F.substring("text", F.lit(1), F.floor(F.char_length("text") / 2).cast("int"))
    rows = documents.select("source", "lang", "text", part.alias("part"), draft.alias("draft"))
    old = [F.col(c).alias(f"old_{c}") for c in ("source", "lang")]
    copies = F.explode(F.sequence(F.lit(1), F.when(F.col("part") == 2, 2).otherwise(1)))
    first = rows.where("part > 0").withColumn("copy", copies).select(
        F.lit("insert").alias("op"), "source", "lang", F.when(F.col("part") == 1, F.col("draft")).otherwise(F.col("text")).alias("text"),
        *old, F.lit(None).cast("string").alias("old_text"))
    op = F.when(F.col("part") == 0, "insert").when(F.col("part") == 1, "revise").otherwise("delete")
    second = rows.where("part < 3").select(
        op.alias("op"), "source", "lang", "text", *old,
        F.when(F.col("part") == 1, F.col("draft")).otherwise(F.col("text")).alias("old_text"))
    return {"first load": first, "changes": second}


def corpus_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a new store of token counts up to all documents by batches of changes, and return the totals.

    The last batch is committed again, as by a job that was restarted, and counts once.
    """
    store = work_dir(spark, "token-counts")
    batches = document_history(read_table(spark, tables_dir, "documents"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        tokenizers = {"byte_bpe_50k": ranks.read()}
    for name in (*batches, list(batches)[-1]):
        token_counts.commit(token_counts.signed_texts(batches[name]), store, name, tokenizers)
    return token_counts.totals(spark, store)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language's documents at every step of every order.

    A: under 200 words. B: fewer than half of the words differ. C: over 3 % capitals. D: holds a sign that code and
    markup use. E: the text repeats one with a smaller id, whatever its language.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    told = read_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", F.unhex(F.sha2(text, 256)).alias("digest"), F.size(words).alias("words"),
        F.size(F.array_distinct(words)).alias("different"), F.char_length(text).alias("length"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"), text.rlike("[#$%&*|]").alias("signs"))
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = filter_audit.with_first_copies(told, "doc_id", "digest", "first").join(labels, "doc_id", "left")
    return filter_audit.audit(
        rows, F.col("lang"),
        {"A": F.col("words") < 200, "B": 100 * F.col("different") < 50 * F.col("words"),
         "C": 100 * F.col("capitals") > 3 * F.col("length"), "D": F.col("signs"), "E": ~F.col("first")},
        {"good": F.col("good"), "toxic": F.col("toxic")})


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of three quarters of the ids."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(documents, read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic"))
    scored = toxicity.score(documents, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), F.col("offending"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a manifest of all documents by source, and check every document against its root.

    As a test of the check, a fifth of the texts is presented in lower case.
    """
    folder = work_dir(spark, "manifest")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = merkle.record_digest(*fields, F.translate("text", letters, letters.lower()))
    leaf = merkle.record_digest(*fields, F.col("text"))
    rows = read_table(spark, tables_dir, "documents").select(
        F.col("source").alias("group"), F.col("doc_id").alias("key"), leaf.alias("leaf"),
        F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, changed).otherwise(leaf).alias("presented"))
    merkle.write_manifest(rows, folder)
    proven = merkle.prove(spark, folder).withColumn("folded_root", merkle.folded(F.col("presented"), F.col("path")))
    return proven.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root",
                         F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
