"""From raw documents to token ids: four stages, each over all that the one before has kept.

1. Texts of low grade go.
2. Of each group of similar texts one stays.
3. Texts that contain a benchmark item go.
4. What remains is encoded, with the text that the ids decode to.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` holds the tables of
labels and benchmark items. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import bpe, decontamination, quality, shingle_join
from cellar.llm.batches import set_aside
from cellar.llm.jobs import label_grades, word_tokenizer
from cellar.session import work_dir
from cellar.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    docs, columns = set_aside(docs, "expected_grade", "tails")
    return quality.select(docs, label_grades(read_table(spark, sf_dir, "labels"))).select(columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    return shingle_join.one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    docs, columns = set_aside(docs, "leaks")
    found = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text and the text that they decode to."""
    return bpe.encode_and_decode(docs, word_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes a table that the next one reads."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
