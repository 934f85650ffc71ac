"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

Multiple-instance learning: a document is toxic if any of its sentences is. Each sentence
gets a probability from the words in it, and the document's is their noisy-or: one minus the
chance that no sentence is toxic. Only documents are labelled, but the fit has to
place the blame on sentences. One more cause in every document, the same for all, stands for labels without a reason in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from cellar.llm.batches import by_text_size, with_columns, with_fields
from cellar.llm.words import text_bytes, word_hashes

#: Words are told apart by so many buckets.
BUCKETS = 1 << 20
#: Bytes of the beginnings of words, which stand for all forms of a word.
HEADS = (4, 5, 6, 7)
#: Words and beginnings that have a weight, at most: those that go with one label most clearly.
TELLING = 2048

#: Words are runs of letters (any beyond ASCII among them) and digits, in lower case.
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STOP = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def sentences(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each sentence begins (and the last ends), and which sentence each text begins with (and the last ends before).

    ``data`` and ``begins`` are as from :func:`text_bytes`. Sentences end at the end of a line, and after a full stop,
    exclamation or question mark that white space follows. An empty text has none.
    """
    ends = data == 10
    ends[:-1] |= _STOP[data[:-1]] & _SPACE[data[1:]]
    cuts = np.unique(np.concatenate([begins, np.flatnonzero(ends) + 1]))
    return cuts, np.searchsorted(cuts, begins)


def _buckets(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Bytes, sentence bounds, first sentence of each text, and the buckets and sentences of all words and beginnings, by sentence."""
    data, begins = text_bytes(texts)
    cuts, firsts = sentences(data, begins)
    words, at, *heads = word_hashes(data, cuts, _LETTERS, HEADS)
    bucket = (np.stack([words, *heads], 1).ravel() % np.uint64(BUCKETS)).astype(np.int64)
    return data, cuts, firsts, bucket, np.repeat(np.arange(len(cuts) - 1), np.diff(at) * (1 + len(HEADS)))


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


@dataclass
class ToxicityModel:
    """Weights of the word buckets, the score of a sentence without any, and the cause that all documents share."""

    weights: np.ndarray
    base: float
    leak: float

    def judge(self, texts: pa.Array, least: float) -> tuple[np.ndarray, pa.ListArray]:
        """The probability that each text is toxic, and its sentences that are with ``least`` or more, in order."""
        data, cuts, firsts, bucket, sentence = _buckets(texts)
        score = self.base + np.bincount(sentence, self.weights[bucket], len(cuts) - 1)
        causes = np.concatenate([[0], np.cumsum(_softplus(score))])[firsts]
        p = 1 / (1 + np.exp(-score))
        bad = np.flatnonzero(p >= least)
        said = [bytes(data[cuts[i]:cuts[i + 1]]).decode("utf-8", "replace").strip() for i in bad.tolist()]
        found = pa.StructArray.from_arrays([pa.array(said, pa.string()), pa.array(p[bad])], names=["sentence", "probability"])
        return -np.expm1(-self.leak - np.diff(causes)), pa.ListArray.from_arrays(
            pa.array(np.searchsorted(bad, firsts), pa.int32()), found)


def fit(label: np.ndarray, document: np.ndarray, sentence: np.ndarray, column: np.ndarray, others: np.ndarray, columns: int,
        rounds: int = 400, shrink: float = 1e-4) -> tuple[np.ndarray, float, float]:
    """Weights, base and leak that make the labels of documents likeliest.

    ``document`` names the document of each sentence that holds telling words; ``sentence`` and ``column`` name
    these words one by one; ``others`` counts each document's sentences without any.
    """
    n, share = len(label), min(max(label.mean(), 1e-3), 0.5)
    w = np.concatenate([np.zeros(columns), [-8.0, np.log(share / 2)]])
    square = np.full(len(w), 1e-8)
    for _ in range(rounds):
        base, leak = w[-2], np.exp(w[-1])
        score = base + np.bincount(sentence, w[column], len(document))
        causes = leak + np.bincount(document, _softplus(score), n) + others * _softplus(base)
        # The slope of the likelihood by the sum of a document's causes.
        by_cause = np.where(label, 1 / np.expm1(np.clip(causes, 1e-9, 500)), -1.0)
        by_score = by_cause[document] / (1 + np.exp(-score))
        slope = np.concatenate([np.bincount(column, by_score[sentence], columns),
                                [by_score.sum() + (by_cause * others).sum() / (1 + np.exp(-base)), by_cause.sum() * leak]]) / n
        slope[:columns] -= shrink * w[:columns]
        square += slope**2
        w = w + 0.3 * slope / np.sqrt(square)
    return w[:columns], float(w[-2]), float(np.exp(w[-1]))


def _telling(texts: DataFrame) -> np.ndarray:
    """The buckets whose words go with one label most clearly, counted on the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in by_text_size(batches, "text"):
            _, _, firsts, bucket, sentence = _buckets(batch["text"])
            document = np.searchsorted(firsts, sentence, "right") - 1
            once = np.unique(document * BUCKETS + bucket)
            toxic = batch["toxic"].to_numpy()[once // BUCKETS]
            for k in (0, 1):
                seen[k] += np.bincount(once[toxic == k] % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])], names=["bucket", "clean", "toxic"])

    counts = texts.mapInArrow(count, "bucket bigint, clean bigint, toxic bigint").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = texts.agg(F.avg("toxic")).first()[0] or 0.0
    documents = F.col("clean") + F.col("toxic")
    away = F.abs(F.col("toxic") - share * documents) / F.sqrt(documents * share * (1 - share) + 1)
    return counts.where(away >= 3).orderBy(away.desc(), "bucket").limit(TELLING).select("bucket").toArrow()["bucket"].to_numpy()


def train(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> ToxicityModel:
    """Train on ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic: 1 or 0); null ones don't count.

    Training uses the ``sample`` labelled documents whose ids have the smallest hashes. Words are counted on the executors. What reaches the
    driver of each document is its telling words by sentence, so texts themselves never do. Of a
    doc_id with several labels the highest counts. Without labels, no text is toxic.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # At most ``sample`` rows.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    buckets = np.sort(_telling(texts))
    column_of = np.full(BUCKETS, -1, np.int32)
    column_of[buckets] = np.arange(len(buckets))
    shared = documents.sparkSession.sparkContext.broadcast(column_of)  # 4 MB

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            _, _, firsts, bucket, sentence = _buckets(batch["text"])
            column = shared.value[bucket]
            sentence, column = sentence[column >= 0], column[column >= 0]
            holding, words = np.unique(sentence, return_counts=True)
            per_text = np.diff(np.searchsorted(holding, firsts))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(words)]), pa.int32()), pa.array(column))
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array(np.diff(firsts) - per_text),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_text)]), pa.int32()), lists)],
                names=["toxic", "others", "sentences"])

    found = texts.mapInArrow(describe, "toxic int, others bigint, sentences array<array<int>>").toArrow().combine_chunks()
    weights = np.zeros(BUCKETS, np.float32)
    if not found.num_rows:
        return ToxicityModel(weights, -20.0, 0.0)
    lists = found["sentences"].combine_chunks()
    document = np.repeat(np.arange(found.num_rows), lists.value_lengths().to_numpy())
    words = lists.flatten()
    sentence = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
    w, base, leak = fit(found["toxic"].to_numpy() > 0, document, sentence, words.flatten().to_numpy(), found["others"].to_numpy(),
                        len(buckets))
    weights[buckets] = w
    return ToxicityModel(weights, base, leak)


def score(documents: DataFrame, model: ToxicityModel, least: float = 0.5, column: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability that a text is toxic, and ``offending``, its sentences with a probability of ``least`` or more.

    Texts are read whole. Null and empty ones have no sentences and the lowest toxicity. Input columns of the two new names are replaced.
    """
    told = ArrayType(StructType([StructField("sentence", StringType()), StructField("probability", DoubleType())]))
    new = StructType([StructField("toxicity", DoubleType()), StructField("offending", told)])
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 4 MB, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, column):
            toxicity, offending = shared.value.judge(batch.column(batch.schema.get_field_index(column)), least)
            yield with_columns(batch, {"toxicity": pa.array(toxicity), "offending": offending})

    return documents.mapInArrow(run, with_fields(documents.schema, new))
