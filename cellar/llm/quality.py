"""A quality classifier for graded ratings: cumulative-link (ordinal logistic) regression on hashed text.

All grades share one set of weights, which give a text its score; ordered
thresholds on the score divide the grades. So the model states for each text the
probability of each grade or better, and the expected grade.

A text is described by the words and beginnings of words it holds, whatever their
number, and by the shares of word shapes (letters, capitals, digits and signs) among its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from cellar.llm.batches import by_text_size, with_columns, with_fields
from cellar.llm.words import text_bytes, word_hashes
from cellar.session import work_dir

#: Weights: the first half for words, the second for shapes.
BUCKETS = 1 << 21
#: Bytes of the beginnings of words.
HEADS = (4, 6)


def _letters(shapes: bool) -> np.ndarray:
    """What each byte stands for in words (0: between words)."""
    out = np.zeros(256, np.uint8)
    out[ord("a"):ord("z") + 1] = ord("a") if shapes else np.arange(ord("a"), ord("z") + 1)
    out[ord("A"):ord("Z") + 1] = ord("A") if shapes else np.arange(ord("a"), ord("z") + 1)
    out[128:] = ord("a") if shapes else np.arange(128, 256)
    out[ord("0"):ord("9") + 1] = ord("0")
    if shapes:
        signs = [c for c in range(33, 127) if not out[c]]
        out[signs] = signs
    return out


_WORDS, _SHAPES = _letters(False), _letters(True)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and value of each feature of each text, in order of text."""
    data, begins = text_bytes(texts)
    n, half = len(begins) - 1, BUCKETS // 2

    def counted(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
        text = np.repeat(np.arange(n), np.diff(firsts))
        found, counts = np.unique(text * half + (hashes % np.uint64(half)).astype(np.int64), return_counts=True)
        return found // half, found % half, counts

    words, firsts, *heads = word_hashes(data, begins, _WORDS, HEADS)
    parts = [counted(h, firsts) for h in (words, *heads)]
    text, bucket = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    # Runs of one kind of sign count as one sign.
    kind = _SHAPES[data]
    kept = np.ones(len(data), bool)
    kept[1:] = kind[1:] != kind[:-1]
    kept[begins[:-1][begins[:-1] < len(data)]] = True
    shape_begins = np.concatenate([[0], np.cumsum(kept)])[begins]
    shapes, firsts = word_hashes(data[kept], shape_begins, _SHAPES)
    shape_text, shape, counts = counted(shapes, firsts)
    values = np.concatenate([np.ones(len(text)), 10 * counts / np.diff(firsts)[shape_text]])
    text, bucket = np.concatenate([text, shape_text]), np.concatenate([bucket, shape + half])
    order = np.argsort(text, kind="stable")
    return text[order], bucket[order], values[order]


@dataclass
class GradeModel:
    """``weights`` of the buckets and rising ``thresholds``, one less than there are grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """For each text, the probability of grade 1 or better, 2 or better, and so on."""
        text, bucket, value = features(texts)
        score = np.bincount(text, self.weights[bucket] * value, len(texts))
        return _sigmoid(score[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def telling_features(described: DataFrame, grades: dict[int, int], least_z: float) -> DataFrame:
    """The buckets that go with some grade or better, or with less, by ``least_z`` standard deviations.

    ``described`` has a row (text, grade, bucket, value) per feature of a text, and ``grades`` the number of texts of each grade.
    """
    n = sum(grades.values())
    value, sums, tests = F.col("value").cast("double"), F.sum("value"), []
    for k in range(1, max(1, *grades) + 1):
        share = sum(c for g, c in grades.items() if g >= k) / n
        away = F.when(F.col("grade") >= k, 1 - share).otherwise(-share) / max((share * (1 - share)) ** 0.5, 1e-9)
        tests.append(F.abs(F.sum(value * away)))
    # Shapes nearly all texts have, so values are taken from their mean.
    spread = F.sqrt(F.greatest(F.sum(value * value) - sums * sums / n, F.lit(1e-9)))
    return described.groupBy("bucket").agg(
        (F.greatest(*tests, F.lit(0.0)) >= least_z * spread).alias("telling")).where("telling").select("bucket")


def fit(text: np.ndarray, bucket: np.ndarray, value: np.ndarray, grade: np.ndarray, rounds: int = 500,
        sparsity: float = 1e-3) -> GradeModel:
    """Fit weights and thresholds to rated texts by likelihood, with a small penalty on the sum of absolute weights.

    ``text``, ``bucket`` and ``value`` describe one feature each, and ``grade`` one text each.
    """
    n, last = len(grade), int(grade.max(initial=1))
    used, column = np.unique(bucket, return_inverse=True)
    share = np.array([(grade >= k).mean() for k in range(1, last + 1)]).clip(0.01, 0.99)
    thresholds = -np.log(share / (1 - share))
    thresholds += np.arange(last) * 1e-3
    w = np.zeros(len(used))
    square_w, square_t = np.full(len(used), 1e-8), np.full(last, 1e-8)
    rows = np.arange(n)
    for _ in range(rounds):
        score = np.bincount(text, w[column] * value, n)
        tail = np.hstack([np.ones((n, 1)), _sigmoid(score[:, None] - thresholds), np.zeros((n, 1))])
        p = np.maximum(tail[rows, grade] - tail[rows, grade + 1], 1e-9)
        steep = tail * (1 - tail)
        by_score = (steep[rows, grade] - steep[rows, grade + 1]) / p
        slope_w = np.bincount(column, by_score[text] * value, len(used)) / n
        # A threshold lowers the grades above it and raises those below.
        slope_t = np.array([(np.where(grade == k - 1, steep[:, k], 0) - np.where(grade == k, steep[:, k], 0)) @ (1 / p)
                            for k in range(1, last + 1)]) / n
        square_w, square_t = square_w + slope_w**2, square_t + slope_t**2
        pace = 0.5 / np.sqrt(square_w)
        w = w + pace * slope_w
        w = np.sign(w) * np.maximum(np.abs(w) - pace * sparsity, 0)
        thresholds = np.maximum.accumulate(thresholds + 0.2 * slope_t / np.sqrt(square_t))
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = w
    return GradeModel(weights, thresholds)


def train(documents: DataFrame, ratings: DataFrame, sample: int = 8000, least_z: float = 5.0) -> GradeModel:
    """Train on documents with ratings (doc_id, grade), grades from 0, the worst.

    Training uses the ``sample`` rated documents whose ids have the smallest
    hashes; null grades don't count. Of a
    doc_id with several ratings the lowest is taken. Without ratings, every text gets the same grade.

    Only features that tell grades apart by ``least_z`` standard deviations have a weight. The many chance words have
    none, so that long texts aren't judged by their length. They are left out where the texts are read, so that what
    reaches the driver doesn't grow with the length of texts.
    """
    spark, folder = documents.sparkSession, work_dir(documents.sparkSession, "ratings")
    rated = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", F.col("grade").cast("int").alias("grade"))
    chosen = rated.groupBy("doc_id").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # At most ``sample`` rows.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            text, bucket, value = features(batch.column(batch.schema.get_field_index("text")))
            cuts = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("grade")), pa.ListArray.from_arrays(cuts, pa.array(bucket, pa.int32())),
                 pa.ListArray.from_arrays(cuts, pa.array(value, pa.float32()))], names=["grade", "buckets", "shares"])

    described = texts.mapInArrow(describe, "grade int, buckets array<int>, shares array<float>")
    described.withColumn("text", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    grade = stored.select("text", "grade").orderBy("text").toArrow()
    if not grade.num_rows:
        return GradeModel(np.zeros(BUCKETS, np.float32), np.zeros(1))
    numbers, grade = grade["text"].to_numpy(), grade["grade"].to_numpy().astype(np.int64)
    each = stored.select("text", "grade", F.inline(F.arrays_zip(F.col("buckets").alias("bucket"), F.col("shares").alias("value"))))
    telling = telling_features(each, dict(enumerate(np.bincount(grade).tolist())), least_z)
    # At most ``BUCKETS`` rows of one number.
    found = each.join(F.broadcast(telling), "bucket").select("text", "bucket", "value").orderBy("text", "bucket").toArrow()
    return fit(np.searchsorted(numbers, found["text"].to_numpy()), found["bucket"].to_numpy(),
               found["value"].to_numpy().astype(float), grade)


def grade(documents: DataFrame, model: GradeModel, column: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``tails``, the probabilities of grade 1 or better, 2 or better, and so on.

    Texts are read whole; null and empty ones are graded as texts without words.
    Input columns of the two new names are replaced.
    """
    new = StructType([StructField("expected_grade", DoubleType()), StructField("tails", ArrayType(DoubleType()))])
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 8 MB, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, column):
            tails = shared.value.tails(batch.column(batch.schema.get_field_index(column)))
            cuts = pa.array(np.arange(len(tails) + 1) * tails.shape[1], pa.int32())
            yield with_columns(batch, {"expected_grade": pa.array(tails.sum(1)),
                                       "tails": pa.ListArray.from_arrays(cuts, pa.array(tails.ravel()))})

    return documents.mapInArrow(run, with_fields(documents.schema, new))


def select(documents: DataFrame, ratings: DataFrame, least: float = 0.25, sample: int = 8000) -> DataFrame:
    """The documents that have the best grade with a probability of ``least`` or more, with the columns of :func:`grade`."""
    return grade(documents, train(documents, ratings, sample)).where(F.element_at("tails", -1) >= least)
