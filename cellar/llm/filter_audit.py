"""What each filter of a chain removes in every possible order, from one look at each document.

The filters that a document fails decide which subsets of filters it would survive.
These are the bits of one word, 32 for five filters. Adding up the words bit by bit gives the
number of survivors of every subset, and every order of the filters only steps from one
subset to the next. So no order is ever run.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word has a bit for each subset of the filters.
MOST_FILTERS = 5
#: Groups of documents that a task adds up before it passes them on.
HELD_GROUPS = 10_000


def survival_words(filters: int) -> np.ndarray:
    """For each set of failed filters, the word whose bit ``s`` says whether subset ``s`` of the filters lets a document pass."""
    subsets = np.arange(1 << filters, dtype=np.uint64)
    return np.array([(np.uint64(1) << subsets[subsets & failed == 0]).sum() for failed in subsets], np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Carry-save addition: three words of one weight leave one word of sums, and
    one of carries with twice the weight. Only the few words left of each weight are taken apart.
    """
    counts, weight, bits = np.zeros(32, np.int64), 1, np.arange(32, dtype=np.uint32)
    while len(words):
        carries = [words[:0]]
        while (n := len(words) // 3):
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * n:]])
        counts += weight * (words[:, None] >> bits & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def subset_survivors(documents: DataFrame, filters: int, labels: int) -> DataFrame:
    """Survivors of every subset of the filters: (part, subset, survivors), ``survivors`` being an array.

    ``documents`` has ``part`` (text), ``failed``, an integer whose bits are the failed filters, and
    ``labels``, one whose bits are the labels. The first survivor count is of all documents, the others are of those
    with each label. Documents are counted where they are; one row per task, part and set of labels is shuffled.
    """
    words = survival_words(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, np.ndarray] = {}

        def rows() -> pa.RecordBatch:
            found = np.array(list(held.values()), np.int64).reshape(len(held), 32)[:, :1 << filters]
            cuts = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in held], pa.string()), pa.array([x for _, x in held], pa.int32()),
                 pa.ListArray.from_arrays(cuts, pa.array(found.ravel()))], names=["part", "labels", "counts"])

        for batch in batches:
            part = batch["part"].dictionary_encode()
            kind = part.indices.to_numpy().astype(np.int64) << labels | batch["labels"].to_numpy()
            order = np.argsort(kind, kind="stable")
            found, firsts = np.unique(kind[order], return_index=True)
            own = words[batch["failed"].to_numpy()][order]
            names = part.dictionary.to_pylist()
            for k, some in zip(found.tolist(), np.split(own, firsts[1:])):
                key = names[k >> labels], k & (1 << labels) - 1
                held[key] = held.get(key, 0) + bit_counts(some)
            if len(held) > HELD_GROUPS:
                yield rows()
                held.clear()
        yield rows()

    counted = documents.select("part", "failed", "labels").mapInArrow(count, "part string, labels int, counts array<bigint>")
    each = counted.select("part", "labels", F.posexplode("counts").alias("subset", "n"))
    sums = [F.sum("n")] + [F.sum(F.when(F.col("labels").bitwiseAND(1 << i) > 0, F.col("n")).otherwise(0)) for i in range(labels)]
    return each.groupBy("part", "subset").agg(F.array(*sums).alias("survivors"))


def _report(names: list[str], labels: list[str]):
    """From the survivors of all subsets, one row for each step of each order of the filters."""
    n = len(names)
    everything = (1 << n) - 1
    weights = [factorial(k) * factorial(n - 1 - k) for k in range(n)]

    def rows(part: str, kept: list[list[int]]) -> Iterator[tuple]:
        shares = [sum(weights[s.bit_count()] * (kept[s][0] - kept[s | 1 << f][0]) for s in range(1 << n) if not s >> f & 1)
                  for f in range(n)]
        for order in permutations(range(n)):
            before = 0
            for step, f in enumerate(order, 1):
                after, alone = before | 1 << f, everything & ~(1 << f)
                lost = [a - b for a, b in zip(kept[before], kept[after])]
                yield (part, "".join(names[i] for i in order), step, kept[after][0], lost[0],
                       kept[0][0] - kept[1 << f][0] - lost[0], kept[alone][0] - kept[everything][0], *lost[1:], shares[f])
                before = after

    columns = [("part", "string"), ("filter_order", "string"), ("step", "int"),
               *[(c, "bigint") for c in ("kept", "removed", "redundant", "unique_fails", *[f"{x}_lost" for x in labels], "shapley")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}
        for batch in batches:
            for row in batch.to_pylist():
                found = zip(*rows(row["part"], row["survivors"]))
                yield pa.RecordBatch.from_arrays([pa.array(v, types[t]) for v, (_, t) in zip(found, columns)],
                                                 names=[c for c, _ in columns])

    return run, ", ".join(f"{c} {t}" for c, t in columns)


def audit(documents: DataFrame, part: Column, filters: Mapping[str, Column], labels: Mapping[str, Column]) -> DataFrame:
    """What every filter does at every step of every order in which the filters could run.

    ``filters`` gives for each of up to five one-letter names whether a document fails, ``labels`` marks the
    documents whose loss counts separately. A null filter passes, a null label doesn't mark, a null part is the empty text.

    Returns, per part, order and step (from 1): ``kept`` after the step, ``removed`` by it, ``redundant``, the documents
    that fail its filter but were removed earlier, ``unique_fails``, those that fail no other filter,
    ``<label>_lost`` of those removed, and ``shapley``, what the filter removes in all orders together.
    Without documents there are no parts.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters")

    def bits(flags: Mapping[str, Column]) -> Column:
        return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(flags.values())), F.lit(0)).cast("int")

    marked = documents.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), bits(filters).alias("failed"),
                              bits(labels).alias("labels"))
    counts = subset_survivors(marked, len(filters), len(labels))
    # One row per subset, so at most 32 in each part.
    by_part = counts.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", "survivors"))).alias("found"))
    run, schema = _report(list(filters), list(labels))
    return by_part.select("part", F.col("found.survivors").alias("survivors")).mapInArrow(run, schema)


def with_first_copies(documents: DataFrame, key: str, digest: str, name: str) -> DataFrame:
    """Add ``name``: whether no row with the same ``digest`` has a smaller ``key``.

    The smallest key of each digest is found by aggregation and joined by key and digest together, so copies of
    one text never meet in one task. Rows that share the smallest key are all first. A row without a key
    has no place in the order: it is first and makes no other row a copy.
    """
    least = documents.groupBy(F.col(digest).alias("_digest")).agg(F.min(key).alias("_least")).where("_least IS NOT NULL")
    found = documents.join(least, (documents[key] == least["_least"]) & (documents[digest] == least["_digest"]), "left")
    return found.select(*[documents[c] for c in documents.columns],
                        (F.col("_least").isNotNull() | documents[key].isNull()).alias(name))
