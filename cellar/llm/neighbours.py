"""Nearest neighbours by inner product over learned partitions.

A sample of the vectors forms a graph of nearest neighbours, which is cut into
parts of equal size with few edges between them. A small network learns from it in
which parts a vector's neighbours are. Every vector is stored in its most
probable part, a query goes to several, and there all products are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from cellar.llm.batches import with_fields
from cellar.session import work_dir

#: Vectors, and queries, that one task compares at a time.
BLOCK = 8192


def neighbour_graph(vectors: np.ndarray, degree: int = 16) -> np.ndarray:
    """For each vector the numbers of its ``degree`` nearest others."""
    out = np.empty((len(vectors), degree), np.int64)
    for a in range(0, len(vectors), 512):
        near = vectors[a:a + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        out[a:a + 512] = np.argpartition(near, -degree, 1)[:, -degree:]
    return out


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12, slack: float = 1.1) -> np.ndarray:
    """Cut a graph into ``parts`` of at most ``slack`` times the mean size, with few edges between them.

    Halving the vectors along their main direction again and again gives a first cut. Then
    each vertex moves to the part that most of its neighbours are in, while there is room.
    """
    n, part = len(vectors), np.zeros(len(vectors), np.int64)
    groups = [(np.arange(n), parts)]
    done = 0
    rng = np.random.default_rng(3)
    while groups:
        who, k = groups.pop()
        if k == 1:
            part[who] = done
            done += 1
            continue
        x = vectors[who] - vectors[who].mean(0)
        way = rng.normal(size=x.shape[1])
        for _ in range(8):
            way = x.T @ (x @ way)
            way /= np.linalg.norm(way) + 1e-30
        order, cut = np.argsort(x @ way, kind="stable"), len(who) * (k // 2) // k
        groups += [(who[order[:cut]], k // 2), (who[order[cut:]], k - k // 2)]
    room = int(np.ceil(n / parts * slack))
    sizes = np.bincount(part, minlength=parts)
    back = np.argsort(graph.ravel(), kind="stable")
    ends = np.searchsorted(graph.ravel()[back], np.arange(n + 1))
    for _ in range(rounds):
        moved = 0
        for v in rng.permutation(n).tolist():
            around = np.bincount(part[np.concatenate([graph[v], back[ends[v]:ends[v + 1]] // graph.shape[1]])], minlength=parts)
            now = part[v]
            best = int(np.where(sizes < room, around, -1).argmax())
            if around[best] > around[now]:
                part[v] = best
                sizes[now] -= 1
                sizes[best] += 1
                moved += 1
        if moved < n / 200:
            break
    return part


@dataclass
class Router:
    """A network of one hidden layer that scores the parts for a vector."""

    inner: np.ndarray
    shift: np.ndarray
    outer: np.ndarray
    bias: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(vectors @ self.inner + self.shift, 0) @ self.outer + self.bias


def train_router(vectors: np.ndarray, wanted: np.ndarray, hidden: int = 192, rounds: int = 25) -> Router:
    """Learn the ``wanted`` shares of each vector's neighbours in the parts (Adam on cross-entropy)."""
    rng, n, d = np.random.default_rng(4), *vectors.shape
    w = [rng.normal(0, (2 / d) ** 0.5, (d, hidden)), np.zeros(hidden), np.zeros((hidden, wanted.shape[1])), np.zeros(wanted.shape[1])]
    w = [x.astype(np.float32) for x in w]
    mean, square, step = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w], 0
    for epoch in range(rounds):
        order = rng.permutation(n)
        for a in range(0, n, 256):
            x, y = vectors[order[a:a + 256]], wanted[order[a:a + 256]]
            h = np.maximum(x @ w[0] + w[1], 0)
            p = h @ w[2] + w[3]
            p = np.exp(p - p.max(1, keepdims=True))
            miss = (p / p.sum(1, keepdims=True) - y) / len(x)
            back = miss @ w[2].T * (h > 0)
            step += 1
            for i, slope in enumerate([x.T @ back, back.sum(0), h.T @ miss, miss.sum(0)]):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.99 * square[i] + 0.01 * slope**2
                pace = 0.01 * (1 - epoch / rounds)
                w[i] = w[i] - pace * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    return Router(*w)


def learn_parts(sample: np.ndarray, parts: int) -> Router:
    """The router for ``parts`` balanced parts of the neighbour graph of a sample."""
    sample = np.asarray(sample, np.float32)
    graph = neighbour_graph(sample, min(16, len(sample) - 1))
    part = balanced_parts(sample, graph, parts)
    wanted = np.zeros((len(sample), parts), np.float32)
    for near in (np.arange(len(sample))[:, None], graph):
        np.add.at(wanted, (np.arange(len(sample))[:, None], part[near]), 1 / (graph.shape[1] + 1))
    return train_router(sample, wanted)


def enough_parts(router: Router, sample: np.ndarray, k: int, recall: float) -> int:
    """How many most probable parts hold ``recall`` of the ``k`` nearest neighbours, measured within a sample.

    In all the vectors the nearest are nearer still, so that the share is higher there.
    """
    asked = sample[:1000]
    near = asked @ sample.T
    near[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    nearest = np.argpartition(near, -k, 1)[:, -k:]
    scores = router.scores(sample)
    place = np.argsort(np.argsort(-scores[:len(asked)], 1), 1)
    rank = place[np.arange(len(asked))[:, None], scores.argmax(1)[nearest]]
    return int(np.ceil(np.quantile(rank, recall))) + 1


def _usable(vectors: DataFrame, column: str) -> DataFrame:
    x = F.col(column)
    return vectors.where(x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0))


def _matrix(table: pa.Table | pa.RecordBatch, kind: type) -> np.ndarray:
    column = table["embedding"]
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.to_numpy(zero_copy_only=False).astype(kind).reshape(table.num_rows, -1)


def _routed(vectors: DataFrame, router: Router | None, count: int) -> DataFrame:
    """Add ``parts``, the ``count`` most probable ones."""
    shared = vectors.sparkSession.sparkContext.broadcast(router)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            best = np.zeros((batch.num_rows, 1), int)
            if shared.value:
                best = np.argsort(-shared.value.scores(_matrix(batch, np.float32)), 1, kind="stable")[:, :count]
            cuts = pa.array(np.arange(len(best) + 1) * best.shape[1], pa.int32())
            parts = pa.ListArray.from_arrays(cuts, pa.array(best.ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, parts], names=[*batch.schema.names, "parts"])

    return vectors.mapInArrow(run, with_fields(vectors.schema, StructType([StructField("parts", ArrayType(IntegerType()))])))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, part_size: int = 2000,
            sample: int = 10_000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product to each row of ``queries``, both (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the product in double precision; ties go
    to the smaller vec_id. A query never finds its own vec_id, and finds all others where they are few. Null, zero and
    non-finite vectors take no part, nor do those of another length than most.
    Equal vectors are compared once. Parts hold about ``part_size`` vectors. About ``sample``
    vectors reach the driver to learn the parts and how many of them a query needs for ``recall``.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "neighbours")
    vectors, queries = (_usable(v.select("vec_id", "embedding").where("vec_id IS NOT NULL"), "embedding") for v in (vectors, queries))
    length = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = length["n"] if length else 0
    vectors, queries = (v.where(F.size("embedding") == length) for v in (vectors, queries))

    # Of equal vectors, no query needs more than the k + 1 smallest ids.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = vectors.distinct().withColumn("place", place).where(F.col("place") <= k + 1)
    few.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    count = stored.count()
    parts, router, needed = max(1, round(count / part_size)), None, 1
    if parts > 1:
        chosen = F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) < int(min(1, sample / count) * (1 << 30))
        learned = _matrix(stored.where(chosen).select("embedding").toArrow(), np.float32)
        parts = min(parts, len(learned) // 40)
        router = learn_parts(learned, parts)
        needed = min(parts, enough_parts(router, learned, k, recall))

    asked = queries.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    _routed(stored, router, 1).write.parquet(f"{folder}/stored")
    _routed(asked, router, needed).write.parquet(f"{folder}/asked")
    stored, asked = (spark.read.parquet(f"{folder}/{x}").withColumn("part", F.explode("parts")).drop("parts") for x in ("stored", "asked"))
    # Large parts are cut on both sides, and each piece of the one meets each of the other. One row per part.
    sizes = stored.groupBy("part").agg(F.ceil(F.count("ids") / BLOCK).cast("int").alias("v")).join(
        asked.groupBy("part").agg(F.ceil(F.count("query") / BLOCK).cast("int").alias("q")), "part")
    left = stored.join(F.broadcast(sizes), "part").select(
        "embedding", "ids", "part", F.pmod(F.xxhash64("embedding"), "v").cast("int").alias("v"),
        F.explode(F.sequence(F.lit(0), F.col("q") - 1)).alias("q"))
    right = asked.join(F.broadcast(sizes), "part").select(
        "embedding", "query", "part", F.pmod(F.xxhash64("embedding"), "q").cast("int").alias("q"),
        F.explode(F.sequence(F.lit(0), F.col("v") - 1)).alias("v"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        found = [(none, none, none, none.astype(float))]
        if left.num_rows and right.num_rows:
            x, y, query = _matrix(left, float), _matrix(right, float), right["query"].to_numpy()
            ids = left["ids"].combine_chunks()
            ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
            begins = ids.offsets.to_numpy().astype(np.int64)
            flat, begins = ids.flatten().to_numpy(), begins - begins[0]
            for a in range(0, len(y), 256):
                near = y[a:a + 256] @ x.T
                least = np.partition(near, -k - 1, 1)[:, -k - 1, None] if len(x) > k + 1 else -np.inf
                i, j = np.nonzero(near >= least)
                each = begins[j + 1] - begins[j]
                upto = np.cumsum(each)
                vec = flat[np.arange(upto[-1]) + np.repeat(begins[j] - upto + each, each)]
                i, score = np.repeat(i, each), np.repeat(near[i, j], each)
                order = np.lexsort((vec, -score, i))
                i = i[order]
                first = np.arange(len(i)) - np.searchsorted(i, i) <= k
                asking, sizes = np.unique(i[first], return_counts=True)
                found.append((query[a + asking], sizes, vec[order][first], -score[order][first]))
        asking, sizes, vec, away = map(np.concatenate, zip(*found))
        near = pa.StructArray.from_arrays([pa.array(away), pa.array(vec)], ["away", "vec_id"])
        cuts = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pa.table({"query": asking, "near": pa.ListArray.from_arrays(cuts, near)})

    found = left.groupBy("part", "v", "q").cogroup(right.groupBy("part", "v", "q")).applyInArrow(
        compare, "query bigint, near array<struct<away: double, vec_id: bigint>>")
    # A query has one list of k + 1 from each piece that it went to.
    lists = found.groupBy("query").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near"))
    same = queries.distinct().join(asked.select("embedding", "query").distinct(), "embedding").join(lists, "query")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (same.select(F.col("vec_id").alias("query_id"), "near").select("query_id", F.posexplode(others).alias("rank", "x"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", (-F.col("x.away")).alias("score")))
