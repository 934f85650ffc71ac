"""Micro-batch sinks and runners.

A batch-folder sink writes micro-batch ``n`` to ``root/batch_id=n``. A replayed
batch (after a failure, the checkpoint re-runs its id) overwrites its own
folder, so each batch lands exactly once. Keyed results are read back as the
latest row per key across batch folders (merge on read), so a micro-batch
writes only its own rows, never the whole table.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellar.sources.tables import _fs_and_path, list_snapshots, path_exists, publish_snapshot, snapshot_path


class BatchFolderSink:
    """foreachBatch target: write ``transform(batch)`` (default: the batch) to ``root/batch_id=<n>``.

    ``outputs`` maps further folders to transforms, for rejects or audit rows;
    the batch is cached while it is read more than once.
    """

    def __init__(self, root: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
        self.root = root
        self.transform = transform
        self.outputs = outputs or {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cached = bool(self.outputs)
        if cached:
            batch.persist()
        try:
            main = self.transform(batch) if self.transform else batch
            main.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")
            for folder, fn in self.outputs.items():
                fn(batch).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        finally:
            if cached:
                batch.unpersist()


def _batches(spark: SparkSession, root: str, after: int) -> list[int]:
    """The numbers of the complete batches under ``root`` that follow batch ``after``."""
    fs, path = _fs_and_path(spark, root)
    if not fs.exists(path):
        return []
    found = [f.getPath() for f in fs.listStatus(path) if f.getPath().getName().startswith("batch_id=")]
    return sorted(n for f in found if (n := int(f.getName().split("=")[1])) > after and fs.exists(f.suffix("/_SUCCESS")))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """What all batches under ``root`` have written, with their batch_id; empty when none has landed.

    After :func:`compact`, only the newest base and the batches after it are opened.
    """
    full = f"{schema}, batch_id bigint"
    bases = list_snapshots(spark, f"{root}/_bases")
    if not bases:
        return spark.read.schema(full).parquet(root) if path_exists(spark, root) else spark.createDataFrame([], full)
    base = spark.read.schema(full).parquet(snapshot_path(f"{root}/_bases", bases[-1]))
    newer = [f"{root}/batch_id={n}" for n in _batches(spark, root, int(bases[-1]))]
    return base.unionByName(spark.read.schema(full).option("basePath", root).parquet(*newer)) if newer else base


def compact(spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame] | None = None) -> int | None:
    """Write the newest base and all complete batches after it as one new base; returns its last batch, or None without any new.

    ``merge`` may leave out rows that no reader needs, such as repeats and older versions; it keeps all columns. The new base counts
    from the moment it is complete. Readers that began before go on with the files that they know, as none is
    removed, and the stream may write further batches meanwhile.
    """
    bases = list_snapshots(spark, f"{root}/_bases")
    new = _batches(spark, root, int(bases[-1]) if bases else -1)
    if not new:
        return None
    rows = read_batches(spark, root, schema).where(F.col("batch_id") <= new[-1])
    # Names of equal length sort by number.
    publish_snapshot(merge(rows) if merge else rows, f"{root}/_bases", f"{new[-1]:019}")
    return new[-1]


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key (a partial-aggregated max_by)."""
    others = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order)).alias("_w")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])


def _start(writer: DataStreamWriter, checkpoint: str, state_partitions: int | None,
           no_data_batches: bool, every: str | None = None) -> StreamingQuery:
    """Start ``writer`` with per-query settings.

    A query copies the session's settings when it starts, so these are set
    only around ``start()``: ``state_partitions`` is the number of state store
    partitions (fixed by the first run of a checkpoint); ``no_data_batches``
    runs extra micro-batches without input only to evict expired state, which a
    run over what is available now can leave to the next run. With ``every``, the query
    starts a batch at that interval until it is stopped.
    """
    spark = SparkSession.active()
    wanted = {"spark.sql.streaming.noDataMicroBatches.enabled": str(no_data_batches).lower()}
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    saved = {k: spark.conf.get(k, None) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        return writer.option("checkpointLocation", checkpoint).trigger(
            **{"processingTime": every} if every else {"availableNow": True}).start()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_until_stopped(writer: DataStreamWriter, checkpoint: str, every: str = "10 seconds",
                      state_partitions: int | None = None) -> StreamingQuery:
    """Start a query that takes up new input every so often until its ``stop()``. A later start goes on from the checkpoint."""
    return _start(writer, checkpoint, state_partitions, False, every)


def run_available(writer: DataStreamWriter, checkpoint: str, state_partitions: int | None = None,
                  no_data_batches: bool = False) -> StreamingQuery:
    """Run a query over everything available now (respecting rate limits), then stop; failures raise."""
    q = _start(writer, checkpoint, state_partitions, no_data_batches)
    q.awaitTermination()
    return q


def run_side_by_side(writers: dict[str, DataStreamWriter], batches: int | None = None, poll_s: float = 0.2) -> None:
    """Run several queries (by checkpoint) at once over everything available now, or stop each after ``batches`` micro-batches.

    If one fails, the others are stopped and the failure raises.
    """
    queries = []
    try:
        for checkpoint, writer in writers.items():
            queries.append(_start(writer, checkpoint, None, False))
        while running := [q for q in queries if q.isActive]:
            for q in running:
                if batches and _batches_done(q) >= batches:
                    q.stop()
            if any(q.exception() for q in queries):
                break
            time.sleep(poll_s)
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        q.awaitTermination()


def _batches_done(query: StreamingQuery) -> int:
    return len([p for p in query.recentProgress if p.get("numInputRows", 0) > 0])


def run_some_batches(writer: DataStreamWriter, checkpoint: str, batches: int, poll_s: float = 0.2,
                     state_partitions: int | None = None) -> int:
    """Start a query over what is available and stop it after ``batches`` micro-batches complete.

    Returns the number of batches that completed. A restart from the same
    checkpoint continues after the last committed batch.
    """
    q = _start(writer, checkpoint, state_partitions, False)
    done = 0
    while q.isActive:
        done = _batches_done(q)
        if done >= batches:
            q.stop()
            break
        time.sleep(poll_s)
    q.awaitTermination()
    return done
