"""Distributed row numbering, running aggregates and time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.session import checkpoint_root


def _segments(ranged: DataFrame, within: dict[str, Column] | None = None) -> DataFrame:
    """Tag each row of a range-partitioned frame with its partition (``_part``), add the columns ``within``, and store it once.

    The partition id is read in several branches of the plan (local numbering
    and partition totals); a reliable checkpoint in the session's checkpoint
    folder fixes it, so a recomputed or differently coalesced branch cannot
    assign another id.
    """
    checkpoint_root(ranged.sparkSession)
    return ranged.withColumn("_part", F.spark_partition_id()).withColumns(within or {}).checkpoint()


def number_rows(df: DataFrame, order_cols: list[str | Column], partitions: int | None = None,
                name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` in the total order ``order_cols`` without a single-partition window.

    Rows are range-partitioned by the order, numbered within their partition,
    and shifted by the row counts of the partitions before them. That table has
    one row per partition, so broadcasting it is bounded by the partition count.
    """
    ranged = _segments(df.repartitionByRange(partitions, *order_cols) if partitions
                       else df.repartitionByRange(*order_cols))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition.
    starts = sizes.withColumn("_start", F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
    return (local.join(F.broadcast(starts.select("_part", "_start")), "_part")
            .withColumn(name, (F.col("_start") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_start"))


def running_sum(df: DataFrame, group_cols: list[str], order_cols: list[str], value: str | Column,
                name: str = "running", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group up to this one in ``order_cols``."""
    return running_agg(df, group_cols, order_cols, value, "sum", name, partitions)


def running_agg(df: DataFrame, group_cols: list[str], order_cols: list[str], value: str | Column, op: str,
                name: str = "running", partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``op`` (sum, max or min) of ``value`` over the rows of the same group up to and
    including this one in ``order_cols``; null until the group has seen a non-null value.

    A segmented prefix computation that does not put a whole group in one
    task: rows are range-partitioned by (group, order) and aggregated within
    each partition. Only the last group of a partition can go on in the next
    one, so what earlier partitions add is one row per partition, and the
    rows themselves don't move again for it.
    """
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[op]
    v = F.col(value) if isinstance(value, str) else value
    keys = group_cols + order_cols
    upto = Window.partitionBy("_part", *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = _segments(df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys),
                      {"_local": agg(v).over(upto), "_local_n": F.count(v).over(upto)})
    group = F.struct(*group_cols)
    # The row with the most values of a partition's last group has seen all of them there.
    ends = local.groupBy("_part").agg(F.max(group).alias("_group"), F.max_by(
        F.struct("_local", "_local_n"), F.struct(group, "_local_n")).alias("_end"))
    so_far = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = ends.select("_part", "_group", agg("_end._local").over(so_far).alias("_agg"), F.sum("_end._local_n").over(so_far).alias("_n"))
    # One row per partition.
    earlier = reached.select("_part", F.lag(F.struct("_group", "_agg", "_n")).over(Window.orderBy("_part")).alias("_earlier"))
    goes_on = group.eqNullSafe(F.col("_earlier._group"))
    before, before_n = F.when(goes_on, F.col("_earlier._agg")), F.when(goes_on, F.col("_earlier._n")).otherwise(0)
    if op == "sum":
        combined = F.coalesce(before, F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        combined = (F.greatest if op == "max" else F.least)(before, F.col("_local"))
    total = F.when(before_n + F.col("_local_n") > 0, combined)
    return local.join(F.broadcast(earlier), "_part").select(*df.columns, total.alias(name))


def time_series(df: DataFrame, time_col: str, series_cols: list[str], start, end, bucket: str | None = None,
                value: Column | None = None, value_name: str = "value") -> DataFrame:
    """Rows with ``start <= time < end``, optionally bucketed (``date_trunc`` unit) and counted or summed per series."""
    rows = df.where((F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(end)))
    if bucket is None:
        return rows
    t = F.date_trunc(bucket, F.col(time_col)).alias(bucket)
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    return rows.groupBy(t, *series_cols).agg(agg.alias(value_name))


def wide_series(long: DataFrame, time_col: str, series_col: str, value_col: str, series: list) -> DataFrame:
    """One column per series value (listed, so no extra pass discovers them), one row per time."""
    return long.groupBy(time_col).pivot(series_col, series).agg(F.first(value_col))


def _merged(spans: DataFrame, by: list[str], gap: int) -> DataFrame:
    """Join the spans of each group that follow each other by at most ``gap``, and number the results (``_n``)."""
    order = Window.partitionBy(*by).orderBy("session_start")
    # Differences of 64-bit numbers need more digits.
    apart = F.col("session_start").cast("decimal(20,0)") - F.lag("session_end").over(order)
    numbered = spans.withColumn("_new", F.when(apart <= gap, 0).otherwise(1)).withColumn(
        "_n", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sums = [c for c in spans.columns if c not in (*by, "_part", "session_start", "session_end")]
    return numbered.groupBy(*by, "_n").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                           *[F.sum(c).alias(c) for c in sums])


def sessions(events: DataFrame, group: str, time: str, gap: int, counts: dict[str, Column], part: int = 1000) -> DataFrame:
    """Split each group's events where more than ``gap`` passes between two: group, session_start, session_end and ``counts``.

    Events within one stretch of length ``gap`` always belong together, so they are summed up first, in
    whatever order they came. What is left of a group is cut into parts of ``part``
    stretches, which different tasks merge. Only a session in the first or last stretch of a part can go on in
    another; a last step merges these few. So no task sees all events of a group.
    """
    t = F.col(time)
    whole = lambda name, by: F.expr(f"`{name}` div {by} - if(`{name}` % {by} < 0, 1, 0)")  # rounds down below zero, too
    short = events.groupBy(group, whole(time, gap).alias("_stretch")).agg(
        F.min(t).alias("session_start"), F.max(t).alias("session_end"), *[c.alias(n) for n, c in counts.items()])
    merged = _merged(short.withColumn("_part", whole("_stretch", part)).drop("_stretch"), [group, "_part"], gap)
    first, last = (F.pmod(whole(c, gap), F.lit(part)) for c in ("session_start", "session_end"))
    edge = (first == 0) | (last == part - 1)
    columns = [group, "session_start", "session_end", *counts]
    return merged.where(~edge).select(*columns).union(_merged(merged.where(edge).select(*columns), [group], gap).select(*columns))
