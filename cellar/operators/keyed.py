"""Primary-key tables as immutable frames: upsert, partial upsert, update, delete,
lookup, ordered change sets, composite-key ranges, covering indexes and salting.

A batch of writes is a frame with a write-order column; the newest write per
key wins. Latest-per-key is a ``max_by`` aggregate, which Spark computes with a
map-side partial aggregate, so a hot key is reduced before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.functions.scalar import strip_space
from cellar.operators.relational import running_agg


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_per_key(rows: DataFrame, key: str | list[str], order: list[str | Column]) -> DataFrame:
    """The row with the greatest ``order`` tuple for each key (nulls in ``order`` sort lowest)."""
    keys = _keys(key)
    others = [c for c in rows.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*order_cols)).alias("_w")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])


def upsert(base: DataFrame, rows: DataFrame, key: str | list[str], seq: str) -> DataFrame:
    """Insert or replace whole rows by key; among batch rows of one key the highest ``seq`` wins."""
    keys = _keys(key)
    winners = latest_per_key(rows.select(*base.columns, seq), keys, [seq]).select(*base.columns)
    kept = base.join(winners.select(*keys), keys, "left_anti").select(*base.columns)
    return kept.unionByName(winners)


def upsert_columns(base: DataFrame, rows: DataFrame, key: str | list[str], order: list[str | Column],
                   columns: list[str]) -> DataFrame:
    """Upsert naming only ``columns``: those are replaced (an explicit null too), others keep their values.

    A new key gets nulls in the columns it does not name. The batch is reduced
    to one row per key by ``order`` first. Existing rows take a left join to
    the batch (which the adaptive planner broadcasts when the batch is small,
    leaving the base unshuffled); new keys are the batch keys missing from the base.
    """
    keys = _keys(key)
    winners = latest_per_key(rows, keys, order).select(*keys, *columns)
    flagged = winners.withColumn("_in_batch", F.lit(True))
    joined = base.alias("b").join(flagged.alias("w"), keys, "left")
    updated = joined.select(*[
        F.col(c) if c in keys else
        (F.when(F.col("w._in_batch"), F.col(f"w.{c}")).otherwise(F.col(f"b.{c}")) if c in columns
         else F.col(f"b.{c}")).alias(c)
        for c in base.columns])
    new = winners.join(base.select(*keys), keys, "left_anti")
    inserted = new.select(*[F.col(c) if c in keys or c in columns
                            else F.lit(None).cast(base.schema[c].dataType).alias(c) for c in base.columns])
    return updated.unionByName(inserted)


def update(base: DataFrame, predicate: str | Column, assignments: dict[str, Column]) -> DataFrame:
    """UPDATE ... SET ... WHERE as one projection; rows where the predicate is null are unchanged."""
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    hit = F.coalesce(p, F.lit(False))
    return base.select(*[
        F.when(hit, assignments[c].cast(base.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in assignments else F.col(c)
        for c in base.columns
    ])


def delete(base: DataFrame, keys_df: DataFrame, key: str | list[str]) -> DataFrame:
    """Remove the rows whose key appears in ``keys_df``."""
    keys = _keys(key)
    return base.join(keys_df.select(*keys).distinct(), keys, "left_anti").select(*base.columns)


def lookup(base: DataFrame, keys_df: DataFrame, key: str | list[str]) -> DataFrame:
    """At most one row per requested key, however often it is requested."""
    keys = _keys(key)
    return base.join(keys_df.select(*keys).distinct(), keys, "left_semi").select(*base.columns)


def normalized_op(op: str | Column) -> Column:
    """Operation name trimmed and upper-cased."""
    return F.upper(strip_space(op))


def apply_changes(base: DataFrame, changes: DataFrame, key: str | list[str], seq: str,
                  op: str = "op", upsert_op: str = "UPSERT", delete_op: str = "DELETE") -> tuple[DataFrame, DataFrame]:
    """Final state after an ordered mix of upserts and deletes, plus the rejected changes.

    Per key the valid change with the highest ``seq`` decides: an upsert
    leaves its row, a delete leaves none; keys without changes keep their base
    row. Changes with another op (null included) are returned as rejects.
    """
    keys = _keys(key)
    norm = normalized_op(op)
    valid = changes.where(norm.isin(upsert_op, delete_op)).withColumn("_op", norm)
    rejects = changes.where(~F.coalesce(norm.isin(upsert_op, delete_op), F.lit(False)))
    last = latest_per_key(valid.select(*base.columns, seq, "_op"), keys, [seq])
    kept = base.join(last.select(*keys), keys, "left_anti").select(*base.columns)
    final = kept.unionByName(last.where(F.col("_op") == upsert_op).select(*base.columns))
    return final, rejects


def tuple_compare(cols: list[str], values: list, op: str) -> Column:
    """Lexicographic comparison of (cols) against (values), expanded to AND/OR so it is pushed down.

    A trailing ``None`` value is an infinite bound and drops that column. ``op``
    is one of '<', '<=', '>', '>='.
    """
    pairs = [(c, v) for c, v in zip(cols, values)]
    while pairs and pairs[-1][1] is None:
        pairs.pop()
    if not pairs:
        return F.lit(True)
    strict = op[0]
    inclusive = op.endswith("=")
    last_c, last_v = pairs[-1]
    expr = {("<", False): F.col(last_c) < last_v, ("<", True): F.col(last_c) <= last_v,
            (">", False): F.col(last_c) > last_v, (">", True): F.col(last_c) >= last_v}[(strict, inclusive)]
    for c, v in reversed(pairs[:-1]):
        s = F.col(c) < v if strict == "<" else F.col(c) > v
        expr = s | ((F.col(c) == v) & expr)
    return expr


def range_scan(base: DataFrame, key: list[str], lower: list | None, upper: list | None,
               lower_inclusive: bool = True, upper_inclusive: bool = False) -> DataFrame:
    """Rows whose composite key lies between ``lower`` and ``upper`` (start inclusive, end exclusive by default).

    A ``None`` bound is unbounded. A trailing ``None`` part stands for the
    minimum value of that column, so (a, None) as a lower bound means every key
    with first part >= a, and as an upper bound every key with first part < a.
    Strings compare as UTF-8 bytes.
    """
    conds = []
    if lower is not None:
        trimmed = _trim_bound(lower)
        if trimmed:
            op = ">=" if lower_inclusive or len(trimmed) < len(lower) else ">"
            conds.append(tuple_compare(key, trimmed, op))
    if upper is not None:
        trimmed = _trim_bound(upper)
        if trimmed:
            op = "<=" if upper_inclusive and len(trimmed) == len(upper) else "<"
            conds.append(tuple_compare(key, trimmed, op))
        else:
            conds.append(F.lit(False))
    return base.where(reduce(lambda a, b: a & b, conds, F.lit(True)))


def _trim_bound(values: list) -> list:
    out = list(values)
    while out and out[-1] is None:
        out.pop()
    return out


def build_covering_index(df: DataFrame, on: list[str], include: list[str], path: str,
                         partitions: int | None = None) -> str:
    """Write a covering index: the ``on`` and ``include`` columns, range-partitioned and sorted by ``on``.

    Sorted files give tight Parquet min/max statistics, so an equality lookup
    on ``on`` skips every row group that cannot hold the value.
    """
    proj = df.select(*on, *include)
    ranged = proj.repartitionByRange(partitions, *on) if partitions else proj.repartitionByRange(*on)
    ranged.sortWithinPartitions(*on).write.mode("errorifexists").parquet(path)
    return path


def lookup_covering_index(spark: SparkSession, path: str, conditions: dict) -> DataFrame:
    """Rows of the index whose columns equal ``conditions`` (null never matches)."""
    idx = spark.read.parquet(path)
    return idx.where(reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in conditions.items()]))


def lookup_through_index(spark: SparkSession, path: str, conditions: dict, base: DataFrame,
                         key: str | list[str]) -> DataFrame:
    """Full base rows for an index lookup: the index finds the keys (skipping row groups by its
    sort order), a semi-join fetches the columns the index does not cover."""
    keys = _keys(key)
    hits = lookup_covering_index(spark, path, conditions).select(*keys).distinct()
    return base.join(hits, keys, "left_semi")


def salt(key: str | list[str], buckets: int) -> Column:
    """A bucket in [0, buckets) from a 64-bit hash of the key columns; stable across runs."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in _keys(key)]), F.lit(buckets)).cast("int")


def salted_write(df: DataFrame, key: str | list[str], buckets: int, path: str) -> str:
    """Write ``df`` partitioned by a salt bucket of its key, spreading hot key ranges over buckets."""
    salted = df.withColumn("salt", salt(key, buckets))
    salted.hint("rebalance", "salt").write.mode("errorifexists").partitionBy("salt").parquet(path)
    return path


def query_by_example(df: DataFrame, example: dict) -> DataFrame:
    """Rows equal to every non-null field of ``example``; an all-null example keeps every row."""
    conds = [F.col(c) == F.lit(v) for c, v in example.items() if v is not None]
    return df.where(reduce(lambda a, b: a & b, conds, F.lit(True)))


def history(base: DataFrame, changes: DataFrame, key: str | list[str], seq: str, time: str, op: str = "op") -> DataFrame:
    """All versions that the rows of a keyed table have had, each with the time in which it held.

    The base row is a key's first version, without a ``valid_from``. In the order of ``seq`` each upsert
    starts a version, and each change, deletes included, ends the one before at its ``time``. Versions
    without a ``valid_to`` are the table as it is now. Changes with another op don't count, and
    repeats of a ``seq`` count once. Base and changes are brought together by one shuffle.
    """
    keys = _keys(key)
    values = [c for c in base.columns if c not in keys]
    norm = normalized_op(op)
    valid = changes.where(norm.isin("UPSERT", "DELETE")).select(
        *keys, *values, F.col(seq).alias("_seq"), F.col(time).alias("valid_from"), (norm == "UPSERT").alias("_starts"))
    start = base.select(*keys, *values, F.lit(None).cast(valid.schema["_seq"].dataType).alias("_seq"),
                        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(True).alias("_starts"))
    steps = start.unionByName(valid).repartition(*keys).dropDuplicates([*keys, "_seq"])
    order = Window.partitionBy(*keys).orderBy(F.col("_seq").asc_nulls_first())
    dated = steps.withColumn("valid_to", F.lead("valid_from").over(order)).withColumn(
        "version", F.count_if("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return dated.where("_starts").select(*keys, "version", *values, "valid_from", "valid_to")


def as_of(versions: DataFrame, moment: Column) -> DataFrame:
    """The rows of :func:`history` that held at ``moment``: from ``valid_from`` on, until just before ``valid_to``."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def beside_moments(moments: DataFrame, base: DataFrame, changes: DataFrame, key: str | list[str], seq: str, time: str,
                   op: str = "op") -> DataFrame:
    """Each row of ``moments`` with what the keyed table held for its key at its own ``time``.

    Adds ``in_table`` and ``held`` (the table's other columns, null where the key was absent). Of the changes
    made by then the one with the highest ``seq`` decides, even if an earlier one carries a later time; without
    any, the base row stands. Rows with a null key or time find nothing.

    Rows and changes are laid out by key and time, and each row takes the newest change before it as a
    running maximum. A key with very many rows is spread over tasks, and no row is compared with more than one change.
    """
    keys = _keys(key)
    values = [c for c in base.columns if c not in keys]
    norm = normalized_op(op)
    known = [F.col(k).isNotNull() for k in keys]
    write = lambda number, stays: F.struct(number.alias("seq"), stays.alias("stays"), F.struct(*values).alias("row"))
    no_row = F.lit(None).cast(T.StructType([T.StructField("seq", changes.schema[seq].dataType), T.StructField("stays", T.BooleanType()),
                                            T.StructField("row", T.StructType([base.schema[v] for v in values]))]))
    # Keys and time travel once, as what the rows are laid out by.
    held_by = {**{k: k for k in keys}, time: "_at"}
    row = F.struct(*[c for c in moments.columns if c not in held_by])
    no_moment = F.lit(None).cast(moments.select(row.alias("m")).schema["m"].dataType)
    # A null time sorts first, so the base row precedes all changes; these precede rows of the same time.
    start = base.where(reduce(lambda a, b: a & b, known)).select(
        *keys, F.lit(None).cast("timestamp").alias("_at"), F.lit(0).alias("_kind"),
        write(F.lit(None).cast(changes.schema[seq].dataType), F.lit(True)).alias("_write"), no_moment.alias("_row"))
    later = changes.where(norm.isin("UPSERT", "DELETE") & F.col(time).isNotNull()).select(
        *keys, F.col(time).alias("_at"), F.lit(0).alias("_kind"), write(F.col(seq), norm == "UPSERT").alias("_write"), no_moment.alias("_row"))
    asked = moments.select(*keys, F.col(time).alias("_at"), F.lit(1).alias("_kind"), no_row.alias("_write"), row.alias("_row"))
    newest = running_agg(start.unionByName(later).unionByName(asked), keys, ["_at", "_kind"], "_write", "max", "_newest")
    stays = F.coalesce(F.col("_newest.stays"), F.lit(False)) & F.col("_at").isNotNull() & reduce(lambda a, b: a & b, known)
    columns = [(F.col(held_by[c]).cast(moments.schema[c].dataType) if c in held_by else F.col("_row")[c]).alias(c) for c in moments.columns]
    return newest.where("_kind = 1").select(*columns, stays.alias("in_table"), F.when(stays, F.col("_newest.row")).alias("held"))
