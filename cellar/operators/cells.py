"""Versioned wide-column tables as long-form cell frames.

A cell is (row_key BINARY, family STRING, qualifier BINARY, ts BIGINT,
value BINARY); a column is (row_key, family, qualifier). Byte strings compare
as unsigned bytes. The newest version of a column has the greatest ts, ties
going to the greater value. Mutations are rows with a write order ``seq``.
These are transforms that return new cell frames; publishing one is a
snapshot write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.scalar import strict_integer
from cellar.operators.relational import number_rows, running_agg, running_sum
from cellar.session import checkpoint_root

COLUMN = ["row_key", "family", "qualifier"]
CELL = ["row_key", "family", "qualifier", "ts", "value"]
NO_BOUND = 2**63 - 1


def blit(b: bytes) -> Column:
    """A binary literal."""
    return F.lit(bytearray(b))


def newest(cells: DataFrame, by: list[str] = COLUMN) -> DataFrame:
    """The newest version per column: greatest ts, ties by greater value (a partial-aggregated max)."""
    latest = F.max(F.struct("ts", "value")).alias("_v")
    return cells.groupBy(*by).agg(latest).select(*by, F.col("_v.ts").alias("ts"), F.col("_v.value").alias("value"))


def rank_versions(cells: DataFrame, keep: int | Column | None = None, name: str = "version") -> DataFrame:
    """Number versions per column by ts then value, descending (exact repeats get separate numbers).

    With a constant ``keep`` the filter ``version <= keep`` lets Spark cut each
    column to its top versions before the shuffle.
    """
    w = Window.partitionBy(*COLUMN).orderBy(F.col("ts").desc(), F.col("value").desc())
    ranked = cells.withColumn(name, F.row_number().over(w))
    return ranked if keep is None else ranked.where(F.col(name) <= keep)


# ---- puts and typed views ------------------------------------------------------------------

def put(cells: DataFrame, puts: DataFrame, now_ms: int) -> DataFrame:
    """Apply puts: each becomes a cell at its ts (or ``now_ms``); the highest seq wins a coordinate.

    Existing cells at a put's exact coordinate are replaced; all others stay.
    """
    written = (puts.withColumn("ts", F.coalesce(F.col("ts"), F.lit(now_ms)))
               .groupBy("row_key", "family", "qualifier", "ts")
               .agg(F.max_by("value", "seq").alias("value")))
    kept = cells.join(written.select("row_key", "family", "qualifier", "ts"),
                      ["row_key", "family", "qualifier", "ts"], "left_anti")
    return kept.select(*CELL).unionByName(written.select(*CELL))


def to_table(cells: DataFrame, catalog: dict[str, tuple[str, bytes, str]]) -> DataFrame:
    """Typed columns from cells: {name: (family, qualifier, type)}; one row per row key.

    Each column takes its cell's newest version; ``string`` decodes UTF-8,
    integer types parse decimal text strictly (anything else gives null).
    """
    aggs, wanted = [], []
    for name, (family, qualifier, type_name) in catalog.items():
        match = (F.col("family") == family) & (F.col("qualifier") == blit(qualifier))
        wanted.append(match)
        aggs.append(F.max_by(F.col("value"), F.when(match, F.struct("ts", "value"))).alias(name))
    # Only the catalog's cells enter the (sort-based) aggregate; the filter reaches the scan. Every
    # row key still gets a row, from a scan of the key column alone.
    mapped = cells.where(reduce(lambda a, b: a | b, wanted)).groupBy("row_key").agg(*aggs)
    wide = cells.select("row_key").distinct().join(mapped, "row_key", "left")
    out = [F.col("row_key")]
    for name, (_, _, type_name) in catalog.items():
        text = F.col(name).cast("string")
        if type_name == "string":
            out.append(F.make_valid_utf8(text).alias(name))
        elif type_name == "binary":
            out.append(F.col(name))
        else:
            out.append(strict_integer(text, type_name).alias(name))
    return wide.select(*out)


# ---- reads ---------------------------------------------------------------------------------

def get_rows(cells: DataFrame, requests: DataFrame, family: str | None = None) -> DataFrame:
    """For each request (position, row_key): the newest cells of the row, optionally one family,
    as an array of (qualifier, ts, value) sorted by qualifier; a miss gives an empty array."""
    scoped = cells if family is None else cells.where(F.col("family") == family)
    wanted = scoped.join(requests.select("row_key").distinct(), "row_key", "left_semi")
    by = ["row_key", "qualifier"] if family is not None else COLUMN
    latest = newest(wanted, by)
    item = F.struct("qualifier", "ts", "value") if family is not None else F.struct("family", "qualifier", "ts", "value")
    rows = latest.groupBy("row_key").agg(F.array_sort(F.collect_list(item)).alias("cells"))
    empty = F.array().cast(rows.schema["cells"].dataType)
    return (requests.join(rows, "row_key", "left")
            .select("position", "row_key", F.coalesce("cells", empty).alias("cells")))


def exists(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request row with ``exists`` = the row key has at least one cell."""
    keys = cells.select("row_key").distinct().withColumn("exists", F.lit(True))
    return (requests.join(keys, "row_key", "left")
            .withColumn("exists", F.coalesce("exists", F.lit(False))))


def key_range(start: bytes | None, stop: bytes | None) -> Column:
    """start <= row_key < stop; ``None`` is unbounded."""
    conds = [F.lit(True)]
    if start is not None:
        conds.append(F.col("row_key") >= blit(start))
    if stop is not None:
        conds.append(F.col("row_key") < blit(stop))
    return reduce(lambda a, b: a & b, conds)


def scan(cells: DataFrame, start: bytes | None, stop: bytes | None, family: str | None = None,
         limit: int | None = None, after: bytes | None = None) -> DataFrame:
    """Newest cells of the first ``limit`` rows in [start, stop) that have a cell of ``family``.

    ``after`` resumes strictly after the last row key of the previous scan.
    The row limit is a top-n on distinct keys, so only those keys are shuffled.
    """
    cond = key_range(start, stop)
    if family is not None:
        cond = cond & (F.col("family") == family)
    if after is not None:
        cond = cond & (F.col("row_key") > blit(after))
    hits = cells.where(cond)
    if limit is not None:
        first = hits.select("row_key").distinct().orderBy("row_key").limit(limit)
        hits = hits.join(first, "row_key", "left_semi")
    return newest(hits).select(*CELL)


def prefix_scan(cells: DataFrame, prefix: bytes) -> DataFrame:
    """Every cell of the rows whose key starts with ``prefix`` (as a pushed-down key range)."""
    cond = F.col("row_key") >= blit(prefix)
    stop = _prefix_successor(prefix)
    if stop is not None:
        cond = cond & (F.col("row_key") < blit(stop))
    exact = F.substring(F.col("row_key"), 1, len(prefix)) == blit(prefix)
    return cells.where(cond & exact)


def _prefix_successor(prefix: bytes) -> bytes | None:
    """The smallest key greater than every key with ``prefix``; None when there is none."""
    p = bytearray(prefix)
    while p and p[-1] == 0xFF:
        p.pop()
    if not p:
        return None
    p[-1] += 1
    return bytes(p)


def versions(cells: DataFrame, max_versions: int = 1, ts: int | None = None,
             time_range: tuple[int, int] | None = None, family: str | None = None) -> DataFrame:
    """The newest ``max_versions`` versions per column, within [min, max) or at exactly ``ts``."""
    cond = F.lit(True)
    if family is not None:
        cond = cond & (F.col("family") == family)
    if ts is not None:
        cond = cond & (F.col("ts") == ts)
    elif time_range is not None:
        cond = cond & (F.col("ts") >= time_range[0]) & (F.col("ts") < time_range[1])
    return rank_versions(cells.where(cond), max_versions).withColumn("version", F.col("version").cast("int"))


def column_slice(cells: DataFrame, family: str, offset: int, limit: int) -> DataFrame:
    """Within each row, the qualifiers of ``family`` ranked offset+1 .. offset+limit by bytes, newest version each."""
    latest = newest(cells.where(F.col("family") == family))
    w = Window.partitionBy("row_key").orderBy("qualifier")
    ranked = latest.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= offset + limit)
    return ranked.where(F.col("_rank") > offset).select(*CELL)


def filter_rows(cells: DataFrame, predicate: Column) -> DataFrame:
    """Every cell of the rows that hold at least one cell passing ``predicate``."""
    passing = cells.where(F.coalesce(predicate, F.lit(False))).select("row_key").distinct()
    return cells.join(passing, "row_key", "left_semi")


def decimal_value(col: str = "value", type_name: str = "bigint") -> Column:
    """A cell value as a strictly parsed decimal integer."""
    return strict_integer(F.col(col).cast("string"), type_name)


# ---- deletes -------------------------------------------------------------------------------

def _bound() -> Column:
    return F.coalesce(F.col("ts"), F.lit(NO_BOUND))


def delete(cells: DataFrame, deletes: DataFrame, versions_of: DataFrame | None = None) -> DataFrame:
    """Apply row, family, family-version, columns (all versions) and column (one version) deletes.

    ``ts`` on a delete is its bound (null: no bound); ``delete_column`` without
    ts removes the column's newest version in ``versions_of`` (default: the
    cells).

    All cells move once, to meet one summary per row key of the deletes. It settles whole-row deletes,
    and only the cells of rows with finer deletes go on to those. These are reduced per scope first, so a hot row
    costs one row on the delete side.
    """
    op = F.col("op")
    finer = F.coalesce(F.col("_finer"), F.lit(False))
    per_row = deletes.groupBy(F.col("row_key").alias("_row")).agg(
        F.max(F.when(op == "delete_row", _bound())).alias("_t"), F.bool_or(op != "delete_row").alias("_finer"))
    # Both branches below read the cells under the same condition, so that they share one shuffle.
    met = cells.where("row_key IS NOT NULL").join(per_row, F.col("row_key") == F.col("_row"), "left").where(
        F.col("_t").isNull() | (F.col("ts") > F.col("_t")))
    out = met.where(finer).select(*cells.columns)

    def without(frame: DataFrame, d: DataFrame, keys: list[str], gone: Column) -> DataFrame:
        # An outer join, as anti-joins would be moved to before the choice of rows.
        on = reduce(lambda a, b: a & b, [F.col(f"c.{k}") == F.col(f"d.{k}") for k in keys])
        return frame.alias("c").join(d.alias("d"), on, "left").where(~F.coalesce(gone, F.lit(False))).select("c.*")

    for name, keys in DELETE_SCOPES[1:]:
        bounds = deletes.where(op == name).groupBy(*keys).agg(F.max(_bound()).alias("_t"))
        out = without(out, bounds, keys, F.col("c.ts") <= F.col("d._t"))
    exact = _exact_deletes(cells if versions_of is None else versions_of, deletes)
    for versions, keys in zip(exact, (FAMILY_VERSION, COLUMN + ["ts"])):
        out = without(out, versions.groupBy(*keys).agg(F.lit(True).alias("_gone")), keys, F.col("d._gone"))
    return out.union(met.where(~finer).select(*cells.columns)).union(cells.where("row_key IS NULL"))


DELETE_SCOPES = [("delete_row", ["row_key"]), ("delete_family", ["row_key", "family"]), ("delete_columns", COLUMN)]
FAMILY_VERSION = ["row_key", "family", "ts"]


def _exact_deletes(cells: DataFrame, deletes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact-version deletes with their seq: (row_key, family, ts) for family versions and
    (column, ts) for one version; a one-version delete without ts names its column's newest version."""
    op = F.col("op")
    fam_ver = deletes.where((op == "delete_family_version") & F.col("ts").isNotNull()).select(*FAMILY_VERSION, "seq")
    one = deletes.where(op == "delete_column")
    at_ts = one.where(F.col("ts").isNotNull()).select(*COLUMN, "ts", "seq")
    newest_ts = (one.where(F.col("ts").isNull()).select(*COLUMN, "seq")
                 .join(cells.join(one.select(*COLUMN).distinct(), COLUMN, "left_semi")
                       .groupBy(*COLUMN).agg(F.max("ts").alias("ts")), COLUMN)
                 .select(*COLUMN, "ts", "seq"))
    return fam_ver, at_ts.unionByName(newest_ts)


def delete_in_order(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Deletes that reach only cells written before them: both frames carry ``seq``, existing
    cells a negative one, and each (row_key, family, qualifier, ts) occurs once.

    Existing cells precede every delete and take the reduced anti-joins of
    ``delete``. For the batch's own writes, each scope's delete bounds become a
    running maximum over descending seq (a segmented computation, so a hot row
    is not compared pair by pair): a write is removed when a later delete of
    its scope bounds its ts. Exact-version deletes keep only their latest seq
    per version.
    """
    written = cells.where(F.col("seq") >= 0)
    kept_base = delete(cells.where(F.col("seq") < 0), deletes, versions_of=cells)
    op = F.col("op")
    coord = COLUMN + ["ts"]
    # One running maximum serves all three scopes: rows carry their scope and the scope's key
    # parts (the others null), writes once per scope, deletes in their own scope.
    scope_keys = ["_scope", "_k0", "_k1", "_k2"]
    frames = []
    for i, (name, keys) in enumerate(DELETE_SCOPES):
        parts = [(F.col(c) if c in keys else F.lit(None).cast(cells.schema[c].dataType)).alias(f"_k{j}")
                 for j, c in enumerate(COLUMN)]
        frames.append(written.select(F.lit(i).alias("_scope"), *parts, *coord, "seq",
                                     F.lit(True).alias("_w"), F.lit(None).cast("bigint").alias("_b")))
        frames.append(deletes.where(op == name).select(
            F.lit(i).alias("_scope"), *parts,
            *[F.lit(None).cast(cells.schema[c].dataType).alias(c) for c in coord],
            "seq", F.lit(False).alias("_w"), _bound().alias("_b")))
    both = reduce(lambda a, b: a.unionByName(b), frames).withColumn("_back", -F.col("seq"))
    later = running_agg(both, scope_keys, ["_back"], "_b", "max", "_later")
    bounded = later.where(F.col("_w") & (F.col("ts") <= F.col("_later"))).select(*coord).distinct()
    flagged = written.join(bounded, coord, "left_anti")
    family_versions, column_versions = _exact_deletes(cells, deletes)
    for i, (frame, keys) in enumerate(((family_versions, FAMILY_VERSION), (column_versions, coord))):
        flagged = flagged.join(frame.groupBy(*keys).agg(F.max("seq").alias(f"_dseq{i}")), keys, "left")
    removed = reduce(lambda a, b: a | b, [F.coalesce(F.col("seq") < F.col(f"_dseq{i}"), F.lit(False)) for i in range(2)])
    return kept_base.unionByName(flagged.where(~removed).select(*cells.columns))


# ---- increments, appends, conditional puts ---------------------------------------------------

def increment(cells: DataFrame, increments: DataFrame) -> DataFrame:
    """Each increment's resulting value: the column's newest value (0 when missing or not a
    number) plus the running sum of amounts in seq order; the amount is the decimal value, 1 when null."""
    touched = cells.join(increments.select(*COLUMN).distinct(), COLUMN, "left_semi")
    start = newest(touched).select(*COLUMN, F.coalesce(decimal_value(), F.lit(0)).alias("_start"))
    amount = F.when(F.col("value").isNull(), F.lit(1)).otherwise(decimal_value())
    requests = increments.select("seq", *COLUMN, amount.alias("_amount"))
    running = running_sum(requests, COLUMN, ["seq"], "_amount", "_sum")
    return (running.join(start, COLUMN, "left")
            .select("seq", *COLUMN, (F.coalesce("_start", F.lit(0)) + F.col("_sum")).cast("bigint").alias("result")))


def append(cells: DataFrame, appends: DataFrame) -> DataFrame:
    """Per touched column: its newest value (empty when missing) followed by the appended bytes in seq order."""
    touched = cells.join(appends.select(*COLUMN).distinct(), COLUMN, "left_semi")
    start = newest(touched).select(*COLUMN, F.col("value").alias("_start"))
    parts = (appends.groupBy(*COLUMN)
             .agg(F.array_sort(F.collect_list(F.struct("seq", F.coalesce("value", blit(b"")).alias("v"))))
                  .alias("_parts")))
    joined = parts.join(start, COLUMN, "left")
    value = F.aggregate("_parts", F.coalesce(F.col("_start"), blit(b"")), lambda acc, x: F.concat(acc, x["v"]))
    return joined.select(*COLUMN, value.alias("value"))


COMPARE_OPS = {
    "LESS": lambda s, e: s < e,
    "LESS_OR_EQUAL": lambda s, e: s <= e,
    "EQUAL": lambda s, e: s == e,
    "NOT_EQUAL": lambda s, e: s != e,
    "GREATER_OR_EQUAL": lambda s, e: s >= e,
    "GREATER": lambda s, e: s > e,
}


def check(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Check conditional mutations against the cells as given: adds ``applied``.

    The stored operand is the newest value of (row_key, condition family,
    condition qualifier). A null expected value tests absence; a missing cell
    fails any comparison; NO_OP never applies. Bytes compare unsigned.
    """
    cond = requests.select("*", F.col("condition.family").alias("_cf"), F.col("condition.qualifier").alias("_cq"))
    wanted = cond.select(F.col("row_key"), F.col("_cf").alias("family"), F.col("_cq").alias("qualifier")).distinct()
    stored = newest(cells.join(wanted, COLUMN, "left_semi")).select(
        F.col("row_key").alias("_sr"), F.col("family").alias("_sf"), F.col("qualifier").alias("_sq"),
        F.col("value").alias("_stored"), F.lit(True).alias("_has"))
    j = cond.join(stored, (F.col("row_key") == F.col("_sr")) & (F.col("_cf") == F.col("_sf"))
                  & (F.col("_cq") == F.col("_sq")), "left")
    op, expected, s = F.col("condition.compare_op"), F.col("condition.expected"), F.col("_stored")
    compare = F.lit(False)
    for name, fn in COMPARE_OPS.items():
        compare = F.when(op == name, fn(s, expected)).otherwise(compare)
    has = F.coalesce(F.col("_has"), F.lit(False))
    applied = (F.when(expected.isNull(), ~has).when(~has, F.lit(False))
               .otherwise(F.coalesce(compare, F.lit(False))))
    return j.select(*requests.columns, applied.alias("applied"))


# ---- policies and layout -----------------------------------------------------------------------

def retention(cells: DataFrame, policies: dict[str, dict], as_of_ms: int) -> DataFrame:
    """Keep a version when rank <= max_versions and (unexpired or rank <= min_versions).

    ``policies`` maps family to {max_versions, ttl_ms (None: never), min_versions}.
    Families with a policy are ranked with a constant cut-off (the largest
    max_versions), so Spark trims each column to that many versions before the
    shuffle; families without a policy keep every version.
    """
    fam = F.col("family")
    limited = cells.where(fam.isin(list(policies)))
    cap = max(p.get("max_versions", NO_BOUND) for p in policies.values())
    ranked = rank_versions(limited, cap if cap < NO_BOUND else None)
    keep = F.lit(False)
    for family, p in policies.items():
        fam_keep = F.col("version") <= p.get("max_versions", NO_BOUND)
        if p.get("ttl_ms") is not None:
            fresh = F.col("ts") >= F.lit(as_of_ms - p["ttl_ms"])
            fam_keep = fam_keep & (fresh | (F.col("version") <= p.get("min_versions", 0)))
        keep = F.when(fam == family, fam_keep).otherwise(keep)
    others = rank_versions(cells.where(~fam.isin(list(policies))))
    return ranked.where(keep).unionByName(others).withColumn("version", F.col("version").cast("int"))


def drop_family(cells: DataFrame, family: str) -> DataFrame:
    """Every cell outside ``family``."""
    return cells.where(F.col("family") != family)


def range_of(split_keys: list[bytes]) -> Column:
    """Index of the key range a row key falls in: the number of split keys <= row_key."""
    splits = F.array(*[blit(k) for k in split_keys])
    return F.size(F.filter(splits, lambda s: s <= F.col("row_key")))


def split_ranges(spark: SparkSession, cells: DataFrame, split_keys: list[bytes]) -> DataFrame:
    """Per range cut by ``split_keys``: distinct rows, cells and value bytes; empty ranges give zeros."""
    keys = sorted(split_keys)
    sized = (cells.withColumn("range_id", range_of(keys))
             .groupBy("range_id")
             .agg(F.count_distinct("row_key").alias("rows"), F.count(F.lit(1)).alias("cells"),
                  F.sum(F.length("value")).alias("value_bytes")))
    bounds = [(i, keys[i - 1] if i > 0 else None, keys[i] if i < len(keys) else None) for i in range(len(keys) + 1)]
    ranges = spark.createDataFrame(bounds, "range_id int, start_key binary, end_key binary")
    return ranges.join(sized, "range_id", "left").select(
        "range_id", "start_key", "end_key",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "cells", "value_bytes")])


def balanced_split_keys(cells: DataFrame, ranges: int) -> DataFrame:
    """``ranges - 1`` existing row keys that cut the distinct row keys into nearly equal ranges.

    Distinct keys are numbered in byte order (distributed) and the key at each
    position floor(i * R / ranges) + 1 is a split.
    """
    keys = cells.select("row_key").distinct()
    total = keys.select(F.count(F.lit(1))).scalar()
    numbered = number_rows(keys, ["row_key"])
    idx = F.ceil((F.col("position") - 1) * ranges / total).cast("int")
    at_split = F.floor(idx * total / ranges) == F.col("position") - 1
    return (numbered.withColumn("idx", idx)
            .where(at_split & (F.col("idx") >= 1) & (F.col("idx") < ranges))
            .select("idx", F.col("row_key").alias("split_key")))


def scan_pages(cells: DataFrame, page_size: int) -> DataFrame:
    """Every row key with the page a walk of ``page_size``-row scans returns it on, and its cell count.

    Scan k resumes after the last key of scan k-1, so page k holds positions
    (k-1)*size+1 .. k*size of the sorted keys: one distributed numbering.
    """
    per_row = cells.groupBy("row_key").agg(F.count(F.lit(1)).alias("cells"))
    numbered = number_rows(per_row, ["row_key"])
    page = (F.floor((F.col("position") - 1) / page_size) + 1).cast("int")
    return numbered.select("row_key", page.alias("page"), "cells")


def row_sizes(cells: DataFrame) -> DataFrame:
    """Per row key: families, columns, cell versions and value bytes, to spot hot rows before splitting."""
    return cells.groupBy("row_key").agg(
        F.count_distinct("family").alias("families"),
        F.count_distinct("family", "qualifier").alias("columns"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.length("value")).cast("bigint").alias("value_bytes"))


def per_day(cells: DataFrame) -> DataFrame:
    """Cell versions and distinct row keys per UTC day of ts (epoch ms)."""
    day = F.date_format(F.timestamp_millis(F.col("ts")), "yyyy-MM-dd").alias("day")
    return cells.groupBy(day).agg(F.count(F.lit(1)).alias("cells"), F.count_distinct("row_key").alias("rows"))


def mutate_rows(cells: DataFrame, mutations: DataFrame, now_ms: int) -> DataFrame:
    """Apply one ordered batch of puts, deletes, increments, appends and conditional puts.

    Writes become cells tagged with their seq (existing cells count as written
    before the batch); increments and appends write their final value at
    ``now_ms``; a conditional put is checked against the cells as given; a delete
    only removes cells written before it. Among writes to one coordinate the
    highest seq wins.
    """
    op = F.col("op")
    base = cells.select(*CELL, F.lit(-1).cast("bigint").alias("seq"))
    puts = mutations.where(op == "put").select(*COLUMN, F.coalesce("ts", F.lit(now_ms)).alias("ts"), "value", "seq")
    checked = check(cells, mutations.where(op == "check_and_put"))
    cputs = checked.where("applied").select(*COLUMN, F.coalesce("ts", F.lit(now_ms)).alias("ts"), "value", "seq")
    incs = mutations.where(op == "increment")
    inc_final = (increment(cells, incs).groupBy(*COLUMN).agg(F.max_by("result", "seq").alias("r"), F.max("seq").alias("seq"))
                 .select(*COLUMN, F.lit(now_ms).alias("ts"), F.col("r").cast("string").cast("binary").alias("value"), "seq"))
    apps = mutations.where(op == "append")
    app_final = (append(cells, apps).join(apps.groupBy(*COLUMN).agg(F.max("seq").alias("seq")), COLUMN)
                 .select(*COLUMN, F.lit(now_ms).alias("ts"), "value", "seq"))
    writes = base.unionByName(puts).unionByName(cputs).unionByName(inc_final).unionByName(app_final)
    winners = (writes.groupBy("row_key", "family", "qualifier", "ts")
               .agg(F.max_by(F.struct("value", "seq"), "seq").alias("_w"))
               .select("row_key", "family", "qualifier", "ts", F.col("_w.value").alias("value"), F.col("_w.seq").alias("seq")))
    # The write set is read by every delete scope; materialize it once in the checkpoint folder.
    checkpoint_root(winners.sparkSession)
    winners = winners.checkpoint()
    dels = mutations.where(op.startswith("delete_"))
    return delete_in_order(winners, dels).select(*CELL)


# ---- chosen columns ------------------------------------------------------------------------

def of_columns(columns: list[tuple[str, bytes | None]]) -> Column:
    """Whether a cell is in one of the columns (family, qualifier); without a qualifier, the whole family."""
    return reduce(lambda a, b: a | b, [
        (F.col("family") == f) if q is None else (F.col("family") == f) & (F.col("qualifier") == blit(q)) for f, q in columns])


def get_columns(cells: DataFrame, requests: DataFrame, columns: list[tuple[str, bytes | None]]) -> DataFrame:
    """Each request with ``cells``: the newest version of those of the ``columns`` that its ``row_key`` has.

    They are sorted by family and qualifier. A row without any gives an empty array, and
    a repeated request the same result again.
    """
    wanted = cells.where(of_columns(columns)).join(requests.select("row_key").distinct(), "row_key", "left_semi")
    item = F.struct("family", "qualifier", "ts", "value")
    rows = newest(wanted).groupBy("row_key").agg(F.array_sort(F.collect_list(item)).alias("cells"))
    empty = F.array().cast(rows.schema["cells"].dataType)
    return requests.join(rows, "row_key", "left").select(*requests.columns, F.coalesce("cells", empty).alias("cells"))


def scan_reverse(cells: DataFrame, columns: list[tuple[str, bytes | None]], start: bytes | None = None,
                 stop: bytes | None = None) -> DataFrame:
    """The newest cells of chosen ``columns`` from row key ``start`` (by default the greatest) down to just above ``stop``.

    ``position`` counts the rows from 1 in that order; rows without a wanted cell have none.
    Only distinct row keys are numbered, and no task holds them all.
    """
    bounds = [of_columns(columns)]
    if start is not None:
        bounds.append(F.col("row_key") <= blit(start))
    if stop is not None:
        bounds.append(F.col("row_key") > blit(stop))
    latest = newest(cells.where(reduce(lambda a, b: a & b, bounds)))
    places = number_rows(latest.select("row_key").distinct(), [F.col("row_key").desc()])
    return latest.join(places, "row_key").select("position", *CELL)


def newest_in_ranges(cells: DataFrame, general: tuple[int, int], by_family: dict[str, tuple[int, int]]) -> DataFrame:
    """The newest version of each column whose ts lies in [min, max) of its family, or else in the ``general`` range."""
    inside = lambda r: (F.col("ts") >= r[0]) & (F.col("ts") < r[1])
    own = [(F.col("family") == f) & inside(r) for f, r in by_family.items()]
    rest = ~F.col("family").isin(*by_family) & inside(general) if by_family else inside(general)
    return newest(cells.where(reduce(lambda a, b: a | b, [*own, rest]))).select(*CELL)


# ---- tables to cells -----------------------------------------------------------------------

def from_table(table: DataFrame, key: str, mapping: dict[str, tuple[str, bytes]], ts: int) -> DataFrame:
    """The cells of a relational table: one for each value that isn't null, at ``ts``.

    ``mapping`` gives each column's (family, qualifier); the row key is ``key``. Values are UTF-8 text, times
    whole microseconds since 1970.
    """
    def text(name: str) -> Column:
        is_time = table.schema[name].dataType.typeName() == "timestamp"
        return (F.unix_micros(name) if is_time else F.col(name)).cast("string").cast("binary")

    put = F.array(*[F.when(F.col(c).isNotNull(), F.struct(F.lit(f).alias("family"), blit(q).alias("qualifier"), text(c).alias("value")))
                    for c, (f, q) in mapping.items()])
    cell = table.select(text(key).alias("row_key"), F.explode(put).alias("c")).where("c IS NOT NULL")
    return cell.select("row_key", "c.family", "c.qualifier", F.lit(ts).cast("bigint").alias("ts"), "c.value")


def to_typed_rows(cells: DataFrame, key: str, mapping: dict[str, tuple[str, bytes]], schema) -> DataFrame:
    """The rows from which :func:`from_table` made ``cells``, with the types of ``schema``."""
    def typed(raw: Column, name: str) -> Column:
        kind = schema[name].dataType
        text = raw.cast("string")
        return F.timestamp_micros(text.cast("bigint")).alias(name) if kind.typeName() == "timestamp" else text.cast(kind).alias(name)

    values = [F.max_by("value", F.when(of_columns([c]), F.struct("ts", "value"))).alias(name) for name, c in mapping.items()]
    rows = cells.groupBy("row_key").agg(*values)
    return rows.select(*[typed(F.col("row_key" if f.name == key else f.name), f.name) for f in schema if f.name == key or f.name in mapping])


def check_copy(table: DataFrame, copy: DataFrame, key: str) -> None:
    """Raise ValueError, naming some keys, unless both hold the same rows, one for each key. Nulls are equal."""
    found = table.select(F.col(key).alias("_key"), F.struct(*table.columns).alias("_a")).join(
        copy.select(F.col(key).alias("_other"), F.struct(*table.columns).alias("_b")), F.col("_key").eqNullSafe(F.col("_other")), "full")
    wrong = found.where(~F.col("_a").eqNullSafe(F.col("_b"))).select(F.coalesce("_key", "_other")).limit(5).collect()
    if wrong:
        raise ValueError(f"the copy differs from the table, for example at {key} {[r[0] for r in wrong]}")


# ---- bulk loading --------------------------------------------------------------------------

def write_sorted_files(cells: DataFrame, split_keys: list[bytes], path: str) -> DataFrame:
    """Write the cells as sorted files, each within one region and family, and return the list of files.

    Regions are cut by ``split_keys``. Of cells at the same coordinate the greatest value stays. The files of a region
    and family follow each other in the order row_key, qualifier, newest first, without overlap, so a store
    can adopt them as they are. The list, also kept under ``path``/list, has region, family, file, first_key, last_key, cells
    and ``start``, the number of cells in the files before.

    One range shuffle sorts everything, so a hot row is spread over several files.
    """
    order = [F.col("region"), F.col("folder"), F.col("row_key"), F.col("qualifier"), F.col("ts").desc()]
    distinct = cells.groupBy(*COLUMN, "ts").agg(F.max("value").alias("value"))
    # Folders are named by the hex form of the family: its text may be empty or hold any character.
    placed = distinct.withColumn("region", range_of(sorted(split_keys))).withColumn(
        "folder", F.concat(F.lit("f"), F.hex(F.col("family").cast("binary"))))
    placed.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").partitionBy(
        "region", "folder").parquet(f"{path}/cells")
    stored = _stored_files(cells.sparkSession, path)
    files = stored.groupBy("region", "family", "file").agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"), F.count(F.lit(1)).alias("cells"),
        F.min(F.struct("row_key", "qualifier", (-F.col("ts")).alias("age"))).alias("_first"))
    before = Window.partitionBy("region", "family").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    files.withColumn("start", F.coalesce(F.sum("cells").over(before), F.lit(0))).drop("_first").write.parquet(f"{path}/list")
    return cells.sparkSession.read.parquet(f"{path}/list")


def _stored_files(spark: SparkSession, path: str) -> DataFrame:
    """The cells under ``path`` with their region, file name and row number in the file (from 0)."""
    schema = "row_key binary, family string, qualifier binary, ts bigint, value binary, region int, folder string"
    return spark.read.schema(schema).parquet(f"{path}/cells").select(
        "region", *CELL, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def read_sorted_files(spark: SparkSession, path: str) -> DataFrame:
    """Load what :func:`write_sorted_files` wrote: each cell with its ``position`` (from 1) in its region and family.

    The list of files is broadcast. It has at most one row per writing task, plus one per region and family.
    """
    starts = spark.read.parquet(f"{path}/list").select("file", "start")
    return _stored_files(spark, path).join(F.broadcast(starts), "file").select(
        "region", "family", (F.col("start") + F.col("row") + 1).alias("position"), "row_key", "qualifier", "ts", "value")
