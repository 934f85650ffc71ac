"""Documents whose sets of word shingles are similar: a size-aware set similarity join on Jaccard similarity.

Two sets of the needed similarity must share elements among the first few of
each, in any one order of all elements. Large sets are therefore found by
scanning inverted lists of those first elements. Small sets often consist of
common phrases, whose lists are long; from these, pairs of elements are
enumerated instead, and two sets must share a whole pair. The size that divides
them is where a pair costs as much as the list it saves. Common elements come last in
the order, so that lists stay short.

Candidates are sifted by parity sketches: two sets differ in at least as many
elements as their sketches in bits, so no link is lost. What remains is counted exactly.
Equal sets are one node from the start, and of a group of candidates only the
likeliest links that could connect it are counted first. Where these leave it in several parts, the
sets themselves are compared, and only links that join two parts are passed on. So
rows grow with the size of a group, not with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from cellar.llm.batches import by_text_size, set_aside, with_columns, with_fields
from cellar.llm.components import connected_components
from cellar.llm.words import mix, text_bytes, word_hashes
from cellar.session import work_dir

WORDS = 5
PERCENT = 75
#: Elements in at least so many first parts are common.
COMMON = 16
#: Sets of a list that are compared in one task.
BLOCK = 2048
#: Elements of all sets of a block that are held for exact comparison.
ELEMENTS = 1 << 21
#: Lists that a set names to others, so that a pair isn't compared in each list that holds both.
NAMED_LISTS = 16
#: Bits of a membership filter.
FILTER_BITS = 1 << 25

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[ord("A"):ord("Z") + 1] += 32
_LETTERS[0] = 255  # a byte that UTF-8 doesn't use
_LETTERS[[9, 10, 11, 12, 13, 32]] = 0


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of the shingles in each text's set, one text after another, and where each set begins.

    A set holds the distinct runs of five words; a text of fewer words has its whole
    sequence as its one shingle, one without words none.
    """
    hashes, firsts = word_hashes(*text_bytes(texts), _LETTERS)
    words = np.diff(firsts)
    factor = np.uint64(0x9E3779B97F4A7C15)
    runs, text = hashes[:max(0, len(hashes) - WORDS + 1)].copy(), np.repeat(np.arange(len(words)), words)
    for i in range(1, WORDS):
        runs = runs * factor + hashes[i:len(hashes) - WORDS + 1 + i]
    inside = text[:len(runs)] == text[WORDS - 1:] if len(runs) else np.zeros(0, bool)
    short = np.flatnonzero((words > 0) & (words < WORDS))
    whole = np.zeros(len(short), np.uint64)
    for i in range(WORDS - 1):
        more = words[short] > i
        whole[more] = (whole[more] + np.uint64(i + 1)) * factor + hashes[firsts[short[more]] + i]
    counts = np.where(words < WORDS, words > 0, words - WORDS + 1)
    begins = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(words)), counts)
    values = np.empty(len(owner), np.uint64)
    long = words[owner] >= WORDS
    values[long], values[~long] = mix(runs[inside]), mix(whole)
    for a, b in zip(begins.tolist(), begins[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.concatenate([[0], np.cumsum(new)])[begins]


def _set_ids(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(77)), dtype=np.uint64)])
    return mix(total[begins[1:]] - total[begins[:-1]] + np.diff(begins).astype(np.uint64)).view(np.int64)


def _sketch(values: np.ndarray) -> bytes:
    """For each of 2 to 4 bits per element, the parity of the elements that fall on it."""
    bits = 1 << max(6, (2 * len(values) - 1).bit_length())
    odd = np.bincount((values >> np.uint64(20)).astype(np.int64) & bits - 1, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def first_elements(size: int) -> int:
    """How many first elements of a set hold one of any similar set."""
    return size - -(-size * PERCENT // 100) + 1


def _filter(ids: DataFrame) -> np.ndarray:
    """A bit for each hash value that occurs in the one column of ``ids``: 4 MB, whatever their number."""
    slot = F.col(ids.columns[0]).bitwiseAND(FILTER_BITS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    words = ids.select(F.shiftright(slot, 6).cast("int").alias("w"), bit.alias("b"))
    found = words.groupBy("w").agg(F.bit_or("b").alias("b")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[found["w"].to_numpy()] = found["b"].to_numpy()
    return out


def _among(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Whether each value is in the filter ``members``; a few others may seem to be."""
    slot = values.view(np.int64) & FILTER_BITS - 1
    return (members[slot >> 6] >> (slot & 63) & 1).astype(bool)


def _map_sets(documents: DataFrame, make, schema: str, once: bool = True) -> DataFrame:
    """``make(values, begins, ids)`` over slices of the documents' sets; with ``once``, a task passes equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in by_text_size(batches, "text"):
            values, begins = shingle_sets(batch.column(batch.schema.get_field_index("text")))
            ids = _set_ids(values, begins)
            if once:
                keep = np.array([not (i in seen or seen.add(i)) for i in ids.tolist()]) & (np.diff(begins) > 0)
                values = values[np.repeat(keep, np.diff(begins))]
                begins = np.concatenate([[0], np.cumsum(np.diff(begins)[keep])])
                ids = ids[keep]
                if len(seen) > 1_000_000:
                    seen.clear()
            made = make(values, begins, ids, batch)
            yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, (np.ndarray, list)) else x for x in made.values()],
                                             names=list(made))

    return documents.mapInArrow(run, schema)


def _lists(rows: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(rows))


def _keys(documents: DataFrame, common: np.ndarray | None, small: int) -> DataFrame:
    """(key, id) for what each set is found by; without ``common``, simply its first elements."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def make(values, begins, ids, _):
        last = None if common_off else _among(values, shared.value)
        out, counts = [], []
        for a, b in zip(begins.tolist(), begins[1:].tolist()):
            v, n = values[a:b], b - a
            p = first_elements(n)
            if last is not None and last[a:b].any():
                v = np.concatenate([v[~last[a:b]], v[last[a:b]]])
            found = [v[:p]] if 100 * n > PERCENT * small else []
            if 3 <= n <= small:
                i, j = np.triu_indices(min(p + 1, n), 1)
                w = np.sort(v[:p + 1])
                found.append(mix(w[i] * np.uint64(0xD6E8FEB86659FD93) + w[j]))
            found = np.concatenate(found) if found else v[:0]
            out.append(found)
            counts.append(len(found))
        return {"id": ids, "keys": _lists(np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64), counts)}

    common_off = common is None
    return _map_sets(documents, make, "id bigint, keys array<bigint>").select(F.explode("keys").alias("key"), "id")


def _near(sizes: np.ndarray, sketches: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of sets that may be similar by their sizes and sketches (i, j, differing bits)."""
    widths = np.array([len(s) for s in sketches])
    found = []
    for width in np.unique(widths).tolist():
        # Sets of twice the bits are folded; the sketches of similar ones never differ by more.
        own, wider = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        bits = np.frombuffer(b"".join(sketches[i] for i in own), np.uint64).reshape(len(own), -1)
        if len(wider):
            both = np.frombuffer(b"".join(sketches[i] for i in wider), np.uint64).reshape(len(wider), 2, -1)
            bits = np.concatenate([bits, both[:, 0] ^ both[:, 1]])
        who = np.concatenate([own, wider])
        step = max(1, (1 << 21) // max(1, bits.size))
        for a in range(0, len(own), step):
            rows = slice(a, min(a + step, len(own)))
            apart = np.bitwise_count(bits[rows, None] ^ bits[None]).sum(2, dtype=np.int64)
            total = sizes[who[rows], None] + sizes[who][None]
            # A similarity s leaves (1 - s) / (1 + s) of the summed sizes different.
            near = apart * (100 + PERCENT) <= total * (100 - PERCENT)
            near &= 100 * np.minimum(sizes[who[rows], None], sizes[who][None]) >= PERCENT * np.maximum(
                sizes[who[rows], None], sizes[who][None])
            near &= np.arange(len(who))[None] > np.arange(rows.start, rows.stop)[:, None]
            i, j = np.nonzero(near)
            found.append((who[rows][i], who[j], apart[i, j]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _spanning(n: int, i: np.ndarray, j: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Of pairs among ``n`` sets, those of the closest that connect all that can be (numbers of pairs)."""
    part, chosen = np.arange(n), []
    order = np.argsort(apart, kind="stable")
    while len(order := order[part[i[order]] != part[j[order]]]):
        best = np.full(n, len(apart))
        place = np.arange(len(order))
        np.minimum.at(best, part[i[order]], place)
        np.minimum.at(best, part[j[order]], place)
        for e in order[np.unique(best[best < len(apart)])].tolist():
            a, b = part[i[e]], part[j[e]]
            if a != b:
                chosen.append(e)
                part[part == max(a, b)] = min(a, b)
    return np.array(chosen, int)


def _by_block(members: DataFrame, make, names: tuple[str, ...]) -> DataFrame:
    """What ``make(rows)`` returns, as arrays of integers called ``names``, for the rows of each ``block``, by column."""

    def blocks(rows: pa.Table) -> pa.RecordBatch:
        kinds = {pa.int64(): lambda c: c.to_numpy(), pa.int32(): lambda c: c.to_numpy(), pa.binary(): lambda c: c.to_pylist()}
        columns = {n: kinds.get(rows[n].type, lambda c: c.combine_chunks())(rows[n]) for n in rows.column_names}
        cuts = [0, *(np.flatnonzero(np.diff(columns["block"])) + 1).tolist(), rows.num_rows]
        made = [make({n: c[a:b] for n, c in columns.items()}) for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*made)], names=list(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last block may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            block = batch["block"].to_numpy()
            last = int(np.flatnonzero(block == block[-1])[0])
            if last or held and held[-1]["block"][0].as_py() != block[0]:
                yield blocks(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield blocks(pa.Table.from_batches(held))

    return members.repartition("block").sortWithinPartitions("block").mapInArrow(run, ", ".join(f"{n} bigint" for n in names))


def _likeliest(members: DataFrame) -> DataFrame:
    """Pairs (a, b) to count first, from rows of (block, id, size, sketch): fewer in each block than it has sets."""

    def choose(rows: dict) -> tuple[np.ndarray, ...]:
        ids = rows["id"]
        i, j, apart = _near(rows["size"], rows["sketch"])
        kept = _spanning(len(ids), i, j, apart)
        return np.minimum(ids[i[kept]], ids[j[kept]]), np.maximum(ids[i[kept]], ids[j[kept]])

    return _by_block(members.select("block", "id", "size", "sketch"), choose, ("a", "b")).distinct()


def _undecided(members: DataFrame) -> DataFrame:
    """The sets (block, id, part) that may still be similar to one of another part.

    ``members`` has rows of (block, list, own, id, part, size, sketch, lists). A pair is left to the first list that both
    name in ``lists``. So it is compared at least once, and seldom more often. The new blocks hold
    sets of limited size together, or two.
    """

    none = [np.zeros(0, np.int64)] * 3

    def find(rows: dict) -> tuple[np.ndarray, ...]:
        ids, part, size, own = (rows[c] for c in ("id", "part", "size", "own"))
        if (part == part[0]).all():
            return none
        i, j, _ = _near(size, rows["sketch"])
        # Two sections of a long list meet here; pairs within one meet elsewhere.
        open_ = (part[i] != part[j]) & ((own[i] != own[j]) | (own == own[0]).all())
        i, j = i[open_], j[open_]
        if not len(i):
            return none
        here, lists = rows["list"][0], [set(x) for x in rows["lists"].to_pylist()]
        kept = np.array([min(lists[a] & lists[b], default=here) >= here for a, b in zip(i.tolist(), j.tolist())], bool)
        i, j = i[kept], j[kept]
        section = np.cumsum(size) // ELEMENTS
        sections = len(ids) * np.minimum(section[i], section[j]) + np.maximum(section[i], section[j])
        task, who = np.unique(np.stack([np.tile(sections, 2), np.concatenate([i, j])]), axis=1)
        return mix(task.astype(np.uint64) + rows["block"][:1].view(np.uint64)).view(np.int64), ids[who], part[who]

    columns = ("block", "list", "own", "id", "part", "size", "sketch", "lists")
    return _by_block(members.select(*columns), find, ("block", "id", "part"))


def _joining(members: DataFrame) -> DataFrame:
    """Links (a, b) that join the parts of each block, from rows of (block, id, part, elements).

    Every two sets of different parts are counted exactly unless their sketches rule them
    out or links found before have joined their parts. So there are fewer links than parts.
    """

    def join(rows: dict) -> tuple[np.ndarray, ...]:
        ids, part = rows["id"], np.unique(rows["part"], return_inverse=True)[1]
        sets = [x.values.to_numpy().view(np.uint64) for x in rows["elements"]]
        size = np.array([len(x) for x in sets])
        i, j, apart = _near(size, [_sketch(x) for x in sets])
        order = np.argsort(apart, kind="stable")
        links = []
        for a, b in zip(i[order].tolist(), j[order].tolist()):
            if part[a] != part[b]:
                both = size[a] + size[b]
                shared = both - len(np.union1d(sets[a], sets[b]))
                if 100 * shared >= PERCENT * (both - shared):
                    links.append((a, b))
                    part[part == part[a]] = part[b]
        found = ids[np.array(links, int).reshape(-1, 2)]
        return found.min(1), found.max(1)

    return _by_block(members.select("block", "id", "part", "elements"), join, ("a", "b"))


def _sets_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, elements) of the sets in the one column of ``ids``, and of a few others."""
    needed = documents.sparkSession.sparkContext.broadcast(_filter(ids))

    def make(values, begins, ids, _):
        keep = _among(ids, needed.value)
        sizes = np.diff(begins)
        return {"id": ids[keep], "elements": _lists(values[np.repeat(keep, sizes)].view(np.int64), sizes[keep])}

    return _map_sets(documents, make, "id bigint, elements array<bigint>").groupBy("id").agg(F.first("elements").alias("elements"))


def _linked(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs of sets that are similar, by counting."""
    sets = _sets_of(documents, pairs.select(F.explode(F.array("a", "b"))))
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("elements").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("elements").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y")).cast("long")
    return both.where(100 * shared >= PERCENT * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _grouped(documents: DataFrame) -> DataFrame:
    """For each document: doc_id, the id and size of its set, and ``part``, the same for all that links connect."""
    spark, folder = documents.sparkSession, work_dir(documents.sparkSession, "shingle-join")
    documents = documents.select("doc_id", "text")

    def describe(values, begins, ids, batch):
        sketches = [_sketch(values[a:b]) for a, b in zip(begins.tolist(), begins[1:].tolist())]
        return {"doc_id": batch.column(batch.schema.get_field_index("doc_id")), "id": ids,
                "size": np.diff(begins), "sketch": sketches}

    _map_sets(documents, describe, "doc_id bigint, id bigint, size bigint, sketch binary", once=False).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # How common elements are, from which follow the order and the largest small size.
    counts = _keys(documents, None, 0).groupBy("key").count()
    counts.where("count > 1").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    spread = counts.groupBy(F.floor(F.log2("count")).cast("int").alias("power")).agg(
        F.count("key").alias("keys"), F.sum("count").alias("rows"), F.sum(F.col("count") ** 2).alias("scanned"))
    levels = {r["power"]: r for r in spread.collect()}  # a row for each power of two
    common = COMMON.bit_length() - 1
    while sum(r["keys"] for p, r in levels.items() if p >= common) > FILTER_BITS // 16:
        common += 1
    rare = [r for p, r in levels.items() if p < common]
    length = sum(r["scanned"] for r in rare) / max(1, sum(r["rows"] for r in rare))
    # One list costs its length; its share of a set's pairs is half the number of first elements.
    small = max([n for n in range(3, 400) if (first_elements(n) + 1) / 2 <= length], default=0)
    order = _filter(counts.where(F.col("count") >= 2**common).select("key"))

    keys = _keys(documents, order, small).repartition("key").dropDuplicates(["key", "id"])
    lists = keys.groupBy("key").agg(F.count("id").alias("n"), F.sum(F.xxhash64("id").bitwiseAND(2**40 - 1)).alias("s"))
    # Lists of the same sets are one.
    lists = lists.where("n > 1").select("key", F.xxhash64("n", "s").alias("list"), "n")
    found = keys.join(lists, "key").groupBy("id").agg(F.sort_array(F.collect_set(F.struct("list", "n"))).alias("in"))
    nodes = sets.where("size > 0").groupBy("id").agg(F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    found.join(nodes, "id").select("id", "size", "sketch", F.slice("in.list", 1, NAMED_LISTS).alias("lists"), F.inline("in")).write.parquet(
        f"{folder}/lists")
    found = spark.read.parquet(f"{folder}/lists")

    # Long lists are cut into blocks. At first each is compared with itself and the first one.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    found = found.withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    first = found.withColumn("other", F.explode(F.when(F.col("own") > 0, F.array(F.lit(0), "own")).otherwise(
        F.sequence(F.lit(0), blocks - 1))))

    def blocked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("block", F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")))

    links = _linked(documents, _likeliest(blocked(first)).checkpoint()).checkpoint()
    parts = connected_components(links)

    # Then all of it where a list still has several parts.
    placed = found.join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn("part", F.coalesce("component", "id"))
    open_ = placed.groupBy("list").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x <> y").select("list")
    rest = placed.join(open_, "list", "left_semi").withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    undecided = _undecided(blocked(rest)).checkpoint()
    more = _joining(undecided.join(_sets_of(documents, undecided.select("id")), "id")).checkpoint()
    parts = connected_components(links.union(more))

    return sets.select("doc_id", "id", "size").join(parts.withColumnRenamed("node", "id"), "id", "left").select(
        "doc_id", "id", "size", F.coalesce("component", "id").alias("part"))


def similar_groups(documents: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): doc_id, n_shingles, and component_id, the smallest doc_id that links lead to.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of
    0.75 or more. Letters A to Z count as lower case, and only ASCII white space divides
    words. Texts are taken whole. One without words, or null, has no shingles and no links,
    and its own doc_id as component. Rows that repeat a doc_id are documents of their own.
    Intermediate tables are written to the session's shared folder.
    """
    grouped = _grouped(documents)
    least = grouped.where("size > 0").groupBy("part").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "part", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without those similar to another: of each group of :func:`similar_groups` the row
    with the smallest doc_id stays (null ones come last). Rows without words all stay.

    Only texts of groups are shuffled. The others are told apart by a small filter and pass straight through.
    """
    folder = work_dir(documents.sparkSession, "shingle-groups")
    grouped = _grouped(documents).where("size > 0")
    several = grouped.groupBy("part").agg(F.count("id").alias("n")).where("n > 1")
    grouped.select("id", "part").distinct().join(several, "part", "left_semi").write.parquet(folder)
    sets = documents.sparkSession.read.parquet(folder)
    shared = documents.sparkSession.sparkContext.broadcast(_filter(sets.select("id")))
    new = StructType([StructField("_set", LongType()), StructField("_grouped", BooleanType())])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            values, begins = shingle_sets(batch.column(batch.schema.get_field_index("text")))
            ids = _set_ids(values, begins)
            yield with_columns(batch, {"_set": pa.array(ids), "_grouped": pa.array(_among(ids, shared.value) & (np.diff(begins) > 0))})

    documents, columns = set_aside(documents, "_set", "_grouped", "_part", "_first")
    marked = documents.mapInArrow(mark, with_fields(documents.schema, new))
    found = marked.where("_grouped").join(sets.select(F.col("id").alias("_set"), F.col("part").alias("_part")), "_set", "left")
    # The filter lets some sets without a group pass; each is its own.
    first = F.row_number().over(Window.partitionBy(F.coalesce("_part", "_set")).orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")))
    kept = found.withColumn("_first", first).where("_first = 1")
    return marked.where("NOT _grouped").select(columns).union(kept.select(columns))
