"""Find benchmark items that documents contain, also with small edits.

An item may differ from the document's passage in up to a tenth of its
characters. Cut into one piece more than that budget, at least one piece must be
in the passage unchanged. Rolling hashes find the pieces of all items in a batch
of documents at once. Where a piece is found, first the pair of pieces that it
belongs to and then the whole item is compared by a bit-parallel edit distance.
Short items, which edits would soon turn into other phrases, are found word for word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from cellar.llm.batches import by_text_size, with_columns, with_fields
from cellar.session import work_dir

#: Characters of benchmark text that tasks hold at a time; a larger benchmark takes more passes.
BLOCK_CHARS = 1_000_000
#: Two characters of one word, in scripts that put spaces between words.
WITHIN_WORD = regex.compile(
    r"(?V1)[\w--[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]]{2}")


def plain(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


class Passage:
    """An item's text, for finding its most similar stretch in other texts."""

    def __init__(self, text: str, budget: int):
        self.text, self.budget, self.size = text, budget, len(text)
        self.places: dict[str, int] = {}
        for i, c in enumerate(text):
            self.places[c] = self.places.get(c, 0) | 1 << i

    def distance(self, window: str) -> int | None:
        """The fewest edits between the text and any stretch of ``window``; None if over the budget.

        Each bit stands for a character of the text: whether the distance rises or
        falls there from the character before (Myers, 1999).
        """
        rise, fall, last = (1 << self.size) - 1, 0, 1 << self.size - 1
        every, edits, best, left = rise, self.size, min(self.size, self.budget + 1), len(window)
        for c in window:
            same = self.places.get(c, 0)
            flat = ((same & rise) + rise ^ rise) | same | fall
            up, down = fall | ~(flat | rise) & every, rise & flat
            edits += (up & last > 0) - (down & last > 0)
            left -= 1
            if edits < best:
                best = edits
            elif edits - left > self.budget and best > self.budget:
                return None
            up, down = up << 1 & every, down << 1 & every
            rise, fall = down | ~(same | fall | up) & every, up & (same | fall)
        return best if best <= self.budget else None


def rolling_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive values, made from those of halves; ``length`` is a power of two."""
    hashes, step, factor = codes.astype(np.uint64), 1, 0x9E3779B97F4A7C15
    while step < length:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        step, factor = 2 * step, factor * factor % 2**64
    return hashes


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(42)


class Phrases:
    """Short items, found where they stand unchanged between word boundaries."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids: dict[str, list[int]] = {}
        for i, text in items:
            self.ids.setdefault(text, []).append(i)
        self.lengths = sorted({len(text) for text in self.ids})
        self.marked = np.zeros(1 << 22, bool)
        for text in self.ids:
            self.marked[_slots(self._hashes(_codes(text), len(text)))] = True

    @staticmethod
    def _hashes(codes: np.ndarray, length: int) -> np.ndarray:
        """A hash of each ``length`` consecutive values, from those of the largest power of two at either end."""
        part = 1 << length.bit_length() - 1
        ends = rolling_hashes(codes, part)
        return ends[:len(codes) - length + 1] * np.uint64(0x9E3779B97F4A7C15) + ends[length - part:]

    def places(self, text: str) -> Iterator[tuple[int, str]]:
        """Where each item begins in ``text``, and the item."""
        codes = _codes(text) if self.ids else ()
        for n in self.lengths:
            if n > len(text):
                break
            for i in np.flatnonzero(self.marked[_slots(self._hashes(codes, n))]).tolist():
                if ((item := text[i:i + n]) in self.ids and not (i and WITHIN_WORD.match(text, i - 1))
                        and not WITHIN_WORD.match(text, i + n - 1)):
                    yield i, item


class Benchmark:
    """Items to search for, with the hashes of their pieces; those under ``shortest`` characters as phrases."""

    def __init__(self, items: tuple[tuple[int, str], ...], tolerance: float, shortest: int):
        self.phrases = Phrases([x for x in items if len(x[1]) < shortest])
        items = tuple(x for x in items if len(x[1]) >= shortest)
        self.ids: dict[str, list[int]] = {}
        for i, text in items:
            self.ids.setdefault(text, []).append(i)
        self.passages = [Passage(t, int(len(t) * tolerance)) for t in self.ids]
        shortest = min((p.size // (p.budget + 1) for p in self.passages), default=1)
        #: Characters of each piece that are hashed.
        self.hashed = 1 << min(shortest, 16).bit_length() - 1
        #: By hash: passage, piece, where the piece begins, and the ends of its pair. Of pieces in pairs (the
        #: last may be three), with an edit more than the budget lacking, one pair has fewer edits than pieces.
        self.pieces: dict[int, list[tuple[int, str, int, int, int, int]]] = {}
        for k, p in enumerate(self.passages):
            n = p.budget + 1
            cuts = [i * p.size // n for i in range(n + 1)]
            hashes = rolling_hashes(_codes(p.text), self.hashed)
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                first = min(i // 2 * 2, max(0, n // 2 * 2 - 2))
                last = n if first + 3 >= n else first + 2
                self.pieces.setdefault(int(hashes[a]), []).append((k, p.text[a:b], a, cuts[first], cuts[last], last - first - 1))
        self.pairs: dict[tuple[int, int], Passage] = {}
        self.marked = np.zeros(1 << 22, bool)
        self.marked[_slots(np.fromiter(self.pieces, np.uint64, len(self.pieces)))] = True

    def _hits(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Where a piece was found in ``text``, its passage, and where that would begin."""
        if len(text) < self.hashed:
            return
        hashes = rolling_hashes(_codes(text), self.hashed)
        at = np.flatnonzero(self.marked[_slots(hashes)])
        for i, h in zip(at.tolist(), hashes[at].tolist()):
            for k, piece, begin, a, b, budget in self.pieces.get(h, ()):
                if text.startswith(piece, i):
                    if (pair := self.pairs.get((k, a))) is None:
                        pair = self.pairs[k, a] = Passage(self.passages[k].text[a:b], budget)
                    start = i - begin
                    if pair.distance(text[max(0, start + a - budget):start + b + budget]) is not None:
                        yield i, k, start

    def found_in(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """For each text, (item id, edits) of every item that it contains, in order of id."""
        texts = [plain(t) for t in texts]
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        # No piece has a line break, so none spans two texts.
        joined = "\n".join(texts)
        hits = list(self._hits(joined))
        places: dict[tuple[int, int], list[int]] = {}
        for n, (_, k, start) in zip((np.searchsorted(begins, [i for i, _, _ in hits], "right") - 1).tolist(), hits):
            places.setdefault((n, k), []).append(start - int(begins[n]))
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        for (n, k), starts in places.items():
            edits = self._fewest_edits(self.passages[k], texts[n], sorted(starts))
            if edits is not None:
                found[n] += [(i, edits) for i in self.ids[self.passages[k].text]]
        phrases = {(int(np.searchsorted(begins, i, "right")) - 1, item) for i, item in self.phrases.places(joined)}
        for n, item in phrases:
            found[n] += [(i, 0) for i in self.phrases.ids[item]]
        return [sorted(f) for f in found]

    @staticmethod
    def _fewest_edits(p: Passage, text: str, starts: list[int]) -> int | None:
        if p.text in text:
            return 0
        best, i = None, 0
        while i < len(starts):
            # Places within the budget of each other are checked as one.
            j = i
            while j + 1 < len(starts) and starts[j + 1] - starts[j] <= p.budget:
                j += 1
            edits = p.distance(text[max(0, starts[i] - p.budget):max(0, starts[j] + p.size + p.budget)])
            if edits is not None and (best is None or edits < best):
                best = edits
            i = j + 1
        return best


@functools.lru_cache(maxsize=1)
def _benchmark(items: tuple[tuple[int, str], ...], tolerance: float, shortest: int) -> Benchmark:
    """The automaton of this worker, kept between its tasks."""
    return Benchmark(items, tolerance, shortest)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    block, size = [], 0
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text").distinct()
    for item, text in items.orderBy("item_id", "text").toLocalIterator():
        text = plain(text)
        if not text:
            continue
        if block and size + len(text) > BLOCK_CHARS:
            yield tuple(block)
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield tuple(block)


def find_leaks(documents: DataFrame, benchmark: DataFrame, tolerance: float = 0.1, shortest: int = 25) -> DataFrame:
    """Add ``leaks``: (item_id, edits) of the benchmark items that each document's text contains.

    An item counts as contained if some stretch of the text can be made equal to it
    with at most ``tolerance`` x its length edits, ignoring case and the kind of white space.
    Items of fewer than ``shortest`` characters must stand in it without edits, and not
    within longer words. Null and blank items are left out; items of equal text are all reported. Documents
    are searched whole, and those without text have no leaks. Documents are passed once
    for each million characters of benchmark, and never shuffled; what earlier passes
    found is written to the session's shared folder, so that a task holds one part of the benchmark at a time. An input
    column named ``leaks`` is replaced.
    """
    leak = StructType([StructField("item_id", LongType()), StructField("edits", IntegerType())])
    new = StructType([StructField("leaks", ArrayType(leak))])
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))

    def search(docs: DataFrame, items: tuple[tuple[int, str], ...], first: bool) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = _benchmark(shared.value, tolerance, shortest)
            for batch in by_text_size(batches, "text"):
                column = lambda name: batch.column(batch.schema.get_field_index(name)).to_pylist()
                found = items.found_in([t or "" for t in column("text")])
                leaks = [[{"item_id": i, "edits": e} for i, e in f] for f in found]
                if not first:
                    leaks = [a + b for a, b in zip(column("leaks"), leaks)]
                yield with_columns(batch, {"leaks": pa.array(leaks, kind)})

        return docs.mapInArrow(run, with_fields(docs.schema, new))

    spark = documents.sparkSession
    for n, items in enumerate(_blocks(benchmark)):
        if n:
            path = work_dir(spark, "leaks")
            documents.write.parquet(path)
            documents = spark.read.schema(documents.schema).parquet(path)
        documents = search(documents, items, n == 0)
    return documents
