"""Byte-pair encoding and decoding by speculation and checks.

Each new word is first cut greedily into the longest vocabulary entries. That
cut is what byte-pair merging gives exactly if no merge would ever cross one of
its seams, which is tested for all seams of all new words of a batch at once in
numpy. Only the words that fail are merged step by step. Finished words are
remembered, so most of a text is table look-ups.

The model is read from a tokenizer JSON file with a BPE model whose words end in
a suffix, such as ``</w>``, and whose text is composed (NFC), lower-cased and cut
by a pattern, with white space dropped.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from cellar.llm.batches import by_text_size, with_columns, with_fields

#: Words that a worker remembers; beyond that it starts anew, so that its memory is bounded.
REMEMBERED_WORDS = 1_000_000
NEVER = np.iinfo(np.int64).max
#: Separators for Python's str.split that the tokenizers' patterns don't count as white space.
_NOT_SPACE = re.compile("[\x1c-\x1f]")


@functools.cache
def _unsure() -> np.ndarray:
    """For each code point, whether Unicode tables of another version than Python's may treat it differently.

    These are the characters that Python doesn't know, and the younger ones that are put in order or taken apart in normal forms.
    Those after the ideographs are rare and all count as such.
    """
    old, unsure = unicodedata.ucd_3_2_0, np.ones(0x110000, bool)
    unsure[:0x32400] = np.fromiter((unicodedata.category(c) == "Cn" or old.category(c) == "Cn" and bool(
        unicodedata.combining(c) or unicodedata.decomposition(c)) for c in map(chr, range(0x32400))), bool, 0x32400)
    return unsure


def _byte_letters() -> list[str]:
    """The letter that stands for each byte value: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordBpe:
    """A vocabulary with its merges, and the words encoded so far."""

    def __init__(self, definition: str):
        d = json.loads(definition)
        model = d["model"]
        suffix = model.get("end_of_word_suffix")
        split = next((p["pattern"]["Regex"] for p in d["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"), None)
        if model["type"] != "BPE" or not suffix or not split or d["decoder"]:
            raise ValueError("expected a BPE model with word ends, a split pattern and no decoder")
        self.definition = definition
        self.pattern = regex.compile(split)
        self.letters = dict(enumerate(_byte_letters()))
        vocab = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in d["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.size = max(names) + 1
        self.tokens = pa.array([names.get(i, "") for i in range(self.size)])

        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        rank = np.arange(len(pairs))
        self.merges = {(a, b): (r, m) for a, b, r, m in zip(left.tolist(), right.tolist(), rank.tolist(), made.tolist())}
        by_key = np.argsort(left * self.size + right)
        self.keys, self.ranks = (left * self.size + right)[by_key], rank[by_key]
        # How each token is made: the last merge, its two parts; letters have none.
        self.born = np.full(self.size, -1)
        self.parts = np.full((self.size, 2), -1)
        self.born[made], self.parts[made, 0], self.parts[made, 1] = rank, left, right

        # Tokens that merging their own letters wouldn't give can't be proposed.
        sound = np.ones(self.size, bool)
        crossed = self._crossed(left, right, rank)
        for a, b, m, bad in zip(left.tolist(), right.tolist(), made.tolist(), crossed.tolist()):
            sound[m] = sound[a] and sound[b] and not bad
        self.inner = {t: i for t, i in vocab.items() if sound[i] and not t.endswith(suffix)}
        self.final = {t.removesuffix(suffix): i for t, i in vocab.items() if sound[i] and t.endswith(suffix)}
        self.single = {t: i for t, i in vocab.items() if len(t) == 1}
        self.longest = max(map(len, [*self.inner, *self.final]))
        #: Words of the texts at hand that the tokenizers library has cut.
        self.whole: set[str] = set()
        self._forget()

    @functools.cached_property
    def _library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    def _library_words(self, text: str) -> list[str]:
        """The words of a text, normalized and cut by the tokenizers library with its own Unicode tables."""
        spelled = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(text))
        byte = {letter: b for b, letter in self.letters.items()}
        words = [bytes(byte[c] for c in w).decode() for w, _ in spelled]
        self.whole.update(words)
        return words

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat: list[np.ndarray] = []
        self.ends: list[np.ndarray] = [np.zeros(1, np.int64)]

    def _crossed(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """For pairs of adjacent tokens: whether, while their letters are merged, some merge before
        ``until`` joins a part of the left one with a part of the right one.

        Walks back in time: the parts that touch at the seam are the two tokens, then
        what was there before the later of their last merges, and so on. A merge joins
        them if it ranks before the merges that used them up; of equal merges, the
        leftmost is done first.
        """
        hit = np.zeros(len(a), bool)
        todo = np.arange(len(a))
        a, b = a.copy(), b.copy()
        gone_a = np.broadcast_to(np.asarray(until, np.int64), a.shape).copy()
        gone_b = gone_a.copy()
        while len(todo):
            key = a * self.size + b
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where(self.keys[at] == key, self.ranks[at], NEVER)
            now = (rank < gone_a) & (rank <= gone_b) & (rank < NEVER)
            hit[todo[now]] = True
            born_a, born_b = self.born[a], self.born[b]
            on = ~now & ((born_a >= 0) | (born_b >= 0))
            back_b = born_b >= born_a
            gone_a, gone_b = np.where(back_b, gone_a, born_a), np.where(back_b, born_b, gone_b)
            a, b = np.where(back_b, a, self.parts[a, 1]), np.where(back_b, self.parts[b, 0], b)
            todo, a, b, gone_a, gone_b = todo[on], a[on], b[on], gone_a[on], gone_b[on]
        return hit

    def _propose(self, letters: str) -> list[int] | None:
        """The longest vocabulary entry from the left, again and again; None if a letter is in no entry."""
        out, i, n = [], 0, len(letters)
        while True:
            if n - i <= self.longest and (last := self.final.get(letters[i:])) is not None:
                out.append(last)
                return out
            for j in range(min(n - 1, i + self.longest), i, -1):
                if (t := self.inner.get(letters[i:j])) is not None:
                    out.append(t)
                    i = j
                    break
            else:
                return None

    def _merge(self, letters: str) -> list[int]:
        """Exact merging: lowest rank first, leftmost among equals."""
        ids = [self.single[c] for c in letters[:-1]] + [self.final[letters[-1]]]
        if len(ids) > 64:
            return self._merge_long(ids)
        none = (NEVER, -1)
        found = [self.merges.get(p, none) for p in zip(ids, ids[1:])]
        while found and (best := min(found))[0] < NEVER:
            i = found.index(best)
            ids[i:i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = self.merges.get((ids[i - 1], ids[i]), none)
            if i < len(found):
                found[i] = self.merges.get((ids[i], ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same in n log n steps, for words of any length."""
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*m, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (m := self.merges.get((a, b)))]
        heap = [(r, i, a, b, made) for r, made, i, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, i, a, b, made = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = made, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if m := self.merges.get((made, ids[k])):
                    heapq.heappush(heap, (m[0], i, made, ids[k], m[1]))
            h = before[i]
            if h >= 0 and (m := self.merges.get((ids[h], made))):
                heapq.heappush(heap, (m[0], h, ids[h], made, m[1]))
        return [t for t in ids if t >= 0]

    def _learn(self, chunks: list[str]) -> None:
        """Encode new stretches between white space and remember them."""
        words = [[c] if c in self.whole else self.pattern.findall(c) for c in chunks]
        new = list(dict.fromkeys(w for ws in words for w in ws))
        spelled = [w.encode().decode("latin-1").translate(self.letters) for w in new]
        cuts = [self._propose(s) for s in spelled]
        sizes = np.array([len(c) if c else 0 for c in cuts], np.int64)
        tokens = np.fromiter((t for c in cuts if c for t in c), np.int64, int(sizes.sum()))
        word = np.repeat(np.arange(len(new)), sizes)
        seam = np.flatnonzero(word[1:] == word[:-1])
        failed = sizes == 0
        failed[word[seam[self._crossed(tokens[seam], tokens[seam + 1])]]] = True
        for i in np.flatnonzero(failed).tolist():
            cuts[i] = self._merge(spelled[i])
        encoded = dict(zip(new, cuts))
        ids = [[t for w in ws for t in encoded[w]] for ws in words]
        base = len(self.known)
        self.known.update(zip(chunks, range(base, base + len(chunks))))
        self.flat.append(np.fromiter((t for x in ids for t in x), np.int32))
        self.ends.append(self.ends[-1][-1] + np.cumsum([len(x) for x in ids]))

    def _chunks(self, text: str) -> list[str]:
        """The stretches between white space, normalized; words never cross them. Special tokens are stretches too."""
        parts = self.special_pattern.split(text) if self.special_pattern and "<|" in text else [text]
        out: list[str] = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append("\0" + part)  # no other stretch begins so: see below
                continue
            if not part.isascii():
                if _unsure()[np.frombuffer(part.encode("utf-32-le"), np.uint32)].any():
                    out += self._library_words(part)
                    continue
                # Characters are lower-cased one by one, so a sigma never takes its final form.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            pieces = self.pattern.findall(part) if _NOT_SPACE.search(part) else part.split()
            out += pieces if "\0" not in part else [w for p in pieces for w in self.pattern.findall(" " + p)]
        return out

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text; special tokens that a text spells out get their own ids."""
        self.whole.clear()
        chunks = [self._chunks(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        new = list(dict.fromkeys(c for cs in chunks for c in cs if c not in self.known))
        if new:
            plain = [c for c in new if c[0] != "\0" or c[1:] not in self.special]
            self._learn(plain)
            for c in set(new).difference(plain):
                self.known[c] = len(self.known)
                self.flat.append(np.array([self.special[c[1:]]], np.int32))
                self.ends.append(self.ends[-1][-1:] + 1)
            self.flat, self.ends = [np.concatenate(self.flat)], [np.concatenate(self.ends)]
        known, ends = self.known, self.ends[0]
        flat = self.flat[0] if self.flat else np.zeros(0, np.int32)
        counts = np.array([len(c) for c in chunks], np.int64)
        at = np.fromiter((known[c] for cs in chunks for c in cs), np.int64, int(counts.sum()))
        sizes = ends[at + 1] - ends[at] if len(at) else at
        upto = np.concatenate([[0], np.cumsum(sizes)])
        # Token k of the batch is token k - upto[word] of its word.
        ids = flat[np.arange(upto[-1]) + np.repeat(ends[at] - upto[:-1], sizes)] if len(at) else flat[:0]
        return pa.ListArray.from_arrays(upto[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list, as the vocabulary spells them, with spaces between."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


@functools.lru_cache(maxsize=1)
def _model(definition: str) -> WordBpe:
    """The model of this worker, with the words that its earlier tasks have encoded."""
    return WordBpe(definition)


def encode_and_decode(df: DataFrame, definition: str, column: str = "text", ids: str = "ids",
                      decoded: str = "decoded") -> DataFrame:
    """Add the token ids of a text column, and the text that these ids decode to.

    ``definition`` is the content of a tokenizer JSON file. Texts are encoded
    whole, whatever their length; a null text counts as empty and gives no ids and an
    empty string. Input columns of the two new names are replaced.
    """
    new = StructType([StructField(ids, ArrayType(IntegerType(), False)), StructField(decoded, StringType())])
    model = df.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _model(model.value)
        for batch in by_text_size(batches, column):
            found = bpe.encode([t or "" for t in batch.column(batch.schema.get_field_index(column)).to_pylist()])
            yield with_columns(batch, {ids: found, decoded: bpe.decode(found)})

    return df.mapInArrow(run, with_fields(df.schema, new))
