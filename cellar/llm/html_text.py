"""The main text of web pages by a linear-chain conditional random field over leaf blocks.

Each leaf block of a page is main text or not. Its score comes from the elements
around it (their names and the words of their class, id and role) and from its
text (length, links, sentence marks); neighbouring blocks tend to agree. Viterbi
decoding finds the best labels for the page as a whole.

The model is trained here, in about a second, on labelled pages of many layouts
(``page_layouts``); pages labelled by hand can be given instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cellar.llm.batches import by_text_size, with_columns, with_fields
from cellar.llm.html_blocks import Block, leaf_blocks
from cellar.llm.page_layouts import KIND_OF, labelled_pages


def features(blocks: list[Block]) -> list[set[str]]:
    """The names of the features that each block has."""
    out = []
    for b in blocks:
        words, n = b.text.count(" ") + 1, len(b.text)
        f = {"any", f"words:{min(words.bit_length(), 6)}", f"links:{round(4 * min(b.linked, n) / n)}",
             "sentence" if b.text[-1] in ".!?:;\"”»…" else "no sentence"}
        if b.text[0] == "©" or "©" in b.text[:40]:
            f.add("copyright")
        for name, marks in b.around:
            if name not in ("html", "body"):
                f.add(f"in {name}")
            f.update(f"marked {w}" for w in marks)
            f.update(f"part {KIND_OF[w]}" for w in marks if w in KIND_OF)
        if b.around:
            f.add(f"leaf {b.around[-1][0]}")
        out.append(f)
    return out


@dataclass
class BlockLabels:
    """Weights in favour of main text for each feature, and for each pair of neighbouring labels."""

    weights: dict[str, float]
    steps: np.ndarray

    def main(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of a page's blocks (Viterbi)."""
        if not blocks:
            return []
        (stay, enter), (leave, keep) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for i, f in enumerate(features(blocks)):
            score = sum(self.weights.get(x, 0.0) for x in f)
            if i:
                from_main = (main + leave > other + stay, main + keep >= other + enter)
                back.append(from_main)
                other, main = max(other + stay, main + leave), max(other + enter, main + keep)
            main += score
        label, out = main >= other, []
        out.append(label)
        for from_main in reversed(back):
            label = from_main[label]
            out.append(label)
        return out[::-1]


def train(pages: Iterable[tuple[list[Block], list[bool]]], rounds: int = 150, decay: float = 1e-4) -> BlockLabels:
    """Fit the field to labelled pages by its likelihood, all pages at once.

    The forward and backward passes go over block positions and handle all pages
    together. The set must fit the memory of one process.
    """
    pages = [(features(b), labels) for b, labels in pages if b]
    names = {f: i for i, f in enumerate(sorted({f for p, _ in pages for x in p for f in x}))}
    n, longest = len(pages), max(len(p) for p, _ in pages)
    y, there = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for j, (p, labels) in enumerate(pages):
        there[j, :len(p)], y[j, :len(p)] = True, labels
    x = np.zeros((there.sum(), len(names)), np.float32)
    for i, found in enumerate(found for p, _ in pages for found in p):
        x[i, [names[f] for f in found]] = 1
    both = there[:, 1:] & there[:, :-1]
    seen = np.array([[(both & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    # Feature weights, then the four steps; with the running means of slopes and of their squares (Adam).
    w, mean, square = np.zeros((3, len(names) + 4))
    for k in range(1, rounds + 1):
        s = w[-4:].reshape(2, 2)
        score = np.zeros((n, longest, 2))
        score[there, 1] = x @ w[:-4].astype(np.float32)
        ahead, behind = score.copy(), np.zeros((n, longest, 2))
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp(ahead[:, t - 1, :1] + s[0], ahead[:, t - 1, 1:] + s[1])
        for t in range(longest - 2, -1, -1):
            after = (behind[:, t + 1] + score[:, t + 1])[:, None] + s
            behind[:, t] = np.where(there[:, t + 1, None], np.logaddexp(after[..., 0], after[..., 1]), 0)
        total = np.logaddexp(ahead[..., 0] + behind[..., 0], ahead[..., 1] + behind[..., 1])
        p_main = np.exp(ahead[..., 1] + behind[..., 1] - total)
        pair = ahead[:, :-1, :, None] + s + (score + behind)[:, 1:, None] - total[:, :-1, None, None]
        slope = np.concatenate([(y - p_main)[there].astype(np.float32) @ x, (seen - np.exp(pair[both]).sum(0)).ravel()])
        slope = slope / len(x) - decay * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w = w + 0.15 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return BlockLabels({f: float(w[i]) for f, i in names.items()}, w[-4:].reshape(2, 2))


def layout_model() -> BlockLabels:
    """The field trained on the labelled layouts."""
    return train((blocks := leaf_blocks(page), [b.text in main for b in blocks]) for page, main in labelled_pages())


def main_text(page: str, model: BlockLabels) -> str:
    """The main blocks of a page in order, one per line."""
    blocks = leaf_blocks(page)
    return "\n".join(b.text for b, keep in zip(blocks, model.main(blocks)) if keep)


def extract_text(pages: DataFrame, model: BlockLabels | None = None, column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length in characters.

    Pages are read whole. A null or empty page, or one without main text, gives
    an empty string. Input columns of the two new names are replaced.
    """
    new = StructType([StructField("text", StringType()), StructField("n_chars", LongType())])
    # A few hundred weights.
    shared = pages.sparkSession.sparkContext.broadcast(model or layout_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, column):
            found = [main_text(p or "", shared.value) for p in batch.column(batch.schema.get_field_index(column)).to_pylist()]
            yield with_columns(batch, {"text": pa.array(found, pa.string()), "n_chars": pa.array(map(len, found), pa.int64())})

    return pages.mapInArrow(run, with_fields(pages.schema, new))
