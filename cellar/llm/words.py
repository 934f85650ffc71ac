"""Hashes of the words of many texts at once, computed in numpy on the UTF-8 bytes of an Arrow column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_FACTOR, -1, 2**64)
#: A random number for each byte value.
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64)
_powers = {f: np.ones(1, np.uint64) for f in (_FACTOR, _INVERSE)}


def _power(factor: int, n: int) -> np.ndarray:
    """factor**0 to factor**(n - 1), modulo 2**64."""
    found = _powers[factor]
    if len(found) < n:
        steps = np.full(n + n // 8, factor, np.uint64)
        steps[0] = 1
        found = np.cumprod(steps, dtype=np.uint64)
        if n <= 1 << 21:  # those for a very long text aren't kept
            _powers[factor] = found
    return found[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column one after another, and where each begins (and the last ends). Nulls are empty."""
    column = column.cast(pa.string()) if pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    found = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return found, at - at[0]


def word_hashes(data: np.ndarray, begins: np.ndarray, letters: np.ndarray,
                heads: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """A 64-bit hash of each word, which word each text begins with (and the last ends before), and for
    each length in ``heads`` a hash of the first so many bytes of each word.

    ``data`` and ``begins`` are as from :func:`text_bytes`. ``letters`` maps each byte value
    to that which stands for it in words, and those between words to 0.
    """
    mapped = letters[data]
    inside = mapped > 0
    ahead = np.zeros(len(data) + 1, bool)
    ahead[1:] = inside
    ahead[begins] = False
    starts = np.flatnonzero(inside & ~ahead[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[begins] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[mapped] * _power(_FACTOR, len(data)), out=total[1:])
    back = _power(_INVERSE, len(data))[starts] if len(starts) else total[:0]

    def until(ends: np.ndarray, kind: int) -> np.ndarray:
        return mix((total[ends] - total[starts]) * back + np.uint64(kind))

    return until(ends, 0), np.searchsorted(starts, begins), *[until(np.minimum(ends, starts + n), n) for n in heads]
