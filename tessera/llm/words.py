"""Hash the words of whole Arrow text columns with array operations.

A word's key is a polynomial in its bytes modulo 2**64.  Running sums over the
bytes give every word's key at once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ASCII_SPACE = b" \t\n\v\f\r"
ASCII_MARKS = bytes(c for c in range(128) if not chr(c).isalnum())
_IS_LETTER = np.array([c < 128 and chr(c).isalpha() for c in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """The words of rows ``first_row`` to ``last_row`` (exclusive) of a column."""
    first_row: int
    last_row: int
    row: np.ndarray     # row of each word, counted from first_row
    start: np.ndarray   # first and past-the-end byte of each word in its row's UTF-8 text
    end: np.ndarray
    key: np.ndarray     # 64-bit key of each word


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the finalizer of splitmix64)."""
    keys = keys ^ (keys >> np.uint64(30))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys = keys ^ (keys >> np.uint64(27))
    keys = keys * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, np.uint64))])


def word_keys(texts: pa.Array, separators: bytes = ASCII_SPACE, chunk_bytes: int = 1 << 20,
              fold_case: bool = True, final_marks: bytes = b"") -> Iterator[Words]:
    """Yield the words of ``texts`` in pieces of whole rows of about ``chunk_bytes``.

    With ``fold_case`` words that differ only in the case of A-Z share a key.
    One of ``final_marks`` that ends a word, after a letter A-Z or a-z, is a word of its own.
    Null texts have no words.  A row longer than a piece is a piece of its own."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    is_mark = np.isin(np.arange(256), list(final_marks))
    lower = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        lower[65:91] += np.uint64(32)
    up = down = np.ones(1, np.uint64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        base = offsets[first]
        part, rows = data[base:offsets[last]], offsets[first:last + 1] - base
        if len(up) <= len(part):
            longest = max(len(part), chunk_bytes)
            up, down = _powers(_BASE, longest), _powers(_INVERSE, longest)
        inside = is_word[part]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = rows[(rows > 0) & (rows < len(part))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        if final_marks:
            marks = np.flatnonzero(stops & ~begins & is_mark[part])
            marks = marks[_IS_LETTER[part[marks - 1]]]
            begins[marks] = stops[marks - 1] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lower[part] * up[:len(part)])])
        row = np.searchsorted(rows, start, "right") - 1
        yield Words(first, last, row, start - rows[row], end - rows[row], mix((sums[end] - sums[start]) * down[start]))
        first = last


def shingle_keys(keys: np.ndarray, size: int) -> np.ndarray:
    """Keys of all runs of ``size`` neighbouring words; run i begins at word i."""
    n = len(keys) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + keys[i:i + n]
    return mix(total)


def span_keys(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Keys of the neighbouring spans of ``data`` that begin and end at ``bounds``."""
    part = data[bounds[0]:bounds[-1]]
    at = bounds - bounds[0]
    up, down = _span_powers(max(1 << 20, 1 << len(part).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * up[:len(part)])])
    return mix((sums[at[1:]] - sums[at[:-1]]) * down[at[:-1]])


@lru_cache(maxsize=1)
def _span_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, n), _powers(_INVERSE, n)
