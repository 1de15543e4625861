"""Canonical Huffman codes of bounded length, with array encoding and decoding."""

from __future__ import annotations

import numpy as np

# Tokens between two bit offsets from which decoding can start.
SPACING = 256
_LENGTH_BITS = 6


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (package-merge).

    Symbols with count 0 get length 0, that is no code."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols do not fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    # For each level: which entries are symbols, the others being packages of the level below.
    symbols, packages = [], np.zeros(0)
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        by_weight = np.argsort(merged, kind="stable")
        symbols.append(by_weight < len(weights))
        level = merged[by_weight]
        packages = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(weights) - 2
    found = np.zeros(len(weights), np.uint8)
    for is_symbol in reversed(symbols):
        own = int(is_symbol[:take].sum())
        found[:own] += 1
        take = 2 * (take - own)
    lengths[order] = found
    return lengths


def codes(lengths: np.ndarray) -> np.ndarray:
    """The canonical code of each symbol: shorter codes first, then smaller ids."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    longest = int(lengths.max(initial=0))
    room = np.uint64(1) << (longest - lengths[order].astype(np.int64)).astype(np.uint64)
    found = np.zeros(len(lengths), np.uint64)
    found[order] = (np.cumsum(room) - room) >> (longest - lengths[order].astype(np.int64)).astype(np.uint64)
    return found


def encode(ids: np.ndarray, lengths: np.ndarray, code: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of ``ids``, and the bit offset of every ``SPACING``-th id."""
    size = lengths[ids].astype(np.int64)
    end = np.cumsum(size)
    begin = end - size
    words = int(end[-1] if len(end) else 0) // 32 + 2
    spread = code[ids] << (64 - (begin & 31) - size).astype(np.uint64)
    # Codes never overlap, so sums of their bits are exact.
    packed = np.bincount(begin >> 5, (spread >> np.uint64(32)).astype(np.float64), words) \
        + np.bincount((begin >> 5) + 1, (spread & np.uint64(0xFFFFFFFF)).astype(np.float64), words)
    return packed.astype(">u4").tobytes(), begin[::SPACING]


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For every possible next ``longest`` bits: the id they begin with, and its length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    longest = int(lengths.max(initial=1))
    table = np.zeros(1 << longest, np.int64)
    entries = np.repeat(order << _LENGTH_BITS | lengths[order].astype(np.int64), 1 << (longest - lengths[order].astype(np.int64)))
    table[:len(entries)] = entries
    return table


def decode(bits: bytes, checkpoints: np.ndarray, count: int, table: np.ndarray) -> np.ndarray:
    """The ``count`` ids in ``bits``: all stretches between checkpoints advance together."""
    longest = len(table).bit_length() - 1
    words = np.frombuffer(bits, ">u4").astype(np.uint64)
    pairs = np.concatenate([words[:-1] << np.uint64(32) | words[1:], np.zeros(1, np.uint64)])
    at = checkpoints.astype(np.int64)
    out = np.empty((SPACING, len(at)), np.uint32)
    for step in range(min(SPACING, count)):
        window = pairs[np.minimum(at >> 5, len(pairs) - 1)] >> (64 - longest - (at & 31)).astype(np.uint64)
        entry = table[(window & np.uint64(len(table) - 1)).astype(np.int64)]
        out[step] = entry >> _LENGTH_BITS
        at = at + (entry & ((1 << _LENGTH_BITS) - 1))
    return out.T.reshape(-1)[:count]
