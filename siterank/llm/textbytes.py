"""Hashes of the words and byte strings of many texts at once, with numpy.

Texts are joined into one byte array and handled in pieces of a megabyte, as several
arrays of eight bytes for each of its bytes are in memory at once.
The hash of a byte string is a polynomial in 64-bit arithmetic over random
values of its bytes, so prefix sums give the hash of any part of the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_random = np.random.default_rng(20240501).integers(1, 2**63, 257, dtype=np.uint64) * 2 + 1
_codes = _random[:256].copy()
_folded = _codes.copy()
_folded[ord("A"):ord("Z") + 1] = _codes[ord("a"):ord("z") + 1]
_in_word = np.ones(256, bool)
_in_word[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_powers: dict[int, np.ndarray] = {}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each bit depends on all others."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """The random value of each byte."""
    return _codes[data]


def unshift(n: int) -> np.ndarray:
    """Factors that make the hash of a part independent of where it begins."""
    return powers(n, pow(_BASE, -1, 2**64))


def part_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold_case: bool = False) -> np.ndarray:
    """Hash of each ``data[start:end]``; equal strings have equal hashes wherever they stand."""
    values = (_folded if fold_case else _codes)[data]
    values *= powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    shift = unshift(len(data) + 1)
    return mix((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Join texts (null: empty) into pieces: first text's number, bytes, and text bounds.

    Text ``i`` of a piece is ``data[bounds[i]:bounds[i + 1] - 1]``; a line break
    follows each.
    """
    raw = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    first = 0
    while first < len(raw):
        last, size = first, 0
        while last < len(raw) and (last == first or size + len(raw[last]) < PIECE_BYTES):
            size += len(raw[last]) + 1
            last += 1
        part = raw[first:last]
        data = np.frombuffer(b"\n".join(part) + b"\n", np.uint8)
        bounds = np.cumsum([0] + [len(text) + 1 for text in part])
        yield first, data, bounds
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all white-space-separated words, A-Z lower-cased, and each text's bounds."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _in_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return part_hashes(data, starts, ends, fold_case=True), np.searchsorted(starts, bounds)
