"""64-bit hashes of all words or all fixed-length strings of many texts at once, in numpy.

A string's hash is the sum of a random number for each byte times a power of an odd base. It
is read off running sums, so its cost does not depend on the string's length. The result is
the same in every process.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BYTES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**64, 256, dtype="uint64")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit number; no two numbers give the same result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: np.uint64) -> np.ndarray:
        out = np.full(1 << bits, base, "uint64")
        out[0] = 1
        return np.multiply.accumulate(out)

    return of(BASE), of(INVERSE)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    up, down = _powers(max(16, int(n - 1).bit_length()))
    return up[:n], down[:n]


def running(data: np.ndarray) -> np.ndarray:
    """Sums over the first 0, 1, ... bytes of ``data``, of which differences give the hashes."""
    sums = np.zeros(len(data) + 1, "uint64")
    np.cumsum(BYTES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without copying, and where each row starts (and the last ends).

    Rows are contiguous; a null takes no bytes.
    """
    column = column.cast(pa.large_binary()) if column.type != pa.large_binary() else column
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], "int64")[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", "uint8") if column.buffers()[2] is not None else np.zeros(0, "uint8")
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(rows: np.ndarray, size: int = 500_000) -> Iterator[tuple[int, int]]:
    """Runs of whole rows (first, behind the last) of about ``size`` bytes, so that hashing needs little memory."""
    a = 0
    while a < len(rows) - 1:
        b = max(a + 1, int(np.searchsorted(rows, rows[a] + size, side="right")) - 1)
        yield a, b
        a = b


def word_hashes(data: np.ndarray, rows: np.ndarray, spaces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each word of contiguous rows, and where each row's words start (and the last end).

    A word is a run of bytes that are not marked in ``spaces`` (256 flags); it never crosses rows.
    """
    inside = ~spaces[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    before = np.append(False, inside[:-1]) & ~edge[:-1]
    behind = np.append(inside[1:], False) & ~edge[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~behind) + 1
    sums = running(data)
    return mix((sums[ends] - sums[starts]) * powers(len(data) + 1)[1][starts]), np.searchsorted(starts, rows)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` consecutive words; the order within a window counts."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, "uint64")
    for k in range(size):
        total += words[k : k + n] * np.uint64(pow(int(BASE), k + 1, 2**64))
    return mix(total)
