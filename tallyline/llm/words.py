"""Words of whole texts, hashed column-wise from Arrow buffers.

A column of texts is one run of UTF-8 bytes.  Word borders come from a table that says for
each byte value whether it belongs to a word, and every word's 64-bit hash from a running
polynomial sum over the bytes, so no word ever becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once; a longer single text forms a piece of its own.
PIECE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over byte values that is true inside the inclusive ranges."""
    table = np.zeros(256, bool)
    for lo, hi in ranges:
        table[lo:hi + 1] = True
    return table


SPACES = byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_SPACE = ~SPACES


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(0x632BE59BD9B4E019))


@cache
def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE_BYTES + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of a run of texts: ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    lower: bool

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, head: int | None = None) -> np.ndarray:
        """64-bit hash of each word, or of its first ``head`` bytes."""
        end = self.end if head is None else np.minimum(self.end, self.start + head)
        out = np.zeros(len(self.start), np.uint64)
        low = 0
        while low < len(out):
            base = self.start[low]
            high = max(low + 1, int(np.searchsorted(end, base + PIECE_BYTES, "right")))
            out[low:high] = self._hash_run(self.start[low:high], end[low:high])
            low = high
        return out

    def _hash_run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        run = self.data[start[0]:end[-1]]
        if len(run) > PIECE_BYTES:  # one huge word
            text = run.tobytes().lower() if self.lower else run.tobytes()
            return np.frombuffer(blake2b(text, digest_size=8).digest(), np.uint64)
        total = np.zeros(len(run) + 1, np.uint64)
        np.cumsum(_byte_values(self.lower)[run] * _powers(_BASE)[:len(run)], out=total[1:])
        start, end = start - start[0], end - start[0]
        return mix((total[end] - total[start]) * _powers(pow(_BASE, -1, 1 << 64))[start]
                   + (end - start).astype(np.uint64))


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of rows of about ``limit`` bytes; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield row, raw[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def split_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray = NOT_SPACE,
                lower: bool = False) -> Words:
    """Maximal runs of ``member`` bytes within each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = member[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), lower)


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` values that begin at each position; the last ``size - 1`` positions are left out."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out += hashes[j:j + n] * np.uint64(pow(_BASE, 2 * j + 1, 1 << 64) | 1)
    return mix(out)


def gram_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Word positions at which a run of ``size`` words of one text begins."""
    total = int(bounds[-1])
    keep = np.ones(total, bool)
    for back in range(1, size):
        at = bounds[1:] - back
        keep[at[at >= bounds[:-1]]] = False
    return np.flatnonzero(keep)
