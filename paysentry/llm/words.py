"""Word and word-window hashes of whole texts, computed on the UTF-8 bytes of Arrow batches.

A word is a maximal run of characters other than the space and the control characters 0x09-0x0D. None of these
bytes occurs inside a multi-byte character, so words can be cut from the bytes directly. Texts are hashed in blocks
of whole documents of about a megabyte, which bounds the memory of a task whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_SPACE_OR_PUNCTUATION = _SPACE.copy()
_SPACE_OR_PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Odd multipliers of the polynomial hashes modulo 2**64 and their inverses.
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of an odd base and of its inverse, grown on demand; up to KEPT of them stay for the worker's life."""

    KEPT = 2 * BLOCK_BYTES

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.up = self.down = _powers(1, 0)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n + 1:
            grown = tuple(_powers(b, n) for b in self.bases)
            if n > self.KEPT:
                return grown
            self.up, self.down = grown
        return self.up, self.down


BYTES, WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on the whole input."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def segments(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Hash of values[start:end] for each segment, in ascending order of starts.

    Sums run over BLOCK_BYTES values at a time and what the last segment adds, so a long text needs no long tables.
    Bytes count from 1."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = int(starts[first])
        last = max(first + 1, int(np.searchsorted(starts, low + BLOCK_BYTES)))
        at, to = starts[first:last] - low, ends[first:last] - low
        part = values[low: low + int(to.max())]
        part = part.astype(np.uint64) + np.uint64(1) if part.dtype == np.uint8 else part
        up, down = powers.get(len(part))
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * up[: len(part)], out=total[1:])
        out[first:last] = mix((total[to] - total[at]) * down[at] + (to - at).astype(np.uint64))
        first = last
    return out


@dataclass
class WordBlock:
    """Words of consecutive documents. ``first[d]:first[d + 1]`` are the words of the block's document ``d``."""

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every window of k consecutive words inside one document."""
        counts = np.diff(self.first)
        last = np.repeat(self.first[1:], counts)
        at = np.flatnonzero(np.arange(len(last)) + k <= last)
        return at, segments(self.hashes, at, at + k, WORDS)

    def whole(self) -> np.ndarray:
        """Hash of each document's whole word sequence."""
        return segments(self.hashes, self.first[:-1], self.first[1:], WORDS)


def word_blocks(texts: pa.Array, lower: bool = False, punctuation: bool = True) -> Iterator[WordBlock]:
    """Cut a column of texts into blocks of words; a null text has no words.

    lower: fold A-Z to a-z first. punctuation: False takes ASCII punctuation for spaces."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        yield _block(data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row], slice(row, end), lower,
                     _SPACE if punctuation else _SPACE_OR_PUNCTUATION)
        row = end


def _block(data: np.ndarray, offsets: np.ndarray, rows: slice, lower: bool, space: np.ndarray) -> WordBlock:
    inside = ~space[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return WordBlock(rows, data, starts, ends, segments(_LOWER[data] if lower else data, starts, ends, BYTES),
                     np.searchsorted(starts, offsets))
