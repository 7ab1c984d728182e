"""Words and hashes of many texts at once, as numpy arrays over an Arrow batch.

Texts are handled in blocks of a few megabytes: each block is one byte array
with document offsets, so a task's memory depends on the block size and on the
longest single text, never on the number of rows it receives.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A missing text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(int(BASE), -1, 1 << 64))
WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (an invertible finaliser)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


_powers = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``count`` of them."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, BLOCK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:count]


@dataclass
class Block:
    """Some consecutive texts of a batch: their first row, bytes and offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Block:
        """The same texts with A-Z in lower case."""
        return Block(self.first, LOWER[self.data], self.offsets)

    def prefix_hashes(self) -> np.ndarray:
        """Running polynomial hash: entry i covers the first i bytes."""
        terms = (self.data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(self.data))
        out = np.zeros(len(terms) + 1, dtype=np.uint64)
        np.cumsum(terms, out=out[1:])
        return out

    def words(self, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the first word of every text (plus the total).

        ``separators`` tells for each byte value whether it lies between words.
        """
        inside = np.zeros(len(self.data) + 2, dtype=np.int8)
        inside[1:-1] = ~separators[self.data]
        # Words of neighbouring texts must not run together.
        change = np.diff(inside)
        starts = np.flatnonzero(change == 1)
        ends = np.flatnonzero(change == -1)
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        cuts = np.unique(cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)])
        if len(cuts):
            starts = np.sort(np.concatenate([starts, cuts]))
            ends = np.sort(np.concatenate([ends, cuts]))
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes_of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each start to its end."""
        running = self.prefix_hashes()
        return mix((running[ends] - running[starts]) * powers(INVERSE_BASE, len(self.data) + 1)[starts])

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash of every word, and the first word of every text (plus the total)."""
        starts, ends, bounds = self.words()
        return self.hashes_of(starts, ends), bounds

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text of a value (or mark) per byte."""
        out = np.zeros(self.rows, dtype=np.int64)
        filled = np.flatnonzero(np.diff(self.offsets))
        if len(filled):
            out[filled] = np.add.reduceat(values, self.offsets[:-1][filled], dtype=np.int64)
        return out


def texts_of(column: pa.Array) -> pa.Array:
    """The column as large strings, with missing texts made empty."""
    column = column.cast(pa.large_string())
    return column.fill_null("") if column.null_count else column


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts of about ``block_bytes``."""
    column = texts_of(column)
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values from each bound to the next."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, and their bounds per text.

    A text with fewer words than ``size`` has one shingle, all its words; a
    text without words has none.
    """
    counts = np.diff(bounds)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(shingles)])
    text = np.repeat(np.arange(len(counts)), shingles)
    at = np.arange(out_bounds[-1]) - out_bounds[text] + bounds[text]
    length = np.minimum(counts[text], size)
    total = np.zeros(len(at), dtype=np.uint64)
    for step in range(size):
        held = step < length
        total[held] = total[held] * WORD_STEP + hashes[at[held] + step]
    return mix(total + length.astype(np.uint64)), out_bounds
