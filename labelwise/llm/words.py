"""Words of a batch of texts as NumPy arrays.

A word is a maximal run of bytes other than the six ASCII white-space
characters (space and 0x09-0x0D).  Word boundaries and 64-bit word hashes of a
whole batch come from a few array operations over its UTF-8 bytes, so no Python
code runs per word.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the working arrays (about 60 bytes per byte of text).
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so powers are invertible modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (finaliser of a standard integer hash)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of a base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return self.up[:n], self.down[:n]


_TABLE = _PowerTable()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the sequence ``values[start:end]`` for each span; equal sequences have equal hashes."""
    up, down = _TABLE.get(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive texts.  ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray  # UTF-8 bytes of the texts, back to back
    bounds: np.ndarray  # byte offset of each text, and the end
    starts: np.ndarray  # byte offset of each word
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        return span_hashes(_BYTE_VALUE[self.data], self.starts, self.ends)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of the newline-separated lines that hold a word, and each text's first line."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.union1d(breaks + 1, self.bounds[:-1])
        starts = starts[starts < len(self.data)]
        text_end = self.bounds[np.minimum(np.searchsorted(self.bounds, starts, side="right"), len(self.bounds) - 1)]
        ends = np.minimum(np.append(breaks, len(self.data))[np.searchsorted(breaks, starts)], text_end)
        filled = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends = starts[filled], ends[filled]
        return starts, ends, np.searchsorted(starts, self.bounds)

    def text_of_word(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def ngram_starts(self, n: int) -> np.ndarray:
        """Positions of the words that start an n-gram inside one text."""
        room = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))
        return np.flatnonzero(room >= n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow text column and each text's offset; nulls are empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Split texts, given as bytes and offsets, into words."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]  # position p: byte p is in a word, byte p - 1 is not
    stops = inside[:-1] & ~inside[1:]
    edges = bounds[1:-1]
    joined = edges[inside[edges] & inside[edges + 1]] if len(data) else edges[:0]
    begins[joined] = stops[joined] = True  # a text that starts right after another one's last word
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each; a longer text stands alone."""
    _, bounds = text_bytes(batch.column(batch.schema.get_field_index(text)))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        to = min(to, batch.num_rows)
        yield batch.slice(at, to - at)
        at = to


def word_batches(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Each run of rows with its words."""
    for batch in batches:
        for part in slices(batch, text):
            yield part, find_words(*text_bytes(part.column(part.schema.get_field_index(text))))
