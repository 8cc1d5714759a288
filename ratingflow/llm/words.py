"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Splitting texts into Python strings costs far more than anything done with
the words afterwards, so the operators here never make those strings: they
read the bytes of an Arrow column, find the word bounds with table lookups
and hash every word from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; longer texts are taken alone.
CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is neither a digit nor a letter.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())


@cache
def _tables(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: whether it belongs to a word, and its random value, A-Z as a-z."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    value = np.random.default_rng(20240229).integers(1, _MASK, 256, np.uint64, endpoint=True)
    value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
    return inside, value


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, for n positions at least."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES)
        up, down = (np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the bounds of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def chunks(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of rows that hold about CHUNK_BYTES of text, or one longer row."""
    row, n = 0, len(bounds) - 1
    while row < n:
        end = int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end
        row = end


class Words:
    """The words of some consecutive texts.

    ``hash``: one value per word, A-Z taken as a-z; ``first``: index of each
    text's first word, with the number of words at the end; ``start`` and
    ``end``: byte bounds of each word within its text.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, separators: bytes = BLANKS):
        inside, value = _tables(separators)
        low = bounds[0]
        data, bounds = data[low:bounds[-1]], bounds - low
        n = len(data)
        word = np.zeros(n + 2, bool)
        word[1:-1] = inside[data]
        starts, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
        edge = bounds[(bounds > 0) & (bounds < n)]  # a word never runs on into the next text
        starts[edge] = word[edge + 1]
        ends[edge - 1] = word[edge]
        begin, last = np.flatnonzero(starts), np.flatnonzero(ends)
        up, down = powers_to(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(value[data] * up[:n], out=total[1:])
        self.hash = mix((total[last + 1] - total[begin]) * down[begin])
        self.first = np.searchsorted(begin, bounds)
        origin = np.repeat(bounds[:-1], np.diff(self.first))
        self.start, self.end = begin - origin, last + 1 - origin

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """One hash per run of ``width`` words in each text, and each text's first one.

        A text of fewer words gives its whole sequence as one; one without
        words gives none.
        """
        count = np.diff(self.first)
        full = np.maximum(count - width + 1, 0)
        size = np.where(full > 0, full, count > 0)
        first = np.concatenate([[0], np.cumsum(size)])
        out = np.zeros(first[-1], np.uint64)
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], size)
        padded = np.concatenate([self.hash, np.zeros(width, np.uint64)])
        left = np.repeat(np.minimum(count, width), size)
        for k in range(width):
            out = mix(out + np.where(k < left, padded[at + k], np.uint64(0))) if k == width - 1 \
                else (out + np.where(k < left, padded[at + k], np.uint64(0))) * np.uint64(_BASE)
        return out, first


def words_of(column: pa.Array, separators: bytes = BLANKS) -> Iterator[tuple[int, int, Words]]:
    """The words of a text column, some rows (from, to) at a time."""
    data, bounds = buffers(column)
    for row, end in chunks(bounds):
        yield row, end, Words(data, bounds[row:end + 1], separators)
