"""Vectorised work on the UTF-8 bytes of text columns inside Arrow batches.

Texts are compared by words: runs of letters, digits and non-ASCII characters, with A to Z
lower-cased. All functions take many texts at once, cut into slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

_letters = np.arange(256)
_lowered = np.where((_letters >= 65) & (_letters <= 90), _letters + 32, _letters)
IS_WORD = ((_letters >= 48) & (_letters <= 57)) | ((_lowered >= 97) & (_lowered <= 122)) | (_letters >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
WORD_VALUES = BYTE_VALUES[_lowered]


def _power(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of `base`, modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each row's offsets into them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about `limit` bytes together: first row, bytes, offsets from 0."""
    data, offsets = utf8(column)
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, row + 60_000)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def prefix_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Sums from which `span_hashes` takes the hash of any span of `data`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's content, the same wherever the span lies."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in order, and the row that holds it."""
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = IS_WORD[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cuts] = ends[cuts] = True
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    rows = np.searchsorted(offsets, first, "right") - 1
    return span_hashes(prefix_sums(data, WORD_VALUES), first, last), rows


def shingles(word: np.ndarray, row: np.ndarray, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of `size` words, and its row; a shorter text with words has one run."""
    total = np.zeros(len(word), np.uint64)
    for k in range(size):
        same = row[k:] == row[: len(row) - k]
        total[: len(word) - k] += np.where(same, mix(word[k:] + np.uint64(k + 1)), np.uint64(0))
    count = np.bincount(row, minlength=n_rows)
    begin = np.cumsum(count) - count
    chosen = np.arange(len(word)) - begin[row] < np.maximum(1, count - size + 1)[row]
    return mix(total[chosen]), row[chosen]
