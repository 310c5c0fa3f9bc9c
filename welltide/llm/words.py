"""Word and shingle fingerprints of whole Arrow text columns, computed on their bytes.

A text column arrives as one byte buffer with offsets. Words are runs of ASCII letters,
digits and non-ASCII bytes, compared without regard to ASCII or Latin-1 case; each word's fingerprint is a polynomial of its bytes taken from
running sums, so no Python string is made per word. Texts are handled in slices of a few
megabytes, which bounds memory whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Words(NamedTuple):
    """Words of several texts in order; text i owns words first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with ASCII and Latin-1 capitals made small; every byte keeps its place."""
    data = _SMALL[data]
    latin = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = latin[(data[latin] >= 0x80) & (data[latin] <= 0x9E) & (data[latin] != 0x97)]
    data[capital] += 0x20
    return data


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of runs of whole texts of about `most` bytes."""
    data, bounds = text_bytes(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1)
        yield row, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop


@cache
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Fingerprint, first byte and end byte of every word of the texts."""
    none = np.zeros(0, np.int64)
    if not len(data):
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64))
    data = fold_case(data)
    inside = _WORD_BYTE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    size = 1 << max(21, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(size, int(_BASE))[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(size, int(_BASE_INVERSE))[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def shingles(found: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of `width` words inside one text, and each text's first run."""
    n = len(found.hashes) - width + 1
    counts = np.maximum(np.diff(found.first) - width + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    if n <= 0:
        return np.zeros(0, np.uint64), first
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _BASE + found.hashes[k:k + n]
    at = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], counts)
    return mix(total[at]), first


def span_hashes(found: Words, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the given runs of words [start, end), of any lengths."""
    size = 1 << max(21, int(len(found.hashes)).bit_length())
    sums = np.zeros(len(found.hashes) + 1, np.uint64)
    np.cumsum(found.hashes * _powers(size, int(_BASE))[:len(found.hashes)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(size, int(_BASE_INVERSE))[start] + (end - start).astype(np.uint64))
