"""Vectorised word splitting and hashing over the UTF-8 bytes of Arrow text columns.

Words are runs of bytes outside the ASCII white space set (space and 0x09-0x0D),
which never splits a multi-byte character. Each word gets a 64-bit hash of its
bytes, with A-Z folded to a-z on request, so equal words have equal hashes on
every machine. All work is numpy over small slices, which keeps temporary
arrays small however many texts there are.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_trim_heap = getattr(ctypes.CDLL(None), "malloc_trim", None)

SLICE_BYTES = 250_000
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_PRIME_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
FOLD_CASE = np.arange(256, dtype=np.uint8)
FOLD_CASE[65:91] += 32

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _PRIME)
_BYTE_CODE_FOLDED = _BYTE_CODE[FOLD_CASE]
_POSITION_CODE = mix(np.arange(300, 364, dtype=np.uint64) * _PRIME)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _PRIME), ("down", _PRIME_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


@dataclass
class TextSlice:
    """Some consecutive texts of a column: their bytes and where each begins (one more offset than texts)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def text_bytes(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()

    def words(self, gaps: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and for each text the index of its first word (plus the total).

        `gaps` tells for each byte whether it lies between words; only ASCII bytes may.
        """
        n = len(self.data)
        inside = np.zeros(n + 2, bool)
        np.logical_not(gaps[self.data], out=inside[1:-1])
        breaks = np.zeros(n + 1, bool)
        breaks[self.offsets] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | breaks[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | breaks[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every line (texts split at newlines), and for each text the index of its first line."""
        breaks = np.flatnonzero(self.data == 10)
        first = np.searchsorted(breaks, self.offsets) + np.arange(self.n_rows + 1)
        starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
        starts[first[:-1]], ends[first[1:] - 1] = self.offsets[:-1], self.offsets[1:]
        after = np.arange(len(breaks)) + np.searchsorted(self.offsets, breaks, side="right")
        starts[after], ends[after - 1] = breaks + 1, breaks
        return starts, ends, first

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool, salt: int = 0) -> np.ndarray:
        """64-bit hash of the bytes of each span; equal bytes give equal hashes wherever they stand.

        Another salt gives an independent hash.
        """
        up, down = _powers_to(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        codes = mix((_BYTE_CODE_FOLDED if fold_case else _BYTE_CODE) + np.uint64(salt))[self.data]
        codes *= up[:len(codes)]
        np.cumsum(codes, out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about slice_bytes; a longer text is a slice of its own. Null is empty.

    After the last slice, freed memory goes back to the system, so that idle worker processes stay small.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextSlice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end
    pa.default_memory_pool().release_unused()
    if _trim_heap is not None:
        _trim_heap(0)


def shingles(words: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `width` words; a shorter text is one run, a text without words has none.

    `first_word` holds each text's first word index plus the total. Returns the
    hashes in text order and, in the same form, where each text's hashes begin.
    """
    lengths = np.diff(first_word)
    counts = np.where(lengths >= width, lengths - width + 1, (lengths > 0).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(counts)])
    text_of = np.repeat(np.arange(len(lengths)), counts)
    start = np.arange(first[-1]) - first[text_of] + first_word[text_of]
    out = np.zeros(len(start), np.uint64)
    size = np.minimum(lengths, width)[text_of]
    for k in range(width if len(start) else 0):
        value = mix(words + _POSITION_CODE[k])[np.minimum(start + k, len(words) - 1)]
        out += value if k == 0 else np.where(size > k, value, np.uint64(0))
    return mix(out + size.astype(np.uint64)), first


def distinct_per_text(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, in the same flat form."""
    values = values.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[first[:-1][first[:-1] < len(values)]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[first]
