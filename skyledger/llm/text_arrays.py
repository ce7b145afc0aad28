"""Words and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

An Arrow string column already holds its texts as one run of bytes with
offsets. The functions here work on slices of that run, a few MB at a time,
so memory stays bounded however many texts a batch holds.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words in lower-cased text: digits, a-z, and every byte of a character beyond ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True

#: Bytes of words that only white space separates.
PRINTED = np.ones(256, dtype=bool)
PRINTED[[32, 9, 10, 11, 12, 13]] = False

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Powers come from two small tables: of every place within a block, and of every block's start.
_BLOCK = 1 << 12


class Slice(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a column: their bytes, and where each row's bytes start."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``limit`` bytes; a longer text gets its own. NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    column = column.fill_null("") if column.null_count else column
    rows = len(column)
    if not rows:
        return
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64, rows + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def _release() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def tidy(run: Callable) -> Callable:
    """Let a function over Arrow batches return freed memory to the system when a task ends.

    Spark keeps Python workers for later tasks, and each would go on holding what its
    largest task took.
    """
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        _release()
    return tidied


def tidy_group(run: Callable, *tables: pa.Table) -> pa.Table:
    """What ``run`` makes of a group's tables; like :func:`tidy`, freed memory goes back to the system."""
    found = run(*tables)
    _release()
    return found


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every maximal run of ``kind`` bytes; runs end where a row ends."""
    inside = kind[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    starts_at = offsets[:-1]
    before[starts_at] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends


def _row_of_powers(base: int, count: int) -> np.ndarray:
    known = np.ones(1, dtype=np.uint64)
    while len(known) < count:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    return known[:count]


_WITHIN = {base: _row_of_powers(base, _BLOCK) for base in (_BASE, _BASE_INVERSE)}


def _block_powers(base: int, count: int) -> np.ndarray:
    """Powers at the starts of the blocks that ``count`` places need."""
    return _row_of_powers(pow(base, _BLOCK, 1 << 64), count // _BLOCK + 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit hashes in order, and the place of each value among them."""
    places = np.uint64((1 << len(values).bit_length()) - 1)
    # A sort of plain numbers is much faster than one that returns the order: the places stand in the lowest bits.
    order = (np.sort(values & ~places | np.arange(len(values), dtype=np.uint64)) & places).astype(np.int64)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    known = ordered[new]
    if not (known[1:] > known[:-1]).all():  # two of them differ in their lowest bits only
        known, numbers = np.unique(values, return_inverse=True)
        return known, numbers.astype(np.int32)
    numbers = np.empty(len(values), np.int32)
    numbers[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return known, numbers


class PrefixHash:
    """Polynomial hashes of any stretch of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        for block, power in enumerate(_block_powers(_BASE, len(values))):
            part = values[block * _BLOCK:(block + 1) * _BLOCK]
            np.multiply(part, _WITHIN[_BASE][:len(part)] * power, out=self.sums[1 + block * _BLOCK:1 + block * _BLOCK + len(part)])
        np.cumsum(self.sums, out=self.sums)
        self._blocks = _block_powers(_BASE_INVERSE, len(values))

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> PrefixHash:
        return cls(_BYTE_VALUES[data])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self._blocks[starts // _BLOCK] * _WITHIN[_BASE_INVERSE][starts % _BLOCK]


def word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, limit: int = SLICE_BYTES) -> np.ndarray:
    """A 64-bit hash of every word, given in ascending order. Works on about ``limit`` bytes at a time."""
    found, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + limit, "right")))
        begin = starts[first]
        hashes = PrefixHash.of_bytes(data[begin:ends[last - 1]])
        found[first:last] = mixed(hashes.of(starts[first:last] - begin, ends[first:last] - begin))
        first = last
    return found
