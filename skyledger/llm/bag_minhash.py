"""BagMinHash signatures: equal places of two signatures estimate the weighted Jaccard similarity of two multisets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from skyledger.llm import text_arrays as arrays

SHINGLE = 5


def shingles(column: pa.Array, size: int = SHINGLE) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Multisets of word runs, a few MB of texts at a time: number of texts, then each text's distinct runs as row, 44-bit hash and count.

    Words are runs of digits, letters and all beyond ASCII, with A-Z lower-cased. A text of
    fewer words is one run; one without words has none.
    """
    for piece in arrays.slices(column):
        data = arrays.LOWER[piece.data]
        rows, starts, ends = arrays.words(data, piece.offsets, arrays.ALNUM)
        words = arrays.mixed(arrays.PrefixHash.of_bytes(data).of(starts, ends))
        count = piece.last - piece.first
        words_of = np.bincount(rows, minlength=count)
        begins = np.cumsum(words_of) - words_of
        first = np.flatnonzero(np.arange(len(words)) - begins[rows] <= np.maximum(words_of[rows] - size, 0))
        runs = arrays.PrefixHash(words).of(first, np.minimum(first + size, begins[rows[first]] + words_of[rows[first]]))
        key = np.sort(rows[first].astype(np.uint64) << np.uint64(44) | arrays.mixed(runs) >> np.uint64(20))
        new = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        key, counts = key[new], np.diff(np.append(new, len(key)))
        yield count, (key >> np.uint64(44)).astype(np.int64), key & np.uint64((1 << 44) - 1), counts


def signatures(count: int, rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, places: int = 128) -> np.ndarray:
    """A signature for each of ``count`` multisets; the places of an empty one are all infinite.

    Each element owns a Poisson process over weight and time. Weights are cut into
    levels [0, 1), [1, 2), [2, 4), [4, 8)..., each with a process of its own, so that an
    element of weight w needs only the levels below w; in the last one, points above w
    are skipped. A point falls on a random place, which keeps its earliest time. An
    element's points come in order of time and end once they are later than all places.
    """
    levels = [(rows, hashes, np.ones(len(rows)), np.ones(len(rows)))]  # a level's width, and how much of it the weight covers
    level = 1
    while (more := counts > 1 << (level - 1)).any():
        rows_, hashes_, low = rows[more], hashes[more], 1 << (level - 1)
        levels.append((rows_, arrays.mixed(hashes_ + np.uint64(level << 50)), np.full(len(rows_), float(low)), np.minimum(counts[more] - low, low) / low))
        level += 1
    row, state, width, covered = (np.concatenate(x) for x in zip(*levels))
    state, time = arrays.mixed(state), np.zeros(len(row))
    signature = np.full(count * places, np.inf)
    while len(row):
        state = arrays.mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52) / width
        draw = arrays.mixed(state ^ np.uint64(0xD6E8FEB86659FD93))
        inside = (draw >> np.uint64(32)).astype(np.float64) < covered * 2.0 ** 32
        np.minimum.at(signature, (row * places + (draw % np.uint64(places)).astype(np.int64))[inside], time[inside])
        open_ = time < signature.reshape(count, places).max(axis=1)[row]
        row, state, width, covered, time = row[open_], state[open_], width[open_], covered[open_], time[open_]
    return signature.reshape(count, places)


def similarity(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets given as distinct sorted hashes and counts."""
    _, a, b = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = np.minimum(left[1][a], right[1][b]).sum()
    return float(shared / max(1, left[1].sum() + right[1].sum() - shared))
