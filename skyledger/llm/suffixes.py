"""Sort suffixes by comparing hashes of their prefixes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from skyledger.llm.text_arrays import PrefixHash, numbered


def common_length(hashes: PrefixHash, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to ``most``, by binary search over prefix hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), most)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def merge_sort(items: np.ndarray, sizes: np.ndarray, before: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sort groups of items that lie one after another, all groups at once.

    Sorted runs are merged two by two. An item's place in the merged run is its place in
    its own run plus the number of items before it in the other, found by binary search.
    """
    items = items.copy()
    begin, size = np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(sizes, sizes)
    width = 1
    while (at := np.flatnonzero(size > width)).size:
        own, first, end = items[at], begin[at], begin[at] + size[at]
        place = at - first
        run = place // width
        left = run % 2 == 0
        other = np.minimum(first + (run ^ 1) * width, end)
        low, high = other.copy(), np.minimum(other + width, end)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            x, y = own[open_], items[middle]
            later = np.where(left[open_], before(y, x), ~before(x, y))  # equal items keep their order
            low[open_] = np.where(later, middle + 1, low[open_])
            high[open_] = np.where(later, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        items[first + (run & ~1) * width + place % width + low - other] = own
        width *= 2
    return items


def sort_suffixes(data: np.ndarray, hashes: PrefixHash, starts: np.ndarray, groups: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes at ``starts`` within their ``groups`` (32 bits) by their first ``depth`` bytes.

    Returns the order, and for each suffix in it whether its ``depth`` bytes differ from
    those of the one before. Of suffixes whose ``depth`` bytes have one hash a single one
    is sorted. Groups and first twelve bytes are sorted as numbers; where these agree, a
    merge sort compares suffixes by their common length.
    """
    known, number = numbered(hashes.of(starts, starts + depth))
    one_of = np.empty(len(known), np.int64)
    one_of[number] = np.arange(len(starts))
    head = groups[one_of].astype(np.uint64)
    for i in range(4):
        head = head << np.uint64(8) | data[starts[one_of] + i]
    more = np.zeros(len(head), np.uint64)
    for i in range(4, min(12, depth)):
        more = more << np.uint64(8) | data[starts[one_of] + i]
    order = np.lexsort((more, head))
    new = (np.diff(head[order], prepend=~head[:1]) != 0) | (np.diff(more[order], prepend=~more[:1]) != 0)
    new[:1] = True
    sizes = np.diff(np.append(np.flatnonzero(new), len(head)))

    def before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        shared = common_length(hashes, starts[one_of[a]], starts[one_of[b]], depth)
        last = np.minimum(shared, depth - 1)
        return (shared < depth) & (data[starts[one_of[a]] + last] < data[starts[one_of[b]] + last])

    several = np.repeat(sizes > 1, sizes)
    order[several] = merge_sort(order[several], sizes[sizes > 1], before)
    rank = np.empty(len(known), np.int64)
    rank[order] = np.arange(len(known))
    found = np.sort(rank[number] << 32 | np.arange(len(starts)))
    return found & 0xFFFFFFFF, np.diff(found >> 32, prepend=-1) != 0
