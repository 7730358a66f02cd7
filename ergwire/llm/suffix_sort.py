"""Sorting of suffixes with hashes.

Two suffixes are compared by their longest common beginning, which a binary
search over prefix hashes finds in logarithmic time. A merge sort over these
comparisons handles many groups of suffixes at once. Hashes can collide, so the
common beginnings of neighbours are checked against the bytes in the end.
"""

from __future__ import annotations

import numpy as np

from ergwire.llm.text_arrays import PrefixHash


class SuffixSorter:
    """Sorts suffixes of ``data``; suffix k runs from starts[k] up to ends[k]."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self._data, self._starts, self._ends = data, starts, ends
        self._hash = PrefixHash(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the common beginnings of suffixes a and b, by their hashes."""
        x, y = self._starts[a], self._starts[b]
        high = np.minimum(self._ends[a] - x, self._ends[b] - y)
        low = np.zeros_like(high)
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = self._hash.raw(x, x + middle) == self._hash.raw(y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def _less(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        length = self.common(a, b)
        x, y = self._starts[a] + length, self._starts[b] + length
        over_x, over_y = x == self._ends[a], y == self._ends[b]
        last = len(self._data) - 1
        below = self._data[np.minimum(x, last)] < self._data[np.minimum(y, last)]
        return np.where(over_x | over_y, np.where(over_x & over_y, or_equal, over_x), below)

    def sort(self, groups: np.ndarray) -> np.ndarray:
        """An order of all suffixes by group, and by bytes within a group.

        ``groups`` numbers the group of each suffix, in ascending order.
        """
        order = np.arange(len(groups))
        first = np.searchsorted(groups, groups)
        size = np.searchsorted(groups, groups, side="right") - first
        place = order - first
        width = 1
        while (size > width).any():
            run = place // width
            sibling = first + (run ^ 1) * width
            moving = np.flatnonzero(sibling < first + size)
            begin = sibling[moving]
            low, high = begin.copy(), np.minimum(begin + width, (first + size)[moving])
            right = (run[moving] & 1).astype(bool)
            item = order[moving]
            # How many suffixes of the neighbouring run come before this one.
            while (open_ := low < high).any():
                at = np.flatnonzero(open_)
                middle = (low[at] + high[at]) >> 1
                before = self._less(order[middle], item[at], right[at])
                low[at], high[at] = np.where(before, middle + 1, low[at]), np.where(before, high[at], middle)
            target = first[moving] + (run[moving] >> 1) * 2 * width + (place[moving] % width) + low - begin
            order[target] = item
            width *= 2
        return order

    def checked_common(self, order: np.ndarray) -> np.ndarray:
        """Common length of each suffix in ``order`` with the one before it, by bytes."""
        lengths = np.zeros(len(order), np.int64)
        lengths[1:] = self.common(order[:-1], order[1:])
        ends = np.cumsum(lengths)
        step = np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - lengths, lengths)
        before = np.append(order[:1], order[:-1])
        differ = (
            self._data[np.repeat(self._starts[before], lengths) + step]
            != self._data[np.repeat(self._starts[order], lengths) + step]
        )
        wrong = np.flatnonzero(differ)[::-1]
        lengths[np.searchsorted(ends, wrong, side="right")] = step[wrong]
        return lengths
