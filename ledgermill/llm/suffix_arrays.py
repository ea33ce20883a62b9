"""An enhanced suffix array in flat NumPy arrays: suffix order, ranks, LCP array and LCP intervals.

LCP (longest common prefix) intervals correspond to the internal nodes of the suffix tree
(Abouelhoda, Kurtz and Ohlebusch, 2004), but no tree is built: each step is vectorized over all
suffixes or intervals. Memory is linear in the sequence length, even for highly repetitive input.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgermill.llm.arrays import run_start_mask

_COMPARISON_BATCH_SIZE = 1 << 20


class ChildIntervals(NamedTuple):
    """Child rank intervals ``[first, stop)``, each with its parent's bounds and LCP depth."""

    first: np.ndarray
    stop: np.ndarray
    parent_first: np.ndarray
    parent_stop: np.ndarray
    depth: np.ndarray


class SuffixArray:
    """A suffix array over a sequence of non-negative integers.

    A unique sentinel is added at each end, so the original symbols are at positions 1 to n.

    Attributes:
        symbols: the sequence including its sentinels.
        order: the start position of the suffix at each rank.
        ranks: the inverse permutation of ``order``.
        lcp: the LCP length of the suffix at each rank with its predecessor, plus a trailing 0.
    """

    def __init__(self, sequence: np.ndarray):
        self.symbols = np.concatenate([[-2], sequence, [-1]])
        self.order, self.ranks = _sort_suffixes(self.symbols)
        self.lcp = np.append(self._common_prefixes()[self.order], 0)

    def matching_lengths(
        self, left: np.ndarray, right: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the match length for each pair of distinct positions, in direction ``step``."""
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        width = 1
        while len(active):
            offsets = step * (lengths[active, None] + np.arange(width))
            left_symbols = self.symbols.take(left[active, None] + offsets, mode="clip")
            mismatches = left_symbols != self.symbols.take(
                right[active, None] + offsets, mode="clip"
            )
            has_mismatch = mismatches.any(axis=1)
            lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
            active = active[~has_mismatch]
            width = min(2 * width, 1 + _COMPARISON_BATCH_SIZE // (1 + len(active)))
        return lengths

    def smaller_children(self) -> ChildIntervals:
        """Return the children of non-root intervals that are at most half their parent's size.

        At least one of any two siblings qualifies, and each suffix is in at most log2(n) of them.
        """
        boundaries = np.flatnonzero(self.lcp)
        last = len(self.lcp) - 1
        depth = self.lcp[boundaries]
        reversed_tree = _MinSegmentTree(self.lcp[::-1])
        parent_first = _MinSegmentTree(self.lcp).previous_below(boundaries, depth)
        parent_stop = last - reversed_tree.previous_below(last - boundaries, depth)
        stop = last - reversed_tree.previous_below(last - boundaries, depth + 1)

        # Every boundary starts a child. An interval's first boundary also ends its first child.
        is_later_boundary = np.zeros(len(self.lcp), bool)
        is_later_boundary[stop[stop < parent_stop]] = True
        right_children = np.stack([boundaries, stop, parent_first, parent_stop, depth])
        left_children = np.stack(
            [parent_first, boundaries, parent_first, parent_stop, depth]
        )
        children = ChildIntervals(
            *np.hstack(
                [right_children, left_children[:, ~is_later_boundary[boundaries]]]
            )
        )
        parent_size = children.parent_stop - children.parent_first
        is_smaller = 2 * (children.stop - children.first) <= parent_size
        return ChildIntervals(*(column[is_smaller] for column in children))

    def _common_prefixes(self) -> np.ndarray:
        """Compute the permuted LCP array: each suffix's LCP with its predecessor, by position.

        If both suffixes are preceded by the same symbol, the match ends where the previous
        position's match did. The remaining (irreducible) LCP values sum to O(n log n)
        (Kärkkäinen, Manzini and Puglisi, 2009).
        """
        positions = np.arange(len(self.symbols))
        predecessors = self.order[self.ranks - 1]
        irreducible = np.flatnonzero(
            self.symbols[positions - 1] != self.symbols[predecessors - 1]
        )
        ends = np.zeros(len(positions), np.int64)
        ends[irreducible] = irreducible + self.matching_lengths(
            irreducible, predecessors[irreducible], 1
        )
        return np.maximum.accumulate(ends) - positions


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only those still tied in each round."""
    order = np.argsort(symbols)
    ranks = np.empty(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys = symbols[order]
    width = 1
    while len(tied):
        is_group_start = run_start_mask(keys)
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        positions = order[tied]
        keys = ranks[positions] * len(symbols) + ranks[positions + width]
        key_order = np.argsort(keys)
        order[tied], keys, width = positions[key_order], keys[key_order], 2 * width
    return order, ranks


class _MinSegmentTree:
    """A range-minimum segment tree in binary heap layout. The first value must be 0."""

    def __init__(self, values: np.ndarray):
        self._leaves = level = 1 << (len(values) - 1).bit_length()
        self._minima = minima = np.zeros(2 * level, np.int32)
        minima[level : level + len(values)] = values
        while level := level // 2:
            children = minima[2 * level : 4 * level]
            minima[level : 2 * level] = np.minimum(children[::2], children[1::2])

    def previous_below(self, positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """For each position, find the nearest earlier one with a value below its limit (> 0)."""
        nodes = self._leaves + positions - 1
        active = np.arange(len(positions))
        while len(active := active[self._minima[nodes[active]] >= limits[active]]):
            previous_nodes = nodes[active] - 1
            nodes[active] = previous_nodes >> (previous_nodes & 1)
        active = np.arange(len(positions))
        while len(active := active[nodes[active] < self._leaves]):
            right_children = 2 * nodes[active] + 1
            nodes[active] = right_children - (
                self._minima[right_children] >= limits[active]
            )
        return nodes - self._leaves
