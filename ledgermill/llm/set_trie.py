"""A trie of sorted token sets for batched Jaccard similarity search."""

from __future__ import annotations

from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np

from ledgermill.llm.arrays import sorted_distinct

# Cap edges at this many tokens or three times their depth, whichever is larger, to prune early.
_FIRST_EDGE_TOKENS = 64


class _Node(NamedTuple):
    """A trie node: its edge tokens, the sets ending at it, and its subtree's min/max set size."""

    tokens: np.ndarray
    depth: int
    smallest: int
    largest: int
    ending: list[int]
    children: list[_Node]


class SetTrie:
    """A compressed trie of non-empty sets, each given as a sorted array of tokens."""

    def __init__(self, sets: list[np.ndarray]):
        self._universe = sorted_distinct(np.concatenate(sets))
        paths = [np.searchsorted(self._universe, tokens) for tokens in sets]
        sorted_indices = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        self._roots: list[_Node] = []
        stack = [(self._roots, sorted_indices, 0)]
        while stack:
            siblings, members, depth = stack.pop()
            for _, branch in groupby(members, key=lambda i: paths[i][depth]):
                branch = list(branch)
                sizes = [len(paths[i]) for i in branch]
                stop = min(*sizes, depth + max(_FIRST_EDGE_TOKENS, 3 * depth))
                first = paths[branch[0]][depth:stop]
                last = paths[branch[-1]][depth:stop]
                tokens = first[np.logical_and.accumulate(first == last)]
                end = depth + len(tokens)
                terminal_sets = [i for i, size in zip(branch, sizes) if size == end]
                siblings.append(
                    _Node(tokens, end, min(sizes), max(sizes), terminal_sets, [])
                )
                stack.append((siblings[-1].children, branch[len(terminal_sets) :], end))

    def matches(self, probes: list[np.ndarray], threshold: Fraction) -> np.ndarray:
        """Return a 2 x n array of (probe, stored set) indices that meet the Jaccard threshold.

        Overlap with a shared prefix is computed once for the whole subtree. A probe is pruned from
        a subtree when it could not meet the threshold even if all remaining tokens matched.
        """
        sizes = np.array([len(tokens) for tokens in probes])
        membership, keys = self._index(probes, sizes)
        universe_size = len(self._universe)
        probe_ends = np.searchsorted(keys, (np.arange(len(probes)) + 1) * universe_size)

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return threshold.denominator * overlap >= threshold.numerator * (
                size_sum - overlap
            )

        pairs = [np.empty((2, 0), np.int64)]
        stack = [(root, np.arange(len(probes)), 0) for root in self._roots]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + membership[node.tokens].sum(axis=0)[active]
            for set_index in node.ending:
                matching = active[meets_threshold(overlap, sizes[active] + node.depth)]
                pairs.append(np.stack([matching, np.full_like(matching, set_index)]))
            if node.children:
                suffix_starts = np.searchsorted(
                    keys, active * universe_size + node.tokens[-1], "right"
                )
                remaining = probe_ends[active] - suffix_starts
                best_size = np.clip(node.depth + remaining, node.smallest, node.largest)
                best_overlap = overlap + np.minimum(remaining, best_size - node.depth)
                can_match = meets_threshold(best_overlap, sizes[active] + best_size)
                if can_match.any():
                    active, overlap = active[can_match], overlap[can_match]
                    stack.extend((child, active, overlap) for child in node.children)
        return np.concatenate(pairs, axis=1)

    def _index(
        self, probes: list[np.ndarray], sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Index the probes by trie token, as a membership matrix and sorted (probe, token) keys."""
        tokens = np.concatenate(probes)
        probe_indices = np.repeat(np.arange(len(probes)), sizes)
        token_indices = np.searchsorted(self._universe[:-1], tokens)
        in_trie = self._universe[token_indices] == tokens
        membership = np.zeros((len(self._universe), len(probes)), bool)
        membership[token_indices[in_trie], probe_indices[in_trie]] = True
        return (
            membership,
            probe_indices[in_trie] * len(self._universe) + token_indices[in_trie],
        )
