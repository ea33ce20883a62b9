"""Synthetic text generators and pure-Python reference implementations of several operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Mapping
from itertools import combinations
from typing import Any

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = [
    "an",
    "be",
    "cho",
    "dé",
    "el",
    "fu",
    "gra",
    "hi",
    "ko",
    "lu",
    "mi",
    "ño",
    "ra",
    "sti",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_sentences(rng: random.Random, num_sentences: int) -> str:
    """Generate random sentences, one per line."""
    lines = (
        " ".join(generate_words(rng, rng.randint(6, 14))) for _ in range(num_sentences)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def brute_force_components(
    items: Mapping[int, Any], are_linked: Callable[[Any, Any], bool]
) -> dict[int, tuple[int, int]]:
    """Map each id to its degree and the smallest id in its connected component."""
    neighbors = {node: set() for node in items}
    for left, right in combinations(items, 2):
        if are_linked(items[left], items[right]):
            neighbors[left].add(right)
            neighbors[right].add(left)
    component_ids = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {node: (len(neighbors[node]), component_ids[node]) for node in items}
