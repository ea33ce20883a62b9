"""Efficiently match texts against hundreds of regular expressions.

``rlike`` tries each alternative at every position, so its cost grows with the number of rules.
Arrow matches a whole alternation in one linear pass without backtracking. Each batch of texts is
therefore tested against a few large blocks of patterns, and only the texts that match a block are
tested recursively against its sub-blocks.

Patterns follow Python ``re`` semantics. Matching is case-insensitive and accent-sensitive, and null
or blank texts never match.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledgermill.functions.text import WHITESPACE_CHARACTERS
from ledgermill.runtime import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])

_PARTS_PER_BLOCK = 16

# Keeps each regex automaton well within Arrow's memory limit.
_PATTERNS_PER_PASS = 256

# In Arrow these classes are ASCII-only, and lookarounds, backreferences and ``{,n}`` are unsupported.
_ARROW_UNSUPPORTED_SYNTAX = re.compile(r"\\[bBdDsSwW0-9]|\(\?(?!:)|\{,")

# Matches a ``$`` anchor, or an escape sequence or character class in which ``$`` would be literal.
_DOLLAR_OR_ESCAPED = re.compile(r"\$|\\.|\[\^?\]?(?:\\.|[^\]])*\]")


def first_match_index(text: Column | str, groups: Sequence[Sequence[str]]) -> Column:
    """Return the 0-based index of the first group with a pattern found in ``text``, or null."""
    fallback_patterns = _find_fallback_patterns(groups)

    def first_matching_group(texts: pa.Array) -> pa.Array:
        group_indices = np.full(len(texts), -1, np.int32)
        for group_index, rows in _iter_group_matches(
            texts, groups, fallback_patterns, first_only=True
        ):
            group_indices[rows] = group_index
        return pa.array(group_indices, mask=group_indices < 0)

    return _nondeterministic_udf(first_matching_group, "int")(text)


def all_match_indices(text: Column | str, patterns: Sequence[str]) -> Column:
    """Return the 0-based indices of all patterns found in ``text``, in ascending order."""
    groups = [[pattern] for pattern in patterns]
    fallback_patterns = _find_fallback_patterns(groups)

    def matching_patterns(texts: pa.Array) -> pa.Array:
        matches = _iter_group_matches(
            texts, groups, fallback_patterns, first_only=False
        )
        encoded_pairs = [
            np.empty(0, int),
            *(rows * len(groups) + index for index, rows in matches),
        ]
        rows, pattern_indices = np.divmod(
            np.sort(np.concatenate(encoded_pairs)), len(groups)
        )
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pattern_indices.astype(np.int32)
        )

    return _nondeterministic_udf(matching_patterns, "array<int>")(text)


def _nondeterministic_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF marked as nondeterministic to avoid duplicate evaluation.

    Spark inlines a deterministic UDF into every filter on its result, and so runs it twice.
    """
    return arrow_udf(function, result_type).asNondeterministic()


def _find_fallback_patterns(groups: Sequence[Sequence[str]]) -> set[str]:
    """Return the patterns that need Python's ``re``. Invalid ones fail here rather than in a task."""

    def is_arrow_compatible(pattern: str) -> bool:
        try:
            pc.match_substring_regex("", _to_arrow_pattern(pattern))
        except pa.ArrowInvalid:
            return False
        return not _ARROW_UNSUPPORTED_SYNTAX.search(pattern)

    return {
        re.compile(p).pattern
        for p in chain.from_iterable(groups)
        if not is_arrow_compatible(p)
    }


def _iter_group_matches(
    texts: pa.Array,
    groups: Sequence[Sequence[str]],
    fallback_patterns: Collection[str],
    first_only: bool,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(group index, matching rows)``; ``first_only`` skips rows an earlier group matched."""
    has_text = pc.not_equal(pc.utf8_ltrim(texts, WHITESPACE_CHARACTERS), "").fill_null(
        False
    )
    is_candidate = has_text.to_numpy(zero_copy_only=False).copy()

    def search_block(
        rows: np.ndarray, block: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for sub_block in batched(block, math.ceil(len(block) / _PARTS_PER_BLOCK) or 1):
            rows = rows[is_candidate[rows]]
            if not rows.size:
                return
            matched_rows = rows[
                _matches_any(
                    texts.take(rows),
                    [p for i in sub_block for p in groups[i]],
                    fallback_patterns,
                )
            ]
            if len(sub_block) > 1:
                yield from search_block(matched_rows, sub_block)
            else:
                is_candidate[matched_rows] = not first_only
                yield sub_block[0], matched_rows

    return search_block(np.arange(len(texts)), range(len(groups)))


def _matches_any(
    texts: pa.Array, patterns: Sequence[str], fallback_patterns: Collection[str]
) -> np.ndarray:
    """Return a boolean mask of the texts that match at least one pattern."""
    is_match = np.zeros(len(texts), bool)
    for pattern_batch in batched(
        (p for p in patterns if p not in fallback_patterns), _PATTERNS_PER_PASS
    ):
        alternation = "|".join(map(_to_arrow_pattern, pattern_batch))
        is_match |= np.asarray(
            pc.match_substring_regex(texts, alternation, ignore_case=True)
        )
    for pattern in (
        re.compile(p, re.IGNORECASE) for p in patterns if p in fallback_patterns
    ):
        is_match |= [pattern.search(text) is not None for text in texts.to_pylist()]
    return is_match


def _to_arrow_pattern(pattern: str) -> str:
    """Wrap the pattern in a non-capturing group and let ``$`` also match before a trailing newline."""
    rewritten = _DOLLAR_OR_ESCAPED.sub(
        lambda match: r"\n?$" if match[0] == "$" else match[0], pattern
    )
    return f"(?:{rewritten})"
