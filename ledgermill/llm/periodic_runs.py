"""Find and collapse periodic runs in texts: consecutive repeats of a word sequence of any length.

A square (tandem repeat) is a sequence followed by itself. It is *branching* if the next word does
not continue the period, which holds if and only if its two halves start in different children of an
LCP interval whose depth equals their length (Stoye and Gusfield, 2002). For each suffix in an
interval's smaller children, we therefore look up the ranks of the suffixes ``depth`` positions
before and after it. Every run ends in a branching square, and left-rotating that square finds the
start of the run.

Texts are processed within their partitions, without a shuffle. One suffix array is built per batch
of about a megabyte of whole texts, and words are compared exactly rather than by hash.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import from_arrow_type

from ledgermill.llm.arrays import (
    interval_mask,
    to_list_array,
    run_start_mask,
    positions_in_runs,
    run_starts,
    sorted_distinct,
    iter_text_slices,
)
from ledgermill.llm.frames import pack_columns, unpack_columns
from ledgermill.llm.suffix_arrays import ChildIntervals, SuffixArray
from ledgermill.llm.words import TokenizedTexts

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_SEARCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_dropped": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
        "kept": pa.binary(),
    }
)

_SUFFIX_BATCH_SIZE = 1 << 19


def collapse_periodic_runs(
    docs: DataFrame,
    text_column: str = "text",
    min_length: int = 24,
    min_repeats: int = 3,
) -> DataFrame:
    """Collapse every run to its first period, and add ``n_words``, ``n_dropped`` and ``runs``.

    A run is a maximal span in which words one ``period`` apart are identical, using the smallest
    such period. It must have at least ``min_length`` words and ``min_repeats`` periods. ``runs``
    lists ``start``, ``length`` and ``period``, sorted by start and then period, with 0-based word
    positions. Runs may overlap or share a start. A word is removed, along with its preceding
    whitespace, if it falls after the first period of any run that contains it.

    Null and empty texts are returned unchanged, with no words and no runs. Texts are searched in
    full regardless of length. Duplicate rows are preserved, and empty input produces an empty
    result. Other columns are passed through unless they share a name with one of the three outputs.
    """
    if min_repeats < 2:
        raise ValueError("A run repeats its period at least twice")

    def search(texts: pa.Array) -> pa.Array:
        chunks = [
            find_runs_in_texts(texts[rows], min_length, min_repeats)
            for rows in iter_text_slices(texts)
        ]
        return pa.chunked_array(chunks, _SEARCH_RESULT_TYPE).combine_chunks()

    rows = pack_columns(docs, text=col(text_column).cast("string"))
    search_result = arrow_udf(search, from_arrow_type(_SEARCH_RESULT_TYPE))("text")
    collapsed = coalesce(col("found.kept").cast("string"), "text")
    stats_columns = {
        name: col("found")[name] for name in ("n_words", "n_dropped", "runs")
    }
    return unpack_columns(
        rows.withColumn("found", search_result),
        **{text_column: collapsed},
        **stats_columns,
    )


def find_runs_in_texts(
    texts: pa.Array, min_length: int, min_repeats: int
) -> pa.StructArray:
    """Return each text's word counts, runs and collapsed bytes (``kept``, null if it has no run)."""
    words = TokenizedTexts(texts)
    runs = find_runs(_encode_words(words))
    starts, lengths, periods = runs[
        :, runs[1] >= np.maximum(min_length, min_repeats * runs[2])
    ]
    n_runs = np.bincount(words.owners[starts], minlength=len(texts))
    run_structs = pa.StructArray.from_arrays(
        [words.places[starts], lengths, periods], type=_RUN_TYPE
    )

    first_dropped = starts + periods
    stops = starts + lengths
    is_dropped = interval_mask(len(words.owners), first_dropped, stops)
    n_dropped = np.bincount(words.owners[is_dropped], minlength=len(texts))
    is_kept = ~interval_mask(
        len(words.data), words.ends[first_dropped - 1], words.ends[stops - 1]
    )
    collapsed = [
        words.data[start:stop][is_kept[start:stop]].tobytes() if count else None
        for count, (start, stop) in zip(
            n_runs.tolist(), pairwise(words.offsets.tolist())
        )
    ]
    columns = [
        words.counts,
        n_dropped,
        to_list_array(run_structs, n_runs),
        pa.array(collapsed, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, type=_SEARCH_RESULT_TYPE)


def find_runs(sequence: np.ndarray) -> np.ndarray:
    """Return the starts, lengths and periods of runs of 2+ periods, sorted by start and period."""
    suffix_array = SuffixArray(sequence)
    runs = [np.zeros((3, 0), np.int64)]
    stops, periods = _find_branching_squares(suffix_array)
    # Among squares with the same end, the shortest has its run's smallest period. Longer squares
    # inside that run are skipped without rotation, avoiding quadratic time on single-word runs.
    while len(stops):
        is_shortest = run_start_mask(stops)
        stop = stops[is_shortest]
        period = periods[is_shortest]
        start = stop - 2 * period
        start -= suffix_array.matching_lengths(start - 1, start - 1 + period, -1)
        runs.append(np.stack([start - 1, stop - start, period]))
        starts_before_run = stops - 2 * periods < start[np.cumsum(is_shortest) - 1]
        stops = stops[starts_before_run]
        periods = periods[starts_before_run]
    all_runs = np.hstack(runs)
    return all_runs[:, np.lexsort((all_runs[2], all_runs[0]))]


def _find_branching_squares(suffix_array: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the end positions and periods of all branching squares, sorted by end and period."""
    children = suffix_array.smaller_children()
    n = len(suffix_array.symbols)
    sizes = children.stop - children.first
    squares = [np.zeros(0, np.int64)]
    for low, high in pairwise(
        [*run_starts(np.cumsum(sizes) // _SUFFIX_BATCH_SIZE), len(sizes)]
    ):
        child = ChildIntervals(
            *(np.repeat(column[low:high], sizes[low:high]) for column in children)
        )
        positions = suffix_array.order[child.first + positions_in_runs(sizes[low:high])]
        for candidates in (positions - child.depth, positions + child.depth):
            rank = suffix_array.ranks.take(candidates, mode="clip")
            in_parent = (child.parent_first <= rank) & (rank < child.parent_stop)
            matches = np.flatnonzero(
                in_parent & ((rank < child.first) | (rank >= child.stop))
            )
            stops = (
                np.maximum(positions[matches], candidates[matches])
                + child.depth[matches]
            )
            squares.append(stops * n + child.depth[matches])
    return np.divmod(sorted_distinct(np.concatenate(squares)), n)


def _encode_words(words: TokenizedTexts) -> np.ndarray:
    """Encode words as integer ids that are equal only for identical words in the same text."""
    if not len(words.starts):
        return words.starts
    bounds = np.stack([words.starts, words.ends], axis=1).ravel()
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(words.data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    encoded = words_and_gaps[::2].dictionary_encode()
    return words.owners * len(encoded.dictionary) + encoded.indices.to_numpy()
