"""NumPy and Arrow helpers for the batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some thirty times the memory of the text that they describe.
_SLICE_BYTES = 1 << 20


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a column into runs of whole texts of about a megabyte."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    firsts = run_starts((np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES)
    return (
        slice(first, stop) for first, stop in pairwise([*firsts.tolist(), len(texts)])
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose column ``text`` holds about a megabyte."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            yield batch[rows]


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its values; null is empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more binary values of equal length, one per row."""
    return get_bytes_and_offsets(values)[0].reshape(len(values), -1)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Cut ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """``0 .. n - 1`` for each ``n`` of ``lengths``, one after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first row of each run of equal rows."""
    return np.flatnonzero(run_start_mask(*columns))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which hashes first and is slower on random integers."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def interval_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` places lies in one of the half-open intervals."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one-to-one, with the constants of SplitMix64."""
    mixed = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def iter_finite_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the rows whose components are all finite, and those rows as doubles."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        components = (
            pc.list_flatten(vectors.take(rows)).cast(pa.float64()).fill_null(np.nan)
        )
        matrix = components.to_numpy().reshape(len(rows), length)
        finite = np.isfinite(matrix).all(axis=1)
        if finite.any():
            yield rows[finite], matrix[finite]
