"""Binary code segmentation and Hamming search within one cell of a multi-index hash.

The first few bits of a segment identify its *cell*, and the remaining bits (at most 16) its bucket
in that cell. A cell is therefore a partition of one segment's hash table, and larger tables mean
more cells rather than larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermill.llm.arrays import (
    to_byte_matrix,
    positions_in_runs,
    run_starts,
    sorted_distinct,
)

BUCKET_BITS = 16

# Caps the candidates per search step at this multiple of the cell's row count.
_QUERY_BATCH_SIZE = 32
_PROBE_BATCH_SIZE = 1 << 18


class CodeSegmenter(NamedTuple):
    """Splits codes (rows of bytes) into the fewest segments that fit the cell and bucket bits."""

    cell_bits: int

    def lengths(self, num_bytes: int) -> np.ndarray:
        """Return the bit length of each segment for a code of ``num_bytes`` bytes."""
        num_segments = -(-8 * num_bytes // (self.cell_bits + BUCKET_BITS))
        return np.diff(np.arange(num_segments + 1) * 8 * num_bytes // num_segments)

    def locate(self, codes: np.ndarray, segment: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each code's cell and bucket for the given segment."""
        lengths = self.lengths(codes.shape[1])
        bit_offsets = np.arange(lengths[segment])
        bit_indices = lengths[:segment].sum() + bit_offsets
        values = (codes[:, bit_indices >> 3] >> (bit_indices & 7) & 1) @ (
            1 << bit_offsets
        )
        buckets, cells = np.divmod(values, 1 << self.cell_bits)
        return segment << self.cell_bits | cells, buckets

    def visits(
        self, batches: Iterator[pa.RecordBatch], radii: range
    ) -> Iterator[pa.RecordBatch]:
        """Yield each row once per ``cell`` to probe at these radii, across all segments.

        A cell is pruned if every match it could add is further from the code than its ``bound``.
        """
        flip_masks = _flips(self.cell_bits)[: radii.stop]
        for batch in batches:
            widths = pc.binary_length(batch["code"]).to_numpy()
            for width in np.unique(widths).tolist():
                rows = batch.filter(widths == width)
                codes = to_byte_matrix(rows["code"])
                bounds = rows["bound"].to_numpy()
                for segment in range(num_segments := len(self.lengths(width))):
                    cells, _ = self.locate(codes, segment)
                    for num_flips, masks in enumerate(flip_masks):
                        min_distance = (
                            max(num_flips, radii.start) * num_segments + segment
                        )
                        selected = np.flatnonzero(min_distance <= bounds)
                        yield from _expand_to_cells(
                            rows.take(selected), cells[selected], masks
                        )


class CellIndex:
    """Bucket index for one cell, built from one or more codes of equal length."""

    def __init__(self, segments: CodeSegmenter, number: int, codes: np.ndarray):
        self._segments, self._number = segments, number
        self._segment = number >> segments.cell_bits
        self._size = len(codes)
        lengths = segments.lengths(codes.shape[1])
        self._words = _words(codes)
        self._segment_count = len(lengths)
        self._flips = _flips(
            bits := max(int(lengths[self._segment]) - segments.cell_bits, 0)
        )
        _, buckets = segments.locate(codes, self._segment)
        self._rows = np.argsort(buckets, kind="stable")
        self._bucket_sizes = np.bincount(buckets, minlength=1 << bits)
        self._bucket_starts = np.cumsum(self._bucket_sizes) - self._bucket_sizes

    def nearest(
        self, codes: np.ndarray, bounds: np.ndarray, k: int, radii: range
    ) -> np.ndarray:
        """Return query index, row index and distance for each query's ``k`` nearest rows.

        A row qualifies only if its segment's Hamming distance is in ``radii`` and it is within the
        query's bound. Ties go to the earlier row. A search stops at the first radius that cannot
        improve its results.
        """
        cells, buckets = self._segments.locate(codes, self._segment)
        cell_distances = np.bitwise_count(cells ^ self._number)
        order = np.argsort(cell_distances, kind="stable")
        hits = [np.empty((3, 0), np.int64)]
        batch_starts = run_starts(
            cell_distances[order], np.arange(len(order)) // _QUERY_BATCH_SIZE
        )
        for batch in (
            order[start:stop] for start, stop in pairwise([*batch_starts, len(order)])
        ):
            search_args = (
                codes[batch],
                buckets[batch],
                bounds[batch],
                int(cell_distances[batch[0]]),
            )
            query_idx, rows, distances = self._search(*search_args, k, radii)
            hits.append(np.stack([batch[query_idx], rows, distances]))
        return np.hstack(hits)

    def _search(
        self,
        codes: np.ndarray,
        buckets: np.ndarray,
        bounds: np.ndarray,
        cell_distance: int,
        k: int,
        radii: range,
    ) -> tuple[np.ndarray, ...]:
        """Search a batch of queries whose cells are all ``cell_distance`` bits from this one."""
        # Scores are encoded as distance * size + row, so a single comparison also breaks ties.
        sentinel = (8 * codes.shape[1] + 1) * self._size
        words = _words(codes)
        top_k = sentinel + np.tile(np.arange(k), (len(codes), 1))
        for radius in range(
            max(radii.start, cell_distance),
            min(radii.stop, cell_distance + len(self._flips)),
        ):
            max_distances = np.minimum(top_k[:, -1] // self._size, bounds)
            active = np.flatnonzero(
                radius * self._segment_count + self._segment <= max_distances
            )
            if not len(active):
                break
            active_idx, rows = self._look_up(buckets[active], radius - cell_distance)
            query_idx = active[active_idx]
            differences = (
                indexed[rows] ^ query[query_idx]
                for indexed, query in zip(self._words, words)
            )
            distances = sum(
                np.bitwise_count(bits).astype(np.int64) for bits in differences
            )
            top_k = _merge_top_k(top_k, query_idx, distances * self._size + rows)
        query_idx, rank = np.nonzero(top_k // self._size <= bounds[:, None])
        distances, rows = np.divmod(top_k[query_idx, rank], self._size)
        return query_idx, rows, distances

    def _look_up(
        self, query_buckets: np.ndarray, num_flips: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of pairs whose buckets differ in ``num_flips`` bits."""
        buckets = (query_buckets[:, None] ^ self._flips[num_flips]).ravel()
        nonempty = np.flatnonzero(self._bucket_sizes[buckets])
        sizes = self._bucket_sizes[buckets[nonempty]]
        entries = np.repeat(
            self._bucket_starts[buckets[nonempty]], sizes
        ) + positions_in_runs(sizes)
        return (
            np.repeat(nonempty // len(self._flips[num_flips]), sizes),
            self._rows[entries],
        )


def _expand_to_cells(
    rows: pa.RecordBatch, cells: np.ndarray, masks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start in range(0, count := len(rows) * len(masks), _PROBE_BATCH_SIZE):
        row, mask = np.divmod(
            np.arange(start, min(start + _PROBE_BATCH_SIZE, count)), len(masks)
        )
        yield rows.take(row).append_column("cell", pa.array(cells[row] ^ masks[mask]))


def _flips(num_bits: int) -> list[np.ndarray]:
    """Return all masks of ``num_bits`` bits, grouped by the number of set bits."""
    masks = np.arange(1 << num_bits)
    return [masks[np.bitwise_count(masks) == count] for count in range(num_bits + 1)]


def _words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64).T.copy()


def _merge_top_k(
    top_k: np.ndarray, query_idx: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Merge new scores into each query's sorted row of the k smallest distinct scores."""
    is_better = scores < top_k[query_idx, -1]
    offsets = np.arange(len(top_k)) * (top_k.max() + 1)
    candidates = scores[is_better] + offsets[query_idx[is_better]]
    merged = sorted_distinct(np.append(top_k + offsets[:, None], candidates))
    indices = np.searchsorted(merged, offsets)[:, None] + np.arange(top_k.shape[1])
    return merged[indices] - offsets[:, None]
