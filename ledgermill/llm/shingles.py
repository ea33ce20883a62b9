"""Convert texts to word n-gram (shingle) sets, ordered by global frequency with the rarest first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgermill.llm.arrays import split_batches, sorted_distinct, iter_text_slices
from ledgermill.llm.words import SpanHasher, TokenizedTexts
from ledgermill.runtime import get_shuffle_partitions

_STRIPE_CELLS = 1 << 14
_STRIPE_SCHEMA = "stripe long, counts binary"


def compute_frequency_classes(
    texts: DataFrame, ngram: int, num_buckets: int
) -> np.ndarray:
    """Count n-grams in a fixed-size hash table and return a one-byte frequency class per bucket.

    Colliding n-grams share a count, so the ordering of rare n-grams is approximate. This can slow
    down a join but never changes its result.
    """
    num_stripes = max(1, num_buckets // _STRIPE_CELLS)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_stripes * _STRIPE_CELLS, np.uint32)
        for batch in split_batches(batches):
            hashes, _ = _shingle_hashes(batch["text"], ngram)
            np.add.at(counts, (hashes % len(counts)).view(np.int64), np.uint32(1))
        chunks = [chunk.tobytes() for chunk in np.split(counts, num_stripes)]
        yield pa.record_batch({"stripe": np.arange(num_stripes), "counts": chunks})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, chunk in zip(batch["stripe"].to_pylist(), batch["counts"]):
                counts = np.frombuffer(chunk.as_buffer(), np.uint32)
                totals[stripe] = totals.get(stripe, 0.0) + counts
        for stripe, total in totals.items():
            yield pa.record_batch(
                {"stripe": [stripe], "counts": [np.float32(total).tobytes()]}
            )

    # Each task shuffles a full count table, so coalesce in case the input has many small files.
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    partial_counts = (
        texts.select("text")
        .coalesce(num_partitions)
        .mapInArrow(count_ngrams, _STRIPE_SCHEMA)
    )
    totals = np.zeros((num_stripes, _STRIPE_CELLS), np.float32)
    for stripe, chunk in (
        partial_counts.repartition("stripe")
        .mapInArrow(merge_counts, _STRIPE_SCHEMA)
        .collect()
    ):
        totals[stripe] = np.frombuffer(chunk, np.float32)
    return (
        (8 * np.log2(1 + (totals.ravel() - totals.min())))
        .clip(max=255)
        .astype(np.uint8)
    )


def build_shingle_sets(
    texts: pa.Array, ngram: int, frequency_classes: np.ndarray
) -> list[np.ndarray]:
    """Return each text's distinct n-grams as sorted tokens (8-bit frequency class, 56-bit hash)."""
    shingle_sets = []
    for row_slice in iter_text_slices(texts):
        hashes, counts = _shingle_hashes(texts[row_slice], ngram)
        buckets = (hashes % len(frequency_classes)).view(np.int64)
        tokens = frequency_classes[buckets].astype(np.uint64) << 56 | hashes >> 8
        shingle_sets.extend(
            map(sorted_distinct, np.split(tokens, np.cumsum(counts)[:-1]))
        )
    return shingle_sets


def _shingle_hashes(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased n-grams and the n-gram count of each text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, ngram)
    starts = np.flatnonzero(words.places <= (words.counts - widths)[words.owners])
    hashes = SpanHasher(words.hashes()).of(
        starts, starts + widths[words.owners[starts]]
    )
    return hashes, np.where(words.counts > 0, words.counts - widths + 1, 0)
