"""Split a batch of texts into words, and hash words and word sequences.

A word is a run of characters other than ASCII whitespace. All operations are vectorized over the
UTF-8 bytes of the whole batch, without creating a Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from ledgermill.llm.arrays import mix64, positions_in_runs, get_bytes_and_offsets

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2 ** 64 divided by the golden ratio: an odd hash multiplier with well-distributed bits.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def word_count(text: Column | str) -> Column:
    """Return the number of words as a long, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


class TokenizedTexts:
    """Word boundaries for a batch of texts, indexed across the batch. Null texts have no words.

    Attributes:
        data, offsets: the concatenated bytes, and each text's start offset plus the final end offset.
        starts, ends: per word, its start and end offsets in ``data``.
        owners, places: per word, the index of its text and its position within that text.
        counts, firsts: per text, its word count and the index of its first word.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.offsets = get_bytes_and_offsets(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        word_offsets = np.searchsorted(self.starts, self.offsets)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.places = positions_in_runs(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunk_idx = positions_in_runs(n_chunks)
        chunk_offsets = np.repeat(self.starts, n_chunks) + 8 * chunk_idx
        bytes_left = (np.repeat(self.ends, n_chunks) - chunk_offsets).astype(np.uint64)
        chunks = uint64_view[chunk_offsets] << (64 - 8 * np.minimum(bytes_left, 8))
        return np.add.reduceat(
            mix64(chunks + bytes_left * _GOLDEN_RATIO_64),
            np.flatnonzero(chunk_idx == 0),
        )

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words within a single text."""
        return np.flatnonzero(self.places + window_size <= self.counts[self.owners])


class SpanHasher:
    """Hashes any span of words in constant time, using a polynomial hash over the word hashes."""

    def __init__(self, word_hashes: np.ndarray, seed: int = 0):
        base = (_GOLDEN_RATIO_64 * (8 * seed + 1)) % 2**64
        powers = np.cumprod(np.full(len(word_hashes), base, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(word_hashes), pow(base, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * powers, out=self._sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the 64-bit hash of each span ``[start, stop)``. Spans must be non-empty."""
        return mix64((self._sums[stops] - self._sums[starts]) * self._inverses[starts])
