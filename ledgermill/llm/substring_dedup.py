"""Deduplicate passages across documents using difference-cover anchors.

A difference cover modulo ``v`` is a set of residues whose pairwise differences produce every
residue. Wherever a passage starts in two documents, both copies therefore reach a cover position
at some common offset of fewer than ``v`` words. It is thus sufficient to hash short *anchors* at
cover positions only: 6 of every 31 words for a 50-word window.

A shared anchor is first extended to its *context*: all words covered by any window containing it.
Inside a duplicated passage the contexts match, which resolves the anchor. Where they differ, at
passage boundaries, the anchor is extended window by window. Each occurrence is compared only with
the earliest one in its group, which avoids pairwise comparisons.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    struct,
    when,
)

from ledgermill.llm.arrays import (
    interval_mask,
    to_list_array,
    mix64,
    run_start_mask,
    run_starts,
    split_batches,
)
from ledgermill.llm.frames import select_id_and_text, deduplicate_by_id
from ledgermill.llm.words import SpanHasher, TokenizedTexts
from ledgermill.runtime import materialize

# Minimal difference covers, keyed by period: the perfect difference sets of projective planes.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_OCCURRENCE_SCHEMA = "key long, context long, id long, repeated boolean"
_RESULT_SCHEMA = (
    "id long, text string, n_words long, n_removed long,"
    " removed_spans array<struct<start: long, stop: long>>"
)
_OCCURRENCE_BATCH_SIZE = 1 << 19


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    Returns each row's id, remaining text, ``n_words``, ``n_removed`` and ``removed_spans``.

    A word is removed if it is part of ``window`` consecutive words that also appear in a document
    with a smaller id. Words are compared by 64-bit hash, without normalization. All windows are
    evaluated against the full, unmodified input texts. Spans are zero-based word offsets with an
    exclusive ``stop``. Whitespace following a removed word is removed too; all other bytes are
    preserved.

    Repeats within a single document are kept. A null text stays null and has zero words. Rows that
    share an id all get the result for the maximum of their texts. Rows with a null id are excluded
    from matching and returned unchanged. Other columns are ignored; empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    input_df = select_id_and_text(docs, id_column, text_column)
    texts = deduplicate_by_id(input_df, ["text"], materialize, as_copies=True)
    # All three passes share this shuffle. Spark only reuses an exchange when the plans match, and
    # it removes no-op aliases in only some of the passes, so give the text column a new name.
    shuffled = (
        texts.filter("id IS NOT NULL").toDF("id", "shuffled_text").repartition("id")
    )
    # Sort so that a retried task resolves the same rows.
    sorted_docs = shuffled.toDF("id", "text").sortWithinPartitions("id")

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _preaggregate_occurrences(
            _Anchors(batch, window).contexts() for batch in split_batches(batches)
        )

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _preaggregate_occurrences(
            _Anchors(batch, window).extensions() for batch in split_batches(batches)
        )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_Anchors(batch, window).cut() for batch in split_batches(batches))

    anchors = _compare_occurrences(
        sorted_docs.mapInArrow(emit_anchors, _OCCURRENCE_SCHEMA), "anchors"
    )
    unresolved = sorted_docs.join(
        anchors.filter(exists("anchors", lambda a: ~a["repeated"])), "id"
    )
    windows = _compare_occurrences(
        unresolved.mapInArrow(emit_windows, _OCCURRENCE_SCHEMA), "windows"
    )
    return (
        sorted_docs.join(anchors, "id", "left")
        .join(windows, "id", "left")
        .unionByName(texts.filter("id IS NULL"), allowMissingColumns=True)
        .mapInArrow(remove_spans, _RESULT_SCHEMA)
        .withColumnsRenamed({"id": id_column, "text": text_column})
    )


def _compare_occurrences(occurrences: DataFrame, output_column: str) -> DataFrame:
    """Collect each document's keys that are ``repeated`` from an earlier one or vary in context."""
    # Pre-resolved occurrences only pass through; salt them by id to keep them out of the key's group.
    rows = occurrences.withColumn("apart", when(col("repeated").isNotNull(), col("id")))
    key_window = Window.partitionBy("key", "apart")
    context_varies = F.min("context").over(key_window) != F.max("context").over(
        key_window
    )
    rows = rows.withColumns(
        {"seen": count("*").over(key_window), "varies": context_varies}
    )
    is_duplicate = col("id") > F.min("id").over(
        Window.partitionBy("key", "apart", "context")
    )
    is_repeated = coalesce(
        "repeated", when(is_duplicate, True).when(col("varies"), False)
    )
    return (
        rows.filter("seen > 1 OR repeated IS NOT NULL")
        .select("id", "key", is_repeated.alias("repeated"))
        .filter("repeated IS NOT NULL")
        .repartition("id")
        .groupBy("id")
        .agg(collect_list(struct("key", "repeated")).alias(output_column))
    )


def _preaggregate_occurrences(chunks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Buffer 3 x n arrays of (key, context, id) and pre-aggregate them in large batches."""
    buffer, buffered_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_count += chunk.shape[1]
        if buffered_count >= _OCCURRENCE_BATCH_SIZE:
            yield _preaggregate_batch(np.concatenate(buffer, axis=1))
            buffer, buffered_count = [], 0
    if buffered_count:
        yield _preaggregate_batch(np.concatenate(buffer, axis=1))


def _preaggregate_batch(occurrences: np.ndarray) -> pa.RecordBatch:
    """Resolve occurrences within the batch, leaving ``repeated`` null for at most two per key.

    Those two are the earliest occurrences of two distinct contexts, which is all that other batches
    need. This avoids skew when a passage appears in most documents.
    """
    occurrences = occurrences[:, np.lexsort(occurrences[[1, 2, 0]])]
    keys, contexts, ids = occurrences[:, run_start_mask(*occurrences)]
    # A document with several contexts for a key matches another only if all the contexts match.
    group_starts = run_starts(keys, ids)
    occurrences = np.stack(
        [keys[group_starts], np.add.reduceat(contexts, group_starts), ids[group_starts]]
    )
    keys, contexts, ids = occurrences[:, np.lexsort(occurrences[[1, 0]])]

    is_earliest = run_start_mask(keys, contexts)
    context_ranks = np.cumsum(is_earliest)
    key_rank_offsets = np.maximum.accumulate(
        np.where(run_start_mask(keys), context_ranks - 1, 0)
    )
    is_pending = is_earliest & (context_ranks - key_rank_offsets <= 2)
    repeated = pa.array(~is_earliest, mask=is_pending)
    return pa.record_batch(
        {"key": keys, "context": contexts, "id": ids, "repeated": repeated}
    )


class _Anchors:
    """Anchors for a batch of documents, with contexts spanning words ``[_lows, _highs)``."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        self._batch, self._window = batch, window
        self._words = words = TokenizedTexts(batch["text"])
        self._word_hashes = words.hashes()
        self._spans = SpanHasher(self._word_hashes)
        # Anchors span at least a third of the window to limit coincidental matches.
        period = max(v for v in DIFFERENCE_COVERS if v == 1 or 3 * v <= 2 * window)
        anchor_width = window - period + 1
        in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
        starts = words.window_starts(anchor_width)
        starts = starts[in_cover[words.places[starts] % period]]
        self._at = starts = starts[words.counts[words.owners[starts]] >= window]
        self._keys = self._spans.of(starts, starts + anchor_width)
        self._lows = starts - np.minimum(words.places[starts], period - 1)
        self._highs = np.minimum(
            starts + window, (words.firsts + words.counts)[words.owners[starts]]
        )

    def contexts(self) -> np.ndarray:
        """Return a (key, context, id) occurrence for every anchor."""
        anchor_offsets = (self._at - self._lows).astype(np.uint64)
        contexts = mix64(self._spans.of(self._lows, self._highs) + anchor_offsets)
        return self._sightings(self._at, self._keys, contexts)

    def extensions(self) -> np.ndarray:
        """Return an occurrence per window around unresolved anchors; context is a second hash."""
        unresolved = self._listed("anchors", False, self._at, self._keys)
        lows = self._lows[unresolved]
        highs = self._highs[unresolved] - self._window + 1
        starts = np.flatnonzero(interval_mask(len(self._word_hashes), lows, highs))
        stops = starts + self._window
        second_hasher = SpanHasher(mix64(self._word_hashes), seed=1)
        return self._sightings(
            starts, self._spans.of(starts, stops), second_hasher.of(starts, stops)
        )

    def cut(self) -> pa.RecordBatch:
        """Return the documents with their repeated contexts and windows removed."""
        words = self._words
        n_texts = len(self._batch)
        removed = self._removed_words()
        run_bounds = np.append(run_starts(removed, words.owners), len(removed))
        starts = run_bounds[:-1][removed[run_bounds[:-1]]]
        stops = run_bounds[1:][removed[run_bounds[:-1]]]
        doc_indices = words.owners[starts]
        span_bounds = [words.places[starts], stops - words.firsts[doc_indices]]
        spans = pa.StructArray.from_arrays(span_bounds, ["start", "stop"])
        return pa.record_batch(
            {
                "id": self._batch["id"],
                "text": self._without(starts, stops),
                "n_words": words.counts,
                "n_removed": np.bincount(words.owners[removed], minlength=n_texts),
                "removed_spans": to_list_array(
                    spans, np.bincount(doc_indices, minlength=n_texts)
                ),
            }
        )

    def _removed_words(self) -> np.ndarray:
        words, window = self._words, self._window
        is_repeated = self._listed("anchors", True, self._at, self._keys)
        has_windows = self._batch["windows"].is_valid().to_numpy(zero_copy_only=False)
        starts = words.window_starts(window)
        starts = starts[has_windows[words.owners[starts]]]
        starts = starts[
            self._listed(
                "windows", True, starts, self._spans.of(starts, starts + window)
            )
        ]
        lows = np.append(self._lows[is_repeated], starts)
        highs = np.append(self._highs[is_repeated], starts + window)
        return interval_mask(len(words.starts), lows, highs)

    def _without(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the texts with the given word spans removed. Spans must not cross texts."""
        words = self._words
        byte_starts = words.starts[starts]
        next_word_starts = np.append(words.starts, len(words.data))[stops]
        byte_stops = np.minimum(
            next_word_starts, words.offsets[words.owners[starts] + 1]
        )
        kept_bytes = np.concatenate(
            np.split(words.data, np.stack([byte_starts, byte_stops], axis=1).ravel())[
                ::2
            ]
        )
        offset_shifts = np.append(0, np.cumsum(byte_stops - byte_starts))[
            np.searchsorted(byte_stops, words.offsets, "right")
        ]
        offsets = pa.py_buffer((words.offsets - offset_shifts).astype(np.int32))
        texts = pa.StringArray.from_buffers(
            len(self._batch), offsets, pa.py_buffer(kept_bytes)
        )
        return pc.if_else(self._batch["text"].is_valid(), texts, None)

    def _sightings(
        self, starts: np.ndarray, keys: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        ids = self._batch["id"].to_numpy()[self._words.owners[starts]]
        return np.stack([keys.view(np.int64), contexts.view(np.int64), ids])

    def _listed(
        self, column: str, repeated: bool, starts: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the keys found in their document's ``column`` with this ``repeated`` flag."""
        entries = pc.list_flatten(self._batch[column])
        counts = pc.list_value_length(self._batch[column]).fill_null(0).to_numpy()
        # Add the row index to the hash to form a composite (row, key) lookup key.
        lookup_keys = entries.field("key").to_numpy() + np.repeat(
            np.arange(len(counts)), counts
        )
        lookup_keys = pa.array(lookup_keys).filter(
            pc.equal(entries.field("repeated"), repeated)
        )
        return np.asarray(
            pc.is_in(keys.view(np.int64) + self._words.owners[starts], lookup_keys)
        )
