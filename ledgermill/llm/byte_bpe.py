"""Byte-level BPE for texts of any length, encoded in overlapping chunks.

A text is split into overlapping chunks, and tasks pre-tokenise them independently. A scan that
starts inside a pre-token is misaligned at first, but once it shares a boundary with the previous
scan, the two agree from then on. Chunks are stitched where that happens within the overlap. Each
chunk's body is encoded in its own task, and the text between bodies is encoded during stitching.
If the scans do not align, that text extends through the next chunk, so the token ids always match
those of a single pass over the text.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    ifnull,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from ledgermill.functions.text import WHITESPACE_CHARACTERS
from ledgermill.llm.arrays import to_list_array, split_batches, get_bytes_and_offsets

if TYPE_CHECKING:
    import tiktoken

# The pre-tokenisation pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The end of a chunk can truncate a pre-token or split it in two, e.g. "'ll" into "'" and "l".
_UNSTABLE_BOUNDARIES = 2

# tiktoken's own scanner overflows its stack on a long enough run of whitespace.
_LONG_WHITESPACE_RUN = re.compile(
    f"(?<![{WHITESPACE_CHARACTERS}])[{WHITESPACE_CHARACTERS}]{{100000,}}"
)

_BATCH_ROWS = 256

_CHUNK_SCHEMA = "content binary, number int, is_last boolean, text string"
_ENCODED_CHUNK_SCHEMA = (
    "content binary, number int, copies long,"
    " boundaries array<int>, head string, body array<int>, tail string"
)


class Vocabulary(NamedTuple):
    """Token bytes indexed by token id, which is also the merge rank, and the split pattern.

    The pattern must match every character, use no lookbehind, and use lookahead only after
    whitespace. A whitespace run must form one pre-token, excluding its last character when other
    text follows.
    """

    tokens: tuple[bytes | None, ...]
    pattern: str = SPLIT_PATTERN


def read_vocabulary(path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a file with one base64 token and its rank per line. Executors do not need the file."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    return Vocabulary(
        tuple(map(tokens_by_rank.get, range(max(tokens_by_rank) + 1))), pattern
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return the id and ``token_ids`` of each row of ``docs``, without special tokens.

    A null or empty text has no tokens. Texts are never truncated, and the chunk sizes do not
    affect the token ids. Document ids may be null or duplicated; duplicate rows produce duplicate
    results. Other columns are ignored, and an empty input produces an empty result.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and at most a chunk")
    text = ifnull(col(text_column).cast("string"), lit(""))
    texts_df = docs.select(col(id_column).alias("id"), text.alias("text"))
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def schema_with_id(ddl: str) -> StructType:
        return StructType([texts_df.schema["id"], *StructType.fromDDL(ddl)])

    def chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _chunk_batch(batch, chunk_chars, overlap_chars)
            for batch in split_batches(batches)
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(Vocabulary(*broadcast_vocab.value), overlap_chars)
        return (_encode_chunks(batch, encoder) for batch in split_batches(batches))

    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(Vocabulary(*broadcast_vocab.value), overlap_chars)
        for batch in batches:
            yield from (
                _stitch_text(batch[i : i + 1], encoder) for i in range(len(batch))
            )

    # A single-chunk text needs no stitching, so it is encoded without a shuffle.
    is_long = length("text") > chunk_chars + overlap_chars
    single_chunk_exprs = (
        "X'' AS content",
        "0 AS number",
        "true AS is_last",
        "1L AS copies",
    )
    short_df = texts_df.filter(~is_long).selectExpr("*", *single_chunk_exprs)
    short_df = short_df.mapInArrow(encode, schema_with_id(_ENCODED_CHUNK_SCHEMA))

    # The groupBy distributes chunks across tasks and deduplicates those from duplicate rows.
    long_df = texts_df.filter(is_long).withColumn("content", unhex(sha2("text", 256)))
    chunks_df = long_df.mapInArrow(chunk_texts, schema_with_id(_CHUNK_SCHEMA))
    stitched_df = (
        chunks_df.groupBy(chunks_df.columns)
        .agg(count("*").alias("copies"))
        .mapInArrow(encode, schema_with_id(_ENCODED_CHUNK_SCHEMA))
        .repartition("id", "content")
        .groupBy("id", "content", "copies")
        .agg(collect_list(struct("number", *EncodedChunk._fields)).alias("chunks"))
        .mapInArrow(stitch, schema_with_id("copies long, body array<int>"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    output_columns = col("id").alias(id_column), col("body").alias("token_ids")
    return short_df.select(*output_columns).union(stitched_df.select(*output_columns))


def decode_tokens(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the concatenated raw bytes of the tokens, which may not be valid UTF-8.

    The result is null if the list is null or contains a null or unknown id.
    """
    tokens = pa.array([*vocabulary.tokens, None], pa.binary())
    unknown_id = len(vocabulary.tokens)

    def concatenate(id_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(unknown_id).to_numpy()
        token_bytes = tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, offsets = get_bytes_and_offsets(token_bytes)
        bounds = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        cumulative_nulls = np.searchsorted(
            np.flatnonzero(token_bytes.is_null()), bounds
        )
        is_valid = pc.and_(id_lists.is_valid(), np.diff(cumulative_nulls) == 0)
        buffers = [
            None,
            pa.py_buffer(offsets[bounds].astype(np.int32)),
            pa.py_buffer(data),
        ]
        return pc.if_else(
            is_valid, pa.Array.from_buffers(pa.binary(), len(id_lists), buffers), None
        )

    def decode(id_lists: pa.Array) -> pa.Array:
        starts = range(0, max(len(id_lists), 1), _BATCH_ROWS)
        return pa.concat_arrays(
            [concatenate(id_lists.slice(i, _BATCH_ROWS)) for i in starts]
        )

    return arrow_udf(decode, "binary")(token_ids)


def split_into_chunks(text: str, chunk_chars: int, overlap_chars: int) -> list[str]:
    """Split text into one or more chunks, each overlapping the next by ``overlap_chars``."""
    starts = range(0, max(len(text) - overlap_chars, 1), chunk_chars)
    return [text[start : start + chunk_chars + overlap_chars] for start in starts]


class EncodedChunk(NamedTuple):
    """A chunk's token ids, unencoded head and tail, and boundaries within the leading overlap."""

    boundaries: list[int]
    head: str
    body: np.ndarray
    tail: str


class ChunkEncoder:
    """Pre-tokenises, encodes and stitches chunks."""

    def __init__(self, vocabulary: Vocabulary, overlap_chars: int):
        import regex

        self._tokens = vocabulary.tokens
        self._overlap = overlap_chars
        self._pattern = regex.compile(vocabulary.pattern)

    def encode(self, chunk: str, is_first: bool, is_last: bool) -> EncodedChunk:
        """Encode the text between the overlaps, assuming the scan aligns with the previous one."""
        boundaries = [] if is_first and is_last else self._boundaries(chunk)
        interior = [
            pos
            for pos in boundaries
            if self._overlap <= pos <= len(chunk) - self._overlap
        ]
        start = 0 if is_first else _find_safe_boundary(chunk, interior)
        stop = len(chunk) if is_last else _find_safe_boundary(chunk, reversed(interior))
        if start is None or stop is None:
            start, stop, boundaries = 0, 0, []
        leading = [pos for pos in boundaries if pos <= self._overlap]
        return EncodedChunk(
            leading, chunk[:start], self._ids(chunk[start:stop]), chunk[stop:]
        )

    def stitch(self, chunks: Iterable[EncodedChunk]) -> np.ndarray:
        """Combine a text's ordered chunks into its full sequence of token ids."""
        # The pending text always starts at a true boundary and runs to the end of the latest chunk.
        ids, pending = [], ""
        for index, (boundaries, head, body, tail) in enumerate(chunks):
            prefix = pending[: -self._overlap]
            offsets = {len(prefix) + pos for pos in boundaries}
            if index == 0 or (
                offsets and not offsets.isdisjoint(self._boundaries(pending))
            ):
                ids += [self._ids(prefix + head), body]
                pending = tail
            else:
                pending = (
                    prefix
                    + head
                    + b"".join(self._tokens[i] for i in body).decode()
                    + tail
                )
        return np.concatenate([*ids, self._ids(pending)])

    def _boundaries(self, text: str) -> list[int]:
        """Return the pre-token end offsets that appending more text could not change."""
        return [match.end() for match in self._pattern.finditer(text)][
            :-_UNSTABLE_BOUNDARIES
        ]

    def _ids(self, text: str) -> np.ndarray:
        spans, offset = [], 0
        for match in _LONG_WHITESPACE_RUN.finditer(text):
            start = match.start()
            stop = match.end() - (match.end() < len(text))
            spans += [
                (self._splitting, text[offset:start]),
                (self._merging, text[start:stop]),
            ]
            offset = stop
        spans.append((self._splitting, text[offset:]))
        ids = [
            encoding.encode_to_numpy(span, disallowed_special=())
            for encoding, span in spans
        ]
        return np.concatenate(ids).view(np.int32)

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(self._pattern.pattern)

    @cached_property
    def _merging(self) -> tiktoken.Encoding:
        return self._encoding(r"[\s\S]+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        import tiktoken

        ranks = {
            token: rank for rank, token in enumerate(self._tokens) if token is not None
        }
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def _find_safe_boundary(text: str, boundaries: Iterable[int]) -> int | None:
    """Return the first boundary at which both sides can be encoded independently.

    How whitespace is split depends on what follows it, and regex engines disagree on recently
    added Unicode characters.
    """
    for pos in boundaries:
        has_unassigned = "Cn" in map(
            unicodedata.category, text[max(pos - 4, 0) : pos + 1]
        )
        if not text[pos - 1].isspace() and not has_unassigned:
            return pos
    return None


def _chunk_batch(
    batch: pa.RecordBatch, chunk_chars: int, overlap_chars: int
) -> pa.RecordBatch:
    chunk_lists = (
        split_into_chunks(text, chunk_chars, overlap_chars)
        for text in batch["text"].to_pylist()
    )
    rows, numbers, is_last_flags, texts = zip(
        *(
            (row, number, number == len(chunks) - 1, chunk)
            for row, chunks in enumerate(chunk_lists)
            for number, chunk in enumerate(chunks)
        )
    )
    keys = {name: batch[name].take(list(rows)) for name in ("id", "content")}
    numbers = pa.array(numbers, pa.int32())
    return pa.record_batch(
        keys | {"number": numbers, "is_last": is_last_flags, "text": texts}
    )


def _encode_chunks(batch: pa.RecordBatch, encoder: ChunkEncoder) -> pa.RecordBatch:
    rows = zip(*(batch[name].to_pylist() for name in ("text", "number", "is_last")))
    chunks = (
        encoder.encode(text, number == 0, is_last) for text, number, is_last in rows
    )
    boundaries, heads, bodies, tails = zip(*chunks)
    return pa.record_batch(
        {name: batch[name] for name in ("id", "content", "number", "copies")}
        | {
            "boundaries": pa.array(boundaries, pa.list_(pa.int32())),
            "head": heads,
            "body": to_list_array(
                np.concatenate(bodies), [len(body) for body in bodies]
            ),
            "tail": tails,
        }
    )


def _stitch_text(row: pa.RecordBatch, encoder: ChunkEncoder) -> pa.RecordBatch:
    _, boundaries, heads, bodies, tails = (
        pc.list_flatten(row["chunks"]).sort(by="number").flatten()
    )
    bodies = (body.values.to_numpy() for body in bodies)
    fields = boundaries.to_pylist(), heads.to_pylist(), bodies, tails.to_pylist()
    ids = encoder.stitch(map(EncodedChunk, *fields))
    return row.select(["id", "copies"]).append_column(
        "body", to_list_array(ids, [len(ids)])
    )
