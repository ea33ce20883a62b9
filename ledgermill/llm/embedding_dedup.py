"""Cluster near-duplicate embeddings using binary codes.

1. Encode each vector as randomly rotated sign codes with correction factors, and collapse exact
   duplicates.
2. Generate candidates with LSH banding: two codes are candidates if they match in any band. Each
   band's buckets are partitioned into bounded-size tiles. Small buckets share a tile, and large
   ones are split into blocks.
3. Estimate cosine similarities from the codes within each tile. A pair remains a candidate if its
   upper confidence bound reaches the threshold, which filters out most rows.
4. Fetch the full vectors for the remaining rows only, and verify the candidate pairs exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    greatest,
    ifnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from ledgermill.llm.arrays import to_byte_matrix, iter_finite_vectors
from ledgermill.llm.components import (
    LINK_SUMMARY_SCHEMA,
    LinkAggregator,
    assign_duplicate_clusters,
)
from ledgermill.llm.frames import (
    Materializer,
    all_buckets,
    fetch_by_id,
    hash_bucket,
    join_group_aggregates,
    deduplicate_by_id,
    per_group,
    working_tables,
)
from ledgermill.llm.rotation_codes import (
    RotationCodec,
    required_band_count,
    compute_band_keys,
)
from ledgermill.runtime import materialize

_ENCODED_SCHEMA = "dimensions int, digest binary, code binary, factors array<float>"
_CONTENT_KEY = ["group", "dimensions", "digest"]
_BUCKET_GROUP_KEY = ["scope", "band", "shelf"]
_TILE_KEY = [*_BUCKET_GROUP_KEY, "left_block", "right_block"]
_BATCH_ROWS = 256


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    miss_rate: float = 1e-4,
    band_bits: int = 8,
    block_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return one row per vector with its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors in the same group are linked if their double-precision cosine similarity is at least
    ``threshold``; there are no false positives. ``n_links`` counts directly linked vectors,
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks that vector.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or if its
    id or group is null. Vectors of different lengths are not compared. Exact duplicates are always
    linked. Rows that share an id are deduplicated to the one with the greatest group and vector.
    Other columns are ignored, and an empty input gives an empty result.

    Args:
        group_column: only vectors with equal values in this column are compared; None compares all.
        miss_rate: the allowed false negative probability for a pair exactly at the threshold,
            regardless of group size. More similar pairs are far less likely to be missed. With 0
            the result is exact: all pairs in a group are verified, tile by tile.
        band_bits: bits per band. Each extra bit halves the candidates per band but requires more
            bands. The best value is about log2 of the number of blocks in the largest group; 0
            disables banding and checks all pairs against the confidence bounds.
        block_rows: approximate number of rows on each side of a tile. Does not affect the result.
    """
    if not 0 < threshold <= 1 or not 0 <= miss_rate < 1:
        raise ValueError("The threshold must be in (0, 1] and the miss rate in [0, 1)")
    matcher = _EmbeddingMatcher(
        threshold, miss_rate / 2, band_bits if miss_rate else 0, seed
    )
    vectors = embeddings.select(
        col(id_column).cast("long").alias("id"),
        (col(group_column) if group_column else lit(0)).alias("group"),
        col(vector_column).alias("vector"),
    )
    comparable_vector = when(
        col("id").isNotNull() & col("group").isNotNull(), col("vector")
    )
    with working_tables(embeddings.sparkSession) as checkpoint:
        vectors = deduplicate_by_id(vectors, ["group", "vector"], checkpoint)
        encoded = vectors.withColumn(
            "coded", arrow_udf(matcher.encode, _ENCODED_SCHEMA)(comparable_vector)
        )
        encoded = checkpoint(
            encoded.select("id", "group", "coded.*").dropDuplicates(["id"])
        )
        min_id_row = F.min(struct("id", "code", "factors")).alias("first")
        representatives = checkpoint(
            encoded.filter("digest IS NOT NULL")
            .groupBy(_CONTENT_KEY)
            .agg(min_id_row, count("*").alias("copies"))
            .select(*_CONTENT_KEY, "first.*", "copies")
        )
        tiles = _assign_tiles(representatives, matcher, block_rows, checkpoint)
        candidates = checkpoint(
            per_group(tiles, _TILE_KEY, matcher.screen, tiles.schema)
        )
        with_vectors = candidates.join(
            fetch_by_id(vectors.drop("group"), candidates), "id"
        )
        summaries = checkpoint(
            per_group(with_vectors, _TILE_KEY, matcher.recompute, LINK_SUMMARY_SCHEMA)
        )

        duplicate_groups = representatives.select(
            *_CONTENT_KEY, col("id").alias("original"), "copies"
        )
        members = join_group_aggregates(
            encoded.select("id", *_CONTENT_KEY), duplicate_groups, _CONTENT_KEY, "left"
        )
        is_kept = col("id").eqNullSafe(col("component_id")).alias("kept")
        output_columns = col("id").alias(id_column), "n_links", "component_id", is_kept
        return materialize(
            assign_duplicate_clusters(members, summaries, checkpoint).select(
                *output_columns
            )
        )


def _assign_tiles(
    representatives: DataFrame,
    matcher: _EmbeddingMatcher,
    block_rows: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Assign codes to tiles so that each pair in a bucket is compared in exactly one of its tiles."""
    group_stats = representatives.groupBy("group", "dimensions").agg(
        F.min("id").alias("scope"), count("*").alias("vectors")
    )
    band_buckets = posexplode(arrow_udf(matcher.buckets, "array<long>")("code"))
    banded = (
        join_group_aggregates(
            representatives, group_stats.filter("vectors > 1"), ["group", "dimensions"]
        )
        .select("*", band_buckets.alias("band", "bucket"))
        .withColumn("shelf", col("bucket") % ceil(2 * col("vectors") / block_rows))
        .drop("group", "digest", "vectors")
    )
    # Near-duplicates share most buckets, so a bucket group (``shelf``) can still be arbitrarily large.
    oversized_groups = checkpoint(
        banded.groupBy(_BUCKET_GROUP_KEY).count().filter(col("count") > block_rows)
    )
    num_blocks = ifnull(ceil(col("count") / block_rows), lit(1))
    return (
        join_group_aggregates(banded, oversized_groups, _BUCKET_GROUP_KEY, "left")
        .withColumn("block", hash_bucket(num_blocks, "id"))
        .withColumn("other", explode(all_buckets(num_blocks)))
        .withColumn("left_block", least("block", "other"))
        .withColumn("right_block", greatest("block", "other"))
        .drop("count", "other")
    )


class _EmbeddingMatcher:
    """Executor-side matching steps and their shared configuration."""

    def __init__(self, threshold: float, miss_rate: float, band_bits: int, seed: int):
        self._threshold = threshold
        self._miss_rate = miss_rate
        self._seed = seed
        self._band_bits = band_bits
        self._bands = required_band_count(band_bits, threshold, miss_rate)
        self._codecs: dict[int, RotationCodec] = {}

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Encode finite, non-zero vectors as ``_ENCODED_SCHEMA`` structs; others get null fields."""
        encoded = np.full((4, len(vectors)), None, object)
        for rows, matrix in iter_finite_vectors(vectors):
            rows, matrix = rows[matrix.any(axis=1)], _rescale_rows(
                matrix[matrix.any(axis=1)]
            )
            unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            codes, factors = self._codec(matrix.shape[1]).encode(unit_vectors)
            digests = (hashlib.sha256(vector).digest()[:16] for vector in matrix)
            fields = map(len, matrix), digests, map(bytes, codes), factors.tolist()
            for column, values in zip(encoded, fields):
                column[rows] = np.fromiter(values, object)
        arrow_types = pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.float32())
        columns = [
            pa.array(column, arrow_type)
            for column, arrow_type in zip(encoded, arrow_types)
        ]
        return pa.StructArray.from_arrays(
            columns, ["dimensions", "digest", "code", "factors"]
        )

    def buckets(self, codes: pa.Array) -> pa.Array:
        """Return each code's bucket key in every band."""
        lengths = pc.binary_length(codes).to_numpy()
        buckets = np.empty(len(codes), object)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            keys = self._band_keys(to_byte_matrix(codes.take(rows)), self._bands)
            buckets[rows] = np.fromiter(keys.T.tolist(), object)
        return pa.array(buckets, pa.list_(pa.int64()))

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows that belong to a candidate pair."""
        is_candidate = np.zeros(tile.num_rows, bool)
        for left, right in self._open_pairs(tile):
            is_candidate[left] = is_candidate[right] = True
        return tile.filter(is_candidate)

    def recompute(self, tile: pa.Table) -> pa.Table:
        """Summarize the candidate pairs whose exact cosine similarity reaches the threshold."""
        aggregator = LinkAggregator(tile["id"].to_numpy(), tile["copies"].to_numpy())
        vectors = np.full((tile.num_rows, tile["dimensions"][0].as_py()), np.nan)
        for rows, matrix in iter_finite_vectors(tile["vector"]):
            if matrix.shape[1] == vectors.shape[1]:
                vectors[rows] = _rescale_rows(matrix)
        squared_norms = (vectors * vectors).sum(axis=1)
        for left, right in self._open_pairs(tile):
            rows, row_idx = np.unique(left, return_inverse=True)
            columns, col_idx = np.unique(right, return_inverse=True)
            dot_products = (vectors[rows] @ vectors[columns].T)[row_idx, col_idx]
            is_linked = (
                dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
                >= self._threshold
            )
            aggregator.add(left[is_linked], right[is_linked])
        return aggregator.table()

    def _open_pairs(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs that first collide in this band and pass the confidence bound check."""
        first_row = tile.slice(0, 1).to_pylist()[0]
        codec = self._codec(first_row["dimensions"])
        codes = to_byte_matrix(tile["code"])
        ids, blocks, buckets = (
            tile[name].to_numpy() for name in ("id", "block", "bucket")
        )
        factors = pc.list_flatten(tile["factors"]).to_numpy().reshape(-1, 2)
        (left_decoded, left_errors), (right_decoded, right_errors) = (
            codec.decode(codes, factors, n) for n in (0, 1)
        )
        earlier_band_keys = self._band_keys(codes, first_row["band"])
        sort_order = np.lexsort((ids, buckets))
        bucket_ends = np.searchsorted(buckets[sort_order], buckets, "right")
        is_diagonal_tile = first_row["left_block"] == first_row["right_block"]
        # The smaller id always supplies the first code, so estimates do not depend on the tiling.
        for start in range(0, len(ids), _BATCH_ROWS):
            left_batch = sort_order[start : start + _BATCH_ROWS]
            right_batch = sort_order[start : bucket_ends[left_batch[-1]]]
            cutoff = self._lowest_estimate(
                codec, left_errors[left_batch].max(), right_errors[right_batch].max()
            )
            estimates = left_decoded[left_batch] @ right_decoded[right_batch].T
            row_idx, col_idx = np.nonzero(estimates >= cutoff)
            left = left_batch[row_idx]
            right = right_batch[col_idx]
            cutoff = self._lowest_estimate(
                codec, left_errors[left], right_errors[right]
            )
            is_candidate = (buckets[left] == buckets[right]) & (ids[left] < ids[right])
            is_candidate &= is_diagonal_tile | (blocks[left] != blocks[right])
            is_candidate &= estimates[row_idx, col_idx] >= cutoff
            for keys in earlier_band_keys:
                left = left[is_candidate]
                right = right[is_candidate]
                is_candidate = keys[left] != keys[right]
            yield left[is_candidate], right[is_candidate]

    def _lowest_estimate(
        self, codec: RotationCodec, left_error: np.ndarray, right_error: np.ndarray
    ) -> np.ndarray | float:
        if not self._miss_rate:
            return -np.inf
        margin = codec.margin(left_error, right_error, self._threshold, self._miss_rate)
        return self._threshold - margin

    def _band_keys(self, codes: np.ndarray, num_bands: int) -> np.ndarray:
        return compute_band_keys(codes, self._band_bits, num_bands, self._seed)

    def _codec(self, dimensions: int) -> RotationCodec:
        if dimensions not in self._codecs:
            self._codecs[dimensions] = RotationCodec(dimensions, self._seed)
        return self._codecs[dimensions]


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so squaring cannot overflow or underflow."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
