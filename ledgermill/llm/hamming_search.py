"""Exact nearest neighbour search over binary codes, using incremental multi-index hashing.

Each code is split into ``m`` segments, with one hash table per segment. Once every table has been
probed with up to ``r`` bits flipped, the pigeonhole principle guarantees that every code within
distance ``m * (r + 1) - 1`` has been found. A query is resolved once its k-th verified distance is
within that range (Norouzi, Punjani and Fleet, 2014).

The tables are partitioned into cells by segment and value, and segment length grows with the number
of codes. Each round joins the unresolved queries to only the cells within the next search radii.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, ceil, col, count, explode, ifnull, length

from ledgermill.llm.arrays import to_byte_matrix, iter_finite_vectors
from ledgermill.llm.code_segments import BUCKET_BITS, CellIndex, CodeSegmenter
from ledgermill.llm.frames import (
    all_buckets,
    hash_bucket,
    join_group_aggregates,
    per_group,
    working_tables,
)
from ledgermill.operators.relational import top_k_per_group, union_all
from ledgermill.runtime import materialize

_CELL_KEY = ["width", "cell"]
_TASK_KEY = [*_CELL_KEY, "shard", "block"]
_HIT_SCHEMA = "code binary, id long, neighbour binary, distance int"


def sign_code(vector: Column | str) -> Column:
    """Encode a vector as one bit per element, set if positive, zero-padded to whole bytes.

    Returns null for a vector that is null or empty, or has a null or non-finite element.
    """

    def pack_signs(vectors: pa.Array) -> pa.Array:
        codes = np.full(len(vectors), None, object)
        for rows, matrix in iter_finite_vectors(vectors):
            codes[rows] = np.fromiter(
                map(bytes, np.packbits(matrix > 0, axis=1)), object
            )
        return pa.array(codes, pa.binary())

    # Mark the UDF nondeterministic, or Spark would inline it into a later filter and run it twice.
    return arrow_udf(pack_signs, "binary").asNondeterministic()(vector)


def find_nearest_codes(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    code_column: str = "code",
    shard_rows: int = 1 << BUCKET_BITS,
    block_queries: int = 8192,
) -> DataFrame:
    """Return each query's ``k`` nearest rows as ``query_id``, ``rank``, row id and ``distance``.

    Ranks start at 1 and are ordered by Hamming distance, with ties broken by the smaller id. A query
    that is also in the corpus matches itself. Codes may have any length, but only codes of equal
    length are compared, so a query can get fewer than ``k`` results. Rows and queries with a null
    id, or a null or empty code, are skipped. Duplicate rows count once, other columns are ignored,
    and the result is empty if either input is.

    Args:
        shard_rows, block_queries: approximate number of codes and queries per task. Neither affects
            the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = corpus.sparkSession
    corpus, queries = (
        df.select(
            col(id_column).cast("long").alias("id"), col(code_column).alias("code")
        )
        .filter(col("id").isNotNull() & (length("code") > 0))
        .distinct()
        for df in (corpus, queries)
    )
    with working_tables(spark) as checkpoint:
        # Among rows with identical codes, only the k smallest ids can appear in a result.
        indexed = checkpoint(
            top_k_per_group(corpus, ["code"], ["id"], k, "place").drop("place")
        )
        queries = checkpoint(queries)
        segments = CodeSegmenter(
            math.ceil(math.log2(max(indexed.count() / shard_rows, 2)))
        )
        entries = checkpoint(
            _expand_cell_probes(
                indexed.withColumn("bound", _code_bit_length()), segments, range(1)
            )
        )
        num_shards = ceil(count("*") / shard_rows).alias("shards")
        cells = entries.groupBy(_CELL_KEY).agg(num_shards)

        unresolved = queries.select(
            "code", _code_bit_length().alias("bound")
        ).distinct()
        resolved_hits, previous_hits, radii = [], [], range(1)
        while True:
            partitioned = _partition_cells(
                entries,
                cells,
                _expand_cell_probes(unresolved, segments, radii),
                block_queries,
            )
            search = partial(_search_cell, segments=segments, k=k, radii=radii)
            hits = union_all(
                [per_group(partitioned, _TASK_KEY, search, _HIT_SCHEMA), *previous_hits]
            )
            top_hits = checkpoint(
                top_k_per_group(
                    hits.distinct(), ["code"], ["distance", "id"], k, "rank"
                )
            )
            unresolved = checkpoint(
                _filter_unresolved_queries(
                    unresolved, top_hits.filter(col("rank") == k), segments, radii
                )
            )
            resolved_hits.append(top_hits.join(unresolved, "code", "anti"))
            if unresolved.isEmpty():
                break
            # Few queries reach later rounds, so each round covers one more radius than the last.
            previous_hits = [top_hits.join(unresolved, "code", "semi").drop("rank")]
            radii = range(radii.stop, radii.stop + len(radii) + 1)

        query_codes = queries.withColumnRenamed("id", "query_id")
        results = join_group_aggregates(query_codes, union_all(resolved_hits), ["code"])
        neighbour_id = col("id").alias(id_column)
        return materialize(results.select("query_id", "rank", neighbour_id, "distance"))


def _code_bit_length() -> Column:
    return 8 * length("code")


def _expand_cell_probes(
    df: DataFrame, segments: CodeSegmenter, radii: range
) -> DataFrame:
    schema = df.schema.toNullable().add("cell", "long")
    probes = df.mapInArrow(partial(segments.visits, radii=radii), schema)
    return probes.withColumn("width", length("code"))


def _partition_cells(
    entries: DataFrame, cells: DataFrame, probes: DataFrame, probes_per_block: int
) -> DataFrame:
    """Union the index entries and probes of each probed cell. Probe rows have a null id.

    A cell with too many entries is split into shards, and one with too many probes into blocks.
    """
    num_blocks = ceil(count("*") / probes_per_block).alias("blocks")
    layout = probes.groupBy(_CELL_KEY).agg(num_blocks).join(cells, _CELL_KEY)
    index_side = (
        join_group_aggregates(entries, layout, _CELL_KEY)
        .withColumn("shard", hash_bucket(col("shards"), "id"))
        .withColumn("block", explode(all_buckets(col("blocks"))))
    )
    probe_side = (
        join_group_aggregates(probes, layout, _CELL_KEY)
        .withColumn("block", hash_bucket(col("blocks"), "code"))
        .withColumn("shard", explode(all_buckets(col("shards"))))
    )
    return index_side.unionByName(probe_side, allowMissingColumns=True).drop(
        "shards", "blocks"
    )


def _search_cell(
    dealt: pa.Table, segments: CodeSegmenter, k: int, radii: range
) -> pa.Table:
    entries = dealt.drop_null().sort_by("id")
    queries = dealt.filter(dealt["id"].is_null())
    query_idx = entry_idx = distances = np.empty(0, np.int64)
    if entries.num_rows and queries.num_rows:
        cell_index = CellIndex(
            segments, entries["cell"][0].as_py(), to_byte_matrix(entries["code"])
        )
        probes = to_byte_matrix(queries["code"]), queries["bound"].to_numpy()
        query_idx, entry_idx, distances = cell_index.nearest(
            *probes, min(k, entries.num_rows), radii
        )
    hits = {
        "code": queries["code"].take(query_idx),
        "id": entries["id"].take(entry_idx),
    }
    return pa.table(
        hits
        | {
            "neighbour": entries["code"].take(entry_idx),
            "distance": np.int32(distances),
        }
    )


def _filter_unresolved_queries(
    queries: DataFrame, kth_hits: DataFrame, segments: CodeSegmenter, radii: range
) -> DataFrame:
    """Return the queries whose ``bound`` (k-th distance so far) exceeds the fully searched distance."""
    searched_distance = (
        ceil(_code_bit_length() / (segments.cell_bits + BUCKET_BITS)) * radii.stop - 1
    )
    return (
        queries.join(kth_hits, "code", "left")
        .select("code", ifnull("distance", "bound").alias("bound"))
        .filter(col("bound") > searched_distance)
    )
