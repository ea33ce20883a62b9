"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgermill.operators.relational import join_null_safe
from ledgermill.runtime import get_shuffle_partitions
from ledgermill.sources.filesystem import Workspace

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Bloom filter sizing: bits per id, with the total size capped at 32 MiB.
_FILTER_BITS_PER_ID = 32
_MOST_FILTER_WORDS = 1 << 22


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that checkpoints a DataFrame to a table under ``spark.checkpoint.dir``.

    These tables survive executor loss, so a step's shuffle files are freed as soon as its table is
    written. The tables are deleted when the context exits.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Workspace(spark) as workspace:
            yield workspace.hold
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def limit_arrow_batch_size(spark: SparkSession, size: str = "2m") -> None:
    """Limit the size of the Arrow batches sent to Python, unless a limit is already configured.

    Batches are stored off-heap in both processes, and their allocators retain that memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, size)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the given columns as ``id`` (long) and ``text`` (string)."""
    return docs.select(
        col(id_column).cast("long").alias("id"),
        col(text_column).cast("string").alias("text"),
    )


def pack_columns(rows: DataFrame, **working_columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    columns = (
        as_column(column).alias(name) for name, column in working_columns.items()
    )
    return rows.select(struct("*").alias("row"), *columns)


def unpack_columns(rows: DataFrame, *kept: str, **result_columns: Column) -> DataFrame:
    """Flatten ``row`` and add the ``kept`` and result columns, replacing any of the same name."""
    row = col("row")
    for name, column in ({name: col(name) for name in kept} | result_columns).items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates, tolerating heavily skewed keys.

    A window, or a plain join that reuses the aggregate's partitioning, would send a whole group to
    one task. A null-safe join reshuffles the aggregates, so adaptive execution can split hot keys.
    """
    return join_null_safe(rows, aggregates, keys, how)


def deduplicate_by_id(
    rows: DataFrame,
    order_by: Sequence[str],
    checkpoint: Materializer,
    as_copies: bool = False,
) -> DataFrame:
    """Keep one row per ``id``, with the greatest ``order_by`` values. Rows with a null id are kept.

    With ``as_copies``, the selected row replaces each duplicate, preserving the row count. Only ids
    are shuffled to detect duplicates, and only the duplicate rows are shuffled to select one.
    """
    duplicate_ids = (
        rows.groupBy("id").count().filter("count > 1 AND id IS NOT NULL").select("id")
    )
    if not duplicate_ids.count():
        return rows
    max_row = max_by(struct(*rows.columns), struct(*order_by)).alias("greatest")
    duplicate_rows = rows.join(duplicate_ids, "id", "semi")
    deduplicated = checkpoint(
        duplicate_rows.groupBy("id").agg(max_row).select("greatest.*")
    )
    replacements = (
        rows.select("id").join(deduplicated, "id") if as_copies else deduplicated
    )
    return rows.join(deduplicated, "id", "anti").unionByName(replacements)


def fetch_by_id(rows: DataFrame, lookup_ids: DataFrame) -> DataFrame:
    """Return one of ``rows`` for each ``id`` in the checkpointed table ``lookup_ids``.

    A bounded-size, single-hash Bloom filter drops most non-matching rows before the join's shuffle.
    With very many ids it saturates and passes more false positives, which the exact join removes.
    """
    ids = lookup_ids.select("id")
    num_words = min(ids.count() * _FILTER_BITS_PER_ID // 64 + 1, _MOST_FILTER_WORDS)
    bit_position = hash_bucket(64 * num_words, "id")
    by_word = ids.select(bit_position.alias("slot")).groupBy(expr("slot div 64"))
    word_indices, masks = (
        by_word.agg(expr("bit_or(shiftleft(1L, slot % 64))")).toArrow().columns
    )
    bitmap = np.zeros(num_words, np.int64)
    bitmap[word_indices.to_numpy()] = masks.to_numpy()
    broadcast_bitmap = rows.sparkSession.sparkContext.broadcast(bitmap)

    def is_set(bit_positions: pa.Array) -> pa.Array:
        word, bit = np.divmod(bit_positions.to_numpy(), 64)
        return pa.array(broadcast_bitmap.value[word] >> bit & 1 == 1)

    # Mark the UDF nondeterministic, or Spark would push this join key filter to the other side too.
    prefiltered = rows.filter(
        arrow_udf(is_set, "boolean").asNondeterministic()(bit_position)
    )
    return prefiltered.join(ids, "id", "semi").dropDuplicates(["id"])


def per_group(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply a function to each group. The caller must bound the group size.

    These groups are expensive to process relative to their size, so the partition count is fixed
    to stop adaptive execution from coalescing partitions by size.
    """
    groups = rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )
    return groups.applyInArrow(lambda group: function(group), schema)


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash columns to ``0 .. num_buckets - 1``, deterministically so that task retries agree."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def all_buckets(num_buckets: Column | int) -> Column:
    """Return the array ``0 .. num_buckets - 1``. Requires at least one bucket."""
    return sequence(lit(0), (lit(num_buckets) - 1).cast("int"))
