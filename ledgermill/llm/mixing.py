"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Within a source, documents are assigned consecutive intervals whose length is their expected number
of copies. The intervals are shifted by one random offset, and a document is sampled once for every
integer in its interval. Each document therefore gets its expected count rounded up or down. Because
documents are sorted by size, a source deviates from its target by at most its largest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    floor,
    get,
    greatest,
    ifnull,
    inline,
    isnan,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgermill.llm.frames import (
    as_column,
    hash_bucket,
    join_group_aggregates,
    pack_columns,
    unpack_columns,
)
from ledgermill.runtime import materialize

# Output rows are sorted by this key. The slice is a hash, so sources and sizes are interleaved.
# Sorting by size would skew the Parquet writer's page size estimates, which rely on earlier rows.
_CELL_KEY = ["slice", "source", "size"]


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, nulls last."""
    sources = docs.select(col(source_column).alias("source")).distinct()
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.withColumn("weight", get(weights, source_index % len(cycle)))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | str,
    id_column: str = "doc_id",
    source_column: str = "source",
    total_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    slices: int = 1024,
) -> DataFrame:
    """Add or replace the ``size``, ``source_size``, ``target`` and ``copies`` columns.

    A budget of ``total_share`` times the total size is allocated to the sources by weight. Each
    target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by
    weight to sources with remaining capacity. The result is deterministic for the same rows and
    seed, regardless of partitioning.

    A null source is treated as a regular source. Null and negative sizes count as 0, and a source
    of size 0 produces no copies. Documents are never truncated. Ties in size are broken by a hash
    of the id; duplicate rows and rows with a null id count as separate documents. Empty input
    produces an empty result.

    Args:
        weights: rows of ``source`` and ``weight``. Sources without a positive weight are excluded
            from the mix, and the weights of duplicate sources are summed.
        size: the document size column or expression, such as ``word_count("text")``.
        slices: the number of salt buckets per source and size, so that no single task has to
            number all rows of a heavily skewed group.
    """
    if total_share < 0 or max_epochs <= 0:
        raise ValueError(
            "The share must not be negative, and the epochs must be positive"
        )
    rows = pack_columns(
        docs,
        id=id_column,
        # A struct key makes a plain equi-join null-safe, and a window can reuse its partitioning.
        source=struct(col(source_column).alias("name")),
        size=greatest(as_column(size).cast("long"), lit(0)),
        slice=hash_bucket(slices, id_column, lit(seed)),
    )
    cell_counts = materialize(rows.groupBy(_CELL_KEY).count())
    sizes = cell_counts.groupBy("source", "size").agg(F.sum("count").alias("count"))
    sizes = join_group_aggregates(
        sizes,
        _compute_source_targets(sizes, weights, total_share, max_epochs),
        ["source"],
    )

    # The prefix sum has three levels: sizes in a source, slices in a size and rows in a slice.
    sizes = sizes.withColumn("smaller", _preceding_count(["source"], "size")).drop(
        "count"
    )
    cells = cell_counts.withColumn(
        "earlier", _preceding_count(["source", "size"], "slice")
    )
    cells = join_group_aggregates(cells.drop("count"), sizes, ["source", "size"])
    cell_window = Window.partitionBy(_CELL_KEY).orderBy(xxhash64(lit(seed), "id"), "id")
    # The join reuses the window's shuffle and sort.
    numbered = rows.withColumn("place", row_number().over(cell_window)).join(
        cells, _CELL_KEY
    )
    ranked = numbered.withColumn(
        "place", col("smaller") + col("earlier") + col("place")
    )
    return unpack_columns(ranked, "size", "source_size", "target", copies=_copies(seed))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | str,
    id_column: str = "doc_id",
    source_column: str = "source",
    **plan_options: float,
) -> DataFrame:
    """Return each input row, unchanged, repeated by the ``copies`` that ``plan_mix`` assigns it."""
    rows = pack_columns(docs, id=id_column, source=source_column, size=size)
    plan = plan_mix(rows, weights, "size", "id", "source", **plan_options)
    return plan.select(inline(array_repeat("row", col("copies").cast("int"))))


def _copies(seed: int) -> Column:
    """Count the integers in the sampling interval of the document at 1-based position ``place``.

    All documents in a source have the same expected count, so the prefix sum reduces to a product.
    The integer part does not depend on the position and is kept out of the floating-point sum.
    """
    expected = ifnull(try_divide("target", "source_size"), lit(0.0))
    integer_part = floor(expected)
    position = col("place")
    offset = shiftrightunsigned(xxhash64("source", lit(seed)), 11) / float(1 << 53)
    start, end = (
        offset + (expected - integer_part) * n_docs
        for n_docs in (position - 1, position)
    )
    return integer_part + least(floor(end) - floor(start), lit(1))


def _preceding_count(partition_keys: list[str], order_column: str) -> Column:
    window = (
        Window.partitionBy(partition_keys)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("count").over(window) - col("count")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` by water-filling.

    Sources saturate in order of capacity per unit weight. Assuming that a prefix of them is
    saturated gives a candidate level, the remaining budget per unit of remaining weight; the true
    level is the maximum candidate. The unpartitioned windows only process one row per source.
    """
    weight = col("weight")
    valid_weights = (
        weights.filter((weight > 0) & ~isnan(weight))
        .groupBy(struct(col("source").alias("name")).alias("source"))
        .agg(F.sum(weight).cast("double").alias("weight"))
    )
    sources = (
        sizes.groupBy("source")
        .agg(F.sum(col("size") * col("count")).alias("source_size"))
        .join(valid_weights, "source", "left")
    )
    capacity = when(
        weight.isNotNull(), col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    saturation_order = Window.orderBy(capacity / weight, "source")
    cumulative = saturation_order.rowsBetween(Window.unboundedPreceding, 0)
    all_sources = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = (
        F.sum("source_size").over(all_sources) * float(total_share)
        - F.sum(capacity).over(cumulative)
        + capacity
    )
    remaining_weight = (
        F.sum(weight).over(all_sources) - F.sum(weight).over(cumulative) + weight
    )
    with_levels = sources.withColumn(
        "level", try_divide(remaining_budget, remaining_weight)
    )
    target = least(capacity, weight * F.max("level").over(all_sources))
    return with_levels.select("source", "source_size", target.alias("target"))
