"""Relational helpers shared across operators."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence, Set
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    equal_null,
    expr,
    get,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from ledgermill.runtime import materialize

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33

# Number of blocks for min/max id statistics, and the maximum number of ranges in an id filter.
_ID_BLOCKS, _ID_RANGES = 4096, 32

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, but with null-safe equality on the join keys.

    Rows with a null account number are treated as one account, which a plain join would not match.
    """
    aliases = {name: f"_right_{name}" for name in on}
    condition = reduce(
        operator.and_, (col(a).eqNullSafe(col(b)) for a, b in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns({a: coalesce(a, b) for a, b in aliases.items()})
    return joined.drop(*aliases.values())


def diff_rows(
    current: DataFrame,
    desired: DataFrame,
    key: Sequence[str],
    delete_col: str | None = None,
) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``current`` into ``desired``.

    ``change`` holds the operation and ``previous`` the full row before it. If ``desired`` flags
    deletes in the column ``delete_col``, keys missing from ``desired`` are left unchanged.
    """
    row = struct(*(name for name in desired.columns if name != delete_col))
    old = current.select(*key, row.alias("old"))
    new = desired.select(
        *key, (when(~col(delete_col), row) if delete_col else row).alias("new")
    )
    change = when(isnull("old"), INSERT).when(isnull("new"), DELETE).otherwise(UPDATE)
    return (
        join_null_safe(new, old, key, "left" if delete_col else "full")
        .filter(~equal_null("old", "new"))
        .select(coalesce("new", "old").alias("row"), change.alias("change"), "old")
        .select("row.*", "change", col("old").alias("previous"))
    )


def build_id_range_filter(
    df: DataFrame, id_col: str, min_id: int, max_id: int
) -> Column:
    """Build a filter of a few ranges covering the ids in ``df``, for Parquet predicate pushdown."""
    block = shiftright(id_col, ((max_id - min_id) // _ID_BLOCKS).bit_length())
    block_stats = (
        df.dropna(subset=id_col).groupBy(block).agg(F.min(id_col), F.max(id_col))
    )
    spans = [row[1:] for row in block_stats.collect()]
    return build_covering_range_filter(id_col, spans, _ID_RANGES)


def build_id_list_filter(id_col: str, ids: Set[int]) -> Column:
    """Build an exact filter on ``ids``. Parquet skips row groups by IN list and pages by range."""
    in_list = expr(
        f"{id_col} IN ({', '.join(map(str, sorted(ids)))})" if ids else "false"
    )
    return build_covering_range_filter(id_col, zip(ids, ids), _ID_RANGES) & in_list


def build_covering_range_filter(
    column: str, spans: Iterable[tuple[int, int]], max_ranges: int
) -> Column:
    """Build a filter of up to ``max_ranges`` ranges covering disjoint, inclusive ``spans``.

    The widest gaps between spans are excluded, so a single outlier does not force a full scan.
    """
    spans = sorted(spans)
    by_gap = sorted(range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0])
    splits = sorted({0, *by_gap[: max_ranges - 1], len(spans)})
    ranges = (
        f"{column} >= {spans[a][0]} AND {column} <= {spans[b - 1][1]}"
        for a, b in pairwise(splits)
    )
    return expr(" OR ".join(ranges) or "false")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows
    per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def fill_missing_slots(
    df: DataFrame, keys: Sequence[str], slot_col: str, slots: range
) -> DataFrame:
    """Densify each group to one row per value in ``slots``, filling missing rows with nulls.

    ``df`` must have at most one row per group and slot, which bounds the array collected per group.
    """
    value_fields = [field for field in df.schema if field.name not in (*keys, slot_col)]
    present = collect_list(struct(slot_col, *(field.name for field in value_fields)))
    nulls = [lit(None).cast(field.dataType).alias(field.name) for field in value_fields]
    all_slots = sequence(lit(slots[0]), lit(slots[-1]))
    missing = transform(
        array_except(all_slots, col("_present")[slot_col]),
        lambda x: struct(x.alias(slot_col), *nulls),
    )
    grouped = df.groupBy(*keys).agg(present.alias("_present"))
    return grouped.select(*keys, inline(concat("_present", missing)))


def assign_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    after: int,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, int]:
    """Number rows ``after + 1, after + 2, ...`` by a unique sort key; also return the row count.

    Rows are range-partitioned and numbered in parallel. Only one count per partition is collected,
    to convert offsets within partitions into consecutive numbers. ``materialize_fn`` keeps those
    offsets stable across actions.
    """
    indexed = materialize_fn(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    row_offset = col(output_col).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    starts_sql = ", ".join(
        f"{start}L" for start in accumulate(ordered_sizes, initial=after + 1)
    )
    row_number = get(expr(f"array({starts_sql})"), partition_id) + row_offset
    return indexed.withColumn(output_col, row_number), sum(sizes.values())
