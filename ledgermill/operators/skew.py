"""Skew-aware windows and joins for data where one group holds a large share of all rows.

A window partitioned by account sends the whole account to one task. ``SkewAwareGroups`` first
counts rows per hash bucket to detect skewed groups. Other groups use a regular single shuffle,
while skewed ones are split into slices or salted. Results are exact either way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ledgermill.operators.relational import join_null_safe

# A group of up to this many rows is always processed by a single task.
ROWS_PER_TASK_CONF = "spark.ledgermill.groupRowsPerTask"
DEFAULT_ROWS_PER_TASK = 32_768

# Groups are counted in this many hash buckets, which bounds the data collected and broadcast.
NUM_BUCKETS = 65_536

# On large inputs every bucket is big, so only those above this multiple of the mean indicate skew.
_SKEW_FACTOR = 4

AggregateFn = Callable[[str], Column]


@dataclass(frozen=True)
class SkewAwareGroups:
    """A table's grouping by ``keys``, with the number of tasks each skewed hash bucket needs."""

    keys: tuple[str, ...]
    task_rows: int
    heavy_buckets: Mapping[int, int]

    @classmethod
    def measure(
        cls, df: DataFrame, *keys: str, weight: str | None = None
    ) -> SkewAwareGroups:
        """Detect groups that exceed one task's share of a shuffle, in one pass over the keys.

        ``df`` may be pre-aggregated if its ``weight`` column holds the original row counts.
        """
        conf = df.sparkSession.conf
        row_count = col("count")
        task_rows = int(conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
        buckets = df.groupBy(_hash_bucket(keys).alias("bucket"))
        counts = (
            buckets.agg(F.sum(weight).alias("count")) if weight else buckets.count()
        )
        sizes = dict(
            counts.groupBy(when(row_count > task_rows, counts.bucket))
            .sum("count")
            .collect()
        )
        total_rows = sizes.pop(None, 0) + sum(sizes.values())
        split_size = max(task_rows, _SKEW_FACTOR * total_rows / NUM_BUCKETS)
        threshold = max(
            split_size, total_rows / int(conf.get("spark.sql.shuffle.partitions"))
        )
        skewed = {
            bucket: math.ceil(n / split_size)
            for bucket, n in sizes.items()
            if n > threshold
        }
        return cls(keys, task_rows, skewed)

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition by the keys so later steps share one shuffle, unless a group is skewed."""
        return df if self.heavy_buckets else df.repartition(*self.keys)

    def attach(
        self, df: DataFrame, lookup: DataFrame, on: Sequence[str], row_id: str
    ) -> DataFrame:
        """Left-join ``lookup``, which must be unique on ``on`` and use the key types of ``df``.

        ``on`` must include the group keys. Rows of skewed groups are salted by ``row_id``, and
        their lookup rows are replicated for each salt value.
        """
        if self.heavy_buckets:
            num_tasks = coalesce("_tasks", lit(1))
            df = self._salted(df, pmod(xxhash64(row_id), num_tasks))
            lookup = self._salted(
                lookup, explode(sequence(lit(0).cast("long"), num_tasks - 1))
            )
            on = [*on, "_salt"]
        left, right = (side.select("*", _sort_prefix(on)) for side in (df, lookup))
        return join_null_safe(left, right, ["_lead", *on], "left").drop(
            "_lead", "_salt"
        )

    def scan(
        self,
        df: DataFrame,
        order_by: Sequence[Column],
        row_id: Column,
        *,
        per: Sequence[str] = (),
        sum_before: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        overall: Mapping[str, tuple[AggregateFn, Column]] | None = None,
    ) -> DataFrame:
        """Add one window column per measure, sorting each group by ``order_by``, then ``row_id``.

        ``sum_before`` is a running sum that excludes the current row. ``previous`` lags a
        non-null column by one row. ``overall`` applies ``F.sum``, ``F.min`` or ``F.max`` to the
        whole group. ``per`` lists additional columns to partition by.

        ``row_id`` must be an integer that is unique within a group. A skewed group is sliced by
        ``order_by`` and by ranges of ``row_id``, so no slice has more than ``task_rows`` rows.
        """
        sum_before, previous, overall = sum_before or {}, previous or {}, overall or {}
        measures = _ScanColumns(
            tuple(sum_before),
            tuple(previous),
            {name: fn for name, (fn, _) in overall.items()},
        )
        sort_columns = {
            f"_order_{i}": column for i, column in enumerate([*order_by, row_id])
        }
        inputs = {
            **sum_before,
            **previous,
            **{name: value for name, (_, value) in overall.items()},
        }
        slice_columns = {}
        if self.heavy_buckets:
            is_skewed = col("_is_heavy")
            df = df.withColumn(
                "_is_heavy", _hash_bucket(self.keys).isin(*self.heavy_buckets)
            )
            id_range = shiftright(row_id, self.task_rows.bit_length() - 1)
            slice_columns = {
                f"_slice_{i}": when(is_skewed, c)
                for i, c in enumerate([*order_by, id_range])
            }
        prepared = df.withColumns({**sort_columns, **inputs, **slice_columns})
        sliced_df = prepared.filter("_is_heavy") if slice_columns else prepared
        keys = (*self.keys, *per)
        result = _scan(
            prepared, sliced_df, keys, list(slice_columns), list(sort_columns), measures
        )
        return result.drop("_is_heavy", *sort_columns, *slice_columns)

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        buckets, task_counts = zip(*self.heavy_buckets.items())
        skewed = df.sparkSession.createDataFrame(
            pa.table({"_bucket": buckets, "_tasks": task_counts})
        )
        bucketed = df.withColumn("_bucket", _hash_bucket(self.keys))
        joined = bucketed.join(broadcast(skewed), "_bucket", "left")
        return joined.select(*df.columns, salt.alias("_salt"))


@dataclass(frozen=True)
class _ScanColumns:
    """The measure columns of a prefix scan. Each input column is overwritten with its result."""

    sum_before: tuple[str, ...]
    previous: tuple[str, ...]
    overall: Mapping[str, AggregateFn]

    @property
    def names(self) -> list[str]:
        return [*self.sum_before, *self.previous, *self.overall]

    def within(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> dict[str, Column]:
        """Return window expressions that compute partial results within a single slice."""
        window = Window.partitionBy("_lead", *partition_by).orderBy(*order_by)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        unbounded = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            **{
                name: coalesce(F.sum(name).over(preceding), lit(0))
                for name in self.sum_before
            },
            **{name: lag(name).over(window) for name in self.previous},
            **{
                name: aggregate(name).over(unbounded)
                for name, aggregate in self.overall.items()
            },
        }

    def summaries(self, order_by: Sequence[str]) -> list[Column]:
        """Return aggregates that reduce a slice to one input row for the next coarser scan."""
        return [
            *(F.sum(name).alias(name) for name in self.sum_before),
            *(max_by(name, order_by[-1]).alias(name) for name in self.previous),
            *(aggregate(name).alias(name) for name, aggregate in self.overall.items()),
        ]

    def completed(self, carry: Column) -> dict[str, Column]:
        """Combine a slice's partial results with the values carried over from other slices."""
        return {
            **{
                name: col(name) + coalesce(carry[name], lit(0))
                for name in self.sum_before
            },
            **{name: coalesce(name, carry[name]) for name in self.previous},
            **{name: coalesce(carry[name], name) for name in self.overall},
        }


def _scan(
    df: DataFrame,
    sliced_df: DataFrame,
    keys: Sequence[str],
    slice_columns: list[str],
    order_by: list[str],
    measures: _ScanColumns,
) -> DataFrame:
    """Run a prefix scan within each slice, recurse on the slice summaries, and combine the two."""
    sort_prefix = _sort_prefix([*keys, *slice_columns])
    if not slice_columns:
        return (
            df.select("*", sort_prefix)
            .withColumns(measures.within(keys, order_by))
            .drop("_lead")
        )
    # A struct key compares null-safely and lets the window and the join share a shuffle.
    slice_key = struct(*keys, *slice_columns).alias("_slice")
    partials = df.select("*", sort_prefix, slice_key).withColumns(
        measures.within(["_slice"], order_by)
    )
    summaries = sliced_df.groupBy(*keys, *slice_columns).agg(
        *measures.summaries(order_by)
    )
    carry_df = _scan(
        summaries, summaries, keys, slice_columns[:-1], slice_columns[-1:], measures
    ).select(sort_prefix, slice_key, struct(*measures.names).alias("_carried"))
    return (
        partials.join(carry_df, ["_lead", "_slice"], "left")
        .withColumns(measures.completed(col("_carried")))
        .drop("_lead", "_slice", "_carried")
    )


def _sort_prefix(keys: Sequence[str]) -> Column:
    """Hash a leading sort key: Spark compares 8-byte prefixes first, and account ids share them."""
    return xxhash64(*keys).alias("_lead")


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(NUM_BUCKETS))
