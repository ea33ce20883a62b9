"""The physical layout of the store's tables, and the filters that use it for data skipping.

Rows are sorted by month and then by *bucket*, a hash of the account, in small Parquet pages. Facts
are partitioned by year, and aggregates by *group* of buckets. A job that needs a few accounts
therefore scans only their partitions, and reads about one page per account and month.

That cost applies to every file, since each task of a load writes all accounts. Compaction
*clusters* the rows by range partitioning on the sort key, so it no longer grows with file count.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from ledgermill.operators.relational import build_covering_range_filter
from ledgermill.schemas import ACCOUNT_GROUP, Table

_BUCKET_COLUMN = "account_bucket"
_BUCKETS, _BUCKETS_PER_GROUP = 1 << 16, 1 << 12

_PAGE_ROWS = 2048

# Clustering by account interleaves loads, so each row group gets a Bloom filter on load_id.
_LOAD_ID_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#load_id": "true",
    "parquet.bloom.filter.fpp#load_id": "0.0001",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

# Parquet skips pages with range predicates and row groups with IN lists, but long filters are slow
# to plan. Above these bucket counts, they prune too little to be worth the cost.
_BUCKET_RANGES = 32
_MOST_IN_RANGES = 128
_MOST_IN_A_LIST = 4096

# Account-months are hashed into this many slots, so any set of them is small enough to broadcast.
_MONTH_SLOTS = 1 << 22


def account_bucket() -> Column:
    """Hash ``account_id`` into one of 65,536 buckets, few enough to collect to the driver."""
    return pmod(xxhash64("account_id"), lit(_BUCKETS)).cast("int")


def write_folder(
    table: Table, df: DataFrame, path: str, clustered: bool = False
) -> None:
    """Write ``df`` to a new directory using the table's partitioning and sort order.

    With ``clustered``, the table's own sort columns are appended to the range partitioning key,
    which splits a skewed account across files.
    """
    df = table.conform(df)
    sort_cols = ["year", "month"] if table.by_month else []
    if table.by_account:
        df = df.withColumn(_BUCKET_COLUMN, account_bucket())
        sort_cols = [*sort_cols, _BUCKET_COLUMN]
    if table.folders == ACCOUNT_GROUP:
        account_group = expr(f"int({_BUCKET_COLUMN} div {_BUCKETS_PER_GROUP})")
        df = df.withColumn(ACCOUNT_GROUP, account_group)
        sort_cols = [ACCOUNT_GROUP, *sort_cols]
    if clustered:
        sort_cols = list(dict.fromkeys([*sort_cols, *(table.order or table.key)]))
        df = df.repartitionByRange(*sort_cols) if sort_cols else df.hint("rebalance")
    elif table.folders == ACCOUNT_GROUP:
        df = df.hint("rebalance", ACCOUNT_GROUP)
    writer = (df.sortWithinPartitions(*sort_cols) if sort_cols else df).write
    if table.by_account or clustered:
        writer = writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
    if table.by_account and table.by_load and clustered:
        writer = writer.options(**_LOAD_ID_BLOOM_FILTER_OPTIONS)
    (writer.partitionBy(table.folders) if table.folders else writer).parquet(path)


def bucketed_ddl(table: Table) -> str:
    """Return the table's DDL schema plus the columns that ``bucket_filter`` uses."""
    return f"{table.ddl}, {_BUCKET_COLUMN} int, {ACCOUNT_GROUP} int"


def bucket_filter(table: Table, buckets: Collection[int]) -> Column:
    """Build a filter that matches ``buckets``. For very large sets it also matches others."""
    filters = [lit(True)]
    if table.folders == ACCOUNT_GROUP:
        filters.append(
            col(ACCOUNT_GROUP).isin({b // _BUCKETS_PER_GROUP for b in buckets})
        )
    if len(buckets) <= _MOST_IN_RANGES:
        filters.append(
            build_covering_range_filter(
                _BUCKET_COLUMN, zip(buckets, buckets), _BUCKET_RANGES
            )
        )
    if _BUCKET_RANGES < len(buckets) <= _MOST_IN_A_LIST:
        filters.append(
            expr(f"{_BUCKET_COLUMN} IN ({', '.join(map(str, sorted(buckets)))})")
        )
    return reduce(operator.and_, filters)


def prefilter_by_account_month(
    df: DataFrame, keys_df: DataFrame, buckets: Collection[int] | None
) -> DataFrame:
    """Drop most rows whose account and month are not in ``keys_df``, without shuffling ``df``.

    This is skipped for a few ``buckets``, as the scan has already pruned nearly all other accounts.
    """
    if buckets is not None and len(buckets) <= _MOST_IN_RANGES:
        return df
    slot = expr(f"pmod(xxhash64(account_id, int(year), int(month)), {_MONTH_SLOTS})")
    slots_df = keys_df.select(slot.alias("_slot")).distinct()
    return df.join(broadcast(slots_df), slot == col("_slot"), "semi")


def month_filter(periods: Collection[int]) -> Column:
    """Build a filter on the raw ``year`` and ``month`` columns, to prune partitions and pages."""
    months_by_year = defaultdict(list)
    for period in sorted(periods):
        year, month_index = divmod(period - 1, 12)
        months_by_year[year].append(str(month_index + 1))
    clauses = [
        f"(year = {year} AND month IN ({', '.join(m)}))"
        for year, m in months_by_year.items()
    ]
    return expr(" OR ".join(clauses) or "false")
