"""Tests for data skipping in lookups after compaction. All rows are synthetic."""

from __future__ import annotations

from collections.abc import Iterator
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from ledgermill import schemas
from ledgermill.operators import staging
from ledgermill.operators.relational import build_id_range_filter
from ledgermill.operators.staging import prune_load_log, find_new_files, filter_by_loads
from ledgermill.plans.compaction import compact
from ledgermill.plans.setup import register_external_tables
from ledgermill.sources.store import Store
from tests.builders import (
    make_fact_row,
    make_facts_df,
    make_df,
    make_load_row,
    values,
    write_table,
)
from tests.plans import count_rows_read

ROWS, FILES, PAGE = 120_000, 8, 2048


@pytest.fixture
def separate_files(spark) -> Iterator[None]:
    """Disable AQE coalescing so each shuffle partition writes its own file, as it would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def replicate_with_ids(
    template_df: DataFrame, id_column: str, **column_exprs: str
) -> DataFrame:
    replicated_df = template_df.withColumn(
        id_column, explode(sequence(lit(1).cast("long"), lit(ROWS)))
    )
    return replicated_df.withColumns(
        {column: F.expr(expr) for column, expr in column_exprs.items()}
    )


def append_and_compact(store: Store, table: schemas.Table, df: DataFrame) -> None:
    for bucket in (0, 1):
        with store.transaction() as tx:
            tx.append(table, df.filter(pmod(F.hash("*"), lit(2)) == bucket))
    compact(store)


def count_decoded_rows(df: DataFrame) -> int:
    return count_rows_read([("rows", df)]).total()


def test_small_batch_reads_one_load_log_page_per_file(
    spark, bare_store, separate_files
):
    template_df = make_df(spark, schemas.LOADS, [make_load_row(0)])
    load_log_df = replicate_with_ids(
        template_df, "load_id", file_hash="sha2(string(load_id), 256)"
    )
    append_and_compact(bare_store, schemas.LOADS, load_log_df)
    incoming_df = spark.range(ROWS - 1, ROWS + 2).selectExpr(
        "id AS file_id", "sha2(string(id), 256) AS file_hash", "id AS arrived_at"
    )
    pruned_df = prune_load_log(incoming_df, bare_store.read(schemas.LOADS))
    assert count_decoded_rows(pruned_df) <= 3 * PAGE
    with patch.object(staging, "_LISTED_HASHES", 2):
        unpruned_df = prune_load_log(incoming_df, bare_store.read(schemas.LOADS))
    for loads_df in (pruned_df, unpruned_df):
        assert values(find_new_files(incoming_df, loads_df), "file_id") == [ROWS + 1]


def test_one_old_file_does_not_trigger_full_scan_of_seen_files(
    spark, bare_store, separate_files
):
    seen_df = replicate_with_ids(
        spark.range(1), "modified_ns", inbox_name="modified_ns", listed_bytes="1"
    )
    append_and_compact(bare_store, schemas.SEEN_FILES, seen_df)
    listing_df = spark.sql(f"SELECT explode(array(1L, {ROWS})) AS modified_ns")
    matched_df = bare_store.read(schemas.SEEN_FILES).filter(
        build_id_range_filter(listing_df, "modified_ns", 1, ROWS)
    )
    assert matched_df.count() == 2 and count_decoded_rows(matched_df) <= 2 * PAGE


@pytest.mark.parametrize("listed", [0, 10])
def test_filter_by_loads_returns_same_rows_for_in_list_and_join(spark, listed):
    facts_df = make_facts_df(
        spark,
        [make_fact_row(n, "2026-01-05", -1, load_id=n // 2) for n in range(-2, 8)],
    )
    loads_df = spark.sql("SELECT explode(array(-1L, 2, 2, NULL, 404)) AS load_id")
    with patch.object(staging, "_LISTED_LOADS", listed):
        assert values(filter_by_loads(facts_df, loads_df), "raw_id") == [-2, -1, 4, 5]
        assert filter_by_loads(facts_df, loads_df.limit(0)).isEmpty()
