"""Regression tests for the query plan optimizations that keep large-table queries efficient."""

from __future__ import annotations

import re

import pytest

from ledgermill.operators.relational import build_id_range_filter
from ledgermill.operators.staging import find_new_files
from ledgermill.queries import categories, features, reports, staging
from ledgermill.runtime import materialize, repartition_if_small
from ledgermill.schemas import FACTS, STAGED, STATEMENT_FILES
from tests.builders import add_facts, make_fact_row, write_table
from tests.plans import get_executed_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (categories.category_lookup, 0),
        (features.calendar_features, 0),
        (categories.categorize, 1),
        (features.balance_features, 1),
        (staging.overlap_dedup, 1),
        (reports.monthly_cashflow, 1),
        (reports.spending_trend, 2),
    ],
)
def test_query_has_expected_shuffle_count(spark, sample_dir, query, shuffles):
    assert (
        len(re.findall(r"\bExchange ", get_executed_plan(query(spark, sample_dir))))
        == shuffles
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, capsys):
    reports.category_breakdown(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "struct<account_id:string,amount_pln:decimal(12,2),category_code:string>"
        in plan
    )
    assert re.search(r"PushedFilters: .*LessThan\(amount_pln", plan)


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(reports.merchant_leaderboard(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_rule_udf_is_evaluated_once_when_filtering_on_category(spark, sample_dir):
    plan = get_executed_plan(categories.staged_monthly_spending(spark, sample_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert re.search(r"PushedFilters: .*LessThan\(amount_pln", plan)


def test_id_range_filter_stays_selective_with_outlier_id(spark):
    batch_df = spark.range(900_000, 901_000).union(spark.range(7, 8))
    id_filter = build_id_range_filter(batch_df, "id", 7, 900_999)
    assert spark.range(1_000_000).filter(id_filter).count() == 1001


def test_single_month_read_uses_partition_pruning_and_predicate_pushdown(
    bare_store, capsys
):
    add_facts(
        bare_store,
        [make_fact_row(1, "2025-04-01", -1), make_fact_row(2, "2026-04-01", -1)],
    )
    bare_store.snapshot().read(FACTS, [2026 * 12 + 4]).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*year#\d+ = 2026", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(month,4\)", plan)


@pytest.mark.parametrize("files, is_shuffled", [(1, True), (2, False)])
def test_table_with_one_file_per_core_is_not_repartitioned(spark, files, is_shuffled):
    df = materialize(spark.range(100, numPartitions=files))
    assert (
        "Exchange" in get_executed_plan(repartition_if_small(df, even_files=True))
    ) == is_shuffled
    assert "Exchange" in get_executed_plan(repartition_if_small(df))
