"""Recategorize stored facts after the category rules change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ledgermill.functions.money import MONEY_TYPE, expense_amount
from ledgermill.operators.categories import RuleSet, categorize, with_category_id
from ledgermill.operators.ledger import collect_periods, with_row_features
from ledgermill.plans.aggregates import (
    AGGREGATED_THROUGH,
    fold_uncounted_facts,
    rebuild_aggregates,
    refresh_aggregates,
)
from ledgermill.runtime import materialize
from ledgermill.schemas import DIM_CATEGORIES, FACTS
from ledgermill.sources.store import Store


def replay_categories(store: Store, book: RuleSet) -> DataFrame:
    """Recategorize all facts using ``book``, update the aggregates and return the changed facts.

    Only month partitions that contain a category change are rewritten.
    """
    changes = materialize(
        preview_category_changes(store.read(FACTS), book, store.read(DIM_CATEGORIES))
    )
    if months := collect_periods(changes):
        _rewrite_partitions(store, book, changes, months)
    refresh_aggregates(store)
    return changes


def preview_category_changes(
    facts: DataFrame, book: RuleSet, categories: DataFrame
) -> DataFrame:
    """Return the facts ``book`` would recategorize and their change in spend, without writing."""
    baseline = facts.withColumns(
        {"old_category": col("category_code"), "old_spend": _spend_or_zero()}
    )
    return (
        _recategorize(baseline, book, categories)
        .filter(col("category_code") != col("old_category"))
        .select(
            "transaction_id",
            "account_id",
            "transaction_date",
            "old_category",
            col("category_code").alias("new_category"),
            col("category_id").alias("new_category_id"),
            (_spend_or_zero() - col("old_spend"))
            .cast(MONEY_TYPE)
            .alias("spend_change"),
        )
    )


def _rewrite_partitions(
    store: Store, book: RuleSet, changes: DataFrame, months: set[int]
) -> None:
    """Rewrite the facts for ``months`` and any dependent aggregates in a single commit.

    Reapplying the rules is cheaper than shuffling the facts to join them with ``changes``.
    """
    with store.transaction() as tx:
        if is_aggregated := tx.mark(AGGREGATED_THROUGH) > 0:
            fold_uncounted_facts(tx)
        facts = _recategorize(tx.read(FACTS, months), book, tx.read(DIM_CATEGORIES))
        tx.replace_months(FACTS, with_row_features(facts), months)
        if is_aggregated:
            rebuild_aggregates(tx, changes)


def _recategorize(facts: DataFrame, book: RuleSet, categories: DataFrame) -> DataFrame:
    return with_category_id(categorize(facts, book, "description_clean"), categories)


def _spend_or_zero() -> Column:
    return coalesce(expense_amount(), lit(0))
