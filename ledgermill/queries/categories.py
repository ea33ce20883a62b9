"""Queries for categorizing transactions and maintaining the category rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions.money import is_expense
from ledgermill.operators import aggregates, categories
from ledgermill.operators.staging import once_each
from ledgermill.schemas import CATEGORY_RULES
from ledgermill.sources.tables import TableFolder


def categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's category code, label, color and expense flag."""
    tables = TableFolder(spark, data_dir)
    categorized = categorized_staging(tables, "amount_pln")
    return categories.with_category_details(categorized, tables.categories).select(
        "raw_id",
        "category_code",
        "category_label",
        "category_color",
        is_expense().cast("int").alias("is_expense"),
    )


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each fact's category ID, label and color; retired codes use OTHER's label and color."""
    tables = TableFolder(spark, data_dir)
    fact_codes = tables.facts.select("transaction_id", "category_code")
    return categories.with_category_details(fact_codes, tables.categories)


def category_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's matched pattern and the categories checked before it."""
    tables = TableFolder(spark, data_dir)
    return categories.explain_categories(tables.staged, tables.rule_book())


def uncategorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that match no rule, largest debits first, to help write new rules."""
    tables = TableFolder(spark, data_dir)
    return categories.get_uncategorized_rows(tables.staged, tables.rule_book())


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules are active, which are shadowed by earlier rules and which never match."""
    tables = TableFolder(spark, data_dir)
    return categories.rule_coverage(tables.staged, tables.read(CATEGORY_RULES))


def load_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per load and category."""
    categorized = categorized_staging(
        TableFolder(spark, data_dir), "load_id", "transaction_date"
    )
    return categories.count_categories_per_load(categorized)


def staged_monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw staged rows into monthly spend per category, with month-over-month change."""
    tables = TableFolder(spark, data_dir)
    # Filter first: credits never count as spend, and Spark cannot push a filter below rule matching.
    debits = categories.categorize(
        tables.staged.filter("amount_pln < 0"), tables.rule_book()
    )
    deduplicated = once_each(
        debits, "account_id", "transaction_date", "amount_pln", "category_code"
    )
    monthly = aggregates.with_month_over_month(
        aggregates.aggregate_monthly_spending(deduplicated)
    )
    return monthly.drop("avg_transaction", "max_transaction", "min_transaction")


def categorized_staging(tables: TableFolder, *columns: str) -> DataFrame:
    """Return ``raw_id``, ``columns`` and ``category_code`` for each distinct staged row.

    Deduplication runs last to keep the descriptions out of the shuffle.
    """
    categorized = categories.categorize(tables.staged, tables.rule_book())
    return once_each(categorized, *columns, "category_code")
