"""Queries that compute transaction-level and daily features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import daily, features
from ledgermill.operators.ledger import as_single_account
from ledgermill.queries.categories import categorized_staging
from ledgermill.runtime import materialize
from ledgermill.sources.tables import TableFolder


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize staged rows and add calendar, amount, rolling and balance features."""
    columns = ("account_id", "transaction_date", "amount_pln", "balance_pln")
    return features.enrich(
        materialize(categorized_staging(TableFolder(spark, data_dir), *columns))
    )


def statement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same features as ``enrich``, independently for each statement."""
    columns = ("load_id", "account_id", "transaction_date", "amount_pln", "balance_pln")
    staged = categorized_staging(TableFolder(spark, data_dir), *columns)
    return features.enrich_per_statement(materialize(staged))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar, payday and period columns for each fact."""
    return features.calendar_features(TableFolder(spark, data_dir).facts)


def ledger_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each account's facts chronologically and compute the days since the previous one."""
    return features.ledger_order(TableFolder(spark, data_dir).facts)


def rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact with its account's rolling 7- and 30-day spend."""
    return features.rolling_spend(TableFolder(spark, data_dir).facts)


def monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fact's share of its account's monthly spend."""
    return features.monthly_share(TableFolder(spark, data_dir).facts)


def category_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date spend per category and each category's share of monthly spend."""
    return features.category_month_to_date(TableFolder(spark, data_dir).facts)


def balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance change and normalized balance after each fact."""
    return features.balance_features(TableFolder(spark, data_dir).facts)


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily spend over its full history, zero-filling days with no activity."""
    return daily.daily_series(TableFolder(spark, data_dir).facts)


def spending_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in rolling 7-day spend per account and day."""
    return daily.spending_velocity(TableFolder(spark, data_dir).facts)


def combined_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend, rolling sums and spending velocity across all accounts combined."""
    daily_spend = daily.daily_series(
        as_single_account(TableFolder(spark, data_dir).facts)
    )
    return daily.with_rolling_sums(daily_spend).drop("account_id", "prior_7d_spend")
