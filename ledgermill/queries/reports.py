"""Per-account reporting queries on the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import aggregates, cashflow, daily, distributions, rankings
from ledgermill.operators.ledger import as_single_account
from ledgermill.sources.tables import TableFolder


def mart_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact count, date range and monthly aggregate row count per account (read-only)."""
    return aggregates.mart_health(TableFolder(spark, data_dir).facts)


def monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts into spend and month-over-month change per account, month and category."""
    monthly_df = aggregates.aggregate_monthly_spending(
        TableFolder(spark, data_dir).facts
    )
    return aggregates.with_month_over_month(monthly_df)


def daily_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts into cash flow and closing balance per account and day."""
    daily_df = aggregates.aggregate_daily_cashflow(TableFolder(spark, data_dir).facts)
    return daily_df.drop("closing_transaction_id")


def monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income, expenses and net savings per account and month."""
    return cashflow.monthly_cashflow(TableFolder(spark, data_dir).facts)


def savings_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of income saved per account and month, compared with a 20% target."""
    return cashflow.savings_rate(TableFolder(spark, data_dir).facts)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time KPIs per account."""
    return cashflow.key_figures(TableFolder(spark, data_dir).facts)


def bi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expenses, income and savings rate at the four dashboard drill-down grains."""
    return cashflow.dashboard_measures(TableFolder(spark, data_dir).facts)


def total_mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's total monthly spend with the previous calendar month."""
    return cashflow.total_month_over_month(TableFolder(spark, data_dir).facts)


def income_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's income by category and transaction type."""
    return cashflow.income_sources(TableFolder(spark, data_dir).facts)


def spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 30-day spend and the balance per account and day."""
    return daily.spending_trend(TableFolder(spark, data_dir).facts)


def balance_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance after each transaction, flagging income and large expenses."""
    return distributions.balance_timeline(TableFolder(spark, data_dir).facts)


def calendar_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's spend by year, week and weekday."""
    return distributions.calendar_heatmap(TableFolder(spark, data_dir).facts)


def calendar_heatmap_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each account's yearly spend to one row per weekday and one column per week."""
    return distributions.calendar_heatmap_wide(TableFolder(spark, data_dir).facts)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's expenses by day of the week."""
    return distributions.weekday_profile(TableFolder(spark, data_dir).facts)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's expenses into five buckets by amount."""
    return distributions.amount_histogram(TableFolder(spark, data_dir).facts)


def equal_width_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's expenses into 20 equal-width bins up to its maximum expense."""
    return distributions.equal_width_histogram(TableFolder(spark, data_dir).facts)


def large_expense_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 90th percentile of expense amounts per account."""
    return distributions.large_expense_threshold(TableFolder(spark, data_dir).facts)


def large_expense_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's 90th percentile expense with a sketch (rank error at most 0.1%)."""
    return distributions.estimate_large_expense_threshold(
        TableFolder(spark, data_dir).facts
    )


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of expense amounts per category and year."""
    return distributions.estimate_amount_quantiles(TableFolder(spark, data_dir).facts)


def mart_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of accounts, loads and merchants per month and overall."""
    return distributions.estimate_distinct_counts(TableFolder(spark, data_dir).facts)


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's categories by all-time spend, including their labels and colours."""
    tables = TableFolder(spark, data_dir)
    return rankings.category_totals(tables.facts, tables.categories)


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top 10 categories and the remainder, with their shares of spend."""
    return rankings.category_breakdown(TableFolder(spark, data_dir).facts)


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend for each account's top 8 categories."""
    return rankings.category_trend(TableFolder(spark, data_dir).facts)


def category_trend_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account and month, with the account's top 8 categories as columns."""
    return rankings.category_trend_wide(TableFolder(spark, data_dir).facts)


def category_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics and the top 10 merchants per account and category."""
    return rankings.category_drilldown(TableFolder(spark, data_dir).facts)


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top 15 merchants, without normalizing merchant names."""
    return rankings.top_merchants(TableFolder(spark, data_dir).facts)


def merchant_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top 50 merchants with visit counts, grouped case-insensitively."""
    return rankings.merchant_leaderboard(TableFolder(spark, data_dir).facts)


def combined_merchant_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 merchants across all accounts."""
    facts = as_single_account(TableFolder(spark, data_dir).facts)
    return rankings.merchant_leaderboard(facts).drop("account_id")
