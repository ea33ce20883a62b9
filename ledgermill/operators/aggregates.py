"""The mart's two aggregate tables: spend per month and category, and cash flow per day.

Every stored measure is mergeable, so the tables can be updated incrementally from new facts
without rescanning the facts that were already aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, lag, lit, max_by, when

from ledgermill.functions.dates import date_to_period, row_period, year_and_month
from ledgermill.functions.money import (
    MONEY_TYPE,
    TOTAL_TYPE,
    expense_amount,
    income_amount,
    is_expense,
    rounded_ratio,
    total,
)
from ledgermill.operators.daily import DAY_KEY
from ledgermill.operators.ledger import filter_expenses

MONTH_KEY = ("account_id", "year", "month")
CATEGORY_MONTH_KEY = (*MONTH_KEY, "category_code")


def aggregate_monthly_spending(
    facts: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Aggregate expenses per account, month and category, merging in any ``existing`` rows."""
    new_rows = filter_expenses(facts).select(
        "account_id",
        *year_and_month("transaction_date"),
        "category_code",
        col("abs_amount").alias("total_spend"),
        lit(1).alias("transaction_count"),
        col("abs_amount").alias("max_transaction"),
        col("abs_amount").alias("min_transaction"),
    )
    spend = total("total_spend")
    count = F.sum("transaction_count")
    return (
        _union_with_existing(new_rows, existing)
        .groupBy(*CATEGORY_MONTH_KEY)
        .agg(
            spend.alias("total_spend"),
            count.alias("transaction_count"),
            avg_transaction_amount(spend, count).alias("avg_transaction"),
            F.max("max_transaction").alias("max_transaction"),
            F.min("min_transaction").alias("min_transaction"),
        )
    )


def avg_transaction_amount(spend: Column, count: Column) -> Column:
    """Return the average expense amount, rounded to two decimal places."""
    return rounded_ratio(spend, count, 2, MONEY_TYPE)


def month_over_month_columns(previous_spend: Column) -> dict[str, Column]:
    """Return the absolute and percentage change in ``total_spend`` from the previous month."""
    change = (col("total_spend") - previous_spend).cast(TOTAL_TYPE)
    return {
        "mom_change_abs": change,
        "mom_change_pct": rounded_ratio(change * 100, previous_spend),
    }


def daily_calendar_columns() -> list[Column]:
    """Return the daily table's calendar columns for ``spend_date``. Sunday is weekday 0."""
    return [
        *year_and_month("spend_date"),
        (dayofweek("spend_date") - 1).alias("day_of_week"),
    ]


def with_month_over_month(monthly: DataFrame) -> DataFrame:
    """Add the change from the previous calendar month, or null if that month has no row."""
    window = Window.partitionBy("account_id", "category_code").orderBy("year", "month")
    is_consecutive = lag(row_period()).over(window) == row_period() - 1
    return (
        monthly.withColumn(
            "_previous", when(is_consecutive, lag("total_spend").over(window))
        )
        .withColumns(month_over_month_columns(col("_previous")))
        .drop("_previous")
    )


def aggregate_daily_cashflow(
    facts: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Aggregate daily cash flow and closing balance per account, merging in ``existing`` rows."""
    new_rows = facts.select(
        "account_id",
        col("transaction_date").alias("spend_date"),
        expense_amount().alias("total_expenses"),
        income_amount().alias("total_income"),
        col("amount_pln").alias("net_flow"),
        lit(1).alias("transaction_count"),
        col("balance_pln").alias("closing_balance"),
        col("transaction_id").alias("closing_transaction_id"),
    )
    return (
        _union_with_existing(new_rows, existing)
        .groupBy(*DAY_KEY)
        .agg(
            *daily_calendar_columns(),
            *(
                total(name).alias(name)
                for name in ("total_expenses", "total_income", "net_flow")
            ),
            F.sum("transaction_count").alias("transaction_count"),
            max_by("closing_balance", "closing_transaction_id").alias(
                "closing_balance"
            ),
            F.max("closing_transaction_id").alias("closing_transaction_id"),
        )
    )


def get_affected_months(facts: DataFrame) -> DataFrame:
    """Return each account and month present in ``facts``, with its row count."""
    grouped = facts.groupBy("account_id", *year_and_month("transaction_date"))
    return grouped.agg(F.count("*").alias("facts_received"))


def mart_health(facts: DataFrame) -> DataFrame:
    """Return each account's fact count, date range and expected monthly aggregate row count."""
    category_months = facts.groupBy(
        "account_id",
        when(is_expense(), date_to_period("transaction_date")).alias("period"),
        when(is_expense(), col("category_code")).alias("expense_category"),
    ).agg(
        F.count("*").alias("facts"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    return category_months.groupBy("account_id").agg(
        F.sum("facts").alias("total_transactions"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("period").alias("monthly_aggregate_rows"),
    )


def _union_with_existing(df: DataFrame, existing: DataFrame | None) -> DataFrame:
    return df if existing is None else df.unionByName(existing.select(*df.columns))
