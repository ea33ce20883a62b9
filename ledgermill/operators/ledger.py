"""Base views of the fact table, shared by reports and features."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, unix_date, when

from ledgermill.functions.dates import calendar_columns, date_to_period
from ledgermill.functions.money import is_expense


def filter_expenses(facts: DataFrame) -> DataFrame:
    """Filter the facts to expenses and add ``abs_amount``."""
    return facts.filter(is_expense()).withColumn("abs_amount", F.abs("amount_pln"))


def preaggregate_monthly(facts: DataFrame) -> DataFrame:
    """Pre-aggregate facts per account, category, month and amount sign.

    Each row keeps the fact columns that reports use, with the date and balance of the group's last
    fact, so reports that need no merchant or daily detail can all use this smaller table. Input
    that is already pre-aggregated is returned unchanged.
    """
    if "fact_count" in facts.columns:
        return facts
    amount = col("amount_pln")
    date = col("transaction_date")
    # Pack date and id into one number to keep a hash aggregation; a struct would force a sort.
    sort_key = unix_date(date) * lit(Decimal(2**64)) + col("transaction_id")
    period = date_to_period(date).alias("period")
    is_debit = (amount < 0).alias("is_debit")
    return facts.groupBy("account_id", "category_code", period, is_debit).agg(
        F.sum(amount).alias("amount_pln"),
        count("*").alias("fact_count"),
        F.max(F.abs(amount)).alias("largest_amount"),
        F.min(date).alias("first_date"),
        F.max(date).alias("transaction_date"),
        F.max(sort_key).alias("position"),
        max_by("balance_pln", sort_key).alias("balance_pln"),
    )


def to_preaggregate_schema(facts: DataFrame) -> DataFrame:
    """Add a ``fact_count`` of 1 to raw facts. Pre-aggregated input is returned unchanged."""
    return (
        facts
        if "fact_count" in facts.columns
        else facts.withColumn("fact_count", lit(1))
    )


def expense_count() -> Column:
    """Return an aggregate that counts expenses in pre-aggregated rows; null if there are none."""
    return F.sum(when(is_expense(), col("fact_count")))


def as_single_account(facts: DataFrame) -> DataFrame:
    """Set ``account_id`` to null so that operators treat all facts as a single account."""
    return facts.withColumn("account_id", lit(None).cast("string"))


def with_row_features(facts: DataFrame) -> DataFrame:
    """Add the features that depend only on the row itself and are therefore safe to store."""
    return facts.withColumns(
        {
            "is_expense": is_expense().cast("int"),
            **calendar_columns("transaction_date"),
            "abs_amount": F.abs("amount_pln"),
        }
    )


def collect_periods(df: DataFrame, date: str = "transaction_date") -> set[int]:
    """Collect the distinct periods in ``df``. The result is small, with one value per month."""
    return {
        period for (period,) in df.select(date_to_period(date)).distinct().collect()
    }
