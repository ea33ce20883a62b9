"""Daily spend series and their rolling sums.

Facts are aggregated per account and day before any window is applied. A window partition
therefore has at most one row per calendar day, regardless of the account's transaction volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    lead,
    lit,
    min_by,
    sequence,
    unix_date,
    when,
)

from ledgermill.functions.money import (
    expense_amount,
    from_cents,
    total_or_zero,
    to_cents,
    total,
)
from ledgermill.operators.ledger import to_preaggregate_schema, expense_count

WEEK_DAYS = 7
MONTH_DAYS = 30
DAY_KEY = ("account_id", "spend_date")


def aggregate_active_days(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``daily_spend`` and any ``extra_aggs`` for each account and day that has facts."""
    return facts.groupBy("account_id", col("transaction_date").alias("spend_date")).agg(
        total(expense_amount()).alias("daily_spend"), *extra_aggs
    )


def preaggregate_daily(facts: DataFrame) -> DataFrame:
    """Pre-aggregate facts per account and day, including ``expense_count`` and ``first_balance``.

    All daily reports can be computed from this smaller table. Input that is already a daily
    pre-aggregate is returned unchanged.
    """
    if is_daily_preaggregate(facts):
        return facts
    first_balance = min_by("balance_pln", "transaction_id").alias("first_balance")
    return aggregate_active_days(
        to_preaggregate_schema(facts),
        expense_count().alias("expense_count"),
        first_balance,
    )


def is_daily_preaggregate(df: DataFrame) -> bool:
    """Return whether ``df`` is the output of ``preaggregate_daily`` rather than raw facts."""
    return "daily_spend" in df.columns and "amount_pln" not in df.columns


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """Fill each account's date gaps with rows that have zero spend and null other values."""
    date_window = Window.partitionBy("account_id").orderBy("spend_date")
    fill_end_date = coalesce(
        date_sub(lead("spend_date").over(date_window), 1), "spend_date"
    )
    is_active = col("_day") == col("spend_date")
    value_cols = [name for name in daily.columns if name not in DAY_KEY]
    return (
        daily.withColumn("_until", fill_end_date)
        .withColumn(
            "_day", explode(sequence(unix_date("spend_date"), unix_date("_until")))
        )
        .withColumn("_day", date_from_unix_date("_day"))
        .select(
            "account_id",
            col("_day").alias("spend_date"),
            *(when(is_active, col(name)).alias(name) for name in value_cols),
        )
        .withColumn("daily_spend", total_or_zero("daily_spend"))
    )


def with_rolling_sums(daily: DataFrame) -> DataFrame:
    """Add rolling 7- and 30-calendar-day spend, the prior week's spend and spending velocity.

    Each sum is the difference of two running totals, so its cost is independent of the window
    length. The totals are computed in cents, which Spark sums much faster than wide decimals.
    """
    day_window = Window.partitionBy("account_id").orderBy("_day_number")

    def cumulative_spend(days_ago: int) -> Column:
        frame = day_window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return coalesce(F.sum("_cents").over(frame), lit(0))

    current_week = cumulative_spend(0) - cumulative_spend(WEEK_DAYS)
    prior_week = cumulative_spend(WEEK_DAYS) - cumulative_spend(2 * WEEK_DAYS)
    rolling_sums = {
        "rolling_7d_spend": current_week,
        "rolling_30d_spend": cumulative_spend(0) - cumulative_spend(MONTH_DAYS),
        "prior_7d_spend": prior_week,
        "spending_velocity": current_week - prior_week,
    }
    return (
        daily.withColumn("_day_number", unix_date("spend_date"))
        .withColumn("_cents", to_cents(col("daily_spend")))
        .withColumns({name: from_cents(cents) for name, cents in rolling_sums.items()})
        .drop("_day_number", "_cents")
    )


def daily_series(facts: DataFrame) -> DataFrame:
    """Return the spend for every day from each account's first transaction to its last."""
    return fill_missing_days(aggregate_active_days(facts))


def spending_velocity(facts: DataFrame) -> DataFrame:
    """Compare each day's trailing 7-day spend with that of the preceding 7 days."""
    return with_rolling_sums(daily_series(facts)).select(
        *DAY_KEY, "rolling_7d_spend", "prior_7d_spend", "spending_velocity"
    )


def spending_trend(facts: DataFrame) -> DataFrame:
    """Return the rolling 30-day spend and first balance per account and day.

    The rolling spend is only populated from an account's first expense to its last.
    """
    account_window = Window.partitionBy("account_id")
    expense_date = when(col("daily_spend") > 0, col("spend_date"))
    in_range = col("spend_date").between(
        F.min(expense_date).over(account_window),
        F.max(expense_date).over(account_window),
    )
    return (
        with_rolling_sums(fill_missing_days(preaggregate_daily(facts)))
        .withColumn("rolling_30d_spend", when(in_range, col("rolling_30d_spend")))
        .select(*DAY_KEY, "rolling_30d_spend", "first_balance")
        .dropna(how="all", subset=["rolling_30d_spend", "first_balance"])
    )
