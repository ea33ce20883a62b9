"""Per-transaction features: calendar, ledger order, rolling spend, shares and balances.

Ledger order sorts by transaction date, then by row id. These features change whenever a
back-dated statement arrives, so they are derived on demand and never stored with the facts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, trunc, weekday

from ledgermill.functions import dates
from ledgermill.functions.money import (
    MONEY_TYPE,
    RATIO_TYPE,
    TOTAL_TYPE,
    bucket_label,
    bucket_number,
    expense_amount,
    percentage,
    rounded_ratio,
    total,
)
from ledgermill.operators.daily import aggregate_active_days, with_rolling_sums
from ledgermill.operators.ledger import filter_expenses, with_row_features
from ledgermill.operators.skew import SkewAwareGroups

_ACCOUNT_DAY_KEY = ("account_id", "transaction_date")
_ROLLING_COLUMNS = ("rolling_7d_spend", "rolling_30d_spend")


def calendar_features(facts: DataFrame) -> DataFrame:
    """Derive calendar, payday and period features from each transaction date."""
    period = dates.date_to_period("transaction_date")
    features = {
        **dates.calendar_columns("transaction_date"),
        **_day_feature_columns(),
        "period": period,
        "period_label": dates.period_label(period),
    }
    return facts.withColumns(features).select("transaction_id", *features)


def ledger_order(facts: DataFrame) -> DataFrame:
    """Return each transaction's per-account sequence number and days since the previous one."""
    windowed = SkewAwareGroups.measure(facts, "account_id").scan(
        facts,
        [col("transaction_date")],
        col("transaction_id"),
        sum_before={"earlier_facts": lit(1)},
        previous={"previous_date": col("transaction_date")},
    )
    seq = (col("earlier_facts") + 1).alias("seq")
    return windowed.select(
        "transaction_id", *_ACCOUNT_DAY_KEY, seq, _days_since_prev_tx()
    )


def with_seq_and_balance_change(facts: DataFrame) -> DataFrame:
    """Add each transaction's per-account sequence number (``seq``) and ``balance_change``."""
    windowed = SkewAwareGroups.measure(facts, "account_id").scan(
        facts,
        [col("transaction_date")],
        col("transaction_id"),
        sum_before={"seq": lit(1)},
        previous={"previous_balance": col("balance_pln")},
    )
    change = (col("balance_pln") - col("previous_balance")).cast(TOTAL_TYPE)
    features = {"seq": col("seq") + 1, "balance_change": change}
    return windowed.withColumns(features).drop("previous_balance")


def rolling_spend(facts: DataFrame) -> DataFrame:
    """Return the account's spend over the 7 and 30 days ending on each transaction's date."""
    daily = with_rolling_sums(aggregate_active_days(facts)).withColumnRenamed(
        "spend_date", "transaction_date"
    )
    groups = SkewAwareGroups.measure(facts, *_ACCOUNT_DAY_KEY)
    joined = groups.attach(facts, daily, _ACCOUNT_DAY_KEY, "transaction_id")
    return joined.select("transaction_id", *_ACCOUNT_DAY_KEY, *_ROLLING_COLUMNS)


def monthly_share(facts: DataFrame) -> DataFrame:
    """Return each transaction's share of its account's monthly spend, or 0 for non-expenses."""
    join_key = ("account_id", "period")
    facts = facts.withColumn("period", dates.date_to_period("transaction_date"))
    monthly_totals = facts.groupBy(*join_key).agg(
        total(expense_amount()).alias("month_spend")
    )
    joined = SkewAwareGroups.measure(facts, *join_key).attach(
        facts, monthly_totals, join_key, "transaction_id"
    )
    return joined.select(
        "transaction_id", "account_id", "month_spend", _monthly_spend_share()
    )


def category_month_to_date(facts: DataFrame) -> DataFrame:
    """For each expense, return its category's month-to-date spend and share of the full month."""
    join_key = ("account_id", "period")
    amount = col("abs_amount")
    expenses = filter_expenses(facts).withColumn(
        "period", dates.date_to_period("transaction_date")
    )
    monthly_totals = expenses.groupBy(*join_key).agg(F.sum(amount).alias("month_spend"))
    groups = SkewAwareGroups.measure(expenses, *join_key)
    windowed = groups.scan(
        expenses,
        [col("transaction_date")],
        col("transaction_id"),
        per=["category_code"],
        sum_before={"spent_before": amount},
        overall={"category_spend": (F.sum, amount)},
    )
    share = percentage(col("category_spend"), col("month_spend"))
    return groups.attach(windowed, monthly_totals, join_key, "transaction_id").select(
        "transaction_id",
        *_ACCOUNT_DAY_KEY,
        "category_code",
        (col("spent_before") + amount)
        .cast(TOTAL_TYPE)
        .alias("cumulative_monthly_spend"),
        share.alias("category_share_this_month"),
    )


def balance_features(facts: DataFrame) -> DataFrame:
    """Return each balance's change from the previous one and its min-max scaling per account."""
    windowed = _scan_balances(
        facts, SkewAwareGroups.measure(facts, "account_id"), "transaction_id"
    )
    return windowed.select(
        "transaction_id", "account_id", "balance_pln", *_balance_feature_columns()
    )


def enrich(categorized: DataFrame, id_col: str = "raw_id") -> DataFrame:
    """Add all calendar, amount, rolling, share, balance and gap features to categorized rows.

    Null amounts and balances are treated as 0. The input is read several times, so materialize it
    first if it is expensive to compute.
    """
    filled = categorized.withColumns(
        {
            name: coalesce(name, lit(0)).cast(MONEY_TYPE)
            for name in ("amount_pln", "balance_pln")
        }
    )
    month_window = Window.partitionBy("account_id", trunc("spend_date", "month"))
    daily = (
        with_rolling_sums(aggregate_active_days(filled))
        .withColumn("month_spend", F.sum("daily_spend").over(month_window))
        .withColumnRenamed("spend_date", "transaction_date")
    )
    account_groups = SkewAwareGroups.measure(filled, "account_id")
    joined = account_groups.attach(
        _scan_balances(filled, account_groups, id_col), daily, _ACCOUNT_DAY_KEY, id_col
    )
    return with_row_features(joined).select(
        *categorized.columns,
        "is_expense",
        *dates.calendar_columns("transaction_date"),
        *(column.alias(name) for name, column in _day_feature_columns().items()),
        "abs_amount",
        bucket_label(bucket_number(col("abs_amount"))).alias("amount_bucket"),
        *_ROLLING_COLUMNS,
        "spending_velocity",
        _monthly_spend_share(),
        *_balance_feature_columns(),
        _days_since_prev_tx(),
    )


def enrich_per_statement(categorized: DataFrame, id_col: str = "raw_id") -> DataFrame:
    """Like ``enrich``, but compute the features per ``load_id`` instead of per account."""
    key_overrides = {"_account": col("account_id"), "account_id": col("load_id")}
    enriched = enrich(categorized.withColumns(key_overrides), id_col)
    return enriched.withColumn("account_id", col("_account")).drop("_account")


def _day_feature_columns() -> dict[str, Column]:
    return {
        "day_name": dates.day_name(weekday("transaction_date")),
        "days_since_payday": dates.days_since_payday("transaction_date"),
    }


def _scan_balances(
    df: DataFrame, account_groups: SkewAwareGroups, id_col: str
) -> DataFrame:
    balance = col("balance_pln")
    return account_groups.scan(
        df,
        [col("transaction_date")],
        col(id_col),
        previous={
            "previous_date": col("transaction_date"),
            "previous_balance": balance,
        },
        overall={
            "lowest_balance": (F.min, balance),
            "highest_balance": (F.max, balance),
        },
    )


def _balance_feature_columns() -> list[Column]:
    balance = col("balance_pln")
    min_balance = col("lowest_balance")
    change = balance - col("previous_balance")
    normalized = rounded_ratio(
        balance - min_balance, col("highest_balance") - min_balance
    )
    return [
        change.cast(TOTAL_TYPE).alias("balance_change"),
        rounded_ratio(change * 100, col("previous_balance")).alias(
            "balance_pct_change"
        ),
        coalesce(normalized, lit(Decimal("0.5")))
        .cast(RATIO_TYPE)
        .alias("balance_normalized"),
    ]


def _days_since_prev_tx() -> Column:
    days = datediff("transaction_date", "previous_date")
    return coalesce(days, lit(0)).alias("days_since_prev_tx")


def _monthly_spend_share() -> Column:
    share = rounded_ratio(expense_amount(), col("month_spend"))
    return coalesce(share, lit(0)).cast(RATIO_TYPE).alias("monthly_category_share")
