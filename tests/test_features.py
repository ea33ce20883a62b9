"""Tests for features and aggregates on small ledgers with hand-computed expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from ledgermill.models.training_data import TrainingData, build_lag_features
from ledgermill.operators.aggregates import (
    aggregate_daily_cashflow,
    aggregate_monthly_spending,
    with_month_over_month,
)
from ledgermill.operators.features import enrich, enrich_per_statement
from ledgermill.operators.ledger import as_single_account
from ledgermill.operators.rankings import merchant_leaderboard
from tests.builders import ACCOUNT, make_fact_row, make_facts_df, values

# Day of month, amount, balance and category. The third balance intentionally does not reconcile.
MONTHLY_TRANSACTIONS = (
    (1, "-50.00", "1229.20", "GROCERIES"),
    (5, "-30.00", "1199.20", "BEAUTY"),
    (10, "6041.66", "7241.00", "INCOME"),
    (15, "-100.00", "7141.00", "GROCERIES"),
    (20, "-7.00", "7134.00", "DINING"),
    (26, "-6.00", "7128.00", "TRANSPORT"),
)


def make_ledger_df(spark, *months: int):
    rows = (
        make_fact_row(
            month * 100 + day,
            date(2026, month, day),
            amount,
            code,
            balance_pln=Decimal(balance),
        )
        for month in months
        for day, amount, balance, code in MONTHLY_TRANSACTIONS
    )
    return make_facts_df(spark, rows)


def test_enrich_computes_expected_features(spark):
    expected = {
        "is_expense": [1, 1, 0, 1, 1, 1],
        "day_of_week": [2, 6, 4, 2, 0, 6],
        "week_of_year": [14, 14, 15, 16, 17, 17],
        "days_since_payday": [29, 2, 7, 12, 17, 23],
        "rolling_7d_spend": [50, 80, 30, 100, 107, 13],
        "rolling_30d_spend": [50, 80, 80, 180, 187, 193],
        "spending_velocity": [50, 80, -20, 70, 107, -87],
        "monthly_category_share": [0.2591, 0.1554, 0, 0.5181, 0.0363, 0.0311],
        "balance_change": [None, -30, 6041.8, -100, -7, -6],
        "balance_pct_change": [None, -2.4406, 503.8192, -1.381, -0.098, -0.0841],
        "balance_normalized": [0.005, 0, 1, 0.9834, 0.9823, 0.9813],
        "days_since_prev_tx": [0, 4, 5, 5, 5, 6],
    }
    rows = enrich(make_ledger_df(spark, 4)).orderBy("raw_id").collect()
    actual = {
        name: [row[name] and float(row[name]) for row in rows] for name in expected
    }
    assert actual == expected
    buckets = [row.amount_bucket.split()[0] for row in rows]
    assert buckets == ["small", "small", "major", "medium", "micro", "micro"]


def test_enrich_per_statement_partitions_windows_by_load(spark):
    rows = [make_fact_row(n, f"2026-04-0{n}", -n, load_id=n // 2) for n in (1, 2, 3)]
    enriched_df = enrich_per_statement(make_facts_df(spark, rows))
    assert values(enriched_df, "rolling_7d_spend", "account_id") == [
        (n, ACCOUNT) for n in (1, 2, 5)
    ]


def test_lag_features_require_one_prior_month_and_training_requires_three(spark):
    training_data = TrainingData.from_monthly(
        aggregate_monthly_spending(make_ledger_df(spark, 1, 2, 3, 4))
    )
    totals = {"BEAUTY": 30, "DINING": 7, "GROCERIES": 150, "TRANSPORT": 6}
    assert values(
        training_data.features, "month", "category_code", "lag_1m_spend", "lag_1m_total"
    ) == [
        (month, code, total, 193)
        for month in (2, 3, 4)
        for code, total in totals.items()
    ]
    assert values(training_data.matrix, "month", "category_encoded") == [
        (4, 0),
        (4, 1),
        (4, 2),
        (4, 3),
    ]


def test_missing_month_nulls_mom_change_but_is_skipped_by_lags(spark):
    facts_df = make_facts_df(
        spark,
        [make_fact_row(1, "2026-01-05", -10), make_fact_row(2, "2026-03-05", -30)],
    )
    monthly_df = aggregate_monthly_spending(facts_df)
    assert values(with_month_over_month(monthly_df), "mom_change_abs") == [None, None]
    assert values(build_lag_features(monthly_df), "month", "lag_1m_spend") == [(3, 10)]


def test_daily_cashflow_uses_sunday_based_weekdays_and_latest_balance(spark):
    rows = [
        make_fact_row(n, "2026-04-05", -1, balance_pln=Decimal(10 * n))
        for n in (2, 3, 1)
    ]
    daily_df = aggregate_daily_cashflow(make_facts_df(spark, rows))
    assert values(daily_df, "day_of_week", "closing_balance") == [(0, 30)]


def test_as_single_account_aggregates_across_accounts(spark):
    rows = [make_fact_row(n, "2026-04-01", -n, account_id=str(n)) for n in (1, 2)]
    assert values(
        aggregate_monthly_spending(as_single_account(make_facts_df(spark, rows))),
        "total_spend",
    ) == [3]


def test_leaderboard_ignores_case_and_optionally_accents(spark):
    names = ("Żuk", "żUK", "Zuk", "", None)
    rows = [
        make_fact_row(n, "2026-04-01", -1, merchant_name=name)
        for n, name in enumerate(names)
    ]
    facts_df = make_facts_df(spark, rows)
    columns = ("spend_rank", "merchant_name", "visits")
    assert values(merchant_leaderboard(facts_df), *columns) == [
        (1, "ŻUK", 2),
        (2, "ZUK", 1),
    ]
    assert values(merchant_leaderboard(facts_df, ignore_accents=True), *columns) == [
        (1, "ZUK", 3)
    ]
