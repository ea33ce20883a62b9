"""Tests that trend models recover known trends and seasonality from synthetic series."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgermill.queries.models import seasonal_trend_fit, trend_fit, trend_forecast
from ledgermill.schemas import FACT_TRANSACTIONS
from tests.builders import make_fact_row, write_table

NOISY_SERIES_COUNT = 150


def seasonal_component(month: int) -> float:
    return 50 * math.sin(2 * math.pi * month / 12)


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory) -> str:
    rng = Random(4)
    series_by_account = {
        None: dict.fromkeys(range(20), 49.99),
        "line with gaps": {month: 100 + 5 * month for month in (0, 1, 2, 7, 11)},
        "bend": {month: 100 + 30 * max(month - 5, 0) for month in range(12)},
        "season": {
            month: 300 + 2 * month + seasonal_component(month) for month in range(36)
        },
        "falling": {month: 100 - 24 * month for month in range(5)},
        "too short": dict.fromkeys(range(3), 10),
        **{
            f"noisy {i}": {month: rng.gauss(500, 40) for month in range(30)}
            for i in range(NOISY_SERIES_COUNT)
        },
        # Models exclude each series' first month, so these are fitted on three to five months.
        **{
            f"short {i}": {month: rng.gauss(500, 40) for month in range(4 + i % 3)}
            for i in range(NOISY_SERIES_COUNT)
        },
    }
    rows = [
        make_fact_row(
            0,
            date(2024 + month // 12, month % 12 + 1, 9),
            f"-{spend:.2f}",
            account_id=account,
        )
        for account, monthly_spend in series_by_account.items()
        for month, spend in monthly_spend.items()
    ]
    rows.append(make_fact_row(0, "2026-06-30", -1, "DINING", account_id=None))
    data_dir = tmp_path_factory.mktemp("shapes")
    write_table(data_dir / "fact_transactions.parquet", FACT_TRANSACTIONS, rows)
    return str(data_dir)


def by_account(df) -> dict[str | None, list]:
    grouped = defaultdict(list)
    for row in df.orderBy("year", "month").collect():
        grouped[row.account_id].append(row)
    return dict(grouped)


@pytest.fixture(scope="module")
def fits(spark, shapes_dir):
    return by_account(seasonal_trend_fit(spark, shapes_dir))


@pytest.fixture(scope="module")
def forecasts(spark, shapes_dir):
    return by_account(trend_forecast(spark, shapes_dir))


@pytest.mark.parametrize(
    ("account", "expected"),
    [
        (None, [49.99] * 3),
        ("line with gaps", [160, 165, 170]),
        ("bend", [310, 340, 370]),
        (
            "season",
            [300 + 2 * month + seasonal_component(month) for month in (36, 37, 38)],
        ),
        ("falling", [0, 0, 0]),
    ],
)
def test_forecast_extrapolates_known_pattern(forecasts, account, expected):
    predictions = [float(row.predicted_spend) for row in forecasts[account]]
    assert predictions == pytest.approx(expected, rel=0.01)


def test_series_with_insufficient_history_is_skipped(fits, forecasts):
    assert "too short" not in fits.keys() | forecasts.keys()


def test_forecasts_start_after_the_accounts_last_expense_in_any_category(forecasts):
    assert [(row.year, row.month) for row in forecasts[None]] == [
        (2026, 7),
        (2026, 8),
        (2026, 9),
    ]


def test_seasonality_is_separated_from_trend_given_a_year_of_history(fits):
    seasonal_values = [row.seasonal_value for row in fits["season"]]
    assert seasonal_values == pytest.approx(
        [seasonal_component(month) for month in range(1, 36)], abs=0.5
    )
    assert {(row.has_seasonality, row.seasonal_value) for row in fits["bend"]} == {
        (0, 0)
    }


@pytest.mark.parametrize("kind", ["noisy", "short"])
def test_prediction_interval_coverage_is_about_80_percent(forecasts, kind):
    rng = Random(5)
    rows = [row for i in range(NOISY_SERIES_COUNT) for row in forecasts[f"{kind} {i}"]]
    assert all(
        row.prediction_lower <= row.predicted_spend <= row.prediction_upper
        for row in rows
    )
    intervals = [(row.prediction_lower, row.prediction_upper) for row in rows]
    covered_count = sum(
        lower <= rng.gauss(500, 40) <= upper for lower, upper in intervals
    )
    assert 0.72 < covered_count / len(rows) < 0.88


def test_models_fit_sample_data_at_least_as_well_as_linear_baseline(
    spark, larger_sample_dir
):
    model_groups = seasonal_trend_fit(spark, larger_sample_dir).groupBy(
        "has_seasonality"
    )
    model_sse = dict(
        model_groups.agg(
            F.sum((col("total_spend") - col("fitted_spend")) ** 2)
        ).collect()
    )
    linear_groups = trend_fit(spark, larger_sample_dir).groupBy(
        (col("n_samples") >= 12).cast("int")
    )
    sse_expr = F.sum(col("residual_std") ** 2 * (col("n_samples") - 2))
    linear_sse = dict(linear_groups.agg(sse_expr).collect())
    assert model_sse[1] < 0.9 * linear_sse[1]
    assert model_sse[0] < 1.01 * linear_sse[0]
