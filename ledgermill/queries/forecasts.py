"""Queries over the forecasts and models produced by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermill.functions.money import MONEY_TYPE
from ledgermill.operators import forecasts
from ledgermill.operators.aggregates import aggregate_monthly_spending
from ledgermill.plans.prediction import import_forecast_log
from ledgermill.schemas import FORECASTS, MODEL_OUTPUTS, MODEL_VERSIONS
from ledgermill.sources.store import Store
from ledgermill.sources.tables import TableFolder


def forecast_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each run's boosted-model point forecasts with its trend-model prediction intervals."""
    return forecasts.blend_forecasts(TableFolder(spark, data_dir).read(MODEL_OUTPUTS))


def forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the forecast log into a store and return the stored forecasts joined with actuals."""
    tables = TableFolder(spark, data_dir)
    store = Store.scratch(spark)
    import_forecast_log(store, tables.forecasts)
    money_casts = {
        name: col(name).cast(MONEY_TYPE) for name in forecasts.FORECAST_VALUE_COLUMNS
    }
    stored_forecasts = store.read(FORECASTS).withColumns(money_casts)
    return forecasts.join_actuals_with_forecasts(
        aggregate_monthly_spending(tables.facts), stored_forecasts
    )


def next_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest one-month-ahead forecast, in total and by category."""
    return forecasts.next_month_summary(TableFolder(spark, data_dir).forecasts)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's monthly expenses with its forecast total, including future months."""
    tables = TableFolder(spark, data_dir)
    latest_forecasts = forecasts.get_latest_forecasts(tables.forecasts)
    return forecasts.actual_vs_predicted(tables.facts, latest_forecasts)


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors for the latest forecasts whose actual spend is known."""
    tables = TableFolder(spark, data_dir)
    latest_forecasts = forecasts.get_latest_forecasts(tables.forecasts)
    return forecasts.compute_forecast_errors(
        aggregate_monthly_spending(tables.facts), latest_forecasts
    )


def latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model per account, kind and category, with its rollback version."""
    return forecasts.get_latest_models(
        TableFolder(spark, data_dir).read(MODEL_VERSIONS)
    )


def retrain_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts with enough new facts since their last training run to need retraining."""
    tables = TableFolder(spark, data_dir)
    return forecasts.check_retrain_threshold(tables.facts, tables.read(MODEL_VERSIONS))
