"""Queries that train, evaluate and apply the spend models. Each trains its models from scratch."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ledgermill.models import attribution, evaluation, forecasting, trend
from ledgermill.models.boosted import SpendModel
from ledgermill.models.training_data import LABEL, TrainingData, build_lag_features
from ledgermill.operators.aggregates import (
    CATEGORY_MONTH_KEY,
    aggregate_monthly_spending,
)
from ledgermill.operators.forecasts import RETRAIN_THRESHOLD, TREND
from ledgermill.operators.relational import join_null_safe
from ledgermill.plans.mart import load_mart
from ledgermill.plans.prediction import predict
from ledgermill.plans.training import (
    TrainingRun,
    is_unseen,
    retrain,
    save_spend_model,
    save_trend_models,
    train_models,
)
from ledgermill.queries.jobs import create_store_from_tables
from ledgermill.runtime import materialize
from ledgermill.schemas import DIM_CATEGORIES, FACTS, LOADS, MODEL_REGISTRY, STAGED
from ledgermill.sources.store import Store
from ledgermill.sources.tables import TableFolder

_PREDICTION_COLUMNS = (*CATEGORY_MONTH_KEY, LABEL, "predicted_spend")


def monthly_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per account and category with the lag features used for forecasting."""
    return build_lag_features(_load_monthly_spending(spark, data_dir))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the seven features used to train the boosted model."""
    return TrainingData.from_monthly(_load_monthly_spending(spark, data_dir)).matrix


def boosted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the boosted model, then return its prediction for every training row."""
    training_data = TrainingData.from_monthly(_load_monthly_spending(spark, data_dir))
    with Store.scratch(spark).transaction() as tx:
        model = save_spend_model(tx, TrainingRun(), training_data)
    return evaluation.scored_rows(training_data.matrix, model).select(
        *_PREDICTION_COLUMNS
    )


def time_series_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the boosted model on time-ordered folds to avoid look-ahead leakage."""
    return evaluation.cross_validate(
        TrainingData.from_monthly(_load_monthly_spending(spark, data_dir))
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's regression metrics on its training set."""
    return evaluation.fit_metrics(
        evaluation.scored_rows(
            *_fit_spend_model(_load_monthly_spending(spark, data_dir))
        )
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boosted model's features by importance."""
    return evaluation.feature_importance(
        *_fit_spend_model(_load_monthly_spending(spark, data_dir))
    )


def feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each in-sample prediction into a base value and per-feature Shapley values."""
    attributions = attribution.attribute(
        *_fit_spend_model(_load_monthly_spending(spark, data_dir))
    )
    return attributions.select(
        *_PREDICTION_COLUMNS, "base_value", *attribution.CONTRIBUTIONS
    )


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's average impact on predictions and identify the most influential."""
    attributions = attribution.attribute(
        *_fit_spend_model(_load_monthly_spending(spark, data_dir))
    )
    return attribution.summarize_attributions(attributions)


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear spend trend per account and category, with its slope and residual spread."""
    return trend.straight_trends(
        build_lag_features(_load_monthly_spending(spark, data_dir))
    )


def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model per series, then decompose its history into trend and seasonality."""
    with Store.scratch(spark).transaction() as tx:
        models = save_trend_models(
            tx,
            TrainingRun(),
            build_lag_features(_load_monthly_spending(spark, data_dir)),
        )
    return trend.decompose_history(models)


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months ahead with each series' trend model, including 80% intervals."""
    monthly_spending = materialize(_load_monthly_spending(spark, data_dir))
    models = trend.fit_seasonal_trends(build_lag_features(monthly_spending))
    origins = forecasting.forecast_origins(monthly_spending)
    return trend.forecast_trends(models, origins, forecasting.HORIZON_MONTHS)


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months with the boosted model, using each prediction as input to the next."""
    training_data = TrainingData.from_monthly(_load_monthly_spending(spark, data_dir))
    model = SpendModel.fit(training_data.matrix, training_data.categories)
    return forecasting.recursive_forecast(training_data.monthly, model)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last three months and return their forecasts alongside the actual spend."""
    return forecasting.backtest(_load_monthly_spending(spark, data_dir))


def retrain_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, evaluate and save all models, then return one registry row per model."""
    store = create_store_from_tables(TableFolder(spark, data_dir), FACTS)
    retrain(store)
    return store.read(MODEL_REGISTRY).drop("trained_at", "run_folder")


def retrain_during_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain during a concurrent mart load and count each account's facts unseen in training."""
    tables = TableFolder(spark, data_dir)
    store = create_store_from_tables(tables, LOADS, STAGED, FACTS, DIM_CATEGORIES)
    # The pool exits first, so the load has succeeded or failed before the models are registered.
    with store.transaction() as registry_tx, ThreadPoolExecutor(1) as pool:
        training_snapshot = store.snapshot()
        load_future = pool.submit(
            inheritable_thread_target(spark)(load_mart), store, tables.rule_book()
        )
        train_models(training_snapshot, registry_tx)
    load_future.result()

    snapshot = store.snapshot()
    transaction_counts = (
        snapshot.read(FACTS)
        .groupBy("account_id")
        .agg(
            count("*").alias("total_transactions"),
            count_if(is_unseen(snapshot)).alias("unseen"),
        )
    )
    trend_models = snapshot.read(MODEL_REGISTRY).filter(col("model_kind") == TREND)
    trend_stats = trend_models.groupBy("account_id").agg(
        count("*").alias("trend_models"),
        F.sum("n_samples").alias("trend_samples"),
        F.max("last_month").alias("last_trained_month"),
    )
    return (
        join_null_safe(transaction_counts, trend_stats, ["account_id"], "left")
        .fillna(0, ["trend_models", "trend_samples"])
        .withColumn("unseen_transactions", col("unseen"))
        .withColumn("retrain_due", (col("unseen") >= RETRAIN_THRESHOLD).cast("int"))
        .drop("unseen")
    )


def predict_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save new models, then load them, forecast three months with bounds and upsert the result."""
    store = create_store_from_tables(TableFolder(spark, data_dir), FACTS)
    retrain(store)
    return predict(store)


def _load_monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_monthly_spending(TableFolder(spark, data_dir).facts)


def _fit_spend_model(
    monthly_spending: DataFrame,
) -> tuple[DataFrame, SpendModel | None]:
    training_data = TrainingData.from_monthly(monthly_spending)
    return training_data.matrix, SpendModel.fit(
        training_data.matrix, training_data.categories
    )
