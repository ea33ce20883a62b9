"""Blending, summarizing and evaluating forecasts, and querying the model registry."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from ledgermill.functions.dates import (
    period_label,
    date_to_period,
    row_period,
    year_and_month,
)
from ledgermill.functions.money import TOTAL_TYPE, total_or_zero, rounded_ratio, total
from ledgermill.operators.aggregates import CATEGORY_MONTH_KEY, MONTH_KEY
from ledgermill.operators.cashflow import monthly_cashflow
from ledgermill.operators.relational import join_null_safe, top_k_per_group
from ledgermill.operators.skew import SkewAwareGroups

BOOSTED, TREND = "boosted", "trend"
FORECAST_VALUE_COLUMNS = ("predicted_spend", "prediction_lower", "prediction_upper")
MODEL_KEY = ("account_id", "model_kind", "category_code")

# Multipliers that derive bounds for a point forecast with no prediction interval.
FALLBACK_BOUND_FACTORS = {
    "prediction_lower": Decimal("0.8"),
    "prediction_upper": Decimal("1.2"),
}

RETRAIN_THRESHOLD = 30


def get_latest_forecasts(
    published: DataFrame, existing: DataFrame | None = None, *extra_cols: str
) -> DataFrame:
    """Return the latest forecast per account, month and category.

    Pass a previous result as ``existing`` to update it incrementally from the ``published`` log.
    """
    struct_fields = (
        "predicted_at",
        "forecast_id",
        *FORECAST_VALUE_COLUMNS,
        *extra_cols,
    )
    candidates = published.filter(F.col("predicted_spend").isNotNull()).select(
        "account_id", *year_and_month("target_month"), "category_code", *struct_fields
    )
    if existing is not None:
        candidates = candidates.unionByName(existing)
    latest = candidates.groupBy(*CATEGORY_MONTH_KEY).agg(
        F.max(struct(*struct_fields)).alias("newest")
    )
    return latest.select(*CATEGORY_MONTH_KEY, "newest.*")


def with_bounds_or_fallback(forecasts: DataFrame) -> DataFrame:
    """Keep the trend interval if both bounds are set, else use the fallback bounds.

    The ``bounds_source`` column records which was used.
    """
    has_interval = (
        F.col("prediction_lower").isNotNull() & F.col("prediction_upper").isNotNull()
    )

    def resolve_bound(name: str) -> Column:
        fallback = (F.col("predicted_spend") * FALLBACK_BOUND_FACTORS[name]).cast(
            TOTAL_TYPE
        )
        return when(has_interval, F.col(name)).otherwise(fallback)

    source = when(has_interval, "trend").otherwise("fallback")
    return forecasts.withColumns(
        {
            **{n: resolve_bound(n) for n in FALLBACK_BOUND_FACTORS},
            "bounds_source": source,
        }
    )


def blend_forecasts(model_outputs: DataFrame) -> DataFrame:
    """Combine each run's boosted point forecasts with its trend prediction intervals.

    A run with no boosted output falls back to its trend forecasts.
    """
    group_key = ("account_id", "predicted_at", "year", "month", "category_code")

    def latest_output(model_kind: str) -> Column:
        values = struct("output_id", *FORECAST_VALUE_COLUMNS)
        return F.max(when(F.col("model_kind") == model_kind, values)).alias(model_kind)

    run_window = Window.partitionBy("account_id", "predicted_at")
    trend_only = F.col("trend_only")
    paired = (
        model_outputs.filter(F.col("model_kind").isin(BOOSTED, TREND))
        .select("*", *year_and_month("target_month"))
        .groupBy(*group_key)
        .agg(latest_output(BOOSTED), latest_output(TREND))
        .withColumn("trend_only", count(BOOSTED).over(run_window) == 0)
        .filter(trend_only | F.col(BOOSTED).isNotNull())
        .select(
            "*",
            "boosted.predicted_spend",
            "trend.prediction_lower",
            "trend.prediction_upper",
        )
    )
    trend_cols = {name: F.col(TREND)[name] for name in FORECAST_VALUE_COLUMNS}
    trend_cols["bounds_source"] = lit("trend_only")
    return with_bounds_or_fallback(paired).select(
        *group_key,
        *(
            when(trend_only, col).otherwise(F.col(n)).alias(n)
            for n, col in trend_cols.items()
        ),
    )


def join_actuals_with_forecasts(monthly: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Full outer join monthly spend with the current forecasts, filling missing actuals with 0."""
    actuals = monthly.select(*CATEGORY_MONTH_KEY, "total_spend", "transaction_count")
    predicted = forecasts.select(*CATEGORY_MONTH_KEY, *FORECAST_VALUE_COLUMNS)
    return (
        join_null_safe(actuals, predicted, CATEGORY_MONTH_KEY, "full")
        .withColumn("total_spend", total_or_zero("total_spend"))
        .fillna({"transaction_count": 0})
    )


def next_month_summary(published: DataFrame) -> DataFrame:
    """Summarize the first month of each account's latest run, in total and per category."""
    run_sort_key = struct(
        "predicted_at", (-date_to_period("target_month")).alias("back")
    )
    candidate = struct(run_sort_key.alias("run"), "forecast_id", "predicted_spend")
    by_category = sort_array(collect_list(struct("category_code", "predicted_spend")))
    return (
        published.filter(F.col("predicted_spend").isNotNull())
        .groupBy("account_id", "category_code")
        .agg(F.max(candidate).alias("best"))
        .select("account_id", "category_code", "best.*")
        .withColumn("newest_run", F.max("run").over(Window.partitionBy("account_id")))
        .filter(F.col("run") == F.col("newest_run"))
        .groupBy("account_id", period_label(-F.col("run.back")).alias("period_label"))
        .agg(
            total("predicted_spend").alias("total_predicted"),
            by_category.alias("by_category"),
        )
    )


def actual_vs_predicted(facts: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compare each account's monthly expenses with the sum of its current forecasts."""
    predicted = forecasts.groupBy(*MONTH_KEY).agg(
        total("predicted_spend").alias("total_predicted")
    )
    return join_null_safe(monthly_cashflow(facts), predicted, MONTH_KEY, "full").select(
        "account_id",
        period_label(row_period()).alias("period_label"),
        "total_expenses",
        "total_predicted",
    )


def compute_forecast_errors(monthly: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute error metrics for each current forecast whose month and category have actuals."""
    actual, lower, upper = map(
        F.col, ("total_spend", "prediction_lower", "prediction_upper")
    )
    abs_error = F.abs(actual - F.col("predicted_spend")).cast(TOTAL_TYPE)
    within_bounds = when(
        lower.isNotNull() & upper.isNotNull(), actual.between(lower, upper)
    )
    return join_null_safe(forecasts, monthly, CATEGORY_MONTH_KEY).select(
        *CATEGORY_MONTH_KEY,
        "predicted_spend",
        actual.alias("actual_spend"),
        abs_error.alias("abs_error"),
        rounded_ratio(abs_error, actual).alias("prediction_mape"),
        within_bounds.cast("int").alias("within_bounds"),
    )


def get_latest_models(registry: DataFrame) -> DataFrame:
    """Return the latest model per account, kind and category, with its rollback version."""
    model_info = struct("model_id", "n_samples", "fit_metrics.cv_mape")
    versions = registry.groupBy(*MODEL_KEY, "model_version").agg(
        F.max(model_info).alias("model")
    )
    version = F.col("model_version")
    rank = F.col("place")
    latest_versions = (
        top_k_per_group(versions, MODEL_KEY, [version.desc()], 2, "place")
        .groupBy(*MODEL_KEY)
        .agg(
            min_by("model", rank).alias("model"),
            F.max(version).alias("model_version"),
            F.max(when(rank == 2, version)).alias("previous_version"),
        )
    )
    version_counts = versions.groupBy(*MODEL_KEY).agg(count("*").alias("version_count"))
    return join_null_safe(latest_versions, version_counts, MODEL_KEY).select(
        *MODEL_KEY,
        "model.model_id",
        "model_version",
        "model.n_samples",
        "model.cv_mape",
        "version_count",
        "previous_version",
    )


def check_retrain_threshold(
    facts: DataFrame, registry: DataFrame, threshold: int = RETRAIN_THRESHOLD
) -> DataFrame:
    """Count each account's new facts since its last training and flag if retraining is due."""
    training_times = registry.groupBy("account_id").agg(
        F.max("trained_at").alias("last_trained_at")
    )
    last_trained = F.col("last_trained_at")
    is_new = last_trained.isNull() | (F.col("created_at") > last_trained)
    return (
        SkewAwareGroups.measure(facts, "account_id")
        .attach(facts, training_times, ["account_id"], "transaction_id")
        .groupBy("account_id", last_trained)
        .agg(count_if(is_new).alias("new_transactions"))
        .withColumn("retrain_due", (F.col("new_transactions") >= threshold).cast("int"))
    )
