"""DuckDB reference SQL for the forecast and model queries."""

from ledgermill.queries.common_sql import LEDGER, ratio_sql
from ledgermill.queries.reports_sql import MONTHLY_SPENDING

_LATEST_FORECASTS = """(
    SELECT *, year(target_month)::INT AS year, month(target_month)::INT AS month
    FROM spend_forecasts WHERE predicted_spend IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, year, month, category_code
        ORDER BY predicted_at DESC, forecast_id DESC
    ) = 1
)"""

FORECAST_BLEND = """
WITH outputs AS (
    SELECT *, year(target_month)::INT AS year, month(target_month)::INT AS month,
           bool_or(model_kind = 'boosted') OVER (PARTITION BY account_id, predicted_at) AS blended
    FROM model_outputs
    QUALIFY output_id = max(output_id) OVER (
        PARTITION BY account_id, predicted_at, model_kind, year, month, category_code
    )
)
SELECT b.account_id, b.predicted_at, b.year, b.month, b.category_code, b.predicted_spend,
       coalesce(t.prediction_lower, round(b.predicted_spend * 0.8, 2))::DECIMAL(22, 2)
           AS prediction_lower,
       coalesce(t.prediction_upper, round(b.predicted_spend * 1.2, 2))::DECIMAL(22, 2)
           AS prediction_upper,
       if(t.output_id IS NULL, 'fallback', 'trend') AS bounds_source
FROM outputs b LEFT JOIN (
    FROM outputs WHERE model_kind = 'trend' AND prediction_lower + prediction_upper IS NOT NULL
) t ON b.account_id IS NOT DISTINCT FROM t.account_id AND b.predicted_at = t.predicted_at
   AND b.year = t.year AND b.month = t.month AND b.category_code = t.category_code
WHERE b.model_kind = 'boosted'
UNION ALL
SELECT account_id, predicted_at, year, month, category_code, predicted_spend, prediction_lower,
       prediction_upper, 'trend_only'
FROM outputs WHERE model_kind = 'trend' AND NOT blended
"""

FORECAST_UPSERT = f"""
SELECT account_id, year, month, category_code,
       coalesce(max(total_spend), 0) AS total_spend,
       coalesce(max(transaction_count), 0) AS transaction_count,
       max(predicted_spend) AS predicted_spend, max(prediction_lower) AS prediction_lower,
       max(prediction_upper) AS prediction_upper
FROM (FROM ({MONTHLY_SPENDING}) UNION ALL BY NAME FROM {_LATEST_FORECASTS}) GROUP BY ALL
"""

FORECAST_ERROR = f"""
SELECT account_id, year, month, category_code, predicted_spend, total_spend AS actual_spend,
       abs(total_spend - predicted_spend)::DECIMAL(22, 2) AS abs_error,
       {ratio_sql("abs_error", "total_spend")} AS prediction_mape,
       (total_spend >= prediction_lower)::INT * (total_spend <= prediction_upper)::INT
           AS within_bounds
FROM ({FORECAST_UPSERT}) WHERE transaction_count > 0 AND predicted_spend IS NOT NULL
"""

ACTUAL_VS_PREDICTED = f"""
SELECT account_id, printf('%04d-%02d', year, month) AS period_label,
       sum(spend)::DECIMAL(22, 2) AS total_expenses,
       sum(predicted_spend)::DECIMAL(22, 2) AS total_predicted
FROM (FROM {LEDGER} UNION ALL BY NAME FROM {_LATEST_FORECASTS}) GROUP BY ALL
"""

NEXT_MONTH_SUMMARY = """
WITH newest AS (
    SELECT *, strftime(target_month, '%Y-%m') AS period_label
    FROM spend_forecasts WHERE predicted_spend IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY account_id ORDER BY predicted_at DESC, period_label) = 1
),
once AS (
    FROM newest
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY account_id, category_code)
)
SELECT account_id, period_label, sum(predicted_spend)::DECIMAL(22, 2) AS total_predicted,
       list(struct_pack(category_code, predicted_spend) ORDER BY category_code) AS by_category
FROM once GROUP BY ALL
"""

LATEST_MODEL = """
SELECT account_id, model_kind, category_code, model_id, model_version, n_samples,
       fit_metrics.cv_mape AS cv_mape, count(DISTINCT model_version) OVER model AS version_count,
       list_reverse_sort(list(DISTINCT model_version) OVER model)[2] AS previous_version
FROM model_versions
WINDOW model AS (PARTITION BY account_id, model_kind, category_code)
QUALIFY row_number() OVER (model ORDER BY model_version DESC, model_id DESC) = 1
"""

RETRAIN_GATE = """
SELECT account_id, last_trained_at,
       count(*) FILTER (coalesce(created_at > last_trained_at, true)) AS new_transactions,
       (new_transactions >= 30)::INT AS retrain_due
FROM fact_transactions LEFT JOIN (
    SELECT account_id AS owner, max(trained_at) AS last_trained_at FROM model_versions GROUP BY 1
) ON account_id IS NOT DISTINCT FROM owner
GROUP BY 1, 2
"""
