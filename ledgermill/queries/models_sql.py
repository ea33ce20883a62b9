"""DuckDB reference SQL for the model queries whose results are fully determined by the input."""

from ledgermill.queries.common_sql import LEDGER
from ledgermill.queries.staging_sql import PENDING_ROWS

MONTHLY_LAG_FEATURES = f"""
WITH months AS (
    SELECT account_id, year, month, category_code, year * 12 + month AS period,
           sum(spend)::DECIMAL(22, 2) AS total_spend, count(*) AS tx_count,
           avg(spend) AS avg_spend, max(spend) AS max_spend,
           sum(sum(spend)) OVER (PARTITION BY account_id, year, month)::DECIMAL(22, 2) AS overall
    FROM {LEDGER} WHERE expense GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (overall), lag(total_spend, 1) OVER series AS lag_1m_spend,
       lag(total_spend, 2) OVER series AS lag_2m_spend,
       lag(total_spend, 3) OVER series AS lag_3m_spend,
       overall AS total_monthly_spend, lag(overall) OVER series AS lag_1m_total
FROM months
WINDOW series AS (PARTITION BY account_id, category_code ORDER BY period)
QUALIFY lag_1m_spend IS NOT NULL
"""

TRAINING_MATRIX = f"""
SELECT account_id, year, month, category_code, total_spend, lag_1m_spend, lag_2m_spend,
       lag_3m_spend, (month + 2) // 3 AS quarter,
       (dense_rank() OVER (ORDER BY category_code) - 1)::INT AS category_encoded, lag_1m_total
FROM ({MONTHLY_LAG_FEATURES}) QUALIFY lag_3m_spend IS NOT NULL
"""

TREND_FIT = f"""
WITH points AS (
    SELECT account_id, category_code, printf('%04d-%02d', year, month) AS label,
           period - min(period) OVER (PARTITION BY account_id, category_code) AS x,
           total_spend::DOUBLE AS y
    FROM ({MONTHLY_LAG_FEATURES})
),
fits AS (
    SELECT account_id, category_code, count(*) AS n_samples, min(label) AS first_month,
           max(label) AS last_month, avg(rise) AS rise, avg(base) AS base,
           sqrt(sum((y - base - rise * x) ** 2) / (count(*) - 2)) AS noise
    FROM (
        SELECT *, regr_slope(y, x) OVER series AS rise, regr_intercept(y, x) OVER series AS base
        FROM points WINDOW series AS (PARTITION BY account_id, category_code)
        QUALIFY count(*) OVER series >= 3
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (rise, base, noise), if(abs(rise) < 0.0001, 0, rise) AS slope,
       if(abs(base) < 0.0001, 0, base) AS intercept, if(noise < 0.0001, 0, noise) AS residual_std
FROM fits
"""

RETRAIN_DURING_LOAD = f"""
SELECT account_id, count(is_new) AS total_transactions, count(n_samples) AS trend_models,
       coalesce(sum(n_samples), 0)::BIGINT AS trend_samples, max(last_month) AS last_trained_month,
       count(*) FILTER (is_new) AS unseen_transactions,
       (unseen_transactions >= 30)::INT AS retrain_due
FROM (
    SELECT account_id, false AS is_new FROM fact_transactions
    UNION ALL BY NAME SELECT account_id, true AS is_new FROM ({PENDING_ROWS})
    UNION ALL BY NAME SELECT account_id, n_samples, last_month FROM ({TREND_FIT})
)
GROUP BY account_id
"""
