"""DuckDB reference SQL for the feature queries, using plain windows partitioned by account."""

from ledgermill.queries.categories_sql import CATEGORIZED_STAGING
from ledgermill.queries.common_sql import (
    BUCKET_NAMES,
    BUCKET_NUMBER,
    LEDGER,
    STAGED_DEDUPLICATED,
    ledger_sql,
    ratio_sql,
    rolling_spend_sql,
)

_CALENDAR_COLUMNS = """
    year, month, day(transaction_date)::INT AS day,
    (isodow(transaction_date) - 1)::INT AS day_of_week,
    week(transaction_date)::INT AS week_of_year, quarter(transaction_date)::INT AS quarter,
    (day_of_week >= 5)::INT AS is_weekend, (day <= 3)::INT AS is_month_start,
    (day >= 28)::INT AS is_month_end, dayname(transaction_date) AS day_name,
    if(day >= 3, day - 3, day + day(transaction_date - day) - 3)::INT AS days_since_payday
"""
_ROLLING_COLUMNS = f"""
    {rolling_spend_sql(6, day="transaction_date")} AS rolling_7d_spend,
    {rolling_spend_sql(29, day="transaction_date")} AS rolling_30d_spend
"""
_SHARE_COLUMN = f"""
    if(expense, {ratio_sql("spend", "month_spend")}, 0)::DECIMAL(18, 4) AS monthly_category_share
"""
_BALANCE_COLUMNS = f"""
    (balance_pln - earlier)::DECIMAL(22, 2) AS balance_change,
    {ratio_sql("balance_change * 100", "earlier")} AS balance_pct_change,
    coalesce({ratio_sql("balance_pln - lowest", "highest - lowest")}, 0.5) AS balance_normalized
"""


def _ordered_ledger_sql(source: str) -> str:
    return f"""(
        SELECT *, spend AS daily_spend, row_number() OVER ordered AS seq,
               coalesce(transaction_date - lag(transaction_date) OVER ordered, 0)::INT
                   AS days_since_prev_tx,
               lag(balance_pln) OVER ordered AS earlier,
               min(balance_pln) OVER whole AS lowest, max(balance_pln) OVER whole AS highest,
               sum(spend) OVER (PARTITION BY account_id, year, month)::DECIMAL(22, 2) AS month_spend
        FROM {source}
        WINDOW whole AS (PARTITION BY account_id),
               ordered AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id)
    )"""


def _daily_series_sql(source: str) -> str:
    return f"""
        SELECT d.account_id, spend_date, coalesce(sum(spend), 0)::DECIMAL(22, 2) AS daily_spend
        FROM (
            SELECT account_id, unnest(generate_series(
                min(transaction_date), max(transaction_date), INTERVAL 1 DAY
            ))::DATE AS spend_date
            FROM {source} GROUP BY account_id
        ) d LEFT JOIN {source} f
          ON d.account_id IS NOT DISTINCT FROM f.account_id AND spend_date = transaction_date
        GROUP BY ALL
    """


CALENDAR_FEATURES = f"""
SELECT transaction_id, {_CALENDAR_COLUMNS}, year * 12 + month AS period,
       strftime(transaction_date, '%Y-%m') AS period_label
FROM {LEDGER}
"""

LEDGER_ORDER = f"""
SELECT transaction_id, account_id, transaction_date, seq, days_since_prev_tx
FROM {_ordered_ledger_sql(LEDGER)}
"""

ROLLING_SPEND = f"""
SELECT transaction_id, account_id, transaction_date, {_ROLLING_COLUMNS} FROM {_ordered_ledger_sql(LEDGER)}
"""

MONTHLY_SHARE = f"SELECT transaction_id, account_id, month_spend, {_SHARE_COLUMN} FROM {_ordered_ledger_sql(LEDGER)}"

BALANCE_FEATURES = f"""
SELECT transaction_id, account_id, balance_pln, {_BALANCE_COLUMNS} FROM {_ordered_ledger_sql(LEDGER)}
"""

CATEGORY_MONTH_TO_DATE = f"""
SELECT transaction_id, account_id, transaction_date, category_code,
       sum(spend) OVER (category ORDER BY transaction_date, transaction_id)::DECIMAL(22, 2)
           AS cumulative_monthly_spend,
       100 * sum(spend) OVER category / sum(spend) OVER (PARTITION BY account_id, year, month)
           AS category_share_this_month
FROM {LEDGER} WHERE expense
WINDOW category AS (PARTITION BY account_id, year, month, category_code)
"""

DAILY_SERIES = _daily_series_sql(LEDGER)

SPENDING_VELOCITY = f"""
SELECT account_id, spend_date, {rolling_spend_sql(6)} AS rolling_7d_spend,
       {rolling_spend_sql(13, 7)} AS prior_7d_spend,
       (rolling_7d_spend - prior_7d_spend)::DECIMAL(22, 2) AS spending_velocity
FROM ({DAILY_SERIES})
"""

COMBINED_DAILY_SPEND = f"""
SELECT spend_date, daily_spend, {rolling_spend_sql(6)} AS rolling_7d_spend,
       {rolling_spend_sql(29)} AS rolling_30d_spend,
       (rolling_7d_spend - {rolling_spend_sql(13, 7)})::DECIMAL(22, 2) AS spending_velocity
FROM ({_daily_series_sql(ledger_sql("(SELECT * REPLACE ('all' AS account_id) FROM fact_transactions)"))})
"""


def _enrich_sql(partition_col: str) -> str:
    """Build a query adding all features to staged rows, using ``partition_col`` as the account ID."""
    staged_as_facts = f"""(
        SELECT raw_id, raw_id AS transaction_id, {partition_col} AS account_id, transaction_date,
               category_code, coalesce(amount_pln, 0) AS amount_pln,
               coalesce(balance_pln, 0) AS balance_pln
        FROM {CATEGORIZED_STAGING}
    )"""
    return f"""
        SELECT raw_id, account_id, transaction_date, amount_pln, balance_pln, category_code,
               expense::INT AS is_expense, {_CALENDAR_COLUMNS}, abs_amount,
               {BUCKET_NAMES}[{BUCKET_NUMBER}] AS amount_bucket, {_ROLLING_COLUMNS},
               (rolling_7d_spend - {rolling_spend_sql(13, 7, "transaction_date")})::DECIMAL(22, 2)
                   AS spending_velocity,
               {_SHARE_COLUMN}, {_BALANCE_COLUMNS}, days_since_prev_tx
        FROM {_ordered_ledger_sql(ledger_sql(staged_as_facts))}
    """


ENRICH = _enrich_sql("account_id")

STATEMENT_FEATURES = f"""
SELECT raw_id, load_id, staged.account_id, features.* EXCLUDE (raw_id, account_id)
FROM {STAGED_DEDUPLICATED} staged JOIN ({_enrich_sql("load_id")}) features USING (raw_id)
"""
