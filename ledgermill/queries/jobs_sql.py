"""DuckDB reference queries that compute the expected output of the batch jobs from scratch."""

from ledgermill.queries import reports_sql
from ledgermill.queries.common_sql import (
    IS_EXPENSE,
    LEDGER,
    categorize_sql,
    ledger_sql,
    month_over_month_sql,
    rolling_spend_sql,
)
from ledgermill.queries.staging_sql import PENDING_ROWS, PROCESSED_FLAG
from ledgermill.queries.statements_sql import (
    NEW_FILES,
    STATEMENT_PARSE,
    STATEMENT_REJECTS,
    STATEMENT_SCAN,
)

STORE_INIT = """
SELECT category_code, category_id, category_label, category_color, is_expense, sort_order
FROM dim_categories
"""

STAGING_LOAD = f"""
WITH parsed AS (
    SELECT file_id, count(*) AS n, sum(amount_pln) AS amounts,
           least(max(length(raw_description)), 65535)::INT AS longest_description
    FROM ({STATEMENT_PARSE}) GROUP BY file_id
),
rejected AS (SELECT file_id, count(*) AS rejects FROM ({STATEMENT_REJECTS}) GROUP BY file_id)
SELECT file_hash, file_name, file_size_bytes, account_id,
       CASE WHEN n IS NULL THEN 'FAILED' WHEN rejects > 0 THEN 'PARTIAL'
            ELSE 'SUCCESS' END AS load_status,
       coalesce(n, 0) AS rows_staged, coalesce(rejects, 0) AS lines_rejected,
       coalesce(amounts, 0)::DECIMAL(22, 2) AS amount_total, longest_description
FROM ({STATEMENT_SCAN}) LEFT JOIN parsed USING (file_id) LEFT JOIN rejected USING (file_id)
WHERE file_id IN (SELECT file_id FROM ({NEW_FILES}))
"""

MART_LOAD = f"""
WITH pending AS ({PENDING_ROWS})
SELECT raw_id, load_id, account_id, transaction_date, coalesce(s.amount_pln, 0) AS amount_pln,
       coalesce(s.balance_pln, 0) AS balance_pln, coalesce(abs(s.amount_pln), 0) AS abs_amount,
       coalesce(s.currency, 'PLN') AS currency, left(raw_description, 512) AS description_clean,
       category_code, category_id, ({IS_EXPENSE})::INT AS is_expense
FROM ({categorize_sql("pending")}) s LEFT JOIN dim_categories USING (category_code)
"""

INGEST_RESUME = f"""
WITH loads AS (
    SELECT load_id, load_id IN (SELECT load_id FROM statement_loads) AS logged,
           count(*) AS rows_staged, count(*) FILTER (in_mart = 1) AS rows_before,
           count(*) FILTER (flag_state = if(in_mart = 1, 'unmarked', 'ok')) AS unmarked
    FROM ({PROCESSED_FLAG}) GROUP BY load_id
)
SELECT load_id,
       CASE WHEN NOT logged THEN 'UNCOMMITTED' WHEN rows_before = rows_staged THEN 'COMPLETE'
            ELSE 'RESUMED' END AS action,
       rows_staged, rows_before, if(logged, rows_staged - rows_before, 0) AS rows_inserted,
       rows_before + rows_inserted AS rows_after, if(logged, unmarked, 0) AS flags_set
FROM loads
"""

REPLAY_CATEGORIES = f"""
WITH stored AS (
    SELECT transaction_id, account_id, transaction_date, amount_pln, description_clean,
           category_code AS old_category, spend AS old_spend
    FROM {LEDGER}
),
refiled AS ({categorize_sql("stored", "description_clean")})
SELECT transaction_id, account_id, transaction_date, old_category, category_code AS new_category,
       category_id AS new_category_id, (spend - old_spend)::DECIMAL(12, 2) AS spend_change
FROM {ledger_sql("refiled")} LEFT JOIN dim_categories USING (category_code)
WHERE category_code <> old_category
"""

TOUCHED_MONTHS = f"""
SELECT account_id, year, month, count(*) AS facts_received FROM {LEDGER}
WHERE created_at >= (SELECT max(created_at) - INTERVAL 24 HOUR FROM fact_transactions)
GROUP BY ALL
"""

REFRESH_MONTHLY_AGGREGATES = f"""
SELECT m.*, (facts_received IS NOT NULL)::INT AS touched
FROM ({reports_sql.MONTHLY_SPENDING}) m LEFT JOIN ({TOUCHED_MONTHS}) t
  ON m.account_id IS NOT DISTINCT FROM t.account_id AND m.year = t.year AND m.month = t.month
"""

REFRESH_DAILY_AGGREGATES = reports_sql.DAILY_CASHFLOW

_REPORT_QUERIES = {
    "monthly_cashflow": reports_sql.MONTHLY_CASHFLOW,
    "category_breakdown": reports_sql.CATEGORY_BREAKDOWN,
    "calendar_heatmap": reports_sql.CALENDAR_HEATMAP,
    "spending_trend": reports_sql.SPENDING_TREND,
    "top_merchants": reports_sql.TOP_MERCHANTS,
    "category_trend": reports_sql.CATEGORY_TREND,
    "weekday_profile": reports_sql.WEEKDAY_PROFILE,
    "balance_timeline": reports_sql.BALANCE_TIMELINE,
    "savings_rate": reports_sql.SAVINGS_RATE,
    "kpi_summary": reports_sql.KPI_SUMMARY,
}

REPORT_SUITE = " UNION ALL ".join(
    f"SELECT '{name}' AS report, account_id, count(*) AS row_count FROM ({query}) GROUP BY ALL"
    for name, query in _REPORT_QUERIES.items()
)

_PUBLISHED_OBJECTS = (
    ("fact_transactions", "table", "amount_pln", "FROM fact_transactions"),
    ("dim_categories", "table", "NULL::INT", "FROM dim_categories"),
    ("agg_monthly_spending", "table", "total_spend", reports_sql.MONTHLY_SPENDING),
    ("v_monthly_cashflow", "view", "net_savings", reports_sql.MONTHLY_CASHFLOW),
    ("v_category_totals", "view", "total_spent", reports_sql.CATEGORY_TOTALS),
    ("v_merchant_leaderboard", "view", "total_spent", reports_sql.MERCHANT_LEADERBOARD),
)

MART_PUBLISH = " UNION ALL ".join(
    f"""SELECT '{name}' AS object_name, '{kind}' AS object_kind, count(*) AS row_count,
               sum({control_expr})::DECIMAL(22, 2) AS control_total FROM ({query})"""
    for name, kind, control_expr, query in _PUBLISHED_OBJECTS
)

CSV_EXPORT = """
SELECT transaction_id, nullif(account_id, '') AS account_id, transaction_date, amount_pln,
       balance_pln, nullif(transaction_type, '') AS transaction_type,
       nullif(description_clean, '') AS description_clean,
       nullif(merchant_name, '') AS merchant_name, nullif(city, '') AS city,
       nullif(category_code, '') AS category_code, category_id, created_at
FROM fact_transactions
"""

CHRONOLOGICAL_LOAD = f"""
WITH printed AS (
    SELECT t.*, arrived_at,
           lag(balance_pln) OVER file + amount_pln = balance_pln AS downwards,
           balance_pln + lag(amount_pln) OVER file = lag(balance_pln) OVER file AS upwards
    FROM ({STATEMENT_PARSE}) t JOIN statement_files USING (file_id)
    WHERE file_id IN (SELECT file_id FROM ({NEW_FILES}))
    WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
),
files AS (
    SELECT file_id,
           CASE WHEN arg_min(transaction_date, line_no) = arg_max(transaction_date, line_no)
                THEN count(*) FILTER (upwards) > count(*) FILTER (downwards)
                ELSE arg_min(transaction_date, line_no) > arg_max(transaction_date, line_no)
           END::INT AS newest_first
    FROM printed GROUP BY file_id
),
ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY account_id
        ORDER BY transaction_date, arrived_at, file_id, if(newest_first = 1, -line_no, line_no)
    ) AS seq
    FROM printed JOIN files USING (file_id)
)
SELECT file_id, line_no, account_id, transaction_date, balance_pln, newest_first, seq,
       (balance_pln - lag(balance_pln) OVER (PARTITION BY account_id ORDER BY seq))::DECIMAL(22, 2)
           AS balance_change,
       arg_max(balance_pln, seq) OVER (PARTITION BY account_id, transaction_date) AS closing_balance
FROM ordered
"""

WITHDRAW_LOADS = f"""
SELECT account_id, year, month, count(*) FILTER (NOT stays) AS facts_removed,
       count(*) FILTER (stays) AS facts_left,
       count(DISTINCT category_code) FILTER (stays AND expense) AS category_rows,
       coalesce(sum(spend) FILTER (stays), 0)::DECIMAL(22, 2) AS total_spend,
       count(DISTINCT transaction_date) FILTER (stays) AS active_days,
       arg_max(balance_pln, (transaction_date, transaction_id)) FILTER (stays) AS closing_balance
FROM (
    SELECT *,
           load_id NOT IN (SELECT load_id FROM statement_loads WHERE load_status = 'PARTIAL') stays
    FROM {LEDGER}
)
GROUP BY 1, 2, 3 HAVING facts_removed > 0
"""

COMPACT_MART = f"""
SELECT account_id, year, month, count(*) AS fact_count, count(DISTINCT load_id) AS load_count,
       sum(amount_pln)::DECIMAL(22, 2) AS net_flow
FROM {LEDGER}
WHERE load_id NOT IN (SELECT load_id FROM statement_loads WHERE load_status = 'PARTIAL')
GROUP BY ALL
"""


def _mart_rows_sql(facts_table: str) -> str:
    """Build SQL that unions the three mart tables, with the values used for change detection.

    Each poll covers either a load or a withdrawal, never both, so the row count is enough to
    detect a changed day.
    """
    return f"""
        SELECT 'fact_transactions' AS table_name, account_id, transaction_date AS row_date,
               category_code, raw_id, amount_pln AS amount, [] AS others
        FROM {facts_table}
        UNION ALL
        SELECT 'agg_monthly_spending', account_id, make_date(year, month, 1), category_code, NULL,
               total_spend, [transaction_count, max_transaction, min_transaction, mom_change_abs]
        FROM ({month_over_month_sql(ledger_sql(facts_table))})
        UNION ALL
        SELECT 'agg_daily_spending', account_id, transaction_date, NULL, NULL, sum(amount_pln),
               [count(*)]
        FROM {facts_table} GROUP BY account_id, transaction_date
    """


MART_CHANGE_FEED = f"""
WITH loaded AS (
    FROM fact_transactions UNION ALL BY NAME SELECT * EXCLUDE (abs_amount) FROM ({MART_LOAD})
),
withdrawn AS (
    FROM loaded
    WHERE load_id NOT IN (SELECT load_id FROM statement_loads WHERE load_status = 'PARTIAL')
),
states AS (
    SELECT 0 AS state, * FROM ({_mart_rows_sql("fact_transactions")})
    UNION ALL SELECT 1, * FROM ({_mart_rows_sql("loaded")})
    UNION ALL SELECT 2, * FROM ({_mart_rows_sql("withdrawn")})
)
SELECT poll_no, table_name, account_id, row_date, category_code, raw_id,
       CASE WHEN count(*) = 2 THEN 'update' WHEN max(state) = poll_no THEN 'insert'
            ELSE 'delete' END AS change_kind,
       (max(amount) FILTER (state < poll_no))::DECIMAL(22, 2) AS old_amount,
       (max(amount) FILTER (state = poll_no))::DECIMAL(22, 2) AS new_amount
FROM (SELECT *, unnest([state, state + 1]) AS poll_no FROM states)
WHERE poll_no IN (1, 2)
GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(DISTINCT (amount, others)) = count(*)
"""

PUBLISH_ROLLING_VIEW = f"""
SELECT transaction_id, account_id, transaction_date, amount_pln, category_code,
       expense::INT AS is_expense, {rolling_spend_sql(6, day="transaction_date")} AS rolling_7d_spend,
       {rolling_spend_sql(29, day="transaction_date")} AS rolling_30d_spend
FROM (SELECT *, spend AS daily_spend FROM {LEDGER})
"""
