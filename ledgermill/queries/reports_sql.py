"""DuckDB SQL implementations of the report queries."""

from ledgermill.queries.common_sql import (
    BUCKET_NAMES,
    BUCKET_NUMBER,
    LEDGER,
    month_over_month_sql,
    rolling_spend_sql,
)
from ledgermill.queries.features_sql import DAILY_SERIES

_TOTAL_COLUMNS = "sum(spend)::DECIMAL(22, 2) AS total_expenses, sum(income)::DECIMAL(22, 2) AS total_income"
_SAVINGS_RATE_COLUMN = """
    if(total_income = 0, 0, 100 * (total_income - total_expenses) / total_income) AS savings_rate
"""

MART_HEALTH = f"""
SELECT account_id, count(*) AS total_transactions, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date,
       count(DISTINCT (year, month, category_code)) FILTER (expense) AS monthly_aggregate_rows
FROM {LEDGER} GROUP BY account_id
"""

MONTHLY_SPENDING = month_over_month_sql(LEDGER)

DAILY_CASHFLOW = f"""
SELECT account_id, transaction_date AS spend_date, year, month,
       dayofweek(transaction_date)::INT AS day_of_week,
       sum(spend)::DECIMAL(22, 2) AS total_expenses, sum(income)::DECIMAL(22, 2) AS total_income,
       sum(amount_pln)::DECIMAL(22, 2) AS net_flow, count(*) AS transaction_count,
       arg_max(balance_pln, transaction_id) AS closing_balance
FROM {LEDGER} GROUP BY ALL
"""

MONTHLY_CASHFLOW = f"""
SELECT account_id, year, month, strftime(transaction_date, '%b %Y') AS month_label,
       sum(income)::DECIMAL(22, 2) AS total_income, sum(spend)::DECIMAL(22, 2) AS total_expenses,
       sum(income - spend)::DECIMAL(22, 2) AS net_savings,
       sum(amount_pln)::DECIMAL(22, 2) AS net_flow, count(*) AS transaction_count,
       avg(spend) FILTER (expense) AS avg_expense_amount
FROM {LEDGER} GROUP BY ALL
"""

SAVINGS_RATE = f"""
SELECT account_id, year, month, total_income, net_savings, {_SAVINGS_RATE_COLUMN},
       (total_income > 0 AND net_savings * 5 >= total_income)::INT AS meets_goal
FROM ({MONTHLY_CASHFLOW})
"""

KPI_SUMMARY = f"""
SELECT account_id, count(*) AS total_transactions, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date, count(DISTINCT category_code) AS category_count,
       count(DISTINCT (year, month)) AS month_count, {_TOTAL_COLUMNS},
       sum(income - spend)::DECIMAL(22, 2) AS net_savings,
       avg(spend) FILTER (expense) AS avg_expense, max(spend) FILTER (expense) AS max_expense,
       first(category_code ORDER BY in_category DESC, category_code) FILTER (expense)
           AS top_category,
       last(balance_pln ORDER BY transaction_date, transaction_id) AS current_balance
FROM (
    SELECT *, sum(spend) OVER (PARTITION BY account_id, category_code) AS in_category FROM {LEDGER}
)
GROUP BY account_id
"""

BI_MEASURES = f"""
SELECT grain, account_id, year, month, total_expenses, total_income, {_SAVINGS_RATE_COLUMN}
FROM (
    SELECT 'month' AS grain, account_id, year, month, {_TOTAL_COLUMNS} FROM {LEDGER} GROUP BY ALL
    UNION ALL BY NAME SELECT 'year' AS grain, account_id, year, {_TOTAL_COLUMNS} FROM {LEDGER} GROUP BY ALL
    UNION ALL BY NAME SELECT 'account' AS grain, account_id, {_TOTAL_COLUMNS} FROM {LEDGER} GROUP BY ALL
    UNION ALL BY NAME SELECT 'all' AS grain, {_TOTAL_COLUMNS} FROM {LEDGER} HAVING count(*) > 0
)
"""

TOTAL_MOM_CHANGE = f"""
WITH months AS ({MONTHLY_CASHFLOW})
SELECT m.account_id, m.year, m.month, m.total_expenses,
       coalesce(p.total_expenses, 0) AS previous_expenses,
       if(previous_expenses = 0, 0, 100 * (m.total_expenses - p.total_expenses) / p.total_expenses)
           AS mom_change_pct
FROM months m LEFT JOIN months p
  ON m.account_id IS NOT DISTINCT FROM p.account_id
 AND m.year * 12 + m.month = p.year * 12 + p.month + 1
"""

INCOME_SOURCES = f"""
SELECT *, 100 * total_income / nullif(sum(total_income) OVER (PARTITION BY account_id), 0)
              AS share_pct
FROM (
    SELECT account_id, category_code, transaction_type,
           sum(income)::DECIMAL(22, 2) AS total_income, count(*) AS transaction_count
    FROM {LEDGER} WHERE NOT expense GROUP BY ALL
)
"""

SPENDING_TREND = f"""
WITH days AS (
    SELECT account_id, spend_date, {rolling_spend_sql(29)} AS rolling,
           sum(daily_spend) OVER (PARTITION BY account_id ORDER BY spend_date) > 0
           AND sum(daily_spend) OVER (PARTITION BY account_id ORDER BY spend_date DESC) > 0
               AS in_range
    FROM ({DAILY_SERIES})
)
SELECT d.account_id, spend_date, CASE WHEN in_range THEN rolling END AS rolling_30d_spend,
       arg_min(balance_pln, transaction_id) AS first_balance
FROM days d LEFT JOIN fact_transactions f
  ON d.account_id IS NOT DISTINCT FROM f.account_id AND spend_date = transaction_date
WHERE in_range OR transaction_id IS NOT NULL GROUP BY ALL
"""

_THRESHOLDS = f"""(
    SELECT account_id AS owner, list(spend ORDER BY spend) AS sorted,
           9 * (count(*) - 1) AS tenths, sorted[tenths // 10 + 1] AS below,
           below + (sorted[(tenths + 9) // 10 + 1] - below) * (tenths % 10) * 0.1 AS cut
    FROM {LEDGER} WHERE expense GROUP BY account_id
)"""

LARGE_EXPENSE_THRESHOLD = f"""
SELECT account_id, count(*) AS expense_count, cut::DOUBLE AS threshold,
       count(*) FILTER (spend >= cut) AS large_count
FROM {LEDGER} JOIN (SELECT owner, cut FROM {_THRESHOLDS}) ON account_id IS NOT DISTINCT FROM owner
WHERE expense GROUP BY ALL
"""

BALANCE_TIMELINE = f"""
SELECT transaction_id, account_id, transaction_date, balance_pln,
       CASE WHEN NOT expense THEN 'income' WHEN spend >= cut THEN 'large_expense'
            ELSE 'expense' END AS marker
FROM {LEDGER} LEFT JOIN (SELECT owner, cut FROM {_THRESHOLDS})
  ON account_id IS NOT DISTINCT FROM owner
"""

CALENDAR_HEATMAP = f"""
SELECT account_id, year, week::INT AS week_of_year, weekday::INT AS day_of_week,
       sum(spend)::DECIMAL(22, 2) AS total_spend
FROM (
    SELECT account_id, year, week(transaction_date) AS week,
           isodow(transaction_date) - 1 AS weekday, spend
    FROM {LEDGER} WHERE expense
    UNION ALL
    SELECT account_id, year, week, unnest(range(7)), NULL
    FROM (SELECT *, unnest(range(1, 54)) AS week
          FROM (SELECT DISTINCT account_id, year FROM {LEDGER} WHERE expense))
)
GROUP BY ALL
"""

_WEEK_COLUMNS = ", ".join(
    f"max(total_spend) FILTER (week_of_year = {week}) AS week_{week:02d}"
    for week in range(1, 54)
)

CALENDAR_HEATMAP_WIDE = f"""
SELECT account_id, year, day_of_week, {_WEEK_COLUMNS} FROM ({CALENDAR_HEATMAP}) GROUP BY ALL
"""

WEEKDAY_PROFILE = f"""
SELECT account_id, weekday::INT AS day_of_week,
       dayname(DATE '2024-01-01' + weekday::INT) AS day_name,
       sum(spend)::DECIMAL(22, 2) AS total_spend, nullif(count(spend), 0) AS expense_count,
       avg(spend) AS avg_expense
FROM (
    SELECT account_id, isodow(transaction_date) - 1 AS weekday, spend FROM {LEDGER} WHERE expense
    UNION ALL
    SELECT account_id, unnest(range(7)), NULL FROM (SELECT DISTINCT account_id FROM {LEDGER})
)
GROUP BY ALL
"""

AMOUNT_HISTOGRAM = f"""
SELECT account_id, bucket::INT AS bucket_no, {BUCKET_NAMES}[bucket] AS amount_bucket,
       count(spend) AS expense_count, coalesce(sum(spend), 0)::DECIMAL(22, 2) AS total_spend
FROM (
    SELECT account_id, {BUCKET_NUMBER} AS bucket, spend FROM {LEDGER} WHERE expense
    UNION ALL
    SELECT account_id, unnest(range(1, 6)), NULL
    FROM (SELECT DISTINCT account_id FROM {LEDGER} WHERE expense)
)
GROUP BY ALL
"""

EQUAL_WIDTH_HISTOGRAM = f"""
WITH spent AS (SELECT account_id, spend FROM {LEDGER} WHERE expense),
bins AS (
    SELECT account_id, bin::INT AS bin_no, ((bin - 1) * width)::DECIMAL(22, 2) AS lower_bound,
           (bin * width)::DECIMAL(22, 2) AS upper_bound
    FROM (
        SELECT account_id, (((100 * max(spend))::BIGINT + 19) // 20) * 0.01 AS width
        FROM spent GROUP BY ALL
    ), range(1, 21) numbers(bin)
)
SELECT bins.*, count(spend) AS expense_count,
       coalesce(sum(spend), 0)::DECIMAL(22, 2) AS total_spend
FROM bins LEFT JOIN spent
  ON bins.account_id IS NOT DISTINCT FROM spent.account_id
 AND spend > lower_bound AND spend <= upper_bound
GROUP BY ALL
"""

CATEGORY_TOTALS = f"""
SELECT account_id, category_code, category_label, category_color, count(*) AS transaction_count,
       sum(spend)::DECIMAL(22, 2) AS total_spent, avg(spend) AS avg_transaction,
       max(spend) AS max_transaction, min(transaction_date) AS first_seen,
       max(transaction_date) AS last_seen,
       row_number() OVER (
           PARTITION BY account_id ORDER BY sum(spend) DESC, category_code
       )::INT AS spend_rank
FROM {LEDGER} LEFT JOIN dim_categories USING (category_code)
WHERE expense GROUP BY 1, 2, 3, 4
"""

CATEGORY_BREAKDOWN = f"""
SELECT *, sum(total_spend) OVER (PARTITION BY account_id)::DECIMAL(22, 2) AS account_total,
       100 * total_spend / account_total AS share_pct
FROM (
    SELECT account_id, least(t.spend_rank, 11) AS spend_rank,
           if(t.spend_rank > 10, 'OTHER_REST', t.category_code) AS category_code,
           sum(total_spent)::DECIMAL(22, 2) AS total_spend
    FROM ({CATEGORY_TOTALS}) t GROUP BY 1, 2, 3
)
"""

CATEGORY_TREND = f"""
SELECT t.account_id, strftime(transaction_date, '%Y-%m') AS period_label, t.category_code,
       spend_rank,
       sum(if(f.category_code = t.category_code, spend, 0))::DECIMAL(22, 2) AS total_spend
FROM ({CATEGORY_TOTALS}) t JOIN {LEDGER} f ON t.account_id IS NOT DISTINCT FROM f.account_id
WHERE expense AND spend_rank <= 8 GROUP BY ALL
"""

_RANK_COLUMNS = ", ".join(
    f"max(category_code) FILTER (spend_rank = {rank}) AS category_{rank},"
    f" max(total_spend) FILTER (spend_rank = {rank}) AS spend_{rank}"
    for rank in range(1, 9)
)

CATEGORY_TREND_WIDE = f"""
SELECT account_id, period_label, {_RANK_COLUMNS} FROM ({CATEGORY_TREND}) GROUP BY ALL
"""

_MERCHANT_TOTALS = f"""(
    SELECT account_id, merchant_name, category_code, sum(spend)::DECIMAL(22, 2) AS total_spent
    FROM {LEDGER} WHERE expense AND merchant_name IS NOT NULL GROUP BY ALL
)"""

CATEGORY_DRILLDOWN = f"""
SELECT t.account_id, t.category_code, transaction_count, t.total_spent,
       avg_transaction AS avg_spend, max_transaction AS max_spend,
       coalesce(list(
           struct_pack(merchant_name, total_spent := m.total_spent)
           ORDER BY m.total_spent DESC, merchant_name
       ) FILTER (merchant_name IS NOT NULL), [])[1:10] AS top_merchants
FROM ({CATEGORY_TOTALS}) t LEFT JOIN {_MERCHANT_TOTALS} m
  ON t.account_id IS NOT DISTINCT FROM m.account_id AND t.category_code = m.category_code
GROUP BY 1, 2, 3, 4, 5, 6
"""

_MERCHANT_RANK = """row_number() OVER (
    PARTITION BY account_id ORDER BY total_spent DESC, merchant_name, category_code
)::INT AS spend_rank"""

TOP_MERCHANTS = f"""
SELECT account_id, {_MERCHANT_RANK}, merchant_name, category_code, total_spent
FROM {_MERCHANT_TOTALS} QUALIFY spend_rank <= 15
"""


def _leaderboard_sql(account_expr: str) -> str:
    return f"""
        SELECT account_id, {_MERCHANT_RANK}, * EXCLUDE (account_id)
        FROM (
            SELECT {account_expr} AS account_id, upper(f.merchant_name) AS merchant_name, category_code,
                   count(*) AS visits, sum(spend)::DECIMAL(22, 2) AS total_spent,
                   avg(spend) AS avg_spend, min(transaction_date) AS first_visit,
                   max(transaction_date) AS last_visit
            FROM {LEDGER} f WHERE expense AND f.merchant_name <> '' GROUP BY 1, 2, 3
        )
        QUALIFY spend_rank <= 50
    """


MERCHANT_LEADERBOARD = _leaderboard_sql("f.account_id")

COMBINED_MERCHANT_LEADERBOARD = (
    f"SELECT * EXCLUDE (account_id) FROM ({_leaderboard_sql('NULL')})"
)
