"""DuckDB reference SQL for the category queries, testing every rule against every description."""

from ledgermill.queries.common_sql import (
    IS_EXPENSE,
    STAGED_DEDUPLICATED,
    categorize_sql,
    ledger_sql,
    matches,
    month_over_month_sql,
)
from ledgermill.queries.staging_sql import MERCHANT_CITY

CATEGORIZED_STAGING = f"({categorize_sql(STAGED_DEDUPLICATED)})"

_CATEGORY_DISPLAY_COLUMNS = """
    coalesce(category_label,
        (SELECT category_label FROM dim_categories WHERE category_code = 'OTHER'))
        AS category_label,
    coalesce(category_color,
        (SELECT category_color FROM dim_categories WHERE category_code = 'OTHER')) AS category_color
"""

CATEGORIZE = f"""
SELECT raw_id, category_code, {_CATEGORY_DISPLAY_COLUMNS}, ({IS_EXPENSE})::INT AS is_expense
FROM {CATEGORIZED_STAGING} LEFT JOIN dim_categories USING (category_code)
"""

CATEGORY_LOOKUP = f"""
SELECT transaction_id, category_code, d.category_id, {_CATEGORY_DISPLAY_COLUMNS}
FROM fact_transactions LEFT JOIN dim_categories d USING (category_code)
"""

CATEGORY_EXPLAIN = f"""
WITH codes AS (
    SELECT category_code AS code, min((category_priority::BIGINT, pattern_no)) AS place,
           min(category_priority) AS priority
    FROM (FROM category_rules
          UNION ALL BY NAME SELECT 'OTHER' AS category_code, 2147483648 AS category_priority)
    GROUP BY code
)
SELECT raw_id, category_code, rule_pattern AS matched_pattern,
       coalesce(list(code ORDER BY place) FILTER (code IS NOT NULL), []) AS checked_categories
FROM {CATEGORIZED_STAGING}
LEFT JOIN codes ON priority < coalesce(category_priority, 2147483649)
GROUP BY ALL
"""

UNCATEGORIZED = f"""
SELECT raw_id, account_id, transaction_date, raw_description, amount_pln, merchant,
       row_number() OVER (
           PARTITION BY account_id ORDER BY amount_pln NULLS LAST, raw_id
       ) AS review_rank
FROM {CATEGORIZED_STAGING} JOIN ({MERCHANT_CITY}) USING (raw_id)
WHERE category_code = 'OTHER'
"""

RULE_COVERAGE = f"""
WITH hits AS (
    SELECT rule_id, first(rule_id) OVER tried AS winner, first(category_code) OVER tried AS filed
    FROM {STAGED_DEDUPLICATED} JOIN category_rules ON {matches("raw_description")}
    WINDOW tried AS (PARTITION BY raw_id ORDER BY category_priority, pattern_no)
)
SELECT rule_id, category_code, rule_pattern, count(winner) AS rows_matched,
       count(*) FILTER (winner = rule_id) AS rows_won,
       count(*) FILTER (filed <> category_code) AS rows_lost_to_other_category,
       CASE WHEN rows_matched = 0 THEN 'unused' WHEN rows_won = 0 THEN 'shadowed'
            ELSE 'active' END AS rule_state
FROM category_rules LEFT JOIN hits USING (rule_id) GROUP BY 1, 2, 3
"""

LOAD_CATEGORY_COUNTS = f"""
SELECT DISTINCT load_id, category_code,
       count(*) OVER (PARTITION BY load_id, category_code) AS category_rows,
       count(*) OVER whole AS load_rows,
       count(DISTINCT category_code) OVER whole AS category_count,
       count(*) FILTER (category_code = 'OTHER') OVER whole AS other_count,
       min(transaction_date) OVER whole AS first_date, max(transaction_date) OVER whole AS last_date
FROM {CATEGORIZED_STAGING} WINDOW whole AS (PARTITION BY load_id)
"""

STAGED_MONTHLY_SPENDING = f"""
SELECT * EXCLUDE (avg_transaction, max_transaction, min_transaction)
FROM ({month_over_month_sql(ledger_sql(CATEGORIZED_STAGING))})
"""
