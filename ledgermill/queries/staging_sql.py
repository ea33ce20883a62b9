"""DuckDB SQL implementations of the staging queries."""

from ledgermill.queries.common_sql import LEDGER, STAGED_DEDUPLICATED

_WHITESPACE_PATTERN = r"[\s\x0b\x85\p{Z}]+"


def _parse_amount_sql(text_expr: str) -> str:
    cleaned_expr = f"regexp_replace(regexp_replace({text_expr}, '{_WHITESPACE_PATTERN}', '', 'g'), '(PLN|EUR)$', '')"
    is_valid_expr = rf"regexp_full_match({cleaned_expr}, '[-+]?\d{{1,10}}([.,]\d\d?)?')"
    return f"CASE WHEN {is_valid_expr} THEN TRY_CAST(replace({cleaned_expr}, ',', '.') AS DECIMAL(12, 2)) END"


AMOUNT_REPAIR = f"""
SELECT *, (amount_pln IS NOT NULL AND balance_pln IS NOT NULL)::INT AS is_repaired
FROM (
    SELECT raw_id, coalesce(amount_pln, {_parse_amount_sql("amount_raw")}) AS amount_pln,
           coalesce(balance_pln, {_parse_amount_sql("balance_raw")}) AS balance_pln
    FROM {STAGED_DEDUPLICATED} s WHERE s.amount_pln IS NULL OR s.balance_pln IS NULL
)
"""

TRANSACTION_TYPE = rf"""
SELECT raw_id,
       CASE WHEN contains(caps, 'BLIK') AND contains(caps, 'ZAKUP') THEN 'BLIK'
            WHEN regexp_matches(caps, 'PLATNOSC KARTA|PŁATNOŚĆ KARTĄ|DOP\. VISA')
            THEN 'CARD_PAYMENT'
            WHEN regexp_matches(caps, 'WYNAGRODZ|ZWROT Z PODATKU|ZFSS|PREMIA') THEN 'TRANSFER_IN'
            WHEN regexp_matches(caps, 'TRANSFER TO|PRZELEW') THEN 'TRANSFER_OUT'
            WHEN regexp_matches(caps, 'OPLATA|OPŁATA') THEN 'BANK_FEE'
            ELSE 'UNKNOWN' END AS transaction_type,
       nullif(regexp_extract(raw_description, '(?i)ref:(\d+)', 1), '') AS reference_number
FROM (SELECT *, upper(raw_description) AS caps FROM {STAGED_DEDUPLICATED})
"""

MERCHANT_CITY = rf"""
WITH parts AS (
    SELECT raw_id, trim(regexp_replace(raw_description, '{_WHITESPACE_PATTERN}', ' ', 'g'), ' ') AS plain,
           regexp_matches(plain, '(?i)Zakup BLIK') AS mobile,
           CASE WHEN NOT mobile
                 AND regexp_matches(plain, '(?i)PLATNOSC KARTA|PŁATNOŚĆ KARTĄ|DOP\. VISA')
                THEN string_split(regexp_extract(' ' || plain, '(?i) \d+\.\d\d PLN (.*)', 1), ' ')
           END AS words
    FROM {STAGED_DEDUPLICATED}
)
SELECT raw_id,
       nullif(CASE WHEN mobile THEN trim(regexp_extract(plain, '(?i)Zakup BLIK(.*?)(ref:|$)', 1))
                   WHEN len(words) = 1 THEN words[1]
                   WHEN regexp_full_match(words[-2], '(?i)K\.\d+')
                   THEN array_to_string(words[1:len(words) - 2], ' ')
                   ELSE array_to_string(words[1:len(words) - 1], ' ') END, '') AS merchant,
       CASE WHEN len(words) > 1 THEN upper(words[-1][1]) || lower(words[-1][2:]) END AS city
FROM parts
"""

PROCESSED_FLAG = f"""
SELECT raw_id, load_id, in_mart,
       CASE WHEN in_mart = 1 AND is_processed <> 1 THEN 'unmarked'
            WHEN in_mart = 0 AND is_processed = 1 THEN 'falsely_marked'
            ELSE 'ok' END AS flag_state
FROM (SELECT *, (raw_id IN (SELECT raw_id FROM fact_transactions))::INT AS in_mart
      FROM {STAGED_DEDUPLICATED})
"""

PENDING_ROWS = f"""
SELECT * FROM {STAGED_DEDUPLICATED}
WHERE load_id IN (SELECT load_id FROM statement_loads)
  AND raw_id NOT IN (SELECT raw_id FROM fact_transactions)
"""

STAGING_SUMMARY = f"""
SELECT load_id, file_name, loaded_at, load_status, transactions_parsed,
       count(raw_id) AS rows_in_staging, count(*) FILTER (is_processed = 1) AS rows_processed,
       min(transaction_date) AS earliest_date, max(transaction_date) AS latest_date,
       coalesce(sum(amount_pln) FILTER (amount_pln < 0), 0)::DECIMAL(22, 2) AS total_expenses,
       coalesce(sum(amount_pln) FILTER (amount_pln > 0), 0)::DECIMAL(22, 2) AS total_income
FROM statement_loads LEFT JOIN {STAGED_DEDUPLICATED} USING (load_id) GROUP BY ALL
"""

INTEGRITY_CHECK = """
SELECT 'load_hash_unique' AS rule, count(*) AS rows_checked,
       count(*) - count(DISTINCT file_hash) AS violations FROM statement_loads
UNION ALL SELECT 'load_status_valid', count(*),
    count(*) FILTER (load_status NOT IN ('SUCCESS', 'PARTIAL', 'FAILED')) FROM statement_loads
UNION ALL SELECT 'staged_raw_id_unique', count(*),
    count(*) - count(DISTINCT raw_id) FROM staged_transactions
UNION ALL SELECT 'staged_load_exists', count(*),
    count(*) FILTER (load_id NOT IN (SELECT load_id FROM statement_loads)) FROM staged_transactions
UNION ALL SELECT 'staged_amounts_present', count(*),
    count(*) FILTER (amount_pln IS NULL OR balance_pln IS NULL) FROM staged_transactions
UNION ALL SELECT 'fact_raw_id_unique', count(*),
    count(*) - count(DISTINCT raw_id) FROM fact_transactions
UNION ALL SELECT 'fact_load_exists', count(*),
    count(*) FILTER (load_id NOT IN (SELECT load_id FROM statement_loads)) FROM fact_transactions
UNION ALL SELECT 'fact_type_valid', count(*),
    count(*) FILTER (transaction_type NOT IN
        ('CARD_PAYMENT', 'BLIK', 'TRANSFER_IN', 'TRANSFER_OUT', 'BANK_FEE', 'UNKNOWN'))
    FROM fact_transactions
UNION ALL SELECT 'fact_category_id_exists', count(*),
    count(category_id) FILTER (category_id NOT IN (SELECT category_id FROM dim_categories))
    FROM fact_transactions
UNION ALL SELECT 'fact_category_code_exists', count(*),
    count(*) FILTER (category_code NOT IN (SELECT category_code FROM dim_categories))
    FROM fact_transactions
"""

_DEDUP_KEY = "account_id, transaction_date, amount_pln, balance_pln"

OVERLAP_DEDUP = f"""
SELECT raw_id, load_id, {_DEDUP_KEY}, occurrence, count(*) OVER same AS loads_seen
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY {_DEDUP_KEY}, raw_description, load_id ORDER BY raw_id
    )::INT AS occurrence
    FROM {STAGED_DEDUPLICATED}
)
WINDOW same AS (PARTITION BY {_DEDUP_KEY}, raw_description, occurrence)
QUALIFY load_id = min(load_id) OVER same
"""

OVERLAP_IMPACT = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY {_DEDUP_KEY}, description_clean, load_id ORDER BY raw_id
    ) AS occurrence
    FROM {LEDGER}
),
flagged AS (
    SELECT *, load_id > min(load_id) OVER (
        PARTITION BY {_DEDUP_KEY}, description_clean, occurrence
    ) AS surplus
    FROM numbered
)
SELECT account_id, year, month, count(*) AS transaction_count,
       count(*) FILTER (surplus) AS surplus_count, sum(spend)::DECIMAL(22, 2) AS reported_spend,
       sum(if(surplus, 0, spend))::DECIMAL(22, 2) AS deduplicated_spend
FROM flagged GROUP BY ALL
"""
