"""DuckDB SQL fragments shared by the reference queries."""

IS_EXPENSE = (
    "coalesce(amount_pln < 0, false) AND category_code NOT IN ('INCOME', 'TRANSFER')"
)

STAGED_DEDUPLICATED = "(SELECT DISTINCT * FROM staged_transactions)"


def ledger_sql(source: str) -> str:
    """Build a subquery that adds year and month and splits the amount into spend and income."""
    return f"""(
        SELECT *, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
               {IS_EXPENSE} AS expense, abs(amount_pln) AS abs_amount,
               if(expense, abs_amount, 0) AS spend, if(expense, 0, abs_amount) AS income
        FROM {source}
    )"""


LEDGER = ledger_sql("fact_transactions")


def matches(text_col: str) -> str:
    """Build a predicate that is true when ``text_col`` is not blank and matches ``rule_pattern``."""
    return rf"""
        regexp_matches({text_col}, '[^\s\x0b\x85\p{{Z}}]') AND CASE
            WHEN regexp_matches(rule_pattern, '^[\pL ]+$')
            THEN contains(lower({text_col}), lower(rule_pattern))
            ELSE regexp_matches({text_col}, rule_pattern, 'i') END
    """


def categorize_sql(source: str, text_col: str = "raw_description") -> str:
    """Build a query adding the category, pattern and priority of the first rule to match ``text_col``."""
    return f"""
        SELECT filed.*, coalesce(winner.category_code, 'OTHER') AS category_code,
               winner.rule_pattern, winner.category_priority
        FROM {source} filed LEFT JOIN (
            SELECT * FROM (SELECT DISTINCT {text_col} FROM {source})
            JOIN category_rules ON {matches(text_col)}
            QUALIFY row_number() OVER (
                PARTITION BY {text_col} ORDER BY category_priority, pattern_no
            ) = 1
        ) winner USING ({text_col})
    """


def ratio_sql(
    numerator: str, denominator: str, scale: int = 4, precision: int = 18
) -> str:
    """Build a ratio in integer arithmetic, rounded half away from zero; null on division by zero."""
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    magnitude = (
        f"(abs({dividend}) * {2 * 10**scale} + abs({divisor})) // (2 * abs({divisor}))"
    )
    unscaled_value = (
        f"(sign({dividend}) * sign({divisor}) * ({magnitude}))::DECIMAL(30, 0)"
    )
    return f"({unscaled_value} * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def rolling_spend_sql(
    from_days_ago: int, to_days_ago: int = 0, day: str = "spend_date"
) -> str:
    """Build a window expression summing ``daily_spend`` per account over a trailing date range."""
    return f"""coalesce(sum(daily_spend) OVER (
        PARTITION BY account_id ORDER BY {day} - DATE '1970-01-01'
        RANGE BETWEEN {from_days_ago} PRECEDING AND {to_days_ago} PRECEDING
    ), 0)::DECIMAL(22, 2)"""


def month_over_month_sql(source: str) -> str:
    """Build a query comparing monthly spend per account and category to the prior calendar month."""
    return f"""
        WITH monthly AS (
            SELECT account_id, year, month, category_code,
                   sum(spend)::DECIMAL(22, 2) AS total_spend, count(*) AS transaction_count,
                   {ratio_sql("sum(spend)", "count(*)", 2, 12)} AS avg_transaction,
                   max(spend) AS max_transaction, min(spend) AS min_transaction
            FROM {source} WHERE expense GROUP BY 1, 2, 3, 4
        )
        SELECT m.*, (m.total_spend - p.total_spend)::DECIMAL(22, 2) AS mom_change_abs,
               {ratio_sql("(m.total_spend - p.total_spend) * 100", "p.total_spend")} AS mom_change_pct
        FROM monthly m LEFT JOIN monthly p
          ON m.account_id IS NOT DISTINCT FROM p.account_id AND m.category_code = p.category_code
         AND m.year * 12 + m.month = p.year * 12 + p.month + 1
    """


BUCKET_NUMBER = """CASE WHEN abs_amount <= 10 THEN 1 WHEN abs_amount <= 50 THEN 2
    WHEN abs_amount <= 200 THEN 3 WHEN abs_amount <= 500 THEN 4 ELSE 5 END"""

BUCKET_NAMES = """['micro (<10)', 'small (10-50)', 'medium (50-200)', 'large (200-500)',
    'major (500+)']"""
