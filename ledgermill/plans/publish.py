"""Publish the data mart to the Spark catalog for SQL and dashboard clients."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ledgermill.functions.money import TOTAL_TYPE
from ledgermill.operators.aggregates import (
    aggregate_monthly_spending,
    with_month_over_month,
)
from ledgermill.operators.daily import MONTH_DAYS, WEEK_DAYS
from ledgermill.operators.ledger import with_row_features
from ledgermill.operators.rankings import LEADERBOARD_MERCHANT_LIMIT
from ledgermill.operators.relational import union_all
from ledgermill.runtime import run_concurrently
from ledgermill.schemas import (
    AGG_DAILY_SPENDING,
    DIM_CATEGORIES,
    FACTS,
    FORECASTS,
    AGG_MONTHLY_SPENDING,
    Table,
)
from ledgermill.sources.filesystem import HadoopFolder

DEFAULT_SCHEMA = "ledger_mart"

# Partition columns per published table, so client filters benefit from partition pruning.
_PARTITION_COLUMNS = {FACTS.name: ("year", "month")}

_MANAGE_PARTITIONS_CONF = "spark.sql.hive.manageFilesourcePartitions"

# Views are defined in SQL so they persist across sessions and reflect changes to their tables.
VIEWS = {
    "v_monthly_cashflow": """
        SELECT account_id, year, month,
               date_format(make_date(year, month, 1), 'MMM yyyy') AS month_label,
               sum(IF(is_expense = 0, abs_amount, 0.00)) AS total_income,
               sum(IF(is_expense = 1, abs_amount, 0.00)) AS total_expenses,
               sum(IF(is_expense = 1, -abs_amount, abs_amount)) AS net_savings,
               sum(amount_pln) AS net_flow,
               count(*) AS transaction_count,
               try_divide(double(sum(IF(is_expense = 1, abs_amount, 0.00))), sum(is_expense))
                   AS avg_expense_amount
        FROM {schema}.fact_transactions
        GROUP BY account_id, year, month
    """,
    "v_category_totals": """
        SELECT account_id, category_code, category_label, category_color, transaction_count,
               total_spent, double(total_spent) / transaction_count AS avg_transaction,
               max_transaction, first_seen, last_seen,
               row_number() OVER (
                   PARTITION BY account_id ORDER BY total_spent DESC, category_code
               ) AS spend_rank
        FROM (
            SELECT account_id, category_code, count(*) AS transaction_count,
                   sum(abs_amount) AS total_spent, max(abs_amount) AS max_transaction,
                   min(transaction_date) AS first_seen, max(transaction_date) AS last_seen
            FROM {schema}.fact_transactions
            WHERE is_expense = 1
            GROUP BY account_id, category_code
        )
        LEFT JOIN {schema}.dim_categories USING (category_code)
    """,
    "v_merchant_leaderboard": """
        SELECT account_id, spend_rank, merchant AS merchant_name, category_code, visits,
               total_spent, double(total_spent) / visits AS avg_spend, first_visit, last_visit
        FROM (
            SELECT *, row_number() OVER (
                       PARTITION BY account_id ORDER BY total_spent DESC, merchant, category_code
                   ) AS spend_rank
            FROM (
                SELECT account_id, upper(merchant_name) AS merchant, category_code,
                       count(*) AS visits, sum(abs_amount) AS total_spent,
                       min(transaction_date) AS first_visit, max(transaction_date) AS last_visit
                FROM {schema}.fact_transactions
                WHERE is_expense = 1 AND merchant_name <> ''
                GROUP BY account_id, upper(merchant_name), category_code
            )
        )
        WHERE spend_rank <= {leaders}
    """,
}

ROLLING_VIEW = "v_transactions_rolling"

# Pre-aggregate to one row per account and day, so window size is independent of transaction volume.
_ROLLING_VIEW_SQL = """
    SELECT facts.*, days.rolling_7d_spend, days.rolling_30d_spend
    FROM {schema}.fact_transactions facts
    JOIN (
        SELECT account_id, transaction_date,
               CAST(sum(spent) OVER (
                   PARTITION BY account_id ORDER BY unix_date(transaction_date)
                   RANGE {earlier_week_days} PRECEDING
               ) AS {total}) AS rolling_7d_spend,
               CAST(sum(spent) OVER (
                   PARTITION BY account_id ORDER BY unix_date(transaction_date)
                   RANGE {earlier_month_days} PRECEDING
               ) AS {total}) AS rolling_30d_spend
        FROM (
            SELECT account_id, transaction_date, sum(IF(is_expense = 1, abs_amount, 0.00)) AS spent
            FROM {schema}.fact_transactions
            GROUP BY account_id, transaction_date
        )
    ) days
    ON facts.account_id <=> days.account_id AND facts.transaction_date = days.transaction_date
"""

# The column summed for each table or view's control total, which clients use to check completeness.
CONTROL_TOTAL_COLUMNS = {
    FACTS.name: "amount_pln",
    AGG_MONTHLY_SPENDING.name: "total_spend",
    AGG_DAILY_SPENDING.name: "net_flow",
    FORECASTS.name: "predicted_spend",
    "v_monthly_cashflow": "net_savings",
    "v_category_totals": "total_spent",
    "v_merchant_leaderboard": "total_spent",
}


def publish_mart(
    facts: DataFrame, categories: DataFrame, folder: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Publish three tables and three views to a catalog schema and return their control totals.

    Data is written to a new directory under ``folder`` before the table locations are updated, so
    clients keep reading the previous version until the new one is complete. The fact table is
    partitioned by ``year`` and ``month``.
    """
    spark = facts.sparkSession
    root = HadoopFolder(spark, folder).path
    version_dir = f"{root}/{uuid.uuid4().hex}"
    tables = [
        (FACTS, with_row_features(facts)),
        (DIM_CATEGORIES, categories),
        (
            AGG_MONTHLY_SPENDING,
            with_month_over_month(aggregate_monthly_spending(facts)),
        ),
    ]
    run_concurrently(
        spark, *(partial(_write, t, df, f"{version_dir}/{t.name}") for t, df in tables)
    )
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :folder", {"folder": root}
    )
    for table, _ in tables:
        _set_table_location(
            spark, f"{schema}.{table.name}", table, f"{version_dir}/{table.name}"
        )
    for name, query in VIEWS.items():
        view_sql = query.format(schema=schema, leaders=LEADERBOARD_MERCHANT_LIMIT)
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {view_sql}")
    object_kinds = {table.name: "table" for table, _ in tables} | dict.fromkeys(
        VIEWS, "view"
    )
    return union_all(
        compute_control_totals(name, spark.table(f"{schema}.{name}"), object_kind=kind)
        for name, kind in object_kinds.items()
    )


def publish_rolling_view(spark: SparkSession, schema: str = DEFAULT_SCHEMA) -> str:
    """Create a view of the published facts with rolling 7- and 30-day spend and return its name.

    The sums are computed at query time, so a backdated fact also corrects those of existing rows.
    """
    frame_bounds = {
        "earlier_week_days": WEEK_DAYS - 1,
        "earlier_month_days": MONTH_DAYS - 1,
    }
    view_sql = _ROLLING_VIEW_SQL.format(schema=schema, total=TOTAL_TYPE, **frame_bounds)
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.{ROLLING_VIEW} AS {view_sql}")
    return f"{schema}.{ROLLING_VIEW}"


def append_published_facts(facts: DataFrame, schema: str = DEFAULT_SCHEMA) -> None:
    """Append to the published fact table. Views reflect the new rows; the monthly table does not."""
    table_name = f"{schema}.{FACTS.name}"
    df = _repartition_for_write(FACTS, with_row_features(facts))
    df.select(facts.sparkSession.table(table_name).columns).write.insertInto(table_name)


def compute_control_totals(
    name: str, rows: DataFrame, **labels: str | int
) -> DataFrame:
    """Return a single row with the object name, labels, row count and control total."""
    control_total = (
        F.sum(CONTROL_TOTAL_COLUMNS[name])
        if name in CONTROL_TOTAL_COLUMNS
        else lit(None)
    )
    return rows.agg(
        lit(name).alias("object_name"),
        *(lit(value).alias(label) for label, value in labels.items()),
        count("*").alias("row_count"),
        control_total.cast(TOTAL_TYPE).alias("control_total"),
    )


def _repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance by any partition columns for evenly sized files; Spark splits skewed months."""
    partition_cols = _PARTITION_COLUMNS.get(table.name)
    return (
        table.conform(rows).hint("rebalance", *partition_cols)
        if partition_cols
        else table.conform(rows)
    )


def _write(table: Table, rows: DataFrame, folder: str) -> None:
    _repartition_for_write(table, rows).write.parquet(
        folder, partitionBy=_PARTITION_COLUMNS.get(table.name)
    )


def _set_table_location(
    spark: SparkSession, table_name: str, table: Table, folder: str
) -> None:
    sql_args = {"folder": folder}
    partition_cols = _PARTITION_COLUMNS.get(table.name)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    table_ddl = f"{table_name} ({table.ddl}) USING parquet {partition_clause}"
    # Catalog-managed partitions would still point to the old directory after SET LOCATION.
    previous_setting = spark.conf.get(_MANAGE_PARTITIONS_CONF)
    spark.conf.set(_MANAGE_PARTITIONS_CONF, "false")
    try:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table_ddl} LOCATION :folder", sql_args)
    finally:
        spark.conf.set(_MANAGE_PARTITIONS_CONF, previous_setting)
    spark.sql(f"ALTER TABLE {table_name} SET LOCATION :folder", sql_args)
