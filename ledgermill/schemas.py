"""Schema definitions for every table that the library reads or writes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions.money import MONEY_TYPE, RATIO_TYPE, TOTAL_TYPE
from ledgermill.operators.ledger import with_row_features

# Partition key that groups accounts by hash range.
ACCOUNT_GROUP = "account_group"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        by_month: Whether it has ``year`` and ``month`` columns and can be overwritten by month.
        by_account: Whether its layout lets reads of specific accounts skip the other accounts.
        by_load: Whether its rows have a ``load_id`` and are excluded once that load is withdrawn.
        folders: Partition key in the store, either a column name or ``ACCOUNT_GROUP``.
        complete: Transform that derives the columns missing from externally written files.
        key: Columns that form the unique key, if any.
        order: Lookup columns, used as the sort order during compaction. Defaults to ``key``.
    """

    name: str
    columns: Mapping[str, str]
    by_month: bool = False
    by_account: bool = False
    by_load: bool = False
    folders: str | None = None
    complete: Callable[[DataFrame], DataFrame] | None = None
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, for DataFrame readers and ``CREATE TABLE``."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema.

        Uses ``VALUES`` because Spark optimizes an empty one away before column pruning.
        """
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} FROM VALUES (0) LIMIT 0")


# Source tables.

STATEMENT_FILES = Table(
    "statement_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "file_text": "string",
    },
)
STATEMENT_LOADS = Table(
    "statement_loads",
    {
        "load_id": "bigint",
        "file_name": "string",
        "file_hash": "string",
        "file_size_bytes": "bigint",
        "account_id": "string",
        "bank_format": "string",
        "transactions_parsed": "int",
        "loaded_at": "timestamp_ntz",
        "load_status": "string",
        "error_message": "string",
    },
)
STAGED_TRANSACTIONS = Table(
    "staged_transactions",
    {
        "raw_id": "bigint",
        "load_id": "bigint",
        "account_id": "string",
        "transaction_date": "date",
        "booking_date": "date",
        "raw_description": "string",
        "amount_raw": "string",
        "balance_raw": "string",
        "amount_pln": MONEY_TYPE,
        "balance_pln": MONEY_TYPE,
        "currency": "string",
        "inserted_at": "timestamp_ntz",
        "is_processed": "int",
    },
)
FACT_TRANSACTIONS = Table(
    "fact_transactions",
    {
        "transaction_id": "bigint",
        "raw_id": "bigint",
        "load_id": "bigint",
        "account_id": "string",
        "transaction_date": "date",
        "amount_pln": MONEY_TYPE,
        "balance_pln": MONEY_TYPE,
        "currency": "string",
        "transaction_type": "string",
        "description_clean": "string",
        "merchant_name": "string",
        "city": "string",
        "category_code": "string",
        "category_id": "bigint",
        "created_at": "timestamp_ntz",
    },
    key=("raw_id",),
)
DIM_CATEGORIES = Table(
    "dim_categories",
    {
        "category_id": "bigint",
        "category_code": "string",
        "category_label": "string",
        "category_color": "string",
        "is_expense": "int",
        "sort_order": "int",
        "created_at": "timestamp_ntz",
    },
    key=("category_id",),
)
CATEGORY_RULES = Table(
    "category_rules",
    {
        "rule_id": "bigint",
        "category_priority": "int",
        "category_code": "string",
        "pattern_no": "int",
        "rule_pattern": "string",
    },
)
SPEND_FORECASTS = Table(
    "spend_forecasts",
    {
        "forecast_id": "bigint",
        "account_id": "string",
        "predicted_at": "timestamp_ntz",
        "target_month": "date",
        "category_code": "string",
        "predicted_spend": MONEY_TYPE,
        "prediction_lower": MONEY_TYPE,
        "prediction_upper": MONEY_TYPE,
    },
)
MODEL_OUTPUTS = Table(
    "model_outputs",
    {
        "output_id": "bigint",
        "model_kind": "string",
        "account_id": "string",
        "predicted_at": "timestamp_ntz",
        "target_month": "date",
        "category_code": "string",
        "predicted_spend": MONEY_TYPE,
        "prediction_lower": MONEY_TYPE,
        "prediction_upper": MONEY_TYPE,
    },
)
MODEL_VERSIONS = Table(
    "model_versions",
    {
        "model_id": "bigint",
        "account_id": "string",
        "model_kind": "string",
        "category_code": "string",
        "model_version": "string",
        "trained_at": "timestamp_ntz",
        "n_samples": "int",
        "categories": "array<string>",
        "fit_metrics": "struct<cv_mape:double,train_mae:double,train_mape:double,train_r2:double>",
    },
)

# Tables managed by the store.

_CATEGORY_MONTH_COLUMNS = {
    "account_id": "string",
    "year": "int",
    "month": "int",
    "category_code": "string",
}
_ACCOUNT_DAY_COLUMNS = {
    "account_id": "string",
    "spend_date": "date",
    "year": "int",
    "month": "int",
}
_AGGREGATE_LAYOUT = {"by_month": True, "by_account": True, "folders": ACCOUNT_GROUP}

LOADS = Table(
    "statement_loads",
    {
        **STATEMENT_LOADS.columns,
        "file_id": "bigint",
        "lines_rejected": "bigint",
        "newest_first": "int",
        "is_unreadable": "int",
    },
    by_load=True,
    order=("file_hash", "load_id"),
)
WITHDRAWN_LOADS = Table(
    "withdrawn_loads", {**LOADS.columns, "withdrawn_at": "timestamp_ntz"}
)
STAGED = Table(
    "staged_transactions",
    {
        **STAGED_TRANSACTIONS.columns,
        "line_no": "int",
        "description_overflow": "string",
        "transaction_type": "string",
        "reference_number": "string",
        "merchant_raw": "string",
        "city_raw": "string",
    },
    by_load=True,
    order=("raw_id",),
)
PROCESSED_ROWS = Table(
    "processed_rows",
    {"raw_id": "bigint", "load_id": "bigint"},
    by_load=True,
    order=("raw_id",),
)
REJECTED_LINES = Table(
    "rejected_lines",
    {
        "file_id": "bigint",
        "line_no": "int",
        "line": "string",
        "reason": "string",
        "load_id": "bigint",
    },
    by_load=True,
)
SEEN_FILES = Table(
    "seen_files",
    {"inbox_name": "string", "modified_ns": "bigint", "listed_bytes": "bigint"},
    order=("modified_ns", "inbox_name"),
)
ARCHIVED_FILES = Table(
    "archived_files",
    {
        "file_id": "bigint",
        "file_hash": "string",
        **SEEN_FILES.columns,
        "archive_name": "string",
        "run_no": "int",
    },
)
SET_ASIDE_FILES = Table(
    "set_aside_files",
    {
        **SEEN_FILES.columns,
        "file_id": "bigint",
        "file_name": "string",
        "file_hash": "string",
        "cause": "string",
        "error_message": "string",
        "failed_at": "timestamp_ntz",
    },
    key=tuple(SEEN_FILES.columns),
)
FAILED_STEPS = Table(
    "failed_steps",
    {"failed_at": "timestamp_ntz", "step": "string", "error_message": "string"},
)
FACTS = Table(
    "fact_transactions",
    {
        **FACT_TRANSACTIONS.columns,
        "abs_amount": MONEY_TYPE,
        "is_expense": "int",
        "year": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
        "week_of_year": "int",
        "quarter": "int",
        "is_weekend": "int",
        "is_month_start": "int",
        "is_month_end": "int",
    },
    by_month=True,
    by_account=True,
    by_load=True,
    folders="year",
    complete=with_row_features,
    key=FACT_TRANSACTIONS.key,
)
AGG_MONTHLY_SPENDING = Table(
    "agg_monthly_spending",
    {
        **_CATEGORY_MONTH_COLUMNS,
        "total_spend": TOTAL_TYPE,
        "transaction_count": "bigint",
        "avg_transaction": MONEY_TYPE,
        "max_transaction": MONEY_TYPE,
        "min_transaction": MONEY_TYPE,
        "mom_change_abs": TOTAL_TYPE,
        "mom_change_pct": RATIO_TYPE,
    },
    key=tuple(_CATEGORY_MONTH_COLUMNS),
    **_AGGREGATE_LAYOUT,
)
AGG_DAILY_SPENDING = Table(
    "agg_daily_spending",
    {
        **_ACCOUNT_DAY_COLUMNS,
        "day_of_week": "int",
        "total_expenses": TOTAL_TYPE,
        "total_income": TOTAL_TYPE,
        "net_flow": TOTAL_TYPE,
        "transaction_count": "bigint",
        "closing_balance": MONEY_TYPE,
        "closing_transaction_id": "bigint",
    },
    key=("account_id", "spend_date"),
    **_AGGREGATE_LAYOUT,
)
AGG_ROLLING_SPEND = Table(
    "agg_rolling_spend",
    {
        **_ACCOUNT_DAY_COLUMNS,
        "daily_spend": TOTAL_TYPE,
        "rolling_7d_spend": TOTAL_TYPE,
        "rolling_30d_spend": TOTAL_TYPE,
        "spending_velocity": TOTAL_TYPE,
    },
    key=("account_id", "spend_date"),
    **_AGGREGATE_LAYOUT,
)
CURRENT_FORECASTS = Table(
    "current_forecasts",
    {
        **_CATEGORY_MONTH_COLUMNS,
        "predicted_at": "timestamp_ntz",
        "forecast_id": "bigint",
        "predicted_spend": TOTAL_TYPE,
        "prediction_lower": TOTAL_TYPE,
        "prediction_upper": TOTAL_TYPE,
    },
    by_month=True,
    key=tuple(_CATEGORY_MONTH_COLUMNS),
)
# Provenance of forecasts generated by this library; null for imported forecasts.
FORECAST_BASIS_COLUMNS = {
    "bounds_source": "string",
    "facts_seen": "bigint",
    "lag_1m_spend": TOTAL_TYPE,
}
FORECASTS = Table(
    "current_forecasts",
    {**CURRENT_FORECASTS.columns, **FORECAST_BASIS_COLUMNS},
    key=CURRENT_FORECASTS.key,
    **_AGGREGATE_LAYOUT,
)
REPORT_EDITIONS = Table(
    "report_editions",
    {"account_id": "string", "edition": "string"},
    key=("account_id",),
)
MODEL_REGISTRY = Table(
    "model_registry",
    {
        "model_kind": "string",
        "account_id": "string",
        "category_code": "string",
        "model_version": "string",
        "n_samples": "bigint",
        "first_month": "string",
        "last_month": "string",
        "train_mae": "double",
        "trained_at": "timestamp_ntz",
        "run_folder": "string",
    },
)
TREND_FITS = Table(
    "trend_fits",
    {
        "account_id": "string",
        "category_code": "string",
        "periods": "array<int>",
        "totals": f"array<{TOTAL_TYPE}>",
        "has_seasonality": "int",
        "level": "double",
        "slope": "double",
        "changepoints": "array<double>",
        "bends": "array<double>",
        "seasonal": "array<double>",
        "variance": "array<double>",
        "variance_linear": "array<double>",
        "variance_quadratic": "double",
        "variance_cubic": "double",
        "degrees_of_freedom": "double",
        "train_mae": "double",
    },
)
TREND_MODELS = Table(
    "trend_models",
    {**TREND_FITS.columns, "model_version": "string", "trained_at": "timestamp_ntz"},
    by_account=True,
)
