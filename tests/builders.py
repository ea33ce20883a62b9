"""Builders for small test tables and statements. All accounts, cards and merchants are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from ledgermill.operators.categories import RuleSet
from ledgermill.operators.ledger import with_row_features
from ledgermill.plans.aggregates import refresh_aggregates
from ledgermill.plans.withdrawal import withdraw_loads
from ledgermill.schemas import FACT_TRANSACTIONS, FACTS, LOADS, MODEL_VERSIONS, Table
from ledgermill.sources.store import Store

ACCOUNT = "00000000000000111122223333"
CARD_PAYMENT_PREFIX = "DOP. VISA 000000******0001 PŁATNOŚĆ KARTĄ"
NOON = datetime(2026, 5, 1, 12)

RULE_SET = RuleSet.from_patterns(
    {
        "INCOME": ["wynagrodz"],
        "RENT": ["^rent$", "czynsz"],
        "GROCERIES": ["piekarnia", "spożywczy"],
        "DINING": ["kawiarnia"],
        "TRANSFER": ["przelew"],
    }
)

_METRICS = ("cv_mape", "train_mae", "train_mape", "train_r2")
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
    MODEL_VERSIONS.columns["fit_metrics"]: pa.struct(
        dict.fromkeys(_METRICS, pa.float64())
    ),
}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return table.conform(
        spark.createDataFrame(make_arrow_table(table, rows), table.ddl)
    )


def write_table(path: Path, table: Table, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def make_fact_row(
    row_id: int, day: str | date, amount, category: str = "GROCERIES", **overrides
) -> dict:
    return {
        "transaction_id": row_id,
        "raw_id": row_id,
        "load_id": 1,
        "account_id": ACCOUNT,
        "transaction_date": date.fromisoformat(str(day)),
        "amount_pln": Decimal(str(amount)),
        "balance_pln": Decimal(1000),
        "currency": "PLN",
        "transaction_type": "UNKNOWN",
        "description_clean": "piekarnia",
        "category_code": category,
        "created_at": NOON,
        **overrides,
    }


def make_staged_row(raw_id: int, description: str = "piekarnia", **overrides) -> dict:
    return {
        "raw_id": raw_id,
        "load_id": 1,
        "account_id": ACCOUNT,
        "transaction_date": date(2026, 4, 1),
        "raw_description": description,
        "amount_raw": "-10,00 PLN",
        "balance_raw": "90,00 PLN",
        "amount_pln": Decimal(-10),
        "balance_pln": Decimal(90),
        "inserted_at": NOON,
        "is_processed": 0,
        **overrides,
    }


def make_load_row(load_id: int, status: str = "SUCCESS", **overrides) -> dict:
    return {
        "load_id": load_id,
        "file_name": f"statement-{load_id}.pdf",
        "file_hash": f"{load_id:064x}",
        "file_size_bytes": 1,
        "bank_format": "pl_single_line",
        "loaded_at": NOON,
        "load_status": status,
        **overrides,
    }


def make_facts_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, FACT_TRANSACTIONS, rows)


def add_facts(store: Store, rows: Iterable[Mapping]) -> None:
    with store.transaction() as tx:
        tx.append(FACTS, with_row_features(make_facts_df(store.spark, rows)))


def add_load(store: Store, load_id: int, rows: Iterable[dict]) -> None:
    """Append a load log entry and its facts, then refresh the aggregates."""
    with store.transaction() as tx:
        tx.append(LOADS, make_df(store.spark, LOADS, [make_load_row(load_id)]))
    add_facts(store, (row | {"load_id": load_id} for row in rows))
    refresh_aggregates(store)


def withdraw(store: Store, load_id: int) -> DataFrame:
    return withdraw_loads(store, store.read(LOADS).filter(f"load_id = {load_id}"))


def make_statement(*lines: str, account: str = ACCOUNT) -> str:
    return "\n".join(
        ["Transaction list", f"Account: {account[:2]} {account[2:]}", *lines]
    )


def make_debit_line(amount: int) -> str:
    return f"{amount} Mar 2026 piekarnia -{amount},00 PLN 100,00 PLN"


def write_statement(inbox: Path, name: str, *lines: str) -> None:
    (inbox / name).write_bytes(make_statement(*lines).encode())


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns in ascending order, as scalars for one column or tuples for several."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
