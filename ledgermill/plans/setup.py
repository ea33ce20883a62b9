"""Initialize a store, seed its categories and bootstrap it from existing tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ledgermill.functions.dates import date_to_period
from ledgermill.operators.ledger import with_row_features
from ledgermill.runtime import run_concurrently
from ledgermill.schemas import (
    AGG_DAILY_SPENDING,
    DIM_CATEGORIES,
    FACT_TRANSACTIONS,
    FACTS,
    LOADS,
    AGG_MONTHLY_SPENDING,
    PROCESSED_ROWS,
    REJECTED_LINES,
    STAGED,
    Table,
)
from ledgermill.sources.database import Database
from ledgermill.sources.store import Store

CORE_TABLES = (
    LOADS,
    STAGED,
    PROCESSED_ROWS,
    REJECTED_LINES,
    DIM_CATEGORIES,
    FACTS,
    AGG_MONTHLY_SPENDING,
    AGG_DAILY_SPENDING,
)

# The store tracks the highest ID issued for each column in a watermark of the same name.
ID_COLUMNS = ("load_id", "raw_id", "transaction_id")


def init_store(store: Store, categories: DataFrame) -> None:
    """Create any missing tables and insert any missing category codes. Idempotent."""
    with store.transaction() as tx:
        is_seeded = bool(tx.parts(DIM_CATEGORIES))
        for table in CORE_TABLES:
            tx.create(table)
        missing_categories = categories.join(
            tx.read(DIM_CATEGORIES), "category_code", "left_anti"
        )
        if not is_seeded or not missing_categories.isEmpty():
            tx.append(DIM_CATEGORIES, missing_categories)


def register_external_tables(
    store: Store, sources: Sequence[tuple[Table, str]]
) -> None:
    """Register the existing Parquet tables at the given paths with the store.

    The files are read in place and never modified. New IDs start above the highest existing ID.
    """
    max_ids_per_table = run_concurrently(
        store.spark,
        *(partial(_get_max_ids, store, table, path) for table, path in sources),
    )
    with store.transaction() as tx:
        for (table, path), max_id_rows in zip(sources, max_ids_per_table):
            tx.adopt(table, path, [row.period for row in max_id_rows if table.by_month])
            for id_col in set(ID_COLUMNS).intersection(table.columns):
                tx.set_mark(
                    id_col,
                    max([tx.mark(id_col), *(row[id_col] for row in max_id_rows)]),
                )


def import_facts(store: Store, database: Database) -> int:
    """Bootstrap an empty store from a database's fact table and return the imported row count."""
    with store.transaction() as tx:
        if any(tx.parts(table) for table in (LOADS, STAGED, FACTS)):
            raise ValueError(
                f"{store.root} has rows, whose ids could clash with the database's"
            )
        facts = database.read(FACT_TRANSACTIONS, split_by="raw_id")
        imported_facts = tx.append(FACTS, with_row_features(facts))
        row_count, *max_ids = imported_facts.agg(
            count("*"), *map(F.max, ID_COLUMNS)
        ).first()
        for id_col, max_id in zip(ID_COLUMNS, max_ids):
            tx.set_mark(id_col, max_id or 0)
    return row_count


def _get_max_ids(store: Store, table: Table, path: str) -> list[Row]:
    """Return the table's maximum IDs: one row per month partition, or one row if unpartitioned."""
    max_id_exprs = [
        F.max(id_col).alias(id_col) for id_col in ID_COLUMNS if id_col in table.columns
    ]
    if not max_id_exprs:
        return []
    period = (
        date_to_period("transaction_date") if table.by_month else lit(None).cast("int")
    )
    df = store.spark.read.schema(table.ddl).parquet(path)
    return df.groupBy(period.alias("period")).agg(*max_id_exprs).collect()
