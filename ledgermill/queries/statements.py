"""Queries over the statement files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import staging, statements
from ledgermill.plans.staging import quarantine_rejects
from ledgermill.runtime import materialize
from ledgermill.schemas import REJECTED_LINES
from ledgermill.sources.inbox import arrivals_from_table
from ledgermill.sources.store import Store
from ledgermill.sources.tables import TableFolder


def statement_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, content hash, page count and account number of each statement file."""
    return statements.scan_statements(TableFolder(spark, data_dir).files)


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each file into numbered lines and classify them (header, continuation, dated, etc.)."""
    return statements.statement_lines(TableFolder(spark, data_dir).files)


def statement_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the statement files into typed transactions with their full descriptions."""
    transactions_df = statements.parse_transactions(TableFolder(spark, data_dir).files)
    return transactions_df.drop("amount_raw", "balance_raw")


def statement_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine dated lines that fail to parse, so no transaction is silently dropped."""
    store = Store.scratch(spark)
    quarantine_rejects(store, TableFolder(spark, data_dir).files)
    return store.read(REJECTED_LINES).drop("load_id")


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement files still to be loaded, deduplicated by content hash."""
    tables = TableFolder(spark, data_dir)
    metadata_columns = "file_hash", "file_id", "file_name", "arrived_at"
    arrivals_df = materialize(
        arrivals_from_table(tables.files).select(*metadata_columns)
    )
    return staging.find_new_files(arrivals_df, tables.loads).drop("arrived_at")
