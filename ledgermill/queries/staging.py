"""Queries that summarize, repair and audit staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import integrity, overlaps, staging
from ledgermill.sources.tables import TableFolder


def amount_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-parse null amounts and balances from their raw strings."""
    return staging.repair_amounts(TableFolder(spark, data_dir).staged)


def transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction type and reference number of each staged row."""
    staged_df = staging.with_type_and_reference_number(
        TableFolder(spark, data_dir).staged
    )
    return staging.once_each(staged_df, "transaction_type", "reference_number")


def merchant_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the merchant and city from each staged card or mobile payment."""
    staged_df = staging.with_merchant_and_city(TableFolder(spark, data_dir).staged)
    return staging.once_each(staged_df, "merchant", "city")


def processed_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each staged row's processed flag with its presence in the mart."""
    tables = TableFolder(spark, data_dir)
    return staging.reconcile_processed_flags(tables.staged, tables.facts)


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows of logged loads that are not yet in the mart."""
    tables = TableFolder(spark, data_dir)
    return staging.get_pending_rows(
        staging.filter_by_logged_loads(tables.staged, tables.loads), tables.facts
    )


def staging_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged load: staged and processed counts, date range, debits and credits."""
    tables = TableFolder(spark, data_dir)
    return staging.staging_summary(tables.loads, tables.staged)


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each constraint on the load log, staging and fact tables."""
    tables = TableFolder(spark, data_dir)
    return integrity.run_integrity_checks(
        tables.loads, tables.staged, tables.facts, tables.categories
    )


def overlap_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged transactions across overlapping exports."""
    return overlaps.deduplicate_overlaps(TableFolder(spark, data_dir).staged)


def overlap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much overlapping exports inflate each account's monthly spend."""
    return overlaps.overlap_impact(TableFolder(spark, data_dir).facts)
