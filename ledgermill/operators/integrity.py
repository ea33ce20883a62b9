"""Data integrity checks for the database constraints that file storage does not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ledgermill.functions.descriptions import TRANSACTION_TYPES
from ledgermill.operators.relational import union_all
from ledgermill.operators.staging import LOAD_STATUSES


def run_integrity_checks(
    loads: DataFrame, staged: DataFrame, facts: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one row per uniqueness, not-null, domain and foreign-key rule, with its violations."""
    amounts_present = col("amount_pln").isNotNull() & col("balance_pln").isNotNull()
    results = {
        "load_hash_unique": _check_unique(loads, "file_hash"),
        "load_status_valid": _check_condition(
            loads, col("load_status").isin(*LOAD_STATUSES)
        ),
        "staged_raw_id_unique": _check_unique(staged, "raw_id"),
        "staged_load_exists": _check_foreign_key(staged, "load_id", loads),
        "staged_amounts_present": _check_condition(staged, amounts_present),
        "fact_raw_id_unique": _check_unique(facts, "raw_id"),
        "fact_load_exists": _check_foreign_key(facts, "load_id", loads),
        "fact_type_valid": _check_condition(
            facts, col("transaction_type").isin(*TRANSACTION_TYPES)
        ),
        "fact_category_id_exists": _check_foreign_key(facts, "category_id", categories),
        "fact_category_code_exists": _check_foreign_key(
            facts, "category_code", categories
        ),
    }
    return union_all(
        result.select(lit(rule).alias("rule"), "*") for rule, result in results.items()
    )


def _check_unique(df: DataFrame, column: str) -> DataFrame:
    """Count duplicate values in ``column``, excluding the first occurrence of each."""
    return _summarize_violations(df.groupBy(column).count(), col("count") - 1)


def _check_condition(df: DataFrame, condition: Column) -> DataFrame:
    """Count the rows for which ``condition`` is false."""
    return _summarize_violations(df.withColumn("count", lit(1)), when(~condition, 1))


def _check_foreign_key(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Count the rows whose non-null key is missing from ``parent``.

    Rows are aggregated by key before the join to avoid skew.
    """
    parent_keys = parent.select(column, lit(True).alias("is_known")).distinct()
    is_orphaned = col(column).isNotNull() & col("is_known").isNull()
    key_counts = df.groupBy(column).count().join(parent_keys, column, "left")
    return _summarize_violations(key_counts, when(is_orphaned, col("count")))


def _summarize_violations(counts: DataFrame, violations: Column) -> DataFrame:
    return counts.agg(
        coalesce(F.sum("count"), lit(0)).alias("rows_checked"),
        coalesce(F.sum(violations), lit(0)).alias("violations"),
    )
