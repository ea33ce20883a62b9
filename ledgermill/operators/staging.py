"""Staging operators: detect new files, parse staged rows and reconcile them with the mart."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    upper,
    when,
)

from ledgermill.functions import descriptions
from ledgermill.functions.money import total_or_zero, parse_amount
from ledgermill.functions.text import null_if_empty, squeeze
from ledgermill.operators.relational import (
    build_id_list_filter,
    build_id_range_filter,
    join_null_safe,
)
from ledgermill.operators.skew import SkewAwareGroups

SUCCESS, PARTIAL, FAILED = LOAD_STATUSES = ("SUCCESS", "PARTIAL", "FAILED")

# Up to this many values are collected and inlined in a scan filter. Larger sets use a join.
_LISTED_HASHES, _LISTED_LOADS = 128, 1024


def once_each(staged: DataFrame, *columns: str) -> DataFrame:
    """Select ``raw_id`` and ``columns``, dropping exact duplicates left by retried writes."""
    return staged.select("raw_id", *columns).distinct()


def prune_load_log(incoming_files: DataFrame, loads: DataFrame) -> DataFrame:
    """Filter the load log to the hashes of the materialized ``incoming_files``, if they are few.

    A compacted log is sorted by hash, so the scan then reads one page per file.
    """
    hash_rows = incoming_files.select("file_hash").limit(_LISTED_HASHES + 1).collect()
    if len(hash_rows) > _LISTED_HASHES:
        return loads
    predicates = (col("file_hash") == file_hash for (file_hash,) in set(hash_rows))
    return loads.filter(reduce(operator.or_, predicates, lit(False)))


def find_previous_attempts(incoming_files: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the load log rows whose file hash appears in ``incoming_files``.

    ``incoming_files`` should be materialized so that Spark knows its size. Spark then broadcasts
    the hashes of a small batch to avoid shuffling the log, and joins a large batch as usual.
    """
    return loads.join(
        incoming_files.select("file_hash").distinct(), "file_hash", "semi"
    )


def find_new_files(incoming_files: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the earliest file for each hash that is not in the load log or has only failed loads.

    ``incoming_files`` holds metadata without file contents, and is read twice.
    """
    order_by = ("arrived_at", "file_id")
    other_columns = (
        name for name in incoming_files.columns if name not in (*order_by, "file_hash")
    )
    deduplicated = incoming_files.groupBy("file_hash").agg(
        F.min(struct(*order_by, *other_columns)).alias("first"),
        count("*").alias("arrival_count"),
    )
    logged = (
        find_previous_attempts(incoming_files, loads)
        .groupBy("file_hash")
        .agg(_is_loaded())
    )
    return (
        deduplicated.join(logged, "file_hash", "left")
        .filter(~col("is_loaded").eqNullSafe(True))
        .select(
            "file_hash",
            "first.*",
            "arrival_count",
            col("is_loaded").isNotNull().cast("int").alias("is_retry"),
        )
    )


def with_decoding_errors(incoming_files: DataFrame, loads: DataFrame) -> DataFrame:
    """Add ``error_message`` for files that are not loaded and were unreadable on the last attempt.

    It is null for all other files, including readable files with no transactions.
    """
    error = when(col("is_unreadable") == 1, col("error_message"))
    unreadable = (
        find_previous_attempts(incoming_files, loads)
        .groupBy("file_hash")
        .agg(_is_loaded(), max_by(error, "load_id").alias("error_message"))
        .filter("NOT is_loaded AND error_message IS NOT NULL")
    )
    return join_null_safe(
        incoming_files, unreadable.drop("is_loaded"), ["file_hash"], "left"
    )


def with_type_and_reference_number(df: DataFrame) -> DataFrame:
    """Add ``transaction_type`` and ``reference_number``, parsed from ``raw_description``."""
    return (
        df.withColumn("_upper", upper("raw_description"))
        .withColumn("transaction_type", descriptions.transaction_type(col("_upper")))
        .withColumn(
            "reference_number", descriptions.reference_number("raw_description")
        )
        .drop("_upper")
    )


def with_merchant_and_city(df: DataFrame) -> DataFrame:
    """Add the ``merchant`` and ``city`` of card and mobile payments; null where there is none."""
    text = col("_text")
    payee = col("_payee")
    location = col("_place")
    return (
        df.withColumn("_text", squeeze("raw_description"))
        .withColumn("_payee", descriptions.extract_mobile_payee(text))
        .withColumn(
            "_place", when(payee.isNull(), descriptions.extract_card_location(text))
        )
        .withColumn(
            "merchant", coalesce(payee, descriptions.extract_merchant(location))
        )
        .withColumn("merchant", null_if_empty("merchant"))
        .withColumn("city", descriptions.extract_city(location))
        .drop("_text", "_payee", "_place")
    )


def with_description_fields(df: DataFrame) -> DataFrame:
    """Add all fields parsed from ``raw_description``, using the staging schema's column names."""
    parsed = with_merchant_and_city(with_type_and_reference_number(df))
    return parsed.withColumnsRenamed({"merchant": "merchant_raw", "city": "city_raw"})


def repair_amounts(staged: DataFrame) -> DataFrame:
    """Re-parse null amounts and balances from their raw string columns."""
    is_complete = col("amount_pln").isNotNull() & col("balance_pln").isNotNull()
    repaired = staged.filter(~is_complete).withColumns(
        {
            "amount_pln": coalesce("amount_pln", parse_amount("amount_raw")),
            "balance_pln": coalesce("balance_pln", parse_amount("balance_raw")),
        }
    )
    deduplicated = once_each(repaired, "amount_pln", "balance_pln")
    return deduplicated.withColumn("is_repaired", is_complete.cast("int"))


def filter_by_loads(df: DataFrame, loads: DataFrame) -> DataFrame:
    """Filter ``df`` to the materialized ``loads``, skipping files that contain only other loads.

    A small set of ids is pushed down as an IN list, checked against dictionaries and Bloom filters.
    """
    id_rows = loads.select("load_id").dropna().limit(_LISTED_LOADS + 1).collect()
    if len(id_rows) <= _LISTED_LOADS:
        return df.filter(
            build_id_list_filter("load_id", {load_id for (load_id,) in id_rows})
        )
    min_id, max_id = loads.agg(F.min("load_id"), F.max("load_id")).first()
    candidates = df.filter(build_id_range_filter(loads, "load_id", min_id, max_id))
    return candidates.join(loads, "load_id", "semi").select(df.columns)


def filter_by_logged_loads(staged: DataFrame, loads: DataFrame) -> DataFrame:
    """Keep staged rows whose load is in the log, dropping rows from loads that never finished."""
    logged = loads.select("load_id", lit(True).alias("_is_logged"))
    joined = SkewAwareGroups.measure(staged, "load_id").attach(
        staged, logged, ["load_id"], "raw_id"
    )
    return joined.filter("_is_logged").drop("_is_logged")


def get_pending_rows(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the staged rows with no matching fact, regardless of their processed flag."""
    pending = with_in_mart_flag(staged.distinct(), facts).filter(~col("in_mart"))
    # An anti-join would be pushed below the distinct and send all duplicates of a row to one task.
    return pending.drop("in_mart")


def with_in_mart_flag(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``in_mart``: whether the row's ``raw_id`` exists in ``facts``."""
    loaded_ids = facts.select("raw_id", lit(True).alias("in_mart"))
    return staged.join(loaded_ids, "raw_id", "left").fillna({"in_mart": False})


def reconcile_processed_flags(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Report whether each staged row is in the mart and whether its processed flag agrees."""
    in_mart = col("in_mart")
    is_processed = col("is_processed") == 1
    flag_state = (
        when(in_mart & ~is_processed, "unmarked")
        .when(~in_mart & is_processed, "falsely_marked")
        .otherwise("ok")
    )
    return with_in_mart_flag(
        once_each(staged, "load_id", "is_processed"), facts
    ).select(
        "raw_id",
        "load_id",
        in_mart.cast("int").alias("in_mart"),
        flag_state.alias("flag_state"),
    )


def staging_summary(loads: DataFrame, staged: DataFrame) -> DataFrame:
    """Summarize each logged load: staged and processed row counts, date range, debits, credits."""
    amount = col("amount_pln")
    load_stats = (
        once_each(staged, "load_id", "transaction_date", "amount_pln", "is_processed")
        .groupBy("load_id")
        .agg(
            count("*").alias("rows_in_staging"),
            count_if(col("is_processed") == 1).alias("rows_processed"),
            F.min("transaction_date").alias("earliest_date"),
            F.max("transaction_date").alias("latest_date"),
            F.sum(when(amount < 0, amount)).alias("total_expenses"),
            F.sum(when(amount > 0, amount)).alias("total_income"),
        )
    )
    return (
        loads.select(
            "load_id", "file_name", "loaded_at", "load_status", "transactions_parsed"
        )
        .join(load_stats, "load_id", "left")
        .fillna(0, ["rows_in_staging", "rows_processed"])
        .withColumns(
            {name: total_or_zero(name) for name in ("total_expenses", "total_income")}
        )
    )


def _is_loaded() -> Column:
    return bool_or(col("load_status") != FAILED).alias("is_loaded")
