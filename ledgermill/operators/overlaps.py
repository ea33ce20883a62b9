"""Deduplication of transactions that appear in overlapping statement exports.

Identical rows can be separate transactions, such as two coffees on one day, so they are numbered
within their load. The n-th occurrence in one load and the n-th in another are the same transaction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, xxhash64

from ledgermill.functions.dates import year_and_month
from ledgermill.functions.money import expense_amount, total_or_zero, total
from ledgermill.operators.skew import SkewAwareGroups
from ledgermill.operators.staging import once_each
from ledgermill.runtime import materialize

_DEDUP_KEY = ("account_id", "transaction_date", "amount_pln", "balance_pln")


def deduplicate_overlaps(staged: DataFrame) -> DataFrame:
    """Keep each transaction from its earliest load, preserving genuine repeats within a load."""
    key_cols = (*_DEDUP_KEY, "raw_description")
    groups = SkewAwareGroups.measure(staged, *key_cols)
    return (
        _with_occurrence_number(
            once_each(groups.colocate(staged), *key_cols, "load_id"), groups
        )
        .groupBy(*key_cols, "occurrence")
        .agg(
            min_by("raw_id", "load_id").alias("raw_id"),
            F.min("load_id").alias("load_id"),
            count("*").alias("loads_seen"),
        )
        .select(
            "raw_id",
            "load_id",
            *_DEDUP_KEY,
            col("occurrence").cast("int"),
            "loads_seen",
        )
    )


def overlap_impact(facts: DataFrame) -> DataFrame:
    """Count cross-load duplicates per account and month, and report spend with and without them."""
    key_cols = (*_DEDUP_KEY, "description_clean")
    transactions = facts.select(
        *key_cols, "load_id", "raw_id", expense_amount().alias("spend")
    )
    candidates = materialize(_find_duplicate_candidates(transactions, key_cols))
    groups = SkewAwareGroups.measure(candidates, *key_cols)
    duplicate_totals = (
        _with_occurrence_number(groups.colocate(candidates), groups)
        .groupBy(*key_cols, "occurrence")
        .agg(
            (count("*") - 1).alias("surplus"),
            (total("spend") - total_or_zero(min_by("spend", "load_id"))).alias(
                "surplus_spend"
            ),
        )
    )
    return (
        transactions.unionByName(duplicate_totals, allowMissingColumns=True)
        .groupBy("account_id", *year_and_month("transaction_date"))
        .agg(
            count("load_id").alias("transaction_count"),
            coalesce(F.sum("surplus"), lit(0)).alias("surplus_count"),
            total("spend").alias("reported_spend"),
            total_or_zero(total("spend") - total("surplus_spend")).alias(
                "deduplicated_spend"
            ),
        )
    )


def _find_duplicate_candidates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key also appears in another load, plus rare hash collisions.

    Most rows have no duplicate. Comparing hashes filters them out without sorting on descriptions.
    """
    hashed = df.withColumn("_hash", xxhash64(*key_cols))
    hash_flags = hashed.groupBy("_hash").agg(
        (F.min("load_id") < F.max("load_id")).alias("is_shared")
    )
    shared_hashes = materialize(hash_flags.filter("is_shared").select("_hash"))
    return hashed.join(shared_hashes, "_hash", "left_semi").drop("_hash")


def _with_occurrence_number(df: DataFrame, groups: SkewAwareGroups) -> DataFrame:
    numbered = groups.scan(
        df, [], col("raw_id"), per=["load_id"], sum_before={"occurrence": lit(1)}
    )
    return numbered.withColumn("occurrence", col("occurrence") + 1)
