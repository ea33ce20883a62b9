"""Category and merchant rankings by spend. Ties are broken by name in ascending order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    least,
    lit,
    map_from_entries,
    map_keys,
    row_number,
    sort_array,
    struct,
    try_element_at,
    upper,
    when,
)

from ledgermill.functions.dates import period_label, row_period
from ledgermill.functions.money import (
    TOTAL_TYPE,
    mean_amount,
    total_or_zero,
    percentage,
    total,
)
from ledgermill.functions.text import strip_accents
from ledgermill.operators.aggregates import aggregate_monthly_spending
from ledgermill.operators.ledger import filter_expenses
from ledgermill.operators.relational import join_null_safe, top_k_per_group
from ledgermill.runtime import broadcast_if_small

BREAKDOWN_CATEGORY_LIMIT = 10
TREND_CATEGORY_LIMIT = 8
DRILLDOWN_MERCHANT_LIMIT = 10
TOP_MERCHANT_LIMIT = 15
LEADERBOARD_MERCHANT_LIMIT = 50
REMAINDER_CODE = "OTHER_REST"

_CATEGORY_KEY = ("account_id", "category_code")


def category_totals(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Return ranked all-time spend per account and category, with labels and colours."""
    category_lookup = categories.select(
        "category_code", "category_label", "category_color"
    )
    return (
        _aggregate_spend_by(facts, "category_code")
        .withColumn("spend_rank", _category_rank())
        .join(broadcast_if_small(category_lookup), "category_code", "left")
        .select(
            *_CATEGORY_KEY,
            "category_label",
            "category_color",
            "transaction_count",
            "total_spent",
            col("avg_spend").alias("avg_transaction"),
            col("max_spend").alias("max_transaction"),
            "first_seen",
            "last_seen",
            "spend_rank",
        )
    )


def category_breakdown(
    facts: DataFrame, k: int = BREAKDOWN_CATEGORY_LIMIT
) -> DataFrame:
    """Return each account's top ``k`` categories and a remainder row, with shares of spend."""
    rank = col("spend_rank")
    account_total = F.sum("total_spend").over(Window.partitionBy("account_id"))
    return (
        _aggregate_spend_by(facts, "category_code")
        .withColumn("spend_rank", least(_category_rank(), lit(k + 1)))
        .withColumn(
            "code", when(rank > k, REMAINDER_CODE).otherwise(col("category_code"))
        )
        .groupBy("account_id", rank, col("code").alias("category_code"))
        .agg(total("total_spent").alias("total_spend"))
        .withColumn("account_total", account_total.cast(TOTAL_TYPE))
        .withColumn("share_pct", percentage(col("total_spend"), col("account_total")))
    )


def category_trend(facts: DataFrame, k: int = TREND_CATEGORY_LIMIT) -> DataFrame:
    """Return spend in each account's top ``k`` categories, for every month it has expenses."""
    spend_by_month = map_from_entries(collect_list(struct(row_period(), "total_spend")))
    months = collect_list(map_keys("by_month")).over(Window.partitionBy("account_id"))
    return (
        aggregate_monthly_spending(facts)
        .repartition("account_id")
        .groupBy(*_CATEGORY_KEY)
        .agg(
            F.sum("total_spend").alias("total_spent"), spend_by_month.alias("by_month")
        )
        .withColumns({"spend_rank": _category_rank(), "months": months})
        .filter(col("spend_rank") <= k)
        .withColumn("period", explode(array_distinct(flatten("months"))))
        .select(
            "account_id",
            period_label(col("period")).alias("period_label"),
            "category_code",
            "spend_rank",
            total_or_zero(try_element_at("by_month", "period")).alias("total_spend"),
        )
    )


def category_trend_wide(facts: DataFrame, k: int = TREND_CATEGORY_LIMIT) -> DataFrame:
    """Pivot the trend to one row per account and month: ``category_1``, ``spend_1`` and so on.

    Columns are numbered by spend rank, as categories differ by account. Unused ranks are null.
    """
    pivot_columns = (
        F.max(when(col("spend_rank") == rank, col(column))).alias(f"{prefix}_{rank}")
        for rank in range(1, k + 1)
        for prefix, column in (("category", "category_code"), ("spend", "total_spend"))
    )
    return (
        category_trend(facts, k)
        .groupBy("account_id", "period_label")
        .agg(*pivot_columns)
    )


def category_drilldown(
    facts: DataFrame, k: int = DRILLDOWN_MERCHANT_LIMIT
) -> DataFrame:
    """Return expense metrics and an array of the top ``k`` merchants per account and category."""
    merchant_facts = facts.filter(col("merchant_name").isNotNull())
    merchants = _aggregate_spend_by(merchant_facts, "category_code", "merchant_name")
    order_by = [desc("total_spent"), "merchant_name"]
    entry = struct("place", struct("merchant_name", "total_spent").alias("merchant"))
    top_k = (
        top_k_per_group(merchants, _CATEGORY_KEY, order_by, k, "place")
        .groupBy(*_CATEGORY_KEY)
        .agg(sort_array(collect_list(entry))["merchant"].alias("top_merchants"))
    )
    return join_null_safe(
        _aggregate_spend_by(facts, "category_code"), top_k, _CATEGORY_KEY, "left"
    ).select(
        *_CATEGORY_KEY,
        "transaction_count",
        "total_spent",
        "avg_spend",
        "max_spend",
        coalesce("top_merchants", array()).alias("top_merchants"),
    )


def top_merchants(facts: DataFrame, k: int = TOP_MERCHANT_LIMIT) -> DataFrame:
    """Return each account's top ``k`` merchants by spend, without normalizing their names."""
    top_k = _rank_top_merchants(facts.filter(col("merchant_name").isNotNull()), k)
    columns = (
        "account_id",
        "spend_rank",
        "merchant_name",
        "category_code",
        "total_spent",
    )
    return top_k.select(*columns)


def merchant_leaderboard(
    facts: DataFrame,
    k: int = LEADERBOARD_MERCHANT_LIMIT,
    *,
    ignore_accents: bool = False,
) -> DataFrame:
    """Return each account's top ``k`` merchants with visit metrics, ignoring case in names."""
    upper_name = upper(
        strip_accents("merchant_name") if ignore_accents else "merchant_name"
    )
    normalized = facts.filter(col("merchant_name") != "").withColumn(
        "merchant_name", upper_name
    )
    return _rank_top_merchants(normalized, k).select(
        "account_id",
        "spend_rank",
        "merchant_name",
        "category_code",
        col("transaction_count").alias("visits"),
        "total_spent",
        "avg_spend",
        col("first_seen").alias("first_visit"),
        col("last_seen").alias("last_visit"),
    )


def _aggregate_spend_by(facts: DataFrame, *keys: str) -> DataFrame:
    total_spent = total("abs_amount")
    count = F.count("*")
    return (
        filter_expenses(facts)
        .groupBy("account_id", *keys)
        .agg(
            count.alias("transaction_count"),
            total_spent.alias("total_spent"),
            mean_amount(total_spent, count).alias("avg_spend"),
            F.max("abs_amount").alias("max_spend"),
            F.min("transaction_date").alias("first_seen"),
            F.max("transaction_date").alias("last_seen"),
        )
    )


def _rank_top_merchants(facts: DataFrame, k: int) -> DataFrame:
    merchants = _aggregate_spend_by(facts, "merchant_name", "category_code")
    order_by = [desc("total_spent"), "merchant_name", "category_code"]
    return top_k_per_group(merchants, ["account_id"], order_by, k, "spend_rank")


def _category_rank() -> Column:
    window = Window.partitionBy("account_id").orderBy(
        desc("total_spent"), "category_code"
    )
    return row_number().over(window)
