"""Stateful streaming aggregations that maintain the monthly, daily and rolling spend tables.

A row that depends on other periods, such as the previous month or the last 30 days, would need a
second stateful operator. Instead, each fact is fanned out to every state row (*cell*) that depends
on it. A single aggregation then emits all inputs of a changed row, without reading the target table.

Spark partially aggregates each batch before the shuffle, and state is keyed by account and day,
month or block of days, so a high-volume account causes neither task skew nor larger state values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    col,
    date_from_unix_date,
    explode,
    expr,
    getbit,
    inline,
    lit,
    make_date,
    max_by,
    pmod,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from ledgermill.functions.dates import year_and_month
from ledgermill.functions.money import (
    expense_amount,
    from_cents,
    income_amount,
    is_expense,
    total_or_zero,
    to_cents,
)
from ledgermill.operators.aggregates import (
    avg_transaction_amount,
    month_over_month_columns,
    daily_calendar_columns,
)
from ledgermill.operators.daily import MONTH_DAYS, WEEK_DAYS
from ledgermill.schemas import (
    AGG_DAILY_SPENDING,
    AGG_MONTHLY_SPENDING,
    AGG_ROLLING_SPEND,
    Table,
)

_MONTH_MEASURES = (
    "total_spend",
    "transaction_count",
    "max_transaction",
    "min_transaction",
)
_DAY_SUM_MEASURES = ("total_expenses", "total_income", "net_flow")
_DAY_MEASURES = (
    *_DAY_SUM_MEASURES,
    "transaction_count",
    "closing_balance",
    "closing_transaction_id",
)
_MEASURES = tuple(dict.fromkeys([*_MONTH_MEASURES, "previous_spend", *_DAY_MEASURES]))

# A rolling state row holds the daily spend of the previous block of days, followed by its own.
_BLOCK_DAYS = MONTH_DAYS


@dataclass(frozen=True)
class AggregationSpec:
    """Defines how a set of aggregate tables is maintained as streaming state.

    Attributes:
        of_facts: converts facts to state deltas.
        of_tables: converts existing rows of ``tables`` to deltas, to bootstrap a stream's state.
        merge: the streaming aggregation that merges the deltas into state rows.
        as_tables: converts updated state rows to rows of ``tables``.
    """

    tables: Sequence[Table]
    of_facts: Callable[[DataFrame], DataFrame]
    of_tables: Callable[..., DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    as_tables: Callable[[DataFrame], Sequence[DataFrame]]


def _build_state_struct(
    period_start: Column, is_month: bool, *measure_names: str, **measure_exprs: Column
) -> Column:
    measures = {name: col(name) for name in measure_names} | measure_exprs
    return struct(
        period_start.alias("spend_date"),
        lit(is_month).alias("is_month"),
        (col("category_code") if is_month else lit(None).cast("string")).alias(
            "category_code"
        ),
        *(measures.get(name, lit(None)).alias(name) for name in _MEASURES),
    )


def _build_day_struct(date_col: str) -> Column:
    return _build_state_struct(col(date_col), False, *_DAY_MEASURES)


def _build_month_structs(month_start: Column) -> list[Column]:
    next_month = _build_state_struct(
        add_months(month_start, 1), True, previous_spend=col("total_spend")
    )
    return [_build_state_struct(month_start, True, *_MONTH_MEASURES), next_month]


def _facts_to_aggregate_deltas(facts: DataFrame) -> DataFrame:
    expense_measures = (
        "total_spend",
        "max_transaction",
        "min_transaction",
        "total_expenses",
    )
    measures = dict.fromkeys(expense_measures, expense_amount()) | {
        "transaction_count": lit(1),
        "total_income": income_amount(),
        "net_flow": col("amount_pln"),
        "closing_balance": col("balance_pln"),
        "closing_transaction_id": col("transaction_id"),
    }
    day_delta = _build_day_struct("transaction_date")
    month_deltas = _build_month_structs(trunc("transaction_date", "month"))
    deltas = when(is_expense(), array(day_delta, *month_deltas)).otherwise(
        array(day_delta)
    )
    return facts.withColumns(measures).select("account_id", inline(deltas))


def _tables_to_aggregate_deltas(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    month_deltas = array(*_build_month_structs(make_date("year", "month", lit(1))))
    day_deltas_df = daily.select(
        "account_id", inline(array(_build_day_struct("spend_date")))
    )
    return monthly.select("account_id", inline(month_deltas)).unionByName(day_deltas_df)


def _merge_aggregate_deltas(shares: DataFrame) -> DataFrame:
    sum_cols = (
        "total_spend",
        "previous_spend",
        "transaction_count",
        *_DAY_SUM_MEASURES,
    )
    return shares.groupBy("account_id", "spend_date", "is_month", "category_code").agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        F.max("max_transaction").alias("max_transaction"),
        F.min("min_transaction").alias("min_transaction"),
        max_by("closing_balance", "closing_transaction_id").alias("closing_balance"),
        F.max("closing_transaction_id").alias("closing_transaction_id"),
    )


def _state_to_aggregate_rows(cells: DataFrame) -> list[DataFrame]:
    """Convert state to monthly and daily rows, skipping months that only hold ``previous_spend``."""
    state_df = cells.select("*", *daily_calendar_columns())
    avg_amount = avg_transaction_amount(col("total_spend"), col("transaction_count"))
    monthly_df = state_df.filter("is_month AND transaction_count > 0").withColumns(
        {
            "avg_transaction": avg_amount,
            **month_over_month_columns(col("previous_spend")),
        }
    )
    return [
        monthly_df,
        state_df.filter("NOT is_month").withColumns(
            {n: total_or_zero(n) for n in _DAY_SUM_MEASURES}
        ),
    ]


def _facts_to_rolling_deltas(facts: DataFrame) -> DataFrame:
    spend_cols = {
        "spend_date": col("transaction_date"),
        "daily_spend": total_or_zero(expense_amount()),
    }
    return _days_to_rolling_deltas(facts.withColumns(spend_cols))


def _days_to_rolling_deltas(days: DataFrame) -> DataFrame:
    epoch_day = unix_date("spend_date")
    block_start = epoch_day - pmod(epoch_day, lit(_BLOCK_DAYS))
    return days.withColumn(
        "first_day", explode(array(block_start - _BLOCK_DAYS, block_start))
    ).select(
        "account_id",
        "first_day",
        (epoch_day - col("first_day")).alias("place"),
        to_cents(col("daily_spend")).alias("cents"),
    )


def _merge_rolling_deltas(shares: DataFrame) -> DataFrame:
    daily_sums_sql = ", ".join(
        f"sum(IF(place = {n}, cents, 0))" for n in range(2 * _BLOCK_DAYS)
    )
    return shares.groupBy("account_id", "first_day").agg(
        expr(f"array({daily_sums_sql})").alias("cents"),
        expr("bit_or(shiftleft(1L, place))").alias("active_days"),
    )


def _state_to_rolling_rows(cells: DataFrame) -> list[DataFrame]:
    def sum_spend(days: int, days_ago: int = 0) -> Column:
        window_cents = F.slice("cents", col("place") - days_ago - days + 2, days)
        return from_cents(
            aggregate(window_cents, lit(0).cast("long"), lambda acc, x: acc + x)
        )

    current_block_offsets = explode(
        sequence(lit(_BLOCK_DAYS), lit(2 * _BLOCK_DAYS - 1))
    )
    rolling_measures = {
        "daily_spend": sum_spend(1),
        "rolling_7d_spend": sum_spend(WEEK_DAYS),
        "rolling_30d_spend": sum_spend(MONTH_DAYS),
        "spending_velocity": sum_spend(WEEK_DAYS) - sum_spend(WEEK_DAYS, WEEK_DAYS),
    }
    return [
        cells.withColumn("place", current_block_offsets)
        .filter(getbit("active_days", "place") == 1)
        .withColumn("spend_date", date_from_unix_date(col("first_day") + col("place")))
        .select("*", *year_and_month("spend_date"))
        .withColumns(rolling_measures)
    ]


MONTHLY_DAILY_SPEC = AggregationSpec(
    (AGG_MONTHLY_SPENDING, AGG_DAILY_SPENDING),
    _facts_to_aggregate_deltas,
    _tables_to_aggregate_deltas,
    _merge_aggregate_deltas,
    _state_to_aggregate_rows,
)
ROLLING_SPEND_SPEC = AggregationSpec(
    (AGG_ROLLING_SPEND,),
    _facts_to_rolling_deltas,
    _days_to_rolling_deltas,
    _merge_rolling_deltas,
    _state_to_rolling_rows,
)
