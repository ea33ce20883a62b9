"""Incremental maintenance of the monthly and daily aggregate tables.

Appended facts are *merged* into the affected rows without reading earlier facts. When facts may
have been counted before or have changed, the job *rebuilds* the affected rows, which is idempotent.
Either way, rows are written only for the affected accounts and months, and scans prune the
directories and pages of all others.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, last_day, lit, sequence

from ledgermill.functions.dates import date_to_period, period_start, year_and_month
from ledgermill.operators.aggregates import (
    MONTH_KEY,
    aggregate_daily_cashflow,
    aggregate_monthly_spending,
    with_month_over_month,
)
from ledgermill.operators.daily import DAY_KEY
from ledgermill.operators.relational import join_null_safe
from ledgermill.plans.accounts import Accounts
from ledgermill.runtime import run_concurrently
from ledgermill.schemas import AGG_DAILY_SPENDING, FACTS, AGG_MONTHLY_SPENDING, Table
from ledgermill.sources.filesystem import Workspace
from ledgermill.sources.layout import account_bucket
from ledgermill.sources.store import Snapshot, Store, Transaction

# Watermark: the last commit whose facts are included in the aggregate tables.
AGGREGATED_THROUGH = "aggregated_through"

# The only fact columns needed to compute the two aggregate tables.
_AGGREGATE_INPUT_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_date",
    "amount_pln",
    "balance_pln",
    "category_code",
)


@dataclass(frozen=True)
class AffectedMonths:
    """The account-months affected by a set of facts, with their periods and account buckets."""

    facts: DataFrame
    places: DataFrame
    months: Collection[int]
    buckets: Collection[int] | None

    @classmethod
    def by(
        cls,
        facts: DataFrame,
        materialize_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> AffectedMonths:
        """Find the affected account-months. Only periods and buckets, both bounded, are collected.

        ``materialize_fn`` stores the account-months so that lookups do not rescan the facts.
        """
        keys_df = (
            materialize_fn(_select_account_periods(facts).distinct())
            if materialize_fn
            else _select_account_periods(facts)
        )
        months_and_buckets = keys_df.agg(
            collect_set("at"), collect_set(account_bucket())
        ).first()
        return cls(
            facts,
            keys_df if materialize_fn else keys_df.distinct(),
            *months_and_buckets,
        )

    def __bool__(self) -> bool:
        return bool(self.months)

    def around(self, df: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Filter to the affected account-months, extended by ``before`` and ``after`` months."""
        return join_null_safe(df, self._keys(before, after), MONTH_KEY, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Filter to rows outside the affected account-months."""
        return join_null_safe(df, self._keys(0, 0), MONTH_KEY, "left_anti")

    def on_days(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose account and day match one of the facts."""
        day_keys = (
            self.facts.select("account_id", "transaction_date")
            .toDF(*DAY_KEY)
            .distinct()
        )
        return join_null_safe(df, day_keys, DAY_KEY, "left_semi")

    def scan(self, snapshot: Snapshot, table: Table, reach: int = 0) -> DataFrame:
        """Read a superset of the rows within ``reach`` months of the affected account-months."""
        months = expand_periods(self.months, reach, reach)
        keys_df = self._keys(reach, reach)
        return snapshot.read(table, months, buckets=self.buckets, near=keys_df)

    def ever_written(self, snapshot: Snapshot, table: Table) -> DataFrame:
        """Read like ``scan``, but include superseded rows to avoid ranking the revisions."""
        return snapshot.read_ever_written(
            table, self.months, self.buckets, self._keys(0, 0)
        )

    def stored(self, snapshot: Snapshot, table: Table, reach: int = 0) -> DataFrame:
        """Read exactly the rows within ``reach`` months of the affected account-months."""
        return self.around(self.scan(snapshot, table, reach), reach, reach)

    def _keys(self, before: int, after: int) -> DataFrame:
        keys_df = self.places
        expanded = keys_df.withColumn(
            "at", explode(sequence(keys_df.at - before, keys_df.at + after))
        )
        return expanded.select("account_id", *year_and_month(period_start(col("at"))))


def refresh_aggregates(store: Store) -> None:
    """Merge the facts committed since the last refresh into the monthly and daily tables."""
    with store.transaction() as tx:
        fold_uncounted_facts(tx)


def fold_uncounted_facts(tx: Transaction) -> None:
    """Merge facts newer than the watermark into both tables, within an existing transaction."""
    watermark = tx.mark(AGGREGATED_THROUGH)
    if parts := tx.parts(FACTS, after=watermark):
        months = {
            period for part in parts for period in part.months if period is not None
        }
        merge_facts_into_aggregates(tx, tx.read(FACTS, after=watermark), months)
        tx.mark_this_commit(AGGREGATED_THROUGH)


def get_current_monthly_spending(
    snapshot: Snapshot, accounts: Accounts = Accounts()
) -> DataFrame:
    """Return monthly spend over all facts: the stored table plus facts not yet aggregated."""
    new_facts = accounts.read(snapshot, FACTS, after=snapshot.mark(AGGREGATED_THROUGH))
    return aggregate_monthly_spending(
        new_facts, accounts.read(snapshot, AGG_MONTHLY_SPENDING)
    )


def get_current_fact_counts(
    snapshot: Snapshot, accounts: Accounts = Accounts()
) -> DataFrame:
    """Return each account's ``transaction_count`` from the daily table plus any newer facts."""
    new_facts = accounts.read(snapshot, FACTS, after=snapshot.mark(AGGREGATED_THROUGH))
    counts = accounts.read(snapshot, AGG_DAILY_SPENDING).select(
        "account_id", "transaction_count"
    )
    return (
        counts.union(new_facts.select("account_id", lit(1)))
        .groupBy("account_id")
        .agg(F.sum("transaction_count").alias("transaction_count"))
    )


def merge_facts_into_aggregates(
    tx: Transaction, facts: DataFrame, months: Collection[int] | None = None
) -> None:
    """Merge facts that have not been aggregated yet into both tables.

    The initial load has no stored rows to look up, so passing ``months`` saves it one pass.
    """
    with Workspace(tx.store.spark) as workspace:
        if (
            months is None
            or tx.parts(AGG_MONTHLY_SPENDING)
            or tx.parts(AGG_DAILY_SPENDING)
        ):
            affected = AffectedMonths.by(facts, workspace.hold)
        else:
            affected = AffectedMonths(
                facts, _select_account_periods(facts).distinct(), months, None
            )
        if not affected:
            return
        monthly = aggregate_monthly_spending(
            facts, affected.stored(tx, AGG_MONTHLY_SPENDING, reach=1)
        )
        daily = aggregate_daily_cashflow(
            facts, affected.on_days(affected.scan(tx, AGG_DAILY_SPENDING))
        )
        run_concurrently(
            tx.store.spark,
            lambda: _write_monthly(tx, monthly, affected),
            lambda: tx.upsert(AGG_DAILY_SPENDING, daily, affected.months),
        )


def rebuild_aggregates(tx: Transaction, changed_facts: DataFrame) -> None:
    """Recompute both tables from stored facts for the old and new keys of ``changed_facts``.

    The tables must have been up to date before this transaction changed the facts.
    """
    with Workspace(tx.store.spark) as workspace:
        if not (affected := AffectedMonths.by(changed_facts, workspace.hold)):
            return
        facts = workspace.hold(
            _filter_by_periods(affected.scan(tx, FACTS), affected.months).select(
                *_AGGREGATE_INPUT_COLUMNS
            )
        )
        run_concurrently(
            tx.store.spark,
            lambda: _rebuild_monthly(tx, facts, affected),
            lambda: _rebuild_daily(tx, facts, affected),
        )
        tx.mark_this_commit(AGGREGATED_THROUGH)


def rebuild_monthly(tx: Transaction, facts: DataFrame, received: DataFrame) -> None:
    """Recompute monthly aggregates from ``facts`` for the account-months in ``received``."""
    if affected := AffectedMonths.by(received):
        _rebuild_monthly(tx, facts, affected)


def rebuild_daily(tx: Transaction, facts: DataFrame, received: DataFrame) -> None:
    """Recompute daily aggregates from ``facts`` for the account-days in ``received``."""
    if affected := AffectedMonths.by(received):
        _rebuild_daily(tx, facts, affected)


def expand_periods(months: Collection[int], before: int, after: int) -> set[int]:
    """Return each period along with ``before`` preceding and ``after`` following periods."""
    return {
        period + offset for period in months for offset in range(-before, after + 1)
    }


def _rebuild_monthly(
    tx: Transaction, facts: DataFrame, affected: AffectedMonths
) -> None:
    rebuilt = aggregate_monthly_spending(_filter_by_periods(facts, affected.months))
    if not tx.parts(AGG_MONTHLY_SPENDING):
        return _write_monthly(tx, rebuilt, affected)
    with Workspace(tx.store.spark) as workspace:
        existing = workspace.hold(
            affected.stored(tx, AGG_MONTHLY_SPENDING, reach=1).select(*rebuilt.columns)
        )
        rebuilt = affected.around(rebuilt).union(affected.outside(existing))
        return _write_monthly(tx, rebuilt, affected, outdated=affected.around(existing))


def _rebuild_daily(tx: Transaction, facts: DataFrame, affected: AffectedMonths) -> None:
    rebuilt = aggregate_daily_cashflow(_filter_by_periods(facts, affected.months))
    if tx.parts(AGG_DAILY_SPENDING):
        rebuilt = affected.on_days(rebuilt)
    outdated = affected.on_days(affected.ever_written(tx, AGG_DAILY_SPENDING))
    tx.upsert(AGG_DAILY_SPENDING, rebuilt, affected.months, outdated)


def _write_monthly(
    tx: Transaction,
    totals: DataFrame,
    affected: AffectedMonths,
    outdated: DataFrame | None = None,
) -> None:
    """Upsert each affected month and the next one, whose month-over-month columns depend on it."""
    updates = with_month_over_month(totals)
    if tx.parts(AGG_MONTHLY_SPENDING):
        updates = affected.around(updates, after=1)
    tx.upsert(
        AGG_MONTHLY_SPENDING, updates, expand_periods(affected.months, 0, 1), outdated
    )


def _select_account_periods(facts: DataFrame) -> DataFrame:
    return facts.select("account_id", date_to_period("transaction_date").alias("at"))


def _filter_by_periods(facts: DataFrame, months: Collection[int]) -> DataFrame:
    """Filter facts to the given periods. The date range enables Parquet predicate pushdown."""
    start = period_start(lit(min(months)))
    end = last_day(period_start(lit(max(months))))
    date = col("transaction_date")
    return facts.filter(date.between(start, end) & date_to_period(date).isin(*months))
