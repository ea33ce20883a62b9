"""Tests for loading files into the mart: reruns, interruptions at each step, and rule changes.

The statements are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from ledgermill import schemas
from ledgermill.operators.aggregates import (
    aggregate_monthly_spending,
    with_month_over_month,
)
from ledgermill.operators.categories import RuleSet
from ledgermill.operators.features import with_seq_and_balance_change
from ledgermill.operators.ledger import with_row_features
from ledgermill.plans.aggregates import (
    rebuild_daily,
    rebuild_monthly,
    refresh_aggregates,
)
from ledgermill.plans.compaction import compact
from ledgermill.plans.replay import replay_categories
from ledgermill.plans.setup import register_external_tables, init_store
from ledgermill.plans.withdrawal import withdraw_loads
from ledgermill.sources.store import Store
from tests.builders import (
    CARD_PAYMENT_PREFIX,
    add_facts,
    add_load,
    make_fact_row,
    make_facts_df,
    values,
    withdraw,
    write_table,
)
from tests.compare import assert_aggregates_are_current
from tests.plans import count_rows_read, store_scans

pytestmark = pytest.mark.usefixtures("few_rows")

BAKERY_LINE = (
    f"2 Mar 2026 {CARD_PAYMENT_PREFIX} 5.00 PLN PIEKARNIA K.1 ŁÓDŹ -5,00 PLN 95,00 PLN"
)
SALARY_LINE = "3 Mar 2026 Wynagrodzenie ref:007 1 000,00 PLN 1 095,00 PLN"
KIOSK = "1 Apr 2026 KIOSK -2,50 PLN 1 092,50 PLN"


def test_rows_read_scale_with_affected_accounts(spark, bare_store):
    template_df = make_facts_df(spark, [make_fact_row(0, "2026-01-05", -1)])
    facts_df = template_df.withColumn(
        "raw_id", explode(sequence(lit(1), lit(300_000)))
    ).withColumns(
        {
            "account_id": expr("string(raw_id div 3)"),
            "transaction_date": expr("add_months(transaction_date, raw_id % 3)"),
        }
    )
    with bare_store.transaction() as tx:
        tx.append(schemas.FACTS, with_row_features(facts_df))
    refresh_aggregates(bare_store)

    # Out of 300,000 rows, each account reads one Parquet page in each of three months, plus the
    # two pages between them.
    max_rows_read = 2 * 5 * 2048
    late_rows = [make_fact_row(-n, "2026-02-05", -9, account_id=str(n)) for n in (1, 2)]
    for job in (
        partial(add_load, bare_store, 2, late_rows),
        partial(withdraw, bare_store, 2),
    ):
        with store_scans() as scans:
            job()
        rows_read = count_rows_read(
            [scan for scan in scans if scan[0] != schemas.FACTS.name]
        )
        assert (
            0
            < rows_read[schemas.AGG_DAILY_SPENDING.name]
            < rows_read[schemas.AGG_MONTHLY_SPENDING.name]
            <= max_rows_read
        )
        last_fact_scan = schemas.FACTS.name, dict(scans)[schemas.FACTS.name]
        assert 0 < count_rows_read([last_fact_scan]).total() <= max_rows_read
        expected_df = with_month_over_month(
            aggregate_monthly_spending(bare_store.read(schemas.FACTS))
        )
        stored_df = bare_store.read(schemas.AGG_MONTHLY_SPENDING)
        assert (
            stored_df.count() == 300_000 and expected_df.exceptAll(stored_df).isEmpty()
        )


def test_refresh_writes_only_affected_accounts_until_compaction(spark, bare_store):
    days = [date(2024 + month // 12, month % 12 + 1, 5) for month in range(36)]
    add_facts(
        bare_store,
        [
            make_fact_row(1, day, -1, account_id=str(n))
            for n in range(50)
            for day in days
        ],
    )
    refresh_aggregates(bare_store)
    add_facts(
        bare_store,
        [make_fact_row(2, day, -9, account_id=str(n)) for n, day in enumerate(days)],
    )
    dirs_before = bare_store.snapshot().folders_in_use()
    refresh_aggregates(bare_store)
    daily_dir, monthly_dir = sorted(
        bare_store.snapshot().folders_in_use() - dirs_before
    )
    assert [spark.read.parquet(path).count() for path in (daily_dir, monthly_dir)] == [
        36,
        36 + 35,
    ]
    assert_aggregates_are_current(bare_store)

    compact(bare_store)
    assert [
        part.revision
        for part in bare_store.snapshot().parts(schemas.AGG_MONTHLY_SPENDING)
    ] == [0]
    assert_aggregates_are_current(bare_store)


def adopt(
    store: Store,
    folder,
    load_rows: list[dict],
    staged_rows: list[dict],
    fact_rows: list[dict],
) -> None:
    external_tables = [
        (schemas.LOADS, schemas.STATEMENT_LOADS, load_rows),
        (schemas.STAGED, schemas.STAGED_TRANSACTIONS, staged_rows),
        (schemas.FACTS, schemas.FACT_TRANSACTIONS, fact_rows),
    ]
    register_external_tables(
        store,
        [
            (t, write_table(folder / t.name, *write_args))
            for t, *write_args in external_tables
        ],
    )


def test_late_arriving_fact_rewrites_only_its_month_and_the_next(store):
    add_facts(
        store,
        [make_fact_row(month, f"2026-0{month}-10", -10) for month in (1, 3, 4, 5)],
    )
    refresh_aggregates(store)
    add_facts(store, [make_fact_row(9, "2026-02-10", -40)])
    version_before = store.snapshot().version
    refresh_aggregates(store)
    rewritten_df = store.snapshot().read(
        schemas.AGG_MONTHLY_SPENDING, after=version_before
    )
    assert values(rewritten_df, "month", "mom_change_pct") == [(2, 300), (3, -75)]
    assert_aggregates_are_current(store)

    for _ in range(2):
        with store.transaction() as tx:
            for rebuild in (rebuild_monthly, rebuild_daily):
                rebuild(
                    tx,
                    tx.read(schemas.FACTS),
                    tx.read(schemas.FACTS).filter("raw_id = 9"),
                )
    assert_aggregates_are_current(store)


def test_compaction_merges_aggregated_facts_and_leaves_pending_facts_for_refresh(
    bare_store,
):
    add_facts(bare_store, [make_fact_row(1, "2025-12-31", -1)])
    add_facts(bare_store, [make_fact_row(2, "2026-01-01", -2)])
    refresh_aggregates(bare_store)
    add_facts(bare_store, [make_fact_row(3, "2026-01-01", -4)])
    compact(bare_store)
    assert len(bare_store.snapshot().parts(schemas.FACTS)) == 2
    refresh_aggregates(bare_store)
    assert values(bare_store.read(schemas.FACTS), "raw_id") == [1, 2, 3]
    assert values(bare_store.read(schemas.AGG_MONTHLY_SPENDING), "total_spend") == [
        1,
        6,
    ]


def test_replay_recategorizes_facts_and_removes_empty_monthly_aggregates(store):
    rows = [
        make_fact_row(1, "2026-03-01", -10, description_clean="przelew do piekarni"),
        make_fact_row(2, "2026-04-01", -20),
    ]
    add_facts(store, rows)
    refresh_aggregates(store)
    rule_set = RuleSet.from_patterns(
        {"TRANSFER": ["przelew"], "GROCERIES": ["piekarni"]}
    )
    changes_df = replay_categories(store, rule_set)
    assert values(changes_df, "new_category", "new_category_id", "spend_change") == [
        ("TRANSFER", 13, -10)
    ]
    assert values(store.read(schemas.FACTS), "raw_id", "is_expense") == [(1, 0), (2, 1)]
    assert values(
        store.read(schemas.AGG_MONTHLY_SPENDING), "month", "mom_change_abs"
    ) == [(4, None)]
    assert_aggregates_are_current(store)
    version_after_replay = store.snapshot().version
    assert replay_categories(store, rule_set).isEmpty()
    assert store.snapshot().version == version_after_replay
