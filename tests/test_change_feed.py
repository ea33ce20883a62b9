"""Tests that applying the change feed reproduces the mart tables on any polling schedule."""

from __future__ import annotations

import re
from functools import partial

import pytest

from ledgermill import schemas
from ledgermill.operators.aggregates import (
    aggregate_daily_cashflow,
    aggregate_monthly_spending,
    with_month_over_month,
)
from ledgermill.plans.aggregates import refresh_aggregates
from ledgermill.plans.compaction import compact
from ledgermill.plans.replay import replay_categories
from tests.builders import add_facts, add_load, make_fact_row, values, withdraw
from tests.plans import plans_run, count_scans

pytestmark = pytest.mark.usefixtures("few_rows")


def test_refresh_and_withdrawal_reuse_fact_table_scans(spark, store, whole_paths):
    def count_fact_scans(job) -> int:
        with plans_run(spark.range(1)) as plans:
            job()
        return count_scans(f"/{schemas.FACTS.name}/", plans)

    add_facts(store, [make_fact_row(1, "2026-03-01", -10)])
    assert count_fact_scans(partial(refresh_aggregates, store)) == 2
    add_facts(store, [make_fact_row(2, "2026-03-01", -5)])
    assert count_fact_scans(partial(refresh_aggregates, store)) == 4
    add_load(store, 2, [make_fact_row(3, "2026-03-01", -2)])
    assert count_fact_scans(partial(withdraw, store, 2)) == 2
