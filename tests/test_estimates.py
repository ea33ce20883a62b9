"""Tests that sketch-based approximations stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest
from ledgermill.queries import reports
from ledgermill.queries.common_sql import LEDGER
from tests.compare import run_sql


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_sorted_expenses(data_dir: str, *keys: str) -> dict[tuple, list]:
    query = f"""SELECT {", ".join(keys)}, list(spend ORDER BY spend) AS amounts
                FROM {LEDGER} WHERE expense GROUP BY ALL"""
    groups = run_sql(data_dir, query).to_pylist()
    return {tuple(group[key] for key in keys): group["amounts"] for group in groups}


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    query = """
        SELECT coalesce(label, 'all'), count(*), count(DISTINCT account_id),
               count(DISTINCT load_id), count(DISTINCT nullif(upper(merchant_name), ''))
        FROM (SELECT *, strftime(transaction_date, '%Y-%m') AS label FROM fact_transactions)
        GROUP BY ROLLUP (label) HAVING count(*) > 0 ORDER BY 1
    """
    exact_rows = [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]
    approx_rows = sorted(reports.mart_distinct_counts_approx(spark, data_dir).collect())
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03, abs=1)
