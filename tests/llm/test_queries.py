"""Test the built-in queries against their reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from ledgermill.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_sql
from tests.plans import assert_plan_scales

SQL_QUERY_NAMES = [
    name for name in vars(queries_sql) if name.isupper() and not name.startswith("_")
]


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, larger_sample_dir, name):
    result_df = getattr(queries, name.lower())(spark, larger_sample_dir)
    assert_same_rows(result_df, run_sql(larger_sample_dir, getattr(queries_sql, name)))
    assert_plan_scales(result_df)
