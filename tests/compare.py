"""Helpers for comparing query results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermill.operators.aggregates import (
    aggregate_daily_cashflow,
    aggregate_monthly_spending,
    with_month_over_month,
)
from ledgermill.schemas import AGG_DAILY_SPENDING, FACTS, AGG_MONTHLY_SPENDING
from ledgermill.sources.store import Store


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run ``query`` in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
        return pa.table(conn.sql(query))


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, within a floating-point tolerance."""
    got = actual.toArrow()
    want = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(got) == _get_column_types(want)
    assert (
        got.num_rows == want.num_rows
    ), f"{got.num_rows} rows, expected {want.num_rows}"
    for got_row, want_row in zip(_sorted_rows(got), _sorted_rows(want)):
        assert all(
            map(_values_match, got_row, want_row)
        ), f"{got_row} is not {want_row}"


def assert_aggregates_are_current(store: Store, facts: DataFrame | None = None) -> None:
    """Assert that the monthly and daily tables match a full rebuild from the given or stored facts."""
    facts = store.read(FACTS) if facts is None else facts
    assert_same_rows(
        store.read(AGG_MONTHLY_SPENDING),
        with_month_over_month(aggregate_monthly_spending(facts)),
    )
    assert_same_rows(store.read(AGG_DAILY_SPENDING), aggregate_daily_cashflow(facts))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "list" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-7)
    return got == want
