"""Looking at the physical plan of a query."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

from ledgermill.schemas import Table
from ledgermill.sources.store import Snapshot

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_scans(path: str, plans: list[str]) -> int:
    """How many scans in the plans read from a location that contains ``path``."""
    return sum(
        "FileScan" in line and path in line
        for plan in plans
        for line in plan.splitlines()
    )


def assert_plan_scales(rows: DataFrame) -> None:
    """The plan neither pairs all rows nor calls Python one row at a time."""
    plan = get_executed_plan(rows)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@contextmanager
def plans_run(example: DataFrame) -> Iterator[list[str]]:
    """Gather the plan of every frame like ``example`` that is collected or written in the block."""
    plans = []
    collect = type(example).collect
    write = DataFrameWriter.parquet

    def note_and_collect(rows: DataFrame) -> list:
        plans.append(get_executed_plan(rows))
        return collect(rows)

    def note_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        write(writer, path)

    with (
        patch.object(type(example), "collect", note_and_collect),
        patch.object(DataFrameWriter, "parquet", note_and_write),
    ):
        yield plans


@contextmanager
def store_scans() -> Iterator[list[tuple[str, DataFrame]]]:
    """Gather every scan of a store's files that is set up in the block, with its table's name."""
    scans, scan = [], Snapshot._scan

    def note_and_scan(snapshot: Snapshot, table: Table, *others) -> DataFrame:
        scans.append((table.name, rows := scan(snapshot, table, *others)))
        return rows

    with patch.object(Snapshot, "_scan", note_and_scan):
        yield scans


def count_rows_read(scans: list[tuple[str, DataFrame]]) -> Counter[str]:
    """By table, how many rows those scans decode from Parquet before any filter drops some."""
    counts = Counter()
    for name, rows in scans:
        plan = rows._jdf.queryExecution().executedPlan()
        plan.execute().count()
        counts[name] += (
            plan.collectLeaves().head().metrics().apply("numOutputRows").value()
        )
    return counts
