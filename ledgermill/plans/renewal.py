"""Refresh reports and forecasts incrementally, processing only the accounts that changed.

Each reads the mart's change feed from its own watermark, which advances only after the output is
persisted. The next run therefore recovers a failed or interrupted refresh, regardless of any
commits in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import element_at, lit, split

from ledgermill.operators.relational import join_null_safe
from ledgermill.plans.accounts import Accounts
from ledgermill.plans.change_feed import changes_since
from ledgermill.plans.prediction import predict
from ledgermill.plans.reports import REPORTED_COLUMNS, write_reports
from ledgermill.runtime import StepsFailed, collect_bounded
from ledgermill.schemas import FACTS, MODEL_REGISTRY, REPORT_EDITIONS, WITHDRAWN_LOADS
from ledgermill.sources.filesystem import Workspace
from ledgermill.sources.store import Snapshot, Store

# Watermark keys for the last commit reflected in the reports and in the forecasts.
REPORTED_THROUGH = "reported_through"
FORECAST_THROUGH = "forecast_through"

# Once the current reports span this many versions, the next run does a full refresh.
_MAX_REPORT_VERSIONS = 256


def renew_reports(store: Store) -> None:
    """Write a new version of the standard reports for accounts whose facts have changed."""
    snapshot = store.snapshot()
    if not _facts_changed_since(snapshot, watermark := snapshot.mark(REPORTED_THROUGH)):
        return
    with Workspace(store.spark) as workspace:
        if (
            is_full_refresh := not watermark
            or len(_list_report_versions(snapshot)) == _MAX_REPORT_VERSIONS
        ):
            facts = snapshot.read(FACTS)
            accounts = Accounts.of(facts, workspace.hold)
        else:
            accounts = _get_changed_accounts(snapshot, watermark, workspace)
            facts = workspace.hold(
                accounts.read(snapshot, FACTS).select(*REPORTED_COLUMNS)
            )
        report_version = (
            write_reports(facts, _report_folder(store))
            .complete()
            .folder.rpartition("/")[2]
        )
        with store.transaction() as tx:
            outdated = tx.read(REPORT_EDITIONS) if is_full_refresh else None
            updates = accounts.ids.withColumn("edition", lit(report_version))
            tx.upsert(REPORT_EDITIONS, updates, outdated=outdated)
            tx.set_mark(REPORTED_THROUGH, snapshot.version)


def read_latest_report(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a standard report, taking each account's rows from its latest report version."""
    paths = [
        f"{_report_folder(snapshot.store)}/{v}/{name}"
        for v in _list_report_versions(snapshot)
    ]
    if not paths:
        raise FileNotFoundError(f"{snapshot.store.root} has no renewed reports")
    report_version = element_at(split("_metadata.file_path", "/"), -3)
    df = snapshot.store.spark.read.parquet(*paths).withColumn("edition", report_version)
    join_keys = list(REPORT_EDITIONS.columns)
    return join_null_safe(df, snapshot.read(REPORT_EDITIONS), join_keys, "semi").drop(
        "edition"
    )


def init_forecast_watermark(store: Store) -> None:
    """Set the ``renew_forecasts`` watermark to the current commit, unless it is already set."""
    with store.transaction() as tx:
        if not tx.mark(FORECAST_THROUGH):
            tx.mark_this_commit(FORECAST_THROUGH)


def renew_forecasts(store: Store) -> None:
    """Forecast the next month for accounts whose facts have changed, using the latest models.

    Raises ``StepsFailed`` if no model has been saved, leaving those accounts pending.
    """
    snapshot = store.snapshot()
    if not _facts_changed_since(snapshot, watermark := snapshot.mark(FORECAST_THROUGH)):
        return
    with Workspace(store.spark) as workspace:
        if accounts := _get_changed_accounts(snapshot, watermark, workspace):
            if snapshot.read(MODEL_REGISTRY).isEmpty():
                raise StepsFailed("No model has been saved yet; train first")
            predict(store, months=1, accounts=accounts, hold=workspace.hold)
    with store.transaction() as tx:
        tx.set_mark(FORECAST_THROUGH, snapshot.version)


def _facts_changed_since(snapshot: Snapshot, watermark: int) -> bool:
    return any(
        snapshot.parts(table, after=watermark) for table in (FACTS, WITHDRAWN_LOADS)
    )


def _get_changed_accounts(
    snapshot: Snapshot, watermark: int, workspace: Workspace
) -> Accounts:
    changes = changes_since(snapshot.store, watermark, [FACTS], until=snapshot.version)
    return Accounts.of(changes.tables[FACTS.name], workspace.hold)


def _list_report_versions(snapshot: Snapshot) -> list[str]:
    active_versions = snapshot.read(REPORT_EDITIONS).select("edition").distinct()
    return [
        version
        for (version,) in collect_bounded(
            active_versions, _MAX_REPORT_VERSIONS, "report editions"
        )
    ]


def _report_folder(store: Store) -> str:
    return f"{store.root}/renewed_reports"
