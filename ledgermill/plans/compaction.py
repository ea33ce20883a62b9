"""Compaction of the many small directories left by frequent loads, to make scans cheaper."""

from __future__ import annotations

from ledgermill import schemas
from ledgermill.plans.aggregates import AGGREGATED_THROUGH
from ledgermill.plans.mart import LOADED_THROUGH
from ledgermill.sources.store import PURGE_WATERMARK, Store, Transaction

# Watermark: the last commit whose directories have been compacted.
COMPACTED_THROUGH = "compacted_through"

_LOAD_SCOPED_TABLES = (
    schemas.LOADS,
    schemas.STAGED,
    schemas.PROCESSED_ROWS,
    schemas.REJECTED_LINES,
    schemas.FACTS,
)
_APPEND_ONLY_TABLES = (*_LOAD_SCOPED_TABLES, schemas.SEEN_FILES, schemas.FAILED_STEPS)
_MUTABLE_TABLES = (
    schemas.AGG_MONTHLY_SPENDING,
    schemas.AGG_DAILY_SPENDING,
    schemas.AGG_ROLLING_SPEND,
    schemas.FORECASTS,
    schemas.SET_ASIDE_FILES,
    schemas.REPORT_EDITIONS,
)


def compact(store: Store, adopted: bool = False) -> None:
    """Compact the data appended since the last compaction, without changing query results.

    Each appended row is rewritten once. Loads that are not yet aggregated are deferred to a later
    run. Superseded rows and rows of withdrawn loads are purged, as every read must filter them out.

    Adopted (externally written) files always require a full scan. Set ``adopted`` to also copy them
    into the store's layout; the originals are left intact, but only older snapshots still use them.
    """
    with store.transaction() as tx:
        pending_parts = [
            *tx.parts(schemas.STAGED, after=tx.mark(LOADED_THROUGH)),
            *tx.parts(schemas.FACTS, after=tx.mark(AGGREGATED_THROUGH)),
        ]
        first_pending_version = min(
            (part.version for part in pending_parts), default=tx.version
        )
        compactable_versions = range(
            tx.mark(COMPACTED_THROUGH) + 1, first_pending_version
        )
        for table in _APPEND_ONLY_TABLES:
            tx.merge_parts(table, compactable_versions)
            for part in tx.parts(table):
                if adopted and part.is_adopted:
                    tx.cluster(table, [part])
        if tx.is_changed and compactable_versions:
            tx.set_mark(COMPACTED_THROUGH, compactable_versions[-1])
        _purge_withdrawn(tx)
        for table in _MUTABLE_TABLES:
            tx.merge_revisions(table)


def _purge_withdrawn(tx: Transaction) -> None:
    if withdrawal_parts := tx.parts(
        schemas.WITHDRAWN_LOADS, after=tx.mark(PURGE_WATERMARK)
    ):
        load_ids = tx.read_parts(schemas.WITHDRAWN_LOADS, withdrawal_parts).select(
            "load_id"
        )
        for table in _LOAD_SCOPED_TABLES:
            tx.remove_rows(table, load_ids)
        tx.set_mark(PURGE_WATERMARK, max(part.version for part in withdrawal_parts))
