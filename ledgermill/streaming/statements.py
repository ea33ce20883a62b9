"""Streaming ingestion of statement files: inbox watching, backlog processing and deduplication."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgermill.operators.categories import RuleSet
from ledgermill.operators.statements import fingerprint
from ledgermill.plans.ingest import ingest_arrivals
from ledgermill.plans.renewal import (
    init_forecast_watermark,
    renew_forecasts,
    renew_reports,
)
from ledgermill.plans.staging import stage_statements
from ledgermill.runtime import raise_on_failures
from ledgermill.schemas import SET_ASIDE_FILES
from ledgermill.sources.inbox import Archive, Inbox
from ledgermill.sources.pdf import Decoder
from ledgermill.sources.store import Store
from ledgermill.streaming.batches import start
from ledgermill.streaming.watcher import InboxWatcher


def watch_inbox(
    store: Store,
    inbox: Inbox,
    book: RuleSet,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    decoder: Decoder | None = None,
    archive: Archive | None = None,
    renew: bool = False,
) -> StreamingQuery:
    """Ingest each statement as it arrives, even if it reuses an earlier file's name.

    Batch replays are idempotent: the load log identifies files by content, and each ingestion step
    resumes where it stopped. Files that cannot be decoded are quarantined without stopping the
    stream. They are retried hourly and on every start, so they load once ``decoder`` is fixed.

    With ``renew``, each batch also refreshes the reports and forecasts the next month for the
    accounts it changed, using the saved models without retraining.
    """
    load_fn = partial(ingest_arrivals, book=book, decoder=decoder)
    downstream_steps = (
        {"forecasts": renew_forecasts, "reports": renew_reports} if renew else {}
    )
    if renew:
        init_forecast_watermark(store)
    watcher = InboxWatcher(
        store, inbox, load_fn, archive, files_per_batch, downstream_steps
    )
    return watcher.start(checkpoint, interval)


def ingest_backlog(
    store: Store,
    inbox: Inbox,
    archive: Archive,
    checkpoint: str,
    load_fn: Callable[..., object] = stage_statements,
    files_per_batch: int | None = None,
) -> int:
    """Load and archive the statements pending in the inbox, then stop and return the run number.

    Each file is loaded, then recorded in the archive table, and only then moved, so the next run
    can complete an interrupted one. A file that cannot be decoded is logged once, left in the inbox
    and retried on every run. A run with nothing to do makes no commit.

    ``load_fn`` only stages by default, but may run the full ingestion. If a step keeps failing,
    ``StepsFailed`` is raised after the remaining work completes.
    """
    watcher = InboxWatcher(store, inbox, load_fn, archive, files_per_batch)
    watcher.start(checkpoint).awaitTermination()
    raise_on_failures(watcher.failures)
    return watcher.run_no


def retry_quarantined_files(
    store: Store,
    inbox: Inbox,
    book: RuleSet,
    decoder: Decoder | None = None,
    archive: Archive | None = None,
) -> DataFrame:
    """Retry quarantined files without requiring redelivery, and return those still quarantined."""
    watcher = InboxWatcher(
        store, inbox, partial(ingest_arrivals, book=book, decoder=decoder), archive
    )
    watcher.sweep()
    raise_on_failures(watcher.failures)
    return store.read(SET_ASIDE_FILES)


def deduplicate_file_stream(
    files_df: DataFrame, output_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate a file stream by content hash, appending first occurrences to a Parquet table.

    File text is hashed before the shuffle. RocksDB keeps the hashes on executor disks with no
    expiry, and a lost executor's state is restored from the checkpoint.
    """
    fingerprint_cols = fingerprint("file_text")
    hashed_df = files_df.withColumns(fingerprint_cols).select(
        *fingerprint_cols, "file_id", "file_name"
    )
    writer = hashed_df.dropDuplicates(["file_hash"]).writeStream.format("parquet")
    return start(
        files_df.sparkSession, writer.option("path", output_path), checkpoint, interval
    )
