"""Streaming file ingestion from an inbox directory, tolerant of bad files and failed writes.

Every incoming file is either *handled* or *quarantined*. A handled file was loaded, is a duplicate
or has no transactions; it is archived or recorded as seen. A file that could not be read or decoded,
or whose batch exhausted its retries, stays in the inbox and is quarantined in ``SET_ASIDE_FILES``.
Quarantined files are retried in a *sweep*, which runs at startup and then periodically.

Every step is idempotent. The watcher stops only if it cannot list a batch or record a failure.
In that case Spark has not committed the batch either, so it is replayed on restart.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from ledgermill.functions.dates import timestamp_ntz_literal
from ledgermill.operators.relational import (
    build_id_range_filter,
    assign_row_numbers,
    union_all,
)
from ledgermill.operators.staging import prune_load_log, with_decoding_errors
from ledgermill.plans.staging import stage_statements
from ledgermill.runtime import raise_on_failures, run_concurrently, utc_now
from ledgermill.schemas import (
    ARCHIVED_FILES,
    FAILED_STEPS,
    LOADS,
    SEEN_FILES,
    SET_ASIDE_FILES,
)
from ledgermill.sources.filesystem import Workspace
from ledgermill.sources.inbox import Archive, Inbox, with_arrival_names
from ledgermill.sources.inbox_listing import FILE_VERSION, sweep_number
from ledgermill.sources.store import Snapshot, Store, retry_on_conflict
from ledgermill.streaming.batches import source_timed_out, start

log = logging.getLogger(__name__)

# Tracks the last commit whose handled files have been moved to the archive.
ARCHIVE_WATERMARK = "archived_through"

# Reasons for quarantining a file.
UNREADABLE = "unreadable"
FAILED_BATCH = "failed_batch"

# A sweep splits the files of failed batches into smaller batches, to quickly isolate a file that
# fails its whole batch.
_RETRY_SPLITS = {UNREADABLE: 1, FAILED_BATCH: 4}

_MAX_ERROR_LENGTH = 4000


@dataclass
class InboxWatcher:
    """Ingests new files from one inbox. Only one watcher may run per store at a time.

    Attributes:
        load: called with the store, the incoming files and ``retry=False``; defaults to staging.
        archive: destination for handled files; if unset, they stay in the inbox.
        follow_ups: independent downstream steps, run concurrently after each batch and sweep. They
            read pending work from the store, so a failed step is reported and catches up next run.
        pauses: the delay in seconds before each retry of a failed start or batch.
        failures: the last error of each step that exhausted its retries in this watcher's lifetime.
    """

    store: Store
    inbox: Inbox
    load: Callable[..., object] = stage_statements
    archive: Archive | None = None
    files_per_batch: int | None = None
    follow_ups: Mapping[str, Callable[[Store], object]] = field(default_factory=dict)
    pauses: Sequence[float] = (0, 2)
    sweep_seconds: float = 3600

    failures: dict[str, str] = field(default_factory=dict, init=False)
    run_no: int = field(default=0, init=False)
    _swept: int | None = field(default=None, init=False)
    _is_follow_up_due: bool = field(default=False, init=False)
    _query: StreamingQuery | None = field(default=None, init=False)

    def __post_init__(self) -> None:
        if self.archive and self.inbox.lists(self.archive.path):
            raise ValueError(f"Files moved to {self.archive.path} would arrive again")

    def start(self, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        """Poll for new files every ``interval``; if unset, process the available files and stop."""
        file_stream = self.inbox.stream(
            self.sweep_seconds, resend=self.archive is not None
        )
        writer = file_stream.writeStream.foreachBatch(self._on_batch)
        for delay in (0, *self.pauses):
            time.sleep(delay)
            self._swept = self._query = None
            self._query = start(self.store.spark, writer, checkpoint, interval)
            if not source_timed_out(self._query):
                break
            log.warning("The source of %s did not start in time", self.inbox.path)
        return self._query

    def sweep(self) -> None:
        """Complete pending work from earlier batches and retry quarantined files.

        Files that were removed or replaced in the inbox are deleted from the quarantine table.
        """
        if self._query and self._query.isActive:
            raise RuntimeError("A running watcher sweeps by itself")
        self._query = None
        try:
            self._sweep()
        finally:
            self._run_due_follow_ups()

    def _sweep(self) -> None:
        """Run a sweep, deferring follow-ups because a subsequent load would make their output stale."""
        self._archive_handled_files()
        self._is_follow_up_due = True
        snapshot = self.store.snapshot()
        if (
            not snapshot.parts(SET_ASIDE_FILES)
            or (quarantined_df := snapshot.read(SET_ASIDE_FILES)).isEmpty()
        ):
            return
        with Workspace(self.store.spark) as workspace:
            retryable_df = workspace.hold(
                self.inbox.listing().join(quarantined_df, FILE_VERSION)
            )
            if not (
                missing_df := quarantined_df.join(retryable_df, FILE_VERSION, "anti")
            ).isEmpty():
                retry_on_conflict(
                    partial(
                        self._set_aside,
                        SET_ASIDE_FILES.empty(self.store.spark),
                        missing_df,
                    )
                )
            for cause, num_splits in _RETRY_SPLITS.items():
                self._handle(
                    retryable_df.filter(col("cause") == cause),
                    num_splits,
                    is_retry=True,
                )

    def _on_batch(self, listing_df: DataFrame, batch_id: int) -> None:
        self.run_no = batch_id + 1
        if (current_sweep := sweep_number(self.sweep_seconds)) != self._swept:
            self._swept = current_sweep
            self._attempt("sweep", self._sweep)
        error = self._attempt(
            "listing", partial(self._handle_new, listing_df), self.pauses
        )
        self._run_due_follow_ups()
        if error:
            raise_on_failures({"listing": error})

    def _handle_new(self, listing_df: DataFrame) -> None:
        with Workspace(self.store.spark) as workspace:
            listing_df = workspace.hold(listing_df)
            min_mtime, max_mtime = listing_df.agg(
                F.min("modified_ns"), F.max("modified_ns")
            ).first()
            if min_mtime is not None:
                known_df = self._known_files().filter(
                    build_id_range_filter(
                        listing_df, "modified_ns", min_mtime, max_mtime
                    )
                )
                duplicates_df = known_df.join(listing_df, FILE_VERSION, "semi")
                self._handle(listing_df.join(duplicates_df, FILE_VERSION, "anti"))

    def _known_files(self) -> DataFrame:
        """Return the handled or quarantined files that may still be in the inbox."""
        snapshot = self.store.snapshot()
        handled_df = (
            _read_pending_moves(snapshot) if self.archive else snapshot.read(SEEN_FILES)
        )
        return union_all(
            df.select(FILE_VERSION)
            for df in (handled_df, snapshot.read(SET_ASIDE_FILES))
        )

    def _handle(
        self, files_df: DataFrame, num_splits: int = 1, is_retry: bool = False
    ) -> None:
        """Load the files in one or more batches, oldest first."""
        with Workspace(self.store.spark) as workspace:
            sort_cols = ["modified_ns", "inbox_name"]
            numbered_df, file_count = assign_row_numbers(
                files_df.select(FILE_VERSION), sort_cols, "n", 0, workspace.hold
            )
            batch_size = max(
                min(
                    self.files_per_batch or file_count,
                    math.ceil(file_count / num_splits),
                ),
                1,
            )
            for offset in range(0, file_count, batch_size):
                batch_df = numbered_df.filter(
                    col("n").between(offset + 1, offset + batch_size)
                ).drop("n")
                load_batch = partial(self._load, batch_df, is_retry)
                if error := self._attempt("load", load_batch, self.pauses):
                    failure_values = {
                        "cause": FAILED_BATCH,
                        "error_message": error,
                        "file_hash": None,
                    }
                    failed_df = batch_df.withColumns(
                        {k: lit(v) for k, v in failure_values.items()}
                    )
                    retry_on_conflict(
                        partial(self._set_aside, with_arrival_names(failed_df))
                    )
                self._follow_up()

    def _load(self, files_df: DataFrame, is_retry: bool) -> None:
        """Load one batch, then record each file's outcome based on the load log."""
        with Workspace(self.store.spark) as workspace:
            incoming_df = workspace.hold(self.inbox.identify(files_df))
            self.load(self.store, incoming_df, retry=False)
            load_log_df = prune_load_log(incoming_df, self.store.read(LOADS))
            outcomes_df = workspace.hold(with_decoding_errors(incoming_df, load_log_df))
            is_handled = isnull("error_message")
            counts = dict(outcomes_df.groupBy(is_handled).count().collect())
            with self.store.transaction() as tx:
                if counts.get(True) and self.archive:
                    handled_df = outcomes_df.filter(is_handled)
                    to_archive_df = self.archive.with_free_names(
                        handled_df, _read_pending_moves(tx)
                    )
                    tx.append(
                        ARCHIVED_FILES,
                        to_archive_df.withColumn("run_no", lit(self.run_no)),
                    )
                elif counts.get(True):
                    tx.append(SEEN_FILES, outcomes_df.filter(is_handled))
                if counts.get(False) or is_retry:
                    unreadable_df = outcomes_df.filter(~is_handled).withColumn(
                        "cause", lit(UNREADABLE)
                    )
                    tx.upsert(
                        SET_ASIDE_FILES,
                        _with_failed_at(unreadable_df),
                        outdated=files_df if is_retry else None,
                    )

    def _set_aside(
        self, files_df: DataFrame, outdated: DataFrame | None = None
    ) -> None:
        with self.store.transaction() as tx:
            tx.upsert(SET_ASIDE_FILES, _with_failed_at(files_df), outdated=outdated)

    def _follow_up(self) -> None:
        self._archive_handled_files()
        self._is_follow_up_due = True
        self._run_due_follow_ups()

    def _run_due_follow_ups(self) -> None:
        if self._is_follow_up_due:
            self._is_follow_up_due = False
            steps = (
                (name, partial(func, self.store))
                for name, func in self.follow_ups.items()
            )
            run_concurrently(
                self.store.spark, *(partial(self._attempt, *step) for step in steps)
            )

    def _archive_handled_files(self) -> None:
        if self.archive:
            self._attempt("archive", self._move_handled_files, self.pauses)

    def _move_handled_files(self) -> None:
        with self.store.transaction() as tx:
            watermark = tx.mark(ARCHIVE_WATERMARK)
            if tx.parts(ARCHIVED_FILES, after=watermark):
                self.archive.move_in(
                    self.inbox, tx.read(ARCHIVED_FILES, after=watermark)
                )
                tx.mark_this_commit(ARCHIVE_WATERMARK)

    def _attempt(
        self,
        step: str,
        action: Callable[[], object],
        retry_delays: Sequence[float] = (),
    ) -> str | None:
        """Run a step with retries, recording each failure. Return the last error if all attempts fail."""
        for delay in (0, *retry_delays):
            time.sleep(delay)
            try:
                retry_on_conflict(action)
                return None
            except Exception as error:
                if self._query and not self._query.isActive:
                    raise
                log.exception("Step %s failed; watching goes on", step)
                message = f"{type(error).__name__}: {error}"[:_MAX_ERROR_LENGTH]
                retry_on_conflict(partial(self._report, step, message))
        self.failures[step] = message
        return message

    def _report(self, step: str, message: str) -> None:
        failure_cols = {"step": lit(step), "error_message": lit(message)}
        with self.store.transaction() as tx:
            tx.append(
                FAILED_STEPS,
                _with_failed_at(self.store.spark.range(1).withColumns(failure_cols)),
            )


def _read_pending_moves(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(ARCHIVED_FILES, after=snapshot.mark(ARCHIVE_WATERMARK))


def _with_failed_at(failures_df: DataFrame) -> DataFrame:
    return failures_df.withColumn("failed_at", timestamp_ntz_literal(utc_now()))
