"""Helpers for starting micro-batch queries and committing each batch exactly once."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgermill.sources.filesystem import HadoopFolder
from ledgermill.sources.store import Store, Transaction, retry_on_conflict

BatchHandler = Callable[[DataFrame, int], None]

STREAM_SETTINGS = {
    # State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Without this, a query on a Python source would stop after replaying an unfinished batch.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses ``availableNow`` if none is given.

    ``STREAM_SETTINGS`` are applied as defaults and do not override values set on the session.
    """
    for key, value in STREAM_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def source_timed_out(query: StreamingQuery) -> bool:
    """Wait for a new query to initialize and return whether a Python source timed out on startup.

    Spark gives the Python worker only a few seconds to connect, which a busy machine can exceed.
    """
    while query.isActive and query.status["message"].startswith("Initializing"):
        time.sleep(0.05)
    return "Python worker failed to connect back" in str(query.exception())


def get_progress_key(spark: SparkSession, checkpoint: str) -> str:
    """Return the key under which a store tracks the progress of this checkpoint's query."""
    return f"stream:{HadoopFolder(spark, checkpoint).read_json('metadata')['id']}"


def make_idempotent_handler(
    store: Store, checkpoint: str, apply_batch: Callable[[Transaction, DataFrame], None]
) -> BatchHandler:
    """Build a ``foreachBatch`` handler that commits the batch ID atomically with its changes.

    Spark replays the last batch after a restart, and the handler skips it if its ID is already
    committed. A batch whose commit conflicts, for example with a compaction, is retried.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = get_progress_key(store.spark, checkpoint)
        with store.transaction() as tx:
            if batch_id > tx.mark(progress_key, default=-1):
                apply_batch(tx, batch_df)
                tx.set_mark(progress_key, batch_id)

    return lambda batch_df, batch_id: retry_on_conflict(
        lambda: commit_batch(batch_df, batch_id)
    )
