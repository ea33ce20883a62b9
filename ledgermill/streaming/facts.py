"""Streaming jobs that incrementally update the mart from staged rows and its aggregates from facts.

The aggregates are held as keyed streaming state in update mode. Each batch looks up only the keys
that its facts affect, however old they are, and upserts their rows without reading the tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from ledgermill.functions.dates import row_period
from ledgermill.operators.categories import RuleSet
from ledgermill.plans.mart import reconcile
from ledgermill.runtime import run_concurrently, make_unique_name
from ledgermill.schemas import Table
from ledgermill.sources.filesystem import HadoopFolder, Workspace
from ledgermill.sources.store import Store, Transaction
from ledgermill.streaming.batches import (
    make_idempotent_handler,
    get_progress_key,
    start,
)
from ledgermill.streaming.totals import (
    MONTHLY_DAILY_SPEC,
    ROLLING_SPEND_SPEC,
    AggregationSpec,
)

_ORIGIN_FILE = "origin.json"


def stream_to_mart(
    store: Store,
    staged_df: DataFrame,
    book: RuleSet,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream staged rows into the mart exactly once, despite duplicates and restarts."""
    handler = make_idempotent_handler(store, checkpoint, partial(reconcile, book=book))
    return start(
        store.spark, staged_df.writeStream.foreachBatch(handler), checkpoint, interval
    )


def maintain_aggregates(
    store: Store, facts_df: DataFrame, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the store's monthly and daily aggregates from a stream of facts.

    A new checkpoint bootstraps its state from the existing tables. After that the stream must be
    their only writer: it fails rather than overwrite another job's changes. Compaction may run at
    any time.
    """
    return _start_aggregation_stream(
        store, MONTHLY_DAILY_SPEC, facts_df, checkpoint, interval
    )


def maintain_rolling_spend(
    store: Store, facts_df: DataFrame, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain rolling 7-day and 30-day spend per day. Late facts also correct subsequent days.

    The stream must be the table's only writer, as in ``maintain_aggregates``.
    """
    return _start_aggregation_stream(
        store, ROLLING_SPEND_SPEC, facts_df, checkpoint, interval
    )


def _start_aggregation_stream(
    store: Store,
    spec: AggregationSpec,
    facts_df: DataFrame,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    spark = store.spark
    initial_state = _get_initial_state(
        store, spec, HadoopFolder(store.spark, checkpoint)
    )
    partials_df = spec.of_facts(facts_df)
    if initial_state["shares"]:
        reader = spark.readStream.schema(initial_state["schema"])
        partials_df = partials_df.unionByName(
            reader.parquet(f"{checkpoint}/{initial_state['shares']}")
        )

    def upsert_aggregates(tx: Transaction, batch_df: DataFrame) -> None:
        last_commit_key = f"{get_progress_key(spark, checkpoint)}:commit"
        for table in spec.tables:
            if tx.parts(
                table, after=tx.mark(last_commit_key, default=initial_state["commit"])
            ):
                raise RuntimeError(
                    f"Another job changed {table.name}, which this stream keeps"
                )
        updates = zip(spec.tables, spec.as_tables(batch_df))
        run_concurrently(
            spark, *(partial(_upsert, tx, table, rows) for table, rows in updates)
        )
        tx.mark_this_commit(last_commit_key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State only advances when the batch is computed, so materialize it once even on a replay.
        with Workspace(spark) as workspace:
            make_idempotent_handler(store, checkpoint, upsert_aggregates)(
                workspace.hold(batch_df), batch_id
            )

    writer = (
        spec.merge(partials_df)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return start(spark, writer, checkpoint, interval)


def _get_initial_state(
    store: Store, spec: AggregationSpec, checkpoint_dir: HadoopFolder
) -> dict:
    """Return the stream's starting commit and where its initial partial aggregates are stored.

    Both are saved in the checkpoint directory on the first run.
    """
    if not checkpoint_dir.exists(_ORIGIN_FILE):
        snapshot = store.snapshot()
        initial_state = {"commit": snapshot.version, "shares": None}
        if any(snapshot.parts(table) for table in spec.tables):
            partials_df = spec.of_tables(*map(snapshot.read, spec.tables))
            initial_state |= {
                "shares": make_unique_name("origin"),
                "schema": partials_df.schema.toDDL(),
            }
            partials_df.write.parquet(
                f"{checkpoint_dir.path}/{initial_state['shares']}"
            )
        checkpoint_dir.create_json(_ORIGIN_FILE, initial_state)
    return checkpoint_dir.read_json(_ORIGIN_FILE)


def _upsert(tx: Transaction, table: Table, rows: DataFrame) -> None:
    if months := rows.agg(collect_set(row_period())).first()[0]:
        tx.upsert(table, rows, months)
