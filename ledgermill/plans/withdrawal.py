"""Soft-delete bad loads from a store so that their statements can be reloaded.

A withdrawal does not rewrite load log entries, staged rows or facts. It appends tombstones to the
withdrawn loads table, and readers filter out those loads until compaction physically deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermill.functions.dates import timestamp_ntz_literal
from ledgermill.operators.staging import filter_by_loads
from ledgermill.plans.aggregates import fold_uncounted_facts, rebuild_aggregates
from ledgermill.runtime import materialize, utc_now
from ledgermill.schemas import FACTS, LOADS, WITHDRAWN_LOADS
from ledgermill.sources.filesystem import Workspace
from ledgermill.sources.store import Store


def withdraw_loads(store: Store, loads: DataFrame) -> DataFrame:
    """Soft-delete the logged loads with the given ``load_id`` values and return the removed facts.

    Their log entries, staged rows, rejected lines and facts are removed in a single commit, which
    also rebuilds the aggregates for the affected accounts and months. Idempotent.
    """
    with store.transaction() as tx, Workspace(store.spark) as workspace:
        fold_uncounted_facts(tx)
        requested_ids = workspace.hold(loads.selectExpr("bigint(load_id) AS load_id"))
        matched_loads = workspace.hold(filter_by_loads(tx.read(LOADS), requested_ids))
        removed_facts = materialize(filter_by_loads(tx.read(FACTS), matched_loads))
        if not matched_loads.isEmpty():
            tx.append(
                WITHDRAWN_LOADS,
                matched_loads.withColumn(
                    "withdrawn_at", timestamp_ntz_literal(utc_now())
                ),
            )
            rebuild_aggregates(tx, removed_facts)
    return removed_facts
