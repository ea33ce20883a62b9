"""Tests for the store's atomic commits, concurrency control and versioning."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from ledgermill import schemas
from ledgermill.operators.ledger import with_row_features
from ledgermill.plans.setup import CORE_TABLES, register_external_tables, init_store
from ledgermill.sources.filesystem import Workspace
from ledgermill.sources.settings_files import STANDARD_CATEGORIES, read_categories
from ledgermill.sources.store import ConcurrentWriteError
from tests.builders import add_facts, make_fact_row, make_facts_df, values, write_table

APRIL_PERIOD = 2026 * 12 + 4


def test_new_tables_are_readable_with_their_declared_schemas(store):
    for table in CORE_TABLES:
        assert store.read(table).dtypes == list(table.columns.items())
    assert store.read(schemas.FACTS).isEmpty()


def test_seeding_only_inserts_missing_category_codes(spark, store):
    add_facts(store, [make_fact_row(1, "2026-04-01", -1)])
    relabelled_df = read_categories(spark).withColumn("category_label", lit("new"))
    init_store(store, relabelled_df.replace("RENT", "PETS", "category_code"))
    categories_df = store.read(schemas.DIM_CATEGORIES)
    assert categories_df.count() == len(STANDARD_CATEGORIES) + 1
    assert values(categories_df.filter("category_label = 'new'"), "category_code") == [
        "PETS"
    ]
    assert values(store.read(schemas.FACTS), "raw_id") == [1]


def test_interrupted_transaction_is_rolled_back(spark, bare_store):
    with pytest.raises(InterruptedError), bare_store.transaction() as tx:
        tx.append(schemas.DIM_CATEGORIES, read_categories(spark))
        tx.set_mark("load_id", 7)
        assert not tx.read(schemas.DIM_CATEGORIES).isEmpty()
        raise InterruptedError
    assert bare_store.read(schemas.DIM_CATEGORIES).isEmpty()
    assert bare_store.snapshot().mark("load_id") == 0


def test_write_conflict_rejects_later_commit(bare_store):
    with pytest.raises(ConcurrentWriteError), bare_store.transaction() as outer_tx:
        outer_tx.set_mark("load_id", 1)
        with bare_store.transaction() as inner_tx:
            inner_tx.set_mark("load_id", 2)
    assert bare_store.snapshot().mark("load_id") == 2


def test_concurrent_writes_to_different_tables_both_commit(spark, bare_store):
    with bare_store.transaction() as tx:
        tx.append(schemas.DIM_CATEGORIES, read_categories(spark))
        tx.mark_this_commit("seeded")
        add_facts(bare_store, [make_fact_row(1, "2026-04-01", -1)])
    snapshot = bare_store.snapshot()
    assert (snapshot.version, snapshot.mark("seeded")) == (2, 2)
    assert snapshot.parts(schemas.FACTS) and snapshot.parts(
        schemas.DIM_CATEGORIES, after=1
    )


def test_stale_read_rejects_commit(bare_store):
    with pytest.raises(ConcurrentWriteError), bare_store.transaction() as tx:
        tx.set_mark("facts_counted", len(tx.parts(schemas.FACTS)))
        add_facts(bare_store, [make_fact_row(1, "2026-04-01", -1)])


def test_snapshot_defaults_to_latest_version(bare_store):
    for version in range(1, 20):
        with bare_store.transaction() as tx:
            tx.set_mark("load_id", version)
        assert bare_store.snapshot().version == version


def test_replacing_a_month_keeps_other_months_and_earlier_versions(spark, bare_store):
    add_facts(
        bare_store,
        [make_fact_row(1, "2026-03-31", -1), make_fact_row(2, "2026-04-01", -1)],
    )
    april_df = with_row_features(
        make_facts_df(spark, [make_fact_row(3, "2026-04-02", -1)])
    )
    with bare_store.transaction() as tx:
        tx.replace_months(schemas.FACTS, april_df, [APRIL_PERIOD])
    assert values(bare_store.read(schemas.FACTS), "raw_id") == [1, 3]
    assert values(
        bare_store.snapshot().read(schemas.FACTS, [APRIL_PERIOD]), "raw_id"
    ) == [3]
    assert values(bare_store.snapshot(version=1).read(schemas.FACTS), "raw_id") == [
        1,
        2,
    ]


def test_folder_is_unreferenced_once_all_its_months_are_replaced(bare_store):
    add_facts(bare_store, [make_fact_row(1, "2026-04-01", -1)])
    old_folders = bare_store.snapshot().folders_in_use()
    with bare_store.transaction() as tx:
        tx.replace_months(schemas.FACTS, tx.read(schemas.FACTS), [APRIL_PERIOD])
    assert old_folders and old_folders.isdisjoint(
        bare_store.snapshot().folders_in_use()
    )


def test_registering_external_tables_is_idempotent_and_adds_derived_columns(
    bare_store, tmp_path
):
    rows = [make_fact_row(41, "2026-04-04", -3)]
    path = write_table(tmp_path / "facts.parquet", schemas.FACT_TRANSACTIONS, rows)
    for _ in range(2):
        register_external_tables(bare_store, [(schemas.FACTS, path)])
    assert values(bare_store.read(schemas.FACTS), "abs_amount", "is_weekend") == [
        (3, 1)
    ]
    assert bare_store.snapshot().mark("transaction_id") == 41


def test_workspace_cleanup_removes_only_its_own_directory(spark):
    with Workspace(spark) as workspace:
        assert values(workspace.hold(spark.range(2)), "id") == [0, 1]
    workspace_dir = Path(urlparse(workspace.path).path)
    assert not workspace_dir.exists()
    assert workspace_dir.parent.exists()
