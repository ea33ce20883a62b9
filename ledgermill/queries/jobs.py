"""Queries that run a batch job against a new store and return its output."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    length,
    lit,
    max_by,
    when,
)

from ledgermill import schemas
from ledgermill.functions.dates import timestamp_ntz_literal
from ledgermill.functions.money import TOTAL_TYPE, total_or_zero, total
from ledgermill.operators import aggregates, features
from ledgermill.operators.relational import DELETE, join_null_safe, union_all
from ledgermill.operators.staging import PARTIAL
from ledgermill.plans import mart, publish, replay, withdrawal
from ledgermill.plans.aggregates import (
    rebuild_daily,
    rebuild_monthly,
    refresh_aggregates,
)
from ledgermill.plans.change_feed import Changes, changes_since
from ledgermill.plans.compaction import compact
from ledgermill.plans.ingest import ingest_arrivals
from ledgermill.plans.reports import write_reports
from ledgermill.plans.setup import register_external_tables, init_store
from ledgermill.plans.staging import stage_statements
from ledgermill.runtime import make_scratch_path, utc_now
from ledgermill.sources.csv_export import export_csv, read_export
from ledgermill.sources.inbox import arrivals_from_table
from ledgermill.sources.store import Store, Transaction
from ledgermill.sources.tables import TableFolder

REFRESH_WINDOW = timedelta(hours=24)


def store_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store twice and return its categories, showing that seeding is idempotent."""
    store = Store.scratch(spark)
    categories = TableFolder(spark, data_dir).categories
    init_store(store, categories)
    init_store(store, categories)
    attribute_columns = ("category_label", "category_color", "is_expense", "sort_order")
    return store.read(schemas.DIM_CATEGORIES).select(
        "category_code", "category_id", *attribute_columns
    )


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage new statements and return each new load log entry with its staged row statistics."""
    tables = TableFolder(spark, data_dir)
    store = create_store_from_tables(tables, schemas.LOADS)
    new_loads = stage_statements(store, arrivals_from_table(tables.files))
    staged_stats = (
        store.read(schemas.STAGED)
        .groupBy("load_id")
        .agg(
            count("*").alias("rows_staged"),
            F.sum("amount_pln").alias("amount_total"),
            F.max(length("raw_description")).alias("longest_description"),
        )
    )
    return new_loads.join(staged_stats, "load_id", "left").select(
        "file_hash",
        "file_name",
        "file_size_bytes",
        "account_id",
        "load_status",
        coalesce("rows_staged", lit(0)).alias("rows_staged"),
        "lines_rejected",
        total_or_zero("amount_total").alias("amount_total"),
        "longest_description",
    )


def mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending staged rows into the mart and return the inserted facts."""
    tables = TableFolder(spark, data_dir)
    store = create_store_from_tables(
        tables, schemas.LOADS, schemas.STAGED, schemas.FACTS, schemas.DIM_CATEGORIES
    )
    version_before_load = store.snapshot().version
    mart.load_mart(store, tables.rule_book())
    inserted_facts = store.snapshot().read(schemas.FACTS, after=version_before_load)
    return inserted_facts.select(
        "raw_id",
        "load_id",
        "account_id",
        "transaction_date",
        "amount_pln",
        "balance_pln",
        "abs_amount",
        "currency",
        "description_clean",
        "category_code",
        "category_id",
        "is_expense",
    )


def chronological_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new statements into an empty mart and return each fact with its sequence number.

    The sequence is chronological regardless of the sort order of the source file.
    """
    tables = TableFolder(spark, data_dir)
    store = create_store_from_tables(tables, schemas.LOADS, schemas.DIM_CATEGORIES)
    ingest_arrivals(store, arrivals_from_table(tables.files), tables.rule_book())
    snapshot = store.snapshot()
    facts = snapshot.read(schemas.FACTS)
    daily_spending = snapshot.read(schemas.AGG_DAILY_SPENDING).withColumnRenamed(
        "spend_date", "transaction_date"
    )
    day_key = ["account_id", "transaction_date"]
    return (
        join_null_safe(
            features.with_seq_and_balance_change(facts), daily_spending, day_key
        )
        .join(snapshot.read(schemas.STAGED).select("raw_id", "line_no"), "raw_id")
        .join(
            snapshot.read(schemas.LOADS).select("load_id", "file_id", "newest_first"),
            "load_id",
        )
        .select(
            "file_id",
            "line_no",
            *day_key,
            "balance_pln",
            "newest_first",
            "seq",
            "balance_change",
            "closing_balance",
        )
    )


def withdraw_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw all partial loads and summarize the remaining data per affected account and month."""
    store = create_store_from_tables(
        TableFolder(spark, data_dir), schemas.LOADS, schemas.STAGED, schemas.FACTS
    )
    removed_facts = _withdraw_partial_loads(store)
    month_key = aggregates.MONTH_KEY
    row_count = count("*")
    total_spend = total("total_spend").alias("total_spend")
    closing_balance = max_by("closing_balance", "spend_date").alias("closing_balance")
    report = removed_facts.groupBy(*month_key).agg(row_count.alias("facts_removed"))
    for table, agg_exprs in (
        (schemas.FACTS, [row_count.alias("facts_left")]),
        (schemas.AGG_MONTHLY_SPENDING, [row_count.alias("category_rows"), total_spend]),
        (schemas.AGG_DAILY_SPENDING, [row_count.alias("active_days"), closing_balance]),
    ):
        report = join_null_safe(
            report,
            store.read(table).groupBy(*month_key).agg(*agg_exprs),
            month_key,
            "left",
        )
    return report.fillna(
        0, ["facts_left", "category_rows", "total_spend", "active_days"]
    )


def compact_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw all partial loads, then compact the remaining facts into the store's native layout.

    Return totals per account and month, read directly from the compacted files.
    """
    store = create_store_from_tables(
        TableFolder(spark, data_dir), schemas.LOADS, schemas.FACTS
    )
    _withdraw_partial_loads(store)
    compact(store, adopted=True)
    snapshot = store.snapshot()
    compacted_facts = snapshot.read_parts(schemas.FACTS, snapshot.parts(schemas.FACTS))
    return compacted_facts.groupBy(*aggregates.MONTH_KEY).agg(
        count("*").alias("fact_count"),
        count_distinct("load_id").alias("load_count"),
        total("amount_pln").alias("net_flow"),
    )


def mart_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's change feed, polled once after a load and again after a withdrawal."""
    tables = TableFolder(spark, data_dir)
    store = create_store_from_tables(
        tables, schemas.LOADS, schemas.STAGED, schemas.FACTS, schemas.DIM_CATEGORIES
    )
    refresh_aggregates(store)
    start_version = store.snapshot().version
    mart.load_mart(store, tables.rule_book())
    refresh_aggregates(store)
    first_poll = changes_since(store, start_version)
    _withdraw_partial_loads(store)
    return _build_change_feed_report(1, first_poll).union(
        _build_change_feed_report(2, changes_since(store, first_poll.position))
    )


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume loads interrupted between staging and the mart, and return one row per staged load."""
    tables = TableFolder(spark, data_dir)
    store = create_store_from_tables(
        tables, schemas.LOADS, schemas.STAGED, schemas.FACTS, schemas.DIM_CATEGORIES
    )
    return mart.resume(store, tables.rule_book())


def replay_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recategorize all facts with the current rules and return those whose category changes."""
    tables = TableFolder(spark, data_dir)
    store = create_store_from_tables(tables, schemas.FACTS, schemas.DIM_CATEGORIES)
    return replay.replay_categories(store, tables.rule_book())


def touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts and months that need a refresh after the mart's last 24 hours of loads."""
    _, recent_facts = _split_last_day(TableFolder(spark, data_dir).facts)
    return aggregates.get_affected_months(recent_facts)


def refresh_monthly_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly table as of a day before the last load, then refresh it with newer facts."""
    store, recent_facts = _build_then_refresh(
        TableFolder(spark, data_dir).facts, rebuild_monthly
    )
    affected_months = aggregates.get_affected_months(recent_facts)
    return (
        join_null_safe(
            store.read(schemas.AGG_MONTHLY_SPENDING),
            affected_months,
            aggregates.MONTH_KEY,
            "left",
        )
        .withColumn("touched", col("facts_received").isNotNull().cast("int"))
        .drop("facts_received")
    )


def refresh_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table as of a day before the last load, then upsert days with newer facts."""
    store, _ = _build_then_refresh(TableFolder(spark, data_dir).facts, rebuild_daily)
    return store.read(schemas.AGG_DAILY_SPENDING).drop("closing_transaction_id")


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard reports and return row counts per report and account."""
    facts = TableFolder(spark, data_dir).facts
    return (
        write_reports(facts, make_scratch_path(spark, "reports"))
        .complete()
        .row_counts()
    )


def mart_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart's tables and views to the catalog and return control totals for each."""
    tables = TableFolder(spark, data_dir)
    return publish.publish_mart(
        tables.facts, tables.categories, make_scratch_path(spark, "published")
    )


def publish_rolling_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart and its rolling view, then append the last day's facts and read the view."""
    tables = TableFolder(spark, data_dir)
    schema = "ledger_live"
    historical_facts, recent_facts = _split_last_day(tables.facts)
    publish.publish_mart(
        historical_facts,
        tables.categories,
        make_scratch_path(spark, "published"),
        schema,
    )
    view_name = publish.publish_rolling_view(spark, schema)
    publish.append_published_facts(recent_facts, schema)
    fact_columns = (
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount_pln",
        "category_code",
    )
    return spark.table(view_name).select(
        *fact_columns, "is_expense", "rolling_7d_spend", "rolling_30d_spend"
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all facts as CSV and read them back."""
    export_dir = make_scratch_path(spark, "csv")
    export_csv(TableFolder(spark, data_dir).facts, export_dir)
    exported_facts = read_export(spark, export_dir, schemas.FACT_TRANSACTIONS)
    return exported_facts.drop("raw_id", "load_id", "currency")


def create_store_from_tables(
    tables: TableFolder, *external_tables: schemas.Table
) -> Store:
    """Create a scratch store backed by the given input tables, whose files are never modified."""
    store = Store.scratch(tables.spark)
    register_external_tables(
        store, [(table, tables.path(table)) for table in external_tables]
    )
    return store


def _withdraw_partial_loads(store: Store) -> DataFrame:
    partial_loads = store.read(schemas.LOADS).filter(col("load_status") == PARTIAL)
    return withdrawal.withdraw_loads(store, partial_loads)


def _build_change_feed_report(poll_no: int, changes: Changes) -> DataFrame:
    """Union the changed rows of all tables, each with its date and its old and new amount."""
    table_specs = (
        (schemas.FACTS, "transaction_date", "category_code", "raw_id", "amount_pln"),
        (
            schemas.AGG_MONTHLY_SPENDING,
            "make_date(year, month, 1)",
            "category_code",
            "NULL",
            "total_spend",
        ),
        (schemas.AGG_DAILY_SPENDING, "spend_date", "NULL", "NULL", "net_flow"),
    )
    return union_all(
        changes.tables[table.name].select(
            lit(poll_no).alias("poll_no"),
            lit(table.name).alias("table_name"),
            "account_id",
            expr(date_expr).alias("row_date"),
            expr(category_expr).cast("string").alias("category_code"),
            expr(raw_id_expr).cast("long").alias("raw_id"),
            col("change").alias("change_kind"),
            col("previous")[amount_column].cast(TOTAL_TYPE).alias("old_amount"),
            when(col("change") != DELETE, col(amount_column))
            .cast(TOTAL_TYPE)
            .alias("new_amount"),
        )
        for table, date_expr, category_expr, raw_id_expr, amount_column in table_specs
    )


def _split_last_day(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    max_created_at = facts.agg(F.max("created_at")).first()[0] or utc_now()
    is_recent = col("created_at") >= timestamp_ntz_literal(
        max_created_at - REFRESH_WINDOW
    )
    return facts.filter(~is_recent), facts.filter(is_recent)


def _build_then_refresh(
    facts: DataFrame, rebuild: Callable[[Transaction, DataFrame, DataFrame], None]
) -> tuple[Store, DataFrame]:
    store = Store.scratch(facts.sparkSession)
    historical_facts, recent_facts = _split_last_day(facts)
    with store.transaction() as tx:
        rebuild(tx, historical_facts, historical_facts)
    with store.transaction() as tx:
        rebuild(tx, facts, recent_facts)
    return store, recent_facts
