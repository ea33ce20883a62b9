"""Load bank statements into a store, report on them and forecast spending."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ledgermill import schemas
from ledgermill.models.boosted import BoostingSettings
from ledgermill.models.forecasting import HORIZON_MONTHS
from ledgermill.operators.aggregates import mart_health
from ledgermill.operators.integrity import run_integrity_checks
from ledgermill.operators.ledger import as_single_account
from ledgermill.plans import compaction, full_run, mart, prediction, setup, training
from ledgermill.plans.aggregates import refresh_aggregates
from ledgermill.plans.change_feed import changes_since
from ledgermill.plans.ingest import ingest_arrivals, ingest_folder
from ledgermill.plans.publish import DEFAULT_SCHEMA, publish_mart, publish_rolling_view
from ledgermill.plans.renewal import read_latest_report, renew_reports
from ledgermill.plans.replay import replay_categories
from ledgermill.plans.reports import STANDARD_REPORTS, write_reports
from ledgermill.plans.sync import sync_store
from ledgermill.plans.withdrawal import withdraw_loads
from ledgermill.runtime import StepsFailed, build_session
from ledgermill.sources.csv_export import export_csv
from ledgermill.sources.database import Database
from ledgermill.sources.inbox import Archive, Inbox
from ledgermill.sources.pdf import Decoder, Decoders
from ledgermill.sources.settings_files import read_categories, read_rule_set
from ledgermill.sources.store import ConcurrentWriteError, Store
from ledgermill.sources.tables import TableFolder
from ledgermill.streaming import statements

log = logging.getLogger(__name__)

# A password passed on the command line would be visible in the process list.
PASSWORD_VARIABLE = "LEDGERMILL_DB_PASSWORD"
PREVIEW_ROWS = 20


def init(store: Store, categories: str | None, tables: str | None) -> DataFrame:
    """Create the store and seed its categories. Idempotent."""
    if tables:
        reader = TableFolder(store.spark, tables)
        external_tables = (schemas.LOADS, schemas.STAGED, schemas.FACTS)
        setup.register_external_tables(
            store, [(table, reader.path(table)) for table in external_tables]
        )
        categories = categories or reader.path(schemas.DIM_CATEGORIES)
    setup.init_store(store, read_categories(store.spark, categories))
    return store.read(schemas.DIM_CATEGORIES)


def migrate(store: Store, url: str, user: str | None) -> None:
    """Populate a new store with the facts from an existing relational mart."""
    log.info(
        "Copied %d facts", setup.import_facts(store, _create_database(store, url, user))
    )
    refresh_aggregates(store)


def ingest(
    store: Store, inbox: Inbox, rules: str, decoder: Decoder | None
) -> DataFrame:
    """Load a folder of statements into the staging, fact and aggregate tables."""
    rule_set = read_rule_set(store.spark, rules)
    categories = store.read(schemas.DIM_CATEGORIES)
    return ingest_folder(store, inbox, rule_set, categories, decoder)


def run(
    store: Store,
    inbox: Inbox,
    rules: str,
    decoder: Decoder | None,
    retrain: bool,
    trees: int,
) -> DataFrame:
    """Ingest, write the reports, optionally retrain, and forecast the next month."""
    rule_set = read_rule_set(store.spark, rules)
    categories = store.read(schemas.DIM_CATEGORIES)
    settings = {
        "train": retrain,
        "boosting": BoostingSettings(trees=trees),
        "decoder": decoder,
    }
    return (
        full_run.run_everything(store, inbox, rule_set, categories, **settings)
        .complete()
        .accounts
    )


def watch(
    store: Store,
    inbox: Inbox,
    rules: str,
    decoder: Decoder | None,
    interval: str,
    move_to: str | None,
    renew: bool,
) -> None:
    """Ingest statements as they arrive, until stopped."""
    rule_set = read_rule_set(store.spark, rules)
    settings = {
        "decoder": decoder,
        "archive": _open_archive(store, move_to),
        "renew": renew,
    }
    checkpoint_dir = f"{store.root}/_arrivals/watch"
    statements.watch_inbox(
        store, inbox, rule_set, checkpoint_dir, interval, **settings
    ).awaitTermination()


def catch_up(
    store: Store, inbox: Inbox, rules: str, decoder: Decoder | None, archive: str
) -> DataFrame:
    """Ingest pending statements, move them to the archive, and exit."""
    spark = store.spark
    start_version = store.snapshot().version
    ingest_batch = partial(
        ingest_arrivals, book=read_rule_set(spark, rules), decoder=decoder
    )
    checkpoint_dir = f"{store.root}/_arrivals/catch-up"
    statements.ingest_backlog(
        store, inbox, Archive(spark, archive), checkpoint_dir, ingest_batch
    )
    return store.snapshot().read(schemas.ARCHIVED_FILES, after=start_version)


def set_aside(store: Store) -> DataFrame:
    """List quarantined files awaiting a retry, with their errors. Read-only."""
    return store.read(schemas.SET_ASIDE_FILES)


def retry(
    store: Store, inbox: Inbox, rules: str, decoder: Decoder | None, move_to: str | None
) -> DataFrame:
    """Retry ingesting quarantined files, and show those that still fail."""
    rule_set = read_rule_set(store.spark, rules)
    return statements.retry_quarantined_files(
        store, inbox, rule_set, decoder, _open_archive(store, move_to)
    )


def failures(store: Store) -> DataFrame:
    """List the steps that failed during 'watch', most recent first. Read-only."""
    return store.read(schemas.FAILED_STEPS).orderBy(desc("failed_at"))


def withdraw(store: Store, loads: Sequence[int]) -> DataFrame:
    """Roll back loads from the load log, staging and the mart, and show the deleted facts."""
    loads_df = store.read(schemas.LOADS).filter(col("load_id").isin(*loads))
    return withdraw_loads(store, loads_df)


def resume(store: Store, rules: str) -> DataFrame:
    """Reconcile all of staging with the mart and insert rows missed by an interrupted run."""
    return mart.resume(store, read_rule_set(store.spark, rules))


def refresh(store: Store) -> None:
    """Refresh the monthly and daily aggregate tables from the facts."""
    refresh_aggregates(store)


def compact(store: Store, adopted: bool) -> None:
    """Compact the small folders written by recent loads, and purge the rows of withdrawn loads."""
    compaction.compact(store, adopted)


def replay(store: Store, rules: str) -> DataFrame:
    """Recategorize the stored facts after a rule change."""
    return replay_categories(store, read_rule_set(store.spark, rules))


def health(store: Store, combined: bool) -> DataFrame:
    """Show fact counts and date coverage. Read-only."""
    return mart_health(_load_facts(store, combined))


def check(store: Store) -> DataFrame:
    """Count the store's constraint violations. Read-only."""
    tables = (schemas.LOADS, schemas.STAGED, schemas.FACTS, schemas.DIM_CATEGORIES)
    return run_integrity_checks(*map(store.snapshot().read, tables))


def reports(store: Store, combined: bool) -> DataFrame:
    """Write the standard reports to the store's 'reports' folder."""
    result = write_reports(_load_facts(store, combined), f"{store.root}/reports")
    log.info("Reports are in %s", result.folder)
    return result.complete().written["kpi_summary"]


def report(store: Store, name: str) -> DataFrame:
    """Refresh the reports of changed accounts, and show one report for all accounts."""
    renew_reports(store)
    return read_latest_report(store.snapshot(), name)


def train(store: Store, if_due: bool, trees: int) -> None:
    """Retrain, evaluate and save all models."""
    if if_due and not training.is_retrain_due(store):
        log.info("Too few new transactions since the last training")
    else:
        print(
            json.dumps(training.retrain(store, BoostingSettings(trees=trees)), indent=2)
        )


def predict(store: Store, months: int, model_version: str | None) -> DataFrame:
    """Forecast from the saved models and store the forecasts."""
    return prediction.predict(store, months, model_version)


def export(store: Store, folder: str) -> None:
    """Export all facts as CSV."""
    log.info("The export is in %s", export_csv(store.read(schemas.FACTS), folder))


def publish(store: Store, schema: str) -> DataFrame:
    """Publish the mart's tables and views to the Spark catalog."""
    facts, categories = map(
        store.snapshot().read, (schemas.FACTS, schemas.DIM_CATEGORIES)
    )
    totals = publish_mart(facts, categories, f"{store.root}/published", schema)
    publish_rolling_view(store.spark, schema)
    return totals


def sync(store: Store, url: str, user: str | None) -> DataFrame:
    """Sync the mart to a relational database."""
    return sync_store(store, _create_database(store, url, user))


def changes(store: Store, since: int, folder: str) -> None:
    """Export rows changed since a change feed position, and print the new position. Read-only."""
    change_set = changes_since(store, since)
    for name, df in change_set.tables.items():
        df.write.parquet(f"{folder}/{name}")
    print(change_set.position)


_SOURCE = ("--inbox", "--subfolders", "--rules", "--decoder", "--text-decoder")

COMMANDS: Mapping[Callable[..., DataFrame | None], Sequence[str]] = {
    init: ("--categories", "--tables"),
    migrate: ("--url", "--user"),
    ingest: _SOURCE,
    run: (*_SOURCE, "--retrain", "--trees"),
    watch: (*_SOURCE, "--interval", "--move-to", "--renew"),
    catch_up: (*_SOURCE, "--archive"),
    set_aside: (),
    retry: (*_SOURCE, "--move-to"),
    failures: (),
    withdraw: ("--loads",),
    resume: ("--rules",),
    refresh: (),
    compact: ("--adopted",),
    replay: ("--rules",),
    health: ("--combined",),
    check: (),
    reports: ("--combined",),
    report: ("--name",),
    train: ("--if-due", "--trees"),
    predict: ("--months", "--model-version"),
    export: ("--folder",),
    publish: ("--schema",),
    sync: ("--url", "--user"),
    changes: ("--since", "--folder"),
}

OPTIONS = {
    "--adopted": {
        "action": "store_true",
        "help": "also copy in the tables given to 'init'",
    },
    "--archive": {
        "required": True,
        "help": "folder to which handled statements are moved",
    },
    "--categories": {
        "help": "Parquet table of categories, in place of the standard ones"
    },
    "--combined": {"action": "store_true", "help": "treat all accounts as one ledger"},
    "--decoder": {
        "type": resolve_name,
        "help": "module:function that unpacks a PDF's words",
    },
    "--folder": {"required": True, "help": "folder to write to"},
    "--if-due": {
        "action": "store_true",
        "help": "only if enough new transactions have arrived",
    },
    "--inbox": {"required": True, "help": "folder of statement files"},
    "--interval": {"default": "1 minute", "help": "how often to look for new files"},
    "--loads": {
        "type": int,
        "nargs": "+",
        "required": True,
        "help": "ids from the load log",
    },
    "--model-version": {
        "help": "use the models of this version, or the last ones before it"
    },
    "--months": {"type": int, "default": HORIZON_MONTHS, "help": "months to forecast"},
    "--move-to": {
        "help": "archive for handled statements; without it they stay in the inbox"
    },
    "--name": {
        "required": True,
        "choices": STANDARD_REPORTS,
        "help": "the report to show",
    },
    "--renew": {
        "action": "store_true",
        "help": "keep reports and forecasts current as well",
    },
    "--retrain": {
        "action": "store_true",
        "help": "retrain the models before forecasting",
    },
    "--rules": {
        "required": True,
        "help": "category rules, as a JSON file or a Parquet table",
    },
    "--schema": {"default": DEFAULT_SCHEMA, "help": "catalog schema to publish in"},
    "--since": {
        "type": int,
        "default": 0,
        "help": "the position that the last call printed",
    },
    "--subfolders": {
        "action": "store_true",
        "help": "also read the inbox's direct subfolders",
    },
    "--tables": {
        "help": "folder with an existing load log, staging and mart to continue from"
    },
    "--text-decoder": {
        "type": resolve_name,
        "help": "module:function that decodes other files",
    },
    "--trees": {
        "type": int,
        "default": BoostingSettings.trees,
        "help": "trees in the spend model",
    },
    "--url": {"required": True, "help": "JDBC address of the database"},
    "--user": {
        "help": f"database user; the password is taken from ${PASSWORD_VARIABLE}"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command, root, output = (
        options.pop(name) for name in ("command", "store", "output")
    )
    if "decoder" in options:
        options["decoder"] = Decoders(options["decoder"], options.pop("text_decoder"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgermill").setLevel(logging.INFO)
    store = Store(build_session(), root)
    try:
        if command is not init and not store.snapshot().version:
            raise FileNotFoundError(f"No store at {store.root}; create it with 'init'")
        if "inbox" in options:
            options["inbox"] = Inbox(
                store.spark, options["inbox"], options.pop("subfolders")
            )
        result = command(store, **options)
    except (FileNotFoundError, StepsFailed, ConcurrentWriteError) as error:
        log.error("%s", error)
        return 1
    if result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.show(PREVIEW_ROWS, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, flags in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        subparser.add_argument("--store", required=True, help="the store's root folder")
        subparser.add_argument(
            "--output", help="new Parquet folder for the whole result"
        )
        for flag in flags:
            subparser.add_argument(flag, **OPTIONS[flag])
    return parser


def _open_archive(store: Store, folder: str | None) -> Archive | None:
    return Archive(store.spark, folder) if folder else None


def _create_database(store: Store, url: str, user: str | None) -> Database:
    credentials = {"user": user, "password": os.environ.get(PASSWORD_VARIABLE)}
    return Database(
        store.spark, url, {key: value for key, value in credentials.items() if value}
    )


def _load_facts(store: Store, combined: bool) -> DataFrame:
    facts = store.read(schemas.FACTS)
    return as_single_account(facts) if combined else facts
