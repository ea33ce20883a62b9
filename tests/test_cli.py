"""End-to-end CLI tests using synthetic statements."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pytest

from ledgermill.cli import main
from ledgermill.sources.store import Store
from tests.builders import ACCOUNT, write_statement, values

pytestmark = pytest.mark.usefixtures("few_rows")

EXAMPLE_RULES_PATH = Path(__file__).parents[1] / "examples" / "rules.json"


def test_end_to_end_from_init_to_published_forecast(spark, inbox, tmp_path, capsys):
    def run_cli(command: str, *options) -> int:
        return main([command, "--store", str(tmp_path / "store"), *map(str, options)])

    def run_and_read(command: str, *options):
        output_path = str(tmp_path / uuid.uuid4().hex)
        assert run_cli(command, *options, "--output", output_path) == 0
        return spark.read.parquet(output_path)

    assert run_cli("health") == 1
    assert run_cli("init") == 0
    assert "GROCERIES" in capsys.readouterr().out
    assert (
        run_cli(
            "ingest", "--inbox", tmp_path / "nowhere", "--rules", EXAMPLE_RULES_PATH
        )
        == 1
    )

    months = ("Jan", "Feb", "Mar", "Apr", "May", "Jun")
    write_statement(
        inbox,
        "a.pdf",
        *(f"5 {month} 2026 LIDL -40,00 PLN 100,00 PLN" for month in months),
    )
    source_args = ("--inbox", inbox, "--rules", EXAMPLE_RULES_PATH)
    accounts_df = run_and_read("run", *source_args, "--retrain", "--trees", 2)
    assert values(accounts_df, *accounts_df.columns) == [
        (ACCOUNT, 6, 6, 1, "2026-07", 40)
    ]
    (metadata_path,) = (tmp_path / "store" / "models").glob("*/metadata.json")
    assert json.loads(metadata_path.read_text())["categories"] == ["GROCERIES"]
    assert len(list((tmp_path / "store" / "reports").glob("*/*/_SUCCESS"))) == 10

    (inbox / "july").mkdir()
    write_statement(inbox / "july", "b.pdf", "5 Jul 2026 KIOSK -1,00 PLN 99,00 PLN")
    archived_df = run_and_read(
        "catch-up", *source_args, "--subfolders", "--archive", tmp_path / "archive"
    )
    assert values(archived_df, "archive_name") == ["a.pdf", "b.pdf"]
    assert values(
        run_and_read("health", "--combined"), "account_id", "total_transactions"
    ) == [(None, 7)]
    assert set(values(run_and_read("check"), "violations")) == {0}
    assert values(run_and_read("predict", "--months", 2), "month") == [8, 9]

    assert run_cli("train", "--if-due") == run_cli("refresh") == run_cli("compact") == 0
    assert len(list((tmp_path / "store" / "models").iterdir())) == 1
    assert (
        run_and_read("set-aside").isEmpty()
        and run_and_read("retry", *source_args).isEmpty()
    )
    assert run_and_read("failures").isEmpty()
    assert values(
        run_and_read("report", "--name", "kpi_summary"), "total_expenses"
    ) == [241]
    assert run_cli("changes", "--since", 1, "--folder", tmp_path / "changes") == 0
    assert spark.read.parquet(f"{tmp_path}/changes/fact_transactions").count() == 7
    assert run_cli("export", "--folder", tmp_path / "csv") == 0
    published_df = run_and_read("publish", "--schema", f"mart_{uuid.uuid4().hex}")
    synced_df = run_and_read(
        "sync", "--url", f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    )
    for totals_df in (published_df, synced_df):
        assert ("fact_transactions", -241) in values(
            totals_df, "object_name", "control_total"
        )


def test_store_resumes_from_external_tables(spark, sample_dir, tmp_path):
    store_args = ["--store", str(tmp_path / "store")]
    rules_path = f"{sample_dir}/category_rules.parquet"
    assert main(["init", *store_args, "--tables", sample_dir]) == 0
    assert (
        main(
            [
                "resume",
                *store_args,
                "--rules",
                rules_path,
                "--output",
                str(tmp_path / "loads"),
            ]
        )
        == 0
    )
    assert "RESUMED" in values(spark.read.parquet(str(tmp_path / "loads")), "action")
    assert main(["compact", *store_args, "--adopted"]) == 0
    active_dirs = Store(spark, store_args[1]).snapshot().folders_in_use()
    assert not any(sample_dir in path for path in active_dirs)
