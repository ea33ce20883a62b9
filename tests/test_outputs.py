"""Tests for mart outputs: reports, CSV exports, catalog tables and database tables."""

from __future__ import annotations

import codecs
import csv
import uuid
from datetime import datetime

import pytest
from pyspark.sql.functions import raise_error

from ledgermill import schemas
from ledgermill.operators.aggregates import aggregate_daily_cashflow
from ledgermill.operators.forecasts import get_latest_forecasts
from ledgermill.plans.publish import (
    append_published_facts,
    publish_mart,
    publish_rolling_view,
)
from ledgermill.plans.setup import import_facts
from ledgermill.sources.csv_export import export_csv, read_export
from tests.builders import make_fact_row, make_facts_df, values
from tests.compare import assert_same_rows

# Synthetic strings that CSV writers and readers often corrupt.
CSV_EDGE_CASES = (
    "a,b",
    '"quoted"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    " padded\t",
    " ",
    "two\nlines",
    "dos\r\nlines",
    "return\r",
    "#comment",
    "null",
    "🍞",
    "\N{BYTE ORDER MARK}mark",
    "nul\0",
)


def test_csv_export_round_trips_through_spark_and_python_readers(spark, tmp_path):
    timestamp = datetime(2026, 3, 29, 2, 30, 0, 123456)
    rows = [
        make_fact_row(
            n,
            "2026-04-01",
            "-0.10",
            description_clean=text,
            city=text,
            created_at=timestamp,
        )
        for n, text in enumerate(CSV_EDGE_CASES)
    ]
    facts_df = make_facts_df(spark, rows).repartition(3)
    export_csv(facts_df, str(tmp_path))
    assert_same_rows(
        read_export(spark, str(tmp_path), schemas.FACT_TRANSACTIONS), facts_df
    )
    exported_cities = []
    for path in tmp_path.glob("*/*.csv"):
        assert path.read_bytes().startswith(codecs.BOM_UTF8 + b"transaction_id,raw_id,")
        with path.open(encoding="utf-8-sig", newline="") as file:
            exported_cities += [row["city"] for row in csv.DictReader(file)]
    assert sorted(exported_cities) == sorted(CSV_EDGE_CASES)


def test_csv_export_splits_large_partition_into_files_with_headers(spark, tmp_path):
    export_csv(spark.range(600_000, numPartitions=1), str(tmp_path))
    lines_per_file = [
        path.read_bytes().splitlines() for path in tmp_path.rglob("*.csv")
    ]
    assert {lines[0] for lines in lines_per_file} == {codecs.BOM_UTF8 + b"id"}
    assert max(len(lines) - 1 for lines in lines_per_file) <= 250_000
    assert sorted(int(line) for lines in lines_per_file for line in lines[1:]) == list(
        range(600_000)
    )


def test_csv_export_overwrites_previous_export_only_on_success(spark, tmp_path):
    for raw_id in (1, 2):
        export_csv(
            make_facts_df(spark, [make_fact_row(raw_id, "2026-04-01", -1, city="")]),
            str(tmp_path),
        )
    with pytest.raises(Exception, match="no luck"):
        export_csv(
            spark.range(1).select(raise_error("no luck").cast("int")), str(tmp_path)
        )
    exported_df = read_export(spark, str(tmp_path), schemas.FACT_TRANSACTIONS)
    assert values(exported_df, "raw_id", "city") == [(2, None)]
    assert (
        sum(len(path.read_text().splitlines()) - 1 for path in tmp_path.rglob("*.csv"))
        == 1
    )


def test_rolling_view_includes_late_arriving_fact_when_filtered(spark, tmp_path):
    schema = f"mart_{uuid.uuid4().hex}"
    categories_df = schemas.DIM_CATEGORIES.empty(spark)
    rows = [
        make_fact_row(n, f"2026-04-{n:02d}", -n, account_id=None)
        for n in (1, 23, 24, 30)
    ]
    publish_mart(make_facts_df(spark, rows[1:]), categories_df, str(tmp_path), schema)
    view_name = publish_rolling_view(spark, schema)
    append_published_facts(make_facts_df(spark, rows[:1]), schema)
    last_day_df = spark.table(view_name).filter("transaction_date = '2026-04-30'")
    assert values(last_day_df, "rolling_7d_spend", "rolling_30d_spend") == [(54, 78)]
    data_columns = [
        name for name in schemas.FACTS.columns if name not in ("year", "month")
    ]
    assert last_day_df.columns[:-2] == [*data_columns, "year", "month"]


def test_month_filter_prunes_published_partitions(spark, tmp_path):
    schema = f"mart_{uuid.uuid4().hex}"
    categories_df = schemas.DIM_CATEGORIES.empty(spark)
    rows = [make_fact_row(n, f"2026-0{n}-01", -n) for n in (1, 2, 3)]
    for batch in (rows[:1], rows[1:]):
        publish_mart(make_facts_df(spark, batch), categories_df, str(tmp_path), schema)
    facts_df = spark.table(f"{schema}.fact_transactions")
    assert values(facts_df, "raw_id", "year", "month") == [(2, 2026, 2), (3, 2026, 3)]
    (march_file,) = tmp_path.glob("*/fact_transactions/year=2026/month=3/*.parquet")
    # Corrupt the file so that the query fails if this partition is scanned.
    march_file.write_bytes(bytes(march_file.stat().st_size))
    assert values(facts_df.filter("month = 2"), "raw_id") == [2]
