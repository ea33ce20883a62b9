"""Tests that the tree learner matches MLlib for any task count and runs few Spark jobs."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from decimal import Decimal
from unittest.mock import Mock

import numpy as np
import pytest
from ledgermill.models.training_data import LABEL, TrainingData
from ledgermill.operators.aggregates import aggregate_monthly_spending
from ledgermill.runtime import make_unique_name
from ledgermill.schemas import FACTS
from ledgermill.sources.tables import TableFolder
from tests.builders import make_fact_row, make_facts_df


@pytest.fixture(scope="module")
def data(spark, larger_sample_dir) -> TrainingData:
    return TrainingData.from_monthly(
        aggregate_monthly_spending(TableFolder(spark, larger_sample_dir).facts)
    )


@contextmanager
def jobs_run(spark) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group = make_unique_name("counted")
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def test_features_are_persisted_as_compact_decimals_without_precision_loss(spark):
    max_amount = Decimal("9999999999.99")
    mock_persist = Mock(side_effect=lambda df: df)
    facts_df = make_facts_df(
        spark,
        (make_fact_row(n, f"2026-0{n % 2 + 1}-01", -max_amount) for n in range(6)),
    )
    features_df = TrainingData.from_monthly(
        aggregate_monthly_spending(facts_df), mock_persist
    ).features
    (persisted_df,) = mock_persist.call_args.args
    assert (
        max(getattr(field.dataType, "precision", 0) for field in persisted_df.schema)
        <= 18
    )
    totals_df = features_df.select(
        LABEL, "lag_1m_spend", "total_monthly_spend", "lag_1m_total"
    )
    assert {dtype for _, dtype in totals_df.dtypes} == {"decimal(22,2)"}
    assert totals_df.collect() == [(3 * max_amount,) * 4]
