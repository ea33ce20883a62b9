"""Test connected components and the helpers that mitigate data skew from large groups."""

from __future__ import annotations

import random
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgermill.llm.components import LinkAggregator, connected_components
from ledgermill.llm.frames import fetch_by_id, join_group_aggregates, working_tables
from tests.plans import get_executed_plan


def test_long_chain_and_star_each_form_one_component(spark, table):
    chain = random.Random(0).sample(range(10, 70), 60)
    edges = [
        *pairwise(chain),
        *((500, node) for node in range(100, 140)),
        (7, 7),
        (500, 100),
    ]
    with working_tables(spark) as materialize:
        components_df = connected_components(
            table(edges, "a long, b long").select("a", "b"), materialize
        )
        components = dict(components_df.collect())
        files = components_df.inputFiles()
    expected = dict.fromkeys(range(11, 70), 10) | dict.fromkeys(
        [*range(101, 140), 500], 100
    )
    assert components == expected
    assert not any(Path(urlparse(file).path).exists() for file in files)


def test_link_aggregator_weights_neighbors_by_duplicate_count():
    aggregator = LinkAggregator(
        np.array([40, 30, 20, 10, 50]), np.array([1, 2, 3, 4, 5])
    )
    aggregator.add(np.array([0]), np.array([1]))
    aggregator.add(np.array([3]), np.array([1]))
    expected = {"id": [40, 30, 10], "root": [10, 10, 10], "links": [2, 5, 2]}
    assert aggregator.table().to_pydict() == expected


@pytest.mark.parametrize("most_words", [1, 1 << 22])
def test_fetch_by_id_is_exact_even_when_filter_is_saturated(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr("ledgermill.llm.frames._MOST_FILTER_WORDS", most_words)
    df = spark.range(-2000, 2000).union(spark.range(100))
    fetched = fetch_by_id(df, spark.range(-700, 2700, 7)).collect()
    assert sorted(row.id for row in fetched) == list(range(-700, 2000, 7))


def test_join_group_aggregates_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    for setting, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(setting, value)
    join_key = when(col("id") % 3 != 0, col("id"))
    df = session.range(60_000, numPartitions=4).withColumn("key", join_key)
    joined_df = join_group_aggregates(
        df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(joined_df)
