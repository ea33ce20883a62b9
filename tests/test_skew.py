"""Tests that skewed keys are split across tasks without changing the results."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, spark_partition_id

from ledgermill.operators.relational import assign_row_numbers
from ledgermill.operators.skew import SkewAwareGroups
from ledgermill.runtime import broadcast_if_small
from tests.builders import values
from tests.compare import assert_same_rows
from tests.plans import get_executed_plan

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows have a null key, most of them on the same day."""
    return spark.range(-ROW_COUNT // 2, ROW_COUNT // 2).selectExpr(
        "id",
        "IF(id % 2 = 0, NULL, string(pmod(id, 1999))) AS key",
        "IF(id % 10 = 0, pmod(hash(id), 7), 3) AS day",
        "pmod(hash(id, 1), 100) AS value",
    )


@pytest.fixture
def fixed_shuffles(spark):
    """Disable auto-broadcast joins and AQE partition coalescing, which hide skew in small data."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def run_grouped_scan(df):
    value_col = col("value")
    return SkewAwareGroups.measure(df, "key").scan(
        df,
        [col("day")],
        col("id"),
        sum_before={"before": value_col},
        previous={"previous": value_col},
        overall={"whole": (F.sum, value_col), "highest": (F.max, value_col)},
    )


def get_max_partition_share(df) -> float:
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_detects_only_the_skewed_key(skewed, tiny_tasks):
    assert len(SkewAwareGroups.measure(skewed, "key").heavy_buckets) == 1


def test_detects_no_skew_in_small_table(skewed):
    assert not SkewAwareGroups.measure(skewed, "key").heavy_buckets


def test_skew_aware_scan_matches_window_functions(skewed, tiny_tasks):
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("day", "id")
    expected_df = skewed.select(
        "*",
        (F.sum("value").over(ordered_window) - col("value")).alias("before"),
        lag("value").over(ordered_window).alias("previous"),
        F.sum("value").over(key_window).alias("whole"),
        F.max("value").over(key_window).alias("highest"),
    )
    assert_same_rows(run_grouped_scan(skewed), expected_df)


def test_scan_distributes_skewed_key_across_partitions(
    skewed, tiny_tasks, fixed_shuffles
):
    assert get_max_partition_share(skewed.repartition("key")) > 0.5
    assert get_max_partition_share(run_grouped_scan(skewed)) < 0.2


def test_salted_join_balances_partitions_and_preserves_rows(
    skewed, tiny_tasks, fixed_shuffles
):
    counts_df = skewed.groupBy("key").count()
    joined_df = SkewAwareGroups.measure(skewed, "key").attach(
        skewed, counts_df, ["key"], "id"
    )
    assert get_max_partition_share(joined_df) < 0.2
    group_size = count("*").over(Window.partitionBy("key"))
    assert_same_rows(joined_df, skewed.withColumn("count", group_size))


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (10**9, False)])
def test_broadcasts_only_small_dimensions(
    spark, skewed, fixed_shuffles, size, is_broadcast
):
    joined_df = skewed.join(
        broadcast_if_small(spark.range(size).toDF("day")), "day", "left"
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


def test_row_numbers_are_consecutive_across_partitions(skewed, fixed_shuffles):
    numbered_df, row_count = assign_row_numbers(
        skewed, ["day", "id"], "number", after=10
    )
    assert row_count == ROW_COUNT
    assert [row[-1] for row in values(numbered_df, "day", "id", "number")] == [
        *range(11, ROW_COUNT + 11)
    ]
