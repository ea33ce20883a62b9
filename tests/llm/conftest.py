"""Fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "id",
    "key",
    "size",
    "count",
    "digest",
    "group",
    "range",
    "lines",
    "a.b",
)


@pytest.fixture(autouse=True)
def few_partitions(spark) -> Iterator[None]:
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def separate_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles stay partitioned like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins so that small tables are shuffled like large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def table(spark) -> Callable[[Iterable[tuple], str], DataFrame]:
    """Return a DataFrame factory that takes rows and a schema and adds ``CONFLICTING_COLUMN_NAMES``."""

    def build_df(rows: Iterable[tuple], ddl: str) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        extra_cols = (
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in schema.names
        )
        return spark.createDataFrame(arrow_table).select("*", *extra_cols)

    return build_df
