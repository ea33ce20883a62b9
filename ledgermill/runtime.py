"""Spark session setup and execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from types import ModuleType
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Below this many compressed bytes per core, a few row groups or one huge file can leave cores idle.
_REPARTITION_BYTES_PER_CORE = 256 << 20

_BROADCAST_THRESHOLD_BYTES = 1 << 20


class StepsFailed(RuntimeError):
    """Raised when one or more job steps fail. Output from the other steps is not rolled back."""


def raise_on_failures(failures: Mapping[str, str]) -> None:
    """Raise ``StepsFailed`` with each failed step's name and error, if any step failed."""
    if failures:
        raise StepsFailed(
            "; ".join(f"{step} failed: {error}" for step, error in failures.items())
        )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a UTC session with adaptive query execution enabled and the Spark UI disabled."""
    builder = SparkSession.builder.appName("ledgermill").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            # One ingest overflows the default 100-class codegen cache, and streaming repeats it.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory accessible to all executors, as set by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="ledgermill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Return a unique directory name starting with ``prefix``."""
    return f"{prefix}-{uuid.uuid4().hex}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark)}/{make_unique_name(prefix)}"


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet under ``folder`` (default: the shared directory) and read it back.

    The data is computed once and is not stored on executors. Downstream steps benefit from column
    pruning, and Spark plans their joins using the actual data size.
    """
    spark = rows.sparkSession
    path = f"{folder or get_shared_dir(spark)}/{make_unique_name('table')}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which, unlike the core count, is sized to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(rows: DataFrame, *, even_files: bool = False) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input already has a partition per core and is not shuffled. The shuffle is also skipped
    if there is at least one file per core and ``even_files`` indicates that the files are evenly
    sized, such as those written after a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if even_files and len(rows.inputFiles()) >= num_cores:
        return rows
    return (
        rows.repartition(num_cores)
        if _estimate_input_bytes(rows) < num_cores * _REPARTITION_BYTES_PER_CORE
        else rows
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small; otherwise let Spark choose the join strategy."""
    return (
        broadcast(df) if _estimate_input_bytes(df) <= _BROADCAST_THRESHOLD_BYTES else df
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small table to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    collected_rows = rows.limit(max_rows + 1).collect()
    if len(collected_rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}")
    return collected_rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize a helper module with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(module)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the store's timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the source table sizes of ``rows``; Spark's own estimate multiplies a join's sides."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
