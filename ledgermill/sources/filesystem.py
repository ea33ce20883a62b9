"""Metadata files and intermediate tables on any file system Spark is configured for."""

from __future__ import annotations

import json
import os
import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgermill.runtime import materialize, make_scratch_path


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._client = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._client.makeQualified(hadoop_path).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the entry ``name`` under it, exists."""
        return self._client.exists(self._entry(name))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file in the directory."""
        stream = self._client.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file, raising ``FileExistsError`` if it already exists."""
        target_path = self._entry(name)
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        stream = self._client.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(content, indent=1).encode()))
        finally:
            stream.close()
        if self.path.startswith("file:"):
            # A local rename would overwrite the target, whereas a hard link fails if it exists.
            try:
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            finally:
                self._client.delete(temp_path, False)
        elif self._client.exists(target_path) or not self._client.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, name: str, folder: HadoopFolder, new_name: str) -> None:
        """Move an entry to another directory, raising ``FileExistsError`` if the target exists."""
        source_path = self._entry(name)
        target_path = folder._entry(new_name)
        self._client.mkdirs(folder._entry(""))
        if self._client.exists(target_path) or not self._client.rename(
            source_path, target_path
        ):
            raise FileExistsError(f"{folder.path}/{new_name}")

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")


class Workspace(HadoopFolder):
    """A temporary directory for a job's intermediate tables, deleted when the ``with`` block exits.

    It is created under ``spark.checkpoint.dir``, so the tables survive executor loss. Deleting it
    keeps them from accumulating when a job runs for every micro-batch of a stream.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, make_scratch_path(spark, "work"))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._client.delete(self._entry(""), True)

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the workspace and return a DataFrame that reads it back."""
        return materialize(df, self.path)

    def hold_and_measure(
        self, df: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, list]:
        """Materialize ``df`` like ``hold``, also returning aggregates observed during the write."""
        observation = Observation()
        metrics = (
            aggregate.alias(f"figure_{i}") for i, aggregate in enumerate(aggregates)
        )
        materialized_df = self.hold(df.observe(observation, *metrics))
        return materialized_df, list(observation.get.values())
