"""File sources for Structured Streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.schemas import Table

# By default, a file stream skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def stream_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in ``folder``, regardless of file age."""
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", _MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
