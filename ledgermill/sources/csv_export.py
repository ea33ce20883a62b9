"""Spreadsheet-compatible CSV exports that round-trip without data loss.

The export directory holds only the current export, so a spreadsheet can import all of its files. A
new export is staged in a sibling history directory and swapped with the previous one once complete.
Nothing is deleted: cleaning up the history is left to a retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgermill.runtime import utc_now
from ledgermill.schemas import Table
from ledgermill.sources.filesystem import HadoopFolder

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Values may contain line breaks, so files are not splittable and each is read by a single task.
# Spreadsheets also truncate files with more than about a million rows.
ROWS_PER_FILE = 250_000

_CURRENT_EXPORT_DIR = "export"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, folder: str, history_path: str | None = None) -> str:
    """Replace the export in ``folder`` with ``df`` and return the path to the CSV files.

    ``history_path`` must be on the same file system and defaults to ``<folder>-history``.
    """
    export_dir = HadoopFolder(df.sparkSession, folder)
    history_dir = HadoopFolder(
        df.sparkSession, history_path or f"{export_dir.path}-history"
    )
    export_id = f"{utc_now():%Y%m%d_%H%M%S}-{uuid.uuid4().hex[:8]}"
    # Every file starts with the first column's name, so prefixing it adds the BOM to each file.
    bom_df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    writer = bom_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(f"{history_dir.path}/draft-{export_id}")
    if export_dir.exists(_CURRENT_EXPORT_DIR):
        export_dir.move(_CURRENT_EXPORT_DIR, history_dir, f"replaced-{export_id}")
    history_dir.move(f"draft-{export_id}", export_dir, _CURRENT_EXPORT_DIR)
    return f"{export_dir.path}/{_CURRENT_EXPORT_DIR}"


def read_export(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the current export in ``folder``. Empty strings are read as null."""
    export_dir = HadoopFolder(spark, folder)
    if not export_dir.exists(_CURRENT_EXPORT_DIR):
        raise FileNotFoundError(f"No finished export in {folder}")
    reader = spark.read.schema(table.ddl).options(**_CSV_OPTIONS)
    return reader.csv(
        f"{export_dir.path}/{_CURRENT_EXPORT_DIR}", multiLine=True, mode="FAILFAST"
    )
