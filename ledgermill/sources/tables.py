"""Reader for a directory of Parquet tables, each named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgermill import schemas
from ledgermill.operators.categories import RuleSet


@dataclass(frozen=True)
class TableFolder:
    """Reads the input tables with their declared schemas, avoiding schema inference."""

    spark: SparkSession
    folder: str

    def path(self, table: schemas.Table) -> str:
        """Return the table's path, which may be a single file or a directory."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: schemas.Table) -> DataFrame:
        """Read all rows of a table."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    @property
    def files(self) -> DataFrame:
        """Received statement files and their text."""
        return self.read(schemas.STATEMENT_FILES)

    @property
    def loads(self) -> DataFrame:
        """The load log."""
        return self.read(schemas.STATEMENT_LOADS)

    @property
    def staged(self) -> DataFrame:
        """Staged transactions, including duplicates from retried writes."""
        return self.read(schemas.STAGED_TRANSACTIONS)

    @property
    def facts(self) -> DataFrame:
        """The mart's transaction fact table."""
        return self.read(schemas.FACT_TRANSACTIONS)

    @property
    def categories(self) -> DataFrame:
        """The category dimension."""
        return self.read(schemas.DIM_CATEGORIES)

    @property
    def forecasts(self) -> DataFrame:
        """The log of published forecasts."""
        return self.read(schemas.SPEND_FORECASTS)

    def rule_book(self) -> RuleSet:
        """Return the category rules in evaluation order."""
        return RuleSet.from_table(self.read(schemas.CATEGORY_RULES))
