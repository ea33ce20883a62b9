"""Readers for user configuration: the categories and the categorization rules."""

from __future__ import annotations

import posixpath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermill.functions.dates import timestamp_ntz_literal
from ledgermill.functions.money import NON_EXPENSE_CATEGORIES
from ledgermill.operators.categories import RuleSet
from ledgermill.runtime import utc_now
from ledgermill.schemas import CATEGORY_RULES, DIM_CATEGORIES
from ledgermill.sources.filesystem import HadoopFolder

# Code, label and color of each standard category, in display order. The 1-based position is its ID.
STANDARD_CATEGORIES = (
    ("GROCERIES", "🛒 Groceries", "#2ECC71"),
    ("DINING", "🍽️ Dining & Cafes", "#E74C3C"),
    ("TRANSPORT", "🚌 Transport", "#3498DB"),
    ("HEALTHCARE", "💊 Healthcare", "#1ABC9C"),
    ("BEAUTY", "💄 Beauty & Care", "#E91E8C"),
    ("CLOTHING", "👗 Clothing", "#9B59B6"),
    ("ENTERTAINMENT", "🎬 Entertainment", "#F39C12"),
    ("UTILITIES", "📱 Utilities & Bills", "#95A5A6"),
    ("RENT", "🏠 Rent", "#C0392B"),
    ("ELECTRONICS", "💻 Electronics", "#2980B9"),
    ("HOTEL_TRAVEL", "✈️ Travel & Hotels", "#D35400"),
    ("SUBSCRIPTIONS", "📡 Subscriptions", "#8E44AD"),
    ("TRANSFER", "↔️ Transfer", "#BDC3C7"),
    ("INCOME", "💰 Income", "#27AE60"),
    ("OTHER", "❓ Other", "#7F8C8D"),
)


def read_categories(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the category dimension from Parquet, or use the standard categories without ``path``."""
    if path:
        return spark.read.schema(DIM_CATEGORIES.ddl).parquet(path)
    codes, labels, colors = zip(*STANDARD_CATEGORIES)
    base_cols = {
        "category_id": range(1, len(codes) + 1),
        "category_code": codes,
        "category_label": labels,
        "category_color": colors,
    }
    derived_cols = {
        "is_expense": ~col("category_code").isin(*NON_EXPENSE_CATEGORIES),
        "sort_order": col("category_id"),
        "created_at": timestamp_ntz_literal(utc_now()),
    }
    return DIM_CATEGORIES.conform(
        spark.createDataFrame(pa.table(base_cols)).withColumns(derived_cols)
    )


def read_rule_set(spark: SparkSession, path: str) -> RuleSet:
    """Read rules from a Parquet table, or a JSON file of patterns by category in priority order."""
    if path.lower().endswith(".json"):
        directory, filename = posixpath.split(path)
        return RuleSet.from_patterns(
            HadoopFolder(spark, directory or ".").read_json(filename)
        )
    return RuleSet.from_table(spark.read.schema(CATEGORY_RULES.ddl).parquet(path))
