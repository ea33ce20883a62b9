"""Build model training data from monthly spend.

A *series* is one account's spend in one category, covering only the months with spend. The window
functions here run over monthly totals, so each account contributes at most one row per month and
category.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, quarter, xxhash64

from ledgermill.functions.dates import period_start, row_period
from ledgermill.functions.money import TOTAL_TYPE, mean_amount
from ledgermill.operators.aggregates import CATEGORY_MONTH_KEY
from ledgermill.runtime import collect_bounded, materialize

SERIES_KEY = ("account_id", "category_code")
LABEL = "total_spend"
LAGS = ("lag_1m_spend", "lag_2m_spend", "lag_3m_spend")
FEATURES = (*LAGS, "month", "quarter", "category_encoded", "lag_1m_total")
AMOUNT_FEATURES = (*LAGS, "lag_1m_total")

MAX_CATEGORIES = 10_000

# Spark stores decimals of up to 18 digits as longs, and wider ones as bytes that every operator has
# to decode. This type supports monthly account totals below 10^16.
_COMPACT_TOTAL_TYPE = "decimal(18,2)"


def build_lag_features(
    monthly_df: DataFrame,
    persist: Callable[[DataFrame], DataFrame] = lambda df: df,
    with_first: bool = False,
) -> DataFrame:
    """Build monthly features with the spend of the previous three rows in each series.

    ``persist`` is applied while totals use the compact decimal type, which is faster to write and
    read. The first month of each series has no lags and is dropped unless ``with_first`` is set.
    """
    # Spark sorts on an 8-byte prefix first, and account IDs share a prefix, so lead with a hash.
    account_keys = "_lead", "account_id"
    series_window = Window.partitionBy(*account_keys, "category_code").orderBy("period")
    account_total = F.sum(LABEL).over(Window.partitionBy(*account_keys, "period"))
    compact_df = (
        monthly_df.withColumns(
            {"period": row_period(), LABEL: col(LABEL).cast(_COMPACT_TOTAL_TYPE)}
        )
        .repartition("account_id")
        .withColumn("_lead", xxhash64("account_id"))
        .withColumn("total_monthly_spend", account_total.cast(_COMPACT_TOTAL_TYPE))
        .select(
            *CATEGORY_MONTH_KEY,
            "period",
            LABEL,
            col("transaction_count").alias("tx_count"),
            mean_amount(col(LABEL), col("transaction_count")).alias("avg_spend"),
            col("max_transaction").alias("max_spend"),
            *(
                F.lag(LABEL, n).over(series_window).alias(lag)
                for n, lag in enumerate(LAGS, start=1)
            ),
            "total_monthly_spend",
            F.lag("total_monthly_spend").over(series_window).alias("lag_1m_total"),
        )
        .filter(lit(with_first) | col(LAGS[0]).isNotNull())
    )
    total_columns = LABEL, *AMOUNT_FEATURES, "total_monthly_spend"
    return persist(compact_df).withColumns(
        {name: col(name).cast(TOTAL_TYPE) for name in total_columns}
    )


def encode_category(categories: Sequence[str]) -> Column:
    """Return the zero-based index of ``category_code`` in ``categories``, or -1 if not found."""
    codes = lit(list(categories)).cast("array<string>")
    return (array_position(codes, col("category_code")) - 1).cast("int")


@dataclass(frozen=True)
class TrainingData:
    """Materialized monthly rows with lag features, and the categories in encoding order."""

    monthly: DataFrame
    categories: tuple[str, ...]

    @classmethod
    def from_monthly(
        cls,
        monthly_df: DataFrame,
        persist: Callable[[DataFrame], DataFrame] = materialize,
    ) -> TrainingData:
        """Compute the features once for reuse across model fits."""
        lagged_df = build_lag_features(monthly_df, persist, with_first=True)
        categories_df = cls(lagged_df, ()).features.select("category_code").distinct()
        rows = collect_bounded(categories_df, MAX_CATEGORIES, "categories")
        return cls(lagged_df, tuple(sorted(code for (code,) in rows)))

    @property
    def features(self) -> DataFrame:
        """The lag features, excluding the first month of each series."""
        return self.monthly.filter(col(LAGS[0]).isNotNull())

    @property
    def matrix(self) -> DataFrame:
        """The training matrix: the label and seven features for each month with all three lags."""
        return self.features.filter(col(LAGS[-1]).isNotNull()).select(
            *CATEGORY_MONTH_KEY,
            LABEL,
            *LAGS,
            quarter(period_start(col("period"))).alias("quarter"),
            encode_category(self.categories).alias("category_encoded"),
            "lag_1m_total",
        )
