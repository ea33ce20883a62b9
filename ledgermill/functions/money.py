"""Column expressions for amount parsing, expense and income classification, and exact ratios."""

from __future__ import annotations

from decimal import Decimal
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    element_at,
    floor,
    lit,
    log1p,
    regexp_extract,
    replace,
    signum,
    try_divide,
    when,
)

from ledgermill.functions.text import remove_whitespace

MONEY_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"
RATIO_TYPE = "decimal(18,4)"

# Debits in these categories are transfers or income corrections, not spending.
NON_EXPENSE_CATEGORIES = ("INCOME", "TRANSFER")

# Buckets for absolute amounts, and the inclusive upper bounds of all but the last.
BUCKET_LABELS = (
    "micro (<10)",
    "small (10-50)",
    "medium (50-200)",
    "large (200-500)",
    "major (500+)",
)
BUCKET_BOUNDS = (10, 50, 200, 500)

_AMOUNT_PATTERN = r"\A([-+]?[0-9]{1,10}(?:[.,][0-9]{1,2})?)(?:PLN|EUR)?\z"


def parse_amount(text: Column | str) -> Column:
    """Parse a formatted amount such as ``-1 234,56 PLN``; return null for malformed input."""
    number = regexp_extract(remove_whitespace(text), _AMOUNT_PATTERN, 1)
    return replace(number, lit(","), lit(".")).try_cast(MONEY_TYPE)


@cache
def is_expense() -> Column:
    """Return whether a row is an expense, based on ``amount_pln`` and ``category_code``. Never null."""
    amount = col("amount_pln")
    return (
        amount.isNotNull()
        & (amount < 0)
        & ~col("category_code").isin(*NON_EXPENSE_CATEGORIES)
    )


@cache
def expense_amount() -> Column:
    """Return the absolute amount for expense rows, and null for all others."""
    return when(is_expense(), F.abs("amount_pln"))


@cache
def income_amount() -> Column:
    """Return the absolute amount for non-expense rows, including outgoing transfers."""
    return when(~is_expense(), F.abs("amount_pln"))


def total_or_zero(amount: Column | str) -> Column:
    """Cast a monetary total to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum ``amount`` over a group, returning 0 if there are no non-null values."""
    return total_or_zero(F.sum(amount))


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * Decimal("0.01")).cast(TOTAL_TYPE)


def mean_amount(amount_sum: Column, count: Column) -> Column:
    """Compute an unrounded mean from an exact sum, so it does not depend on summation order."""
    return try_divide(amount_sum.cast("double"), count)


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``, or null if ``whole`` is 0."""
    return try_divide(part.cast("double"), whole.cast("double")) * 100


def rounded_ratio(
    numerator: Column,
    denominator: Column,
    decimals: int = 4,
    result_type: str = RATIO_TYPE,
) -> Column:
    """Return the exact quotient rounded half away from zero, or null if the denominator is 0.

    Decimal division already rounds its result, so values near a tie could be rounded the wrong way.
    Integer division into half-units avoids this double rounding.
    """
    halves_per_unit = 2 * 10**decimals
    divisor = when(denominator != 0, denominator)
    half_units = call_function("div", numerator * halves_per_unit, divisor)
    return (half_units * lit(1 / Decimal(halves_per_unit))).try_cast(result_type)


def bucket_number(abs_amount: Column) -> Column:
    """Return the 1-based bucket number of an absolute amount."""
    return sum(((abs_amount > bound).cast("int") for bound in BUCKET_BOUNDS), lit(1))


def bucket_label(number: Column) -> Column:
    """Return the label for a bucket number."""
    return element_at(lit(list(BUCKET_LABELS)), number)


def amount_band(amount: Column) -> Column:
    """Map an amount to one of at most 3,000 order-preserving logarithmic bins."""
    return (signum(amount) * floor(log1p(F.abs(amount)) * 64)).cast("int")
