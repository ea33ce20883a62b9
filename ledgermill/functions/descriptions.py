"""Extract the type, reference number, merchant and city from transaction descriptions."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substr,
    substring,
    substring_index,
    trim,
    upper,
    when,
)

from ledgermill.functions.text import null_if_empty

# Keywords the bank uses for each transaction type, in order of precedence.
# A mobile (BLIK) payment must match both of its keywords; other types need only one.
BLIK_MARKERS = ("BLIK", "ZAKUP")
TYPE_MARKERS = {
    "CARD_PAYMENT": ("PLATNOSC KARTA", "PŁATNOŚĆ KARTĄ", "DOP. VISA"),
    "TRANSFER_IN": ("WYNAGRODZ", "ZWROT Z PODATKU", "ZFSS", "PREMIA"),
    "TRANSFER_OUT": ("TRANSFER TO", "PRZELEW"),
    "BANK_FEE": ("OPLATA", "OPŁATA"),
}
TRANSACTION_TYPES = ("BLIK", *TYPE_MARKERS, "UNKNOWN")

_CARD_MARKER = "(?iu)" + "|".join(map(re.escape, TYPE_MARKERS["CARD_PAYMENT"]))
_AFTER_CARD_PRICE = r"(?i)(?:\A| )[0-9]++\.[0-9]{2} PLN(?: |\z)(.*)"
_TERMINAL_ID_SUFFIX = r"(?iu)(?:\A| )K\.[0-9]+\z"
_MOBILE_MARKER = "(?iu)Zakup BLIK"


def transaction_type(upper_description: Column) -> Column:
    """Derive the transaction type from an upper-cased description."""

    def build_conditions(markers: Iterable[str]) -> list[Column]:
        return [upper_description.contains(marker) for marker in markers]

    type_expr = when(reduce(operator.and_, build_conditions(BLIK_MARKERS)), "BLIK")
    for name, markers in TYPE_MARKERS.items():
        type_expr = type_expr.when(
            reduce(operator.or_, build_conditions(markers)), name
        )
    return type_expr.otherwise("UNKNOWN")


def reference_number(description: Column | str) -> Column:
    """Extract the digits of the first ``ref:<digits>`` match, or null if there is none."""
    return null_if_empty(regexp_extract(description, "(?i)ref:([0-9]+)", 1))


def extract_mobile_payee(normalized_description: Column) -> Column:
    """Extract the payee of a mobile payment, possibly empty; null for other transactions."""
    payee = regexp_extract(
        normalized_description, rf"{_MOBILE_MARKER}(.*?)(?:ref:|\z)", 1
    )
    return when(normalized_description.rlike(_MOBILE_MARKER), trim(payee))


def extract_card_location(normalized_description: Column) -> Column:
    """Extract the merchant, terminal ID and city after a card payment's amount; null otherwise."""
    return when(
        normalized_description.rlike(_CARD_MARKER),
        regexp_extract(normalized_description, _AFTER_CARD_PRICE, 1),
    )


def extract_merchant(location: Column) -> Column:
    """Strip the terminal ID and city from a card location; return a single-word location as is."""
    city_length = length(substring_index(location, " ", -1))
    before_city = left(location, length(location) - city_length - 1)
    merchant = regexp_replace(before_city, _TERMINAL_ID_SUFFIX, "")
    return when(location.contains(" "), merchant).otherwise(location)


def extract_city(location: Column) -> Column:
    """Return the capitalized last word of a card location, or null if it has only one word."""
    city = substring_index(location, " ", -1)
    capitalized = concat(upper(substring(city, 1, 1)), lower(substr(city, lit(2))))
    return when(location.contains(" "), capitalized)
