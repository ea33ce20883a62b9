"""Tests for the amount, date and description functions. All card numbers are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql.functions import col, struct

from ledgermill.functions import dates, money, text
from ledgermill.operators.staging import with_description_fields
from tests.builders import CARD_PAYMENT_PREFIX


def evaluate_function(spark, inputs, function, data_type: str = "string") -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


def parse_descriptions(spark, descriptions, *columns: str) -> dict:
    df = spark.createDataFrame(
        [(value,) for value in descriptions], "raw_description string"
    )
    rows = with_description_fields(df).select("raw_description", *columns).collect()
    return {row[0]: row[1:] for row in rows}


def test_parses_formatted_amounts(spark):
    expected = {
        "-6,00 PLN": Decimal("-6"),
        "-101,42 PLN": Decimal("-101.42"),
        "3 157,06 PLN": Decimal("3157.06"),
        "4\xa0324,47": Decimal("4324.47"),
        "0,00 PLN": Decimal(0),
        "50,00 EUR": Decimal(50),
        "+9999999999.9": Decimal("9999999999.9"),
        **dict.fromkeys(
            [None, "", "NaN", "PLN", "1,234", "12345678901", "5 USD", "1e2"]
        ),
    }
    assert evaluate_function(spark, expected, money.parse_amount) == expected


def test_parses_statement_dates(spark):
    expected = {
        "26 Apr 2026": date(2026, 4, 26),
        "3 Mar 2026": date(2026, 3, 3),
        "01 JAN 2026": date(2026, 1, 1),
        "31 dec 2025": date(2025, 12, 31),
        "29 Feb 2024": date(2024, 2, 29),
        **dict.fromkeys(
            [None, "", "not a date", "29 Feb 2025", "31 Apr 2026", "1 Jan 0000"]
        ),
    }
    assert evaluate_function(spark, expected, dates.parse_date) == expected


def test_calendar_features_match_python_over_six_years(spark):
    def compute_expected_features(day: date) -> tuple:
        days_since_payday = next(n for n in range(31) if (day - timedelta(n)).day == 3)
        date_parts = (
            day.year,
            day.month,
            day.day,
            day.weekday(),
            day.isocalendar().week,
        )
        flags = (day.weekday() >= 5, day.day <= 3, day.day >= 28)
        return (
            *date_parts,
            (day.month + 2) // 3,
            *flags,
            days_since_payday,
            f"{day:%Y-%m}",
        )

    def build_feature_struct(date_col):
        label = dates.period_label(dates.date_to_period(date_col))
        return struct(
            *dates.calendar_columns(date_col).values(),
            dates.days_since_payday(date_col),
            label,
        )

    days = [date(2022, 1, 1) + timedelta(n) for n in range(6 * 366)]
    assert evaluate_function(spark, days, build_feature_struct, "date") == {
        day: compute_expected_features(day) for day in days
    }


def test_amount_buckets_include_upper_bound(spark):
    expected = {
        Decimal(0): "micro (<10)",
        Decimal(10): "micro (<10)",
        Decimal("10.01"): "small (10-50)",
        Decimal(50): "small (10-50)",
        Decimal(200): "medium (50-200)",
        Decimal(500): "large (200-500)",
        Decimal("500.01"): "major (500+)",
    }

    def get_bucket_label(amount):
        return money.bucket_label(money.bucket_number(amount))

    assert (
        evaluate_function(spark, expected, get_bucket_label, money.MONEY_TYPE)
        == expected
    )


def test_ratios_round_half_up_without_double_rounding(spark):
    rng = Random(1)
    cents = [(1, 20_000), (-1, 20_000), (1, -20_001), (10**7, 2 * 10**11 + 1), (5, 0)]
    cents += [
        (rng.randint(-999, 999), rng.choice([3, 32, -160, 7001])) for _ in range(300)
    ]
    pairs = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in cents
    ]
    df = spark.createDataFrame(
        pairs, f"top {money.TOTAL_TYPE}, bottom {money.TOTAL_TYPE}"
    )
    ratios_df = df.select("*", money.rounded_ratio(df.top, df.bottom))
    for numerator, denominator, ratio in ratios_df.collect():
        expected = (
            (numerator / denominator).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if denominator
            else None
        )
        assert ratio == expected


def test_normalizes_all_unicode_whitespace(spark):
    inputs = [
        f"{space}a{space}b {space} c d{space}" for space in text.WHITESPACE_CHARACTERS
    ]
    assert set(evaluate_function(spark, inputs, text.squeeze).values()) == {"a b c d"}


def test_extracts_transaction_type_and_reference_number(spark):
    expected = {
        "Zakup BLIK UNICARD SMART CITY ref:0042": ("BLIK", "0042"),
        f"{CARD_PAYMENT_PREFIX} 26.98 PLN ROSSMANN 11 Warszawa": ("CARD_PAYMENT", None),
        "płatność kartą, przelew": ("CARD_PAYMENT", None),
        "Wynagrodz. za 03.2026": ("TRANSFER_IN", None),
        "Zwrot z podatku PIT za rok 2025": ("TRANSFER_IN", None),
        "Transfer to the phone REF: 1 Ref:2": ("TRANSFER_OUT", "2"),
        "Opłata za prowadzenie Konta": ("BANK_FEE", None),
        "BLIK alone": ("UNKNOWN", None),
        "": ("UNKNOWN", None),
    }
    assert (
        parse_descriptions(spark, expected, "transaction_type", "reference_number")
        == expected
    )


def test_extracts_merchant_and_city(spark):
    expected = {
        f"{CARD_PAYMENT_PREFIX} 50.02 PLN JMP S.A. BIEDRONKA 5226 KRAKOW": (
            "JMP S.A. BIEDRONKA 5226",
            "Krakow",
        ),
        f"{CARD_PAYMENT_PREFIX} 39.39 PLN ZABKA Z8765 K.1 WARSZAWA": (
            "ZABKA Z8765",
            "Warszawa",
        ),
        f"{CARD_PAYMENT_PREFIX}\t33.33\xa0PLN help.hbomax.com\n ŁÓDŹ ": (
            "help.hbomax.com",
            "Łódź",
        ),
        f"{CARD_PAYMENT_PREFIX} 1.00 PLN KIOSK": ("KIOSK", None),
        f"{CARD_PAYMENT_PREFIX} 1.00 PLN K.1 SOPOT": (None, "Sopot"),
        f"{CARD_PAYMENT_PREFIX} without a price": (None, None),
        "Zakup BLIK Hotel at the Lake 597 ref:1": ("Hotel at the Lake 597", None),
        f"{CARD_PAYMENT_PREFIX} 1.00 PLN A B Zakup BLIK ref:1": (None, None),
        "": (None, None),
    }
    assert parse_descriptions(spark, expected, "merchant_raw", "city_raw") == expected
