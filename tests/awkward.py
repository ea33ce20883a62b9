"""Generators for a full set of small tables with edge-case data.

All data is synthetic, and much of the text is deliberately malformed. Values are sampled from
short lists with a fixed seed, so ties, near-duplicates and duplicate keys are frequent.
"""

from __future__ import annotations

import hashlib
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from ledgermill import schemas
from tests.builders import (
    ACCOUNT,
    CARD_PAYMENT_PREFIX,
    NOON,
    make_fact_row,
    make_load_row,
    make_staged_row,
    write_table,
)

ACCOUNTS = (ACCOUNT, ACCOUNT, ACCOUNT, None, "", "007")
CATEGORY_CODES = (*"ABCDEFGHIJ", "Ż", "a", "OTHER", "INCOME", "TRANSFER")
ABS_AMOUNTS = (
    "0",
    "0.01",
    "0.03",
    "10",
    "10.01",
    "50",
    "200",
    "500",
    "500.01",
    "33.33",
    "99999999.99",
)
MERCHANTS = (
    None,
    "",
    " ",
    "Żuk",
    "ŻUK",
    "Zuk",
    "🍞",
    "￮",
    *(f"shop {n}" for n in range(9)),
)
MONTH_STARTS = [date(2024, month, 1) for month in (1, 2, 3, 5, 11, 12)] + [
    date(2025, 1, 1)
]
DESCRIPTIONS = (
    "",
    " \t\xa0",
    "rent",
    "RENT ",
    "Wynagrodzenie 03/2024",
    "PRZELEW do Żuka",
    "opłata ref:x REF:007 ref:8",
    "Zakup BLIK  Żółty\xa0Żuk ref:42",
    "zakup blik ref:1",
    "BLIK zakup barber",
    f"{CARD_PAYMENT_PREFIX} 1.00 PLN PIEKARNIA Z1 K.1 łódź",
    f"{CARD_PAYMENT_PREFIX} 1.00 pln k.12 GDAŃSK",
    f"{CARD_PAYMENT_PREFIX} x1.00 PLN 2.50 PLN BAR",
    f"{CARD_PAYMENT_PREFIX} 1.00 PLN",
    '3.00 PLN "Bar, U Żuka"\r\nplatnosc karta \\ 🍞',
    "x" * 600 + " piekarnia",
    "кафе",
)
RAW_AMOUNTS = (
    "",
    "NaN",
    "-1 234,5 EUR",
    "+7",
    "1.234,56 PLN",
    "12345678901",
    "3,00 pln",
    "3,00 PLNPLN",
    "1e3",
    "٣",
)
RULES = (
    (1, 1, "INCOME", "wynagrodz"),
    (2, 1, "A", "^rent$"),
    (2, 2, "B", "bar"),
    (2, 3, "A", "ż(ół|ol)ty.żuk"),
    (3, 1, "RETIRED", "piekarnia"),
    (3, 2, "RETIRED", "piekarnia"),
    (5, -1, "C", "barber"),
    (5, 7, "OTHER", "op[łl]ata"),
    (8, 1, "TRANSFER", "przelew "),
    (9, 1, "B", "КАФЕ|never"),
    (9, 2, "D", "unused"),
)


def write_tables(folder: Path, with_rows: bool = True) -> str:
    """Write all tables to ``folder``; if ``with_rows`` is false, write only their schemas."""
    rng = Random(20260107)
    files = _generate_files(rng)
    table_rows = (
        (schemas.STATEMENT_FILES, files),
        (schemas.STATEMENT_LOADS, _generate_loads(rng, files)),
        (schemas.STAGED_TRANSACTIONS, _generate_staged_rows(rng)),
        (schemas.FACT_TRANSACTIONS, _generate_facts(rng)),
        (schemas.DIM_CATEGORIES, _generate_categories()),
        (schemas.CATEGORY_RULES, _rules()),
        (
            schemas.SPEND_FORECASTS,
            _generate_forecasts(rng, "forecast_id", [None, *ABS_AMOUNTS]),
        ),
        (schemas.MODEL_OUTPUTS, _generate_forecasts(rng, "output_id", ABS_AMOUNTS)),
        (schemas.MODEL_VERSIONS, _generate_model_versions(rng)),
    )
    for table, rows in table_rows:
        rng.shuffle(rows)
        write_table(folder / f"{table.name}.parquet", table, rows if with_rows else [])
    return str(folder)


def generate_statement_text(rng: Random, line_count: int) -> str:
    """Generate a statement with irregular whitespace, ambiguous amounts, malformed lines and empty pages."""
    header = rng.choice(
        ["Account: 00 11\xa022", "My Account:7 x", "Account: none", "Letter"]
    )
    lines = [*[""] * rng.choice([0, 1, 5]), header]
    balance_cents = 50_000
    noise_lines = (
        "",
        "Page 1",
        "stray 1,00 PLN",
        "Booking date",
        "Booking date\tmore  text\xa0",
    )
    for _ in range(line_count):
        if rng.random() < 0.3:
            lines.append(rng.choice(noise_lines))
            continue
        amount_cents = rng.choice(
            [-1, -999, -123_456, 0, 10_000, 1_110_000, 200_030_000]
        )
        balance_cents += amount_cents + rng.choice([0, 0, 0, 1])
        tokens = [
            rng.choice(["1", "09", "17", "28", "29", "31", "0"]),
            rng.choice(["Feb", "feb", "MAR", "Apr", "Dec", "Sty"]),
            rng.choice(["2024", "2025"]),
            *rng.choice(
                [[], ["SHOP", "11"], ["A", "-2", "345"], ["1,00", "PLN"], ["bar 🍞"]]
            ),
            _format_amount(amount_cents),
            rng.choice([*["PLN"] * 9, "EUR"]),
            _format_amount(balance_cents),
            rng.choice([*["PLN"] * 9, "PL"]),
        ]
        lines.append(rng.choice([" ", " ", "\t", "\xa0", "  "]).join(tokens))
    return "".join(
        line + rng.choice(["\n", "\n", "\r\n", "\f", "\n\f\f "]) for line in lines
    )


def _format_amount(cents: int) -> str:
    return f"{Decimal(cents) / 100:,.2f}".replace(",", " ").replace(".", ",")


def _random_date(rng: Random) -> date:
    return rng.choice(MONTH_STARTS) + timedelta(
        rng.choice([0, 1, 2, 6, 7, 13, 27, 29, 30])
    )


def _random_timestamp(rng: Random):
    return NOON - timedelta(hours=rng.choice([0, 24, 25, 500, 900]))


def _random_amount(rng: Random) -> Decimal:
    return Decimal(rng.choice(ABS_AMOUNTS)) * rng.choice([-1, -1, -1, 1])


def _generate_files(rng: Random) -> list[dict]:
    texts = [
        "",
        "\f",
        "Dear customer",
        *(generate_statement_text(rng, n) for n in range(0, 60, 4)),
    ]
    names = (
        "a.pdf",
        "a.pdf",
        "b.PDF",
        "żółty plik (1).pdf",
        ".pdf",
        "c.pdf.tmp",
        "old/d.pdf",
    )
    long_line = "1 Mar 2025 x -1,00 PLN 1,00 PLN\nBooking date " + "y" * 70_000 + " bar"
    files = [(rng.choice(names), text) for text in texts * 2] + [
        ("long.pdf", long_line)
    ]
    return [
        {
            "file_id": n - 3,
            "file_name": name,
            "arrived_at": _random_timestamp(rng),
            "file_text": text,
        }
        for n, (name, text) in enumerate(files)
    ]


def _generate_loads(rng: Random, files: list[dict]) -> list[dict]:
    hashes = [
        hashlib.sha256(file["file_text"].encode()).hexdigest() for file in files[4:10]
    ]
    statuses = ("SUCCESS", "PARTIAL", "FAILED", "FAILED", "FAILED", "failed")
    return [
        make_load_row(n, rng.choice(statuses), file_hash=rng.choice(hashes))
        for n in range(8)
    ]


def _generate_staged_rows(rng: Random) -> list[dict]:
    random_rows = [
        make_staged_row(
            raw_id,
            rng.choice(DESCRIPTIONS),
            load_id=rng.choice([0, 1, 2, 3, 99]),
            account_id=rng.choice(ACCOUNTS),
            transaction_date=_random_date(rng),
            amount_pln=rng.choice([None, _random_amount(rng), _random_amount(rng)]),
            balance_pln=rng.choice([None, _random_amount(rng), _random_amount(rng)]),
            amount_raw=rng.choice(RAW_AMOUNTS),
            balance_raw=rng.choice(RAW_AMOUNTS),
            currency=rng.choice([None, "PLN", "EUR"]),
            is_processed=rng.choice([0, 1, 2]),
        )
        for raw_id in range(400, 700)
    ]
    near_duplicates = [
        make_staged_row(raw_id, "x", load_id=raw_id % 3, account_id=None)
        for raw_id in range(100)
    ]
    return [*random_rows, *near_duplicates, *random_rows[:40], *[random_rows[-1]] * 150]


def _generate_facts(rng: Random) -> list[dict]:
    random_rows = [
        make_fact_row(
            row_id,
            _random_date(rng),
            _random_amount(rng),
            rng.choice([*CATEGORY_CODES, "RETIRED"]),
            transaction_id=row_id * rng.choice([1, 2**40]),
            load_id=rng.choice([0, 1, 2, 77]),
            account_id=rng.choice(ACCOUNTS),
            balance_pln=_random_amount(rng),
            transaction_type=rng.choice(["BLIK", "UNKNOWN", "blik"]),
            description_clean=rng.choice(DESCRIPTIONS)[:512],
            merchant_name=rng.choice(MERCHANTS),
            city=rng.choice(MERCHANTS),
            category_id=rng.choice([None, 1, 404]),
            created_at=_random_timestamp(rng),
        )
        for row_id in range(50, 550)
    ]
    near_duplicates = [
        make_fact_row(
            row_id, "2024-12-30", -5, rng.choice("AAB") if row_id % 7 else "TRANSFER"
        )
        | {"load_id": row_id % 3}
        for row_id in range(-200, 50)
    ]
    single_row_accounts = [
        make_fact_row(1000, "2027-01-01", -1, "A", account_id="one expense"),
        make_fact_row(1001, "2024-02-29", 0, "A", account_id="no expense"),
    ]
    return [*random_rows, *near_duplicates, *single_row_accounts]


def _generate_categories() -> list[dict]:
    return [
        {
            "category_id": category_id,
            "category_code": code,
            "category_label": f"🏷 {code}",
            "category_color": f"#{category_id:06X}",
            "is_expense": int(code not in ("INCOME", "TRANSFER")),
            "sort_order": category_id,
            "created_at": NOON,
        }
        for category_id, code in enumerate(CATEGORY_CODES, start=1)
    ]


def _rules() -> list[dict]:
    columns = ("category_priority", "pattern_no", "category_code", "rule_pattern")
    return [{"rule_id": -n, **dict(zip(columns, rule))} for n, rule in enumerate(RULES)]


def _generate_forecasts(rng: Random, id_column: str, point_estimates) -> list[dict]:
    def sample_amount(choices) -> Decimal | None:
        value = rng.choice(choices)
        return None if value is None else Decimal(value)

    def sample_model_kind(account: str | None) -> str:
        return (
            "trend"
            if account == "trend only"
            else rng.choice(["trend", "boosted", "naive"])
        )

    return [
        {
            id_column: row_id,
            "account_id": (account := rng.choice([*ACCOUNTS, "trend only"])),
            "model_kind": sample_model_kind(account),
            "predicted_at": _random_timestamp(rng),
            "target_month": rng.choice(
                [*MONTH_STARTS[-2:], date(2025, 1, 9), date(2025, 4, 1)]
            ),
            "category_code": rng.choice(["A", "B", "a"]),
            "predicted_spend": sample_amount(point_estimates),
            "prediction_lower": sample_amount([None, *ABS_AMOUNTS[:4]]),
            "prediction_upper": sample_amount([None, *ABS_AMOUNTS[-4:]]),
        }
        for row_id in range(250)
    ]


def _generate_model_versions(rng: Random) -> list[dict]:
    return [
        {
            "model_id": model_id,
            "account_id": rng.choice(ACCOUNTS[:-1]),
            "model_kind": rng.choice(["boosted", "trend"]),
            "category_code": rng.choice([None, "", "A"]),
            "model_version": rng.choice(
                ["20250101_0300", "20250108_0300", "20241231_2359"]
            ),
            "trained_at": _random_timestamp(rng) - timedelta(hours=25),
            "n_samples": model_id,
            "fit_metrics": rng.choice([None, {}, {"cv_mape": model_id / 7}]),
        }
        for model_id in range(60)
    ]
