"""Tests for rule files and rule matching, using Python's ``re`` as the reference."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import pytest

from ledgermill.functions.patterns import all_match_indices, first_match_index
from ledgermill.operators.categories import (
    RuleSet,
    categorize,
    explain_categories,
    with_category_details,
)
from ledgermill.runtime import collect_bounded
from ledgermill.schemas import STAGED_TRANSACTIONS
from ledgermill.sources.settings_files import read_categories, read_rule_set
from tests.builders import RULE_SET, make_df, make_staged_row, values

EXAMPLE_RULES_PATH = Path(__file__).parents[1] / "examples" / "rules.json"


def make_descriptions_df(spark, descriptions):
    return spark.createDataFrame(
        [(text,) for text in descriptions], "raw_description string"
    )


def test_match_indices_agree_with_python_re(spark):
    rng = Random(2)

    def make_random_string(length: int) -> str:
        return "".join(rng.choices("abżŻó .1", k=length))

    patterns = [make_random_string(rng.randint(3, 5)) for _ in range(300)]
    patterns += [
        "^ab",
        "ó$",
        "a.*ż.?b",
        r"\.1",
        "[ab]ó(1|ż)",
        "bbb|óó",
        "(x$|y)",
        r"z[$]\$",
    ]
    patterns += [r"\bżó\b", r"ż\wa", "ab(?!a)", r"(ż)\1a", "(?<=ó)1", "1a{,2}1"]
    rng.shuffle(patterns)
    texts = [None, "", " \xa0", "ó\n", "x\n", "x\n\n", "x\r", "a\nżb", "z$$"]
    texts += [make_random_string(rng.randint(1, 12)) for _ in range(400)]

    groups = [patterns[start : start + 7] for start in range(0, len(patterns), 7)]
    matched_df = make_descriptions_df(spark, texts).select(
        "*",
        all_match_indices("raw_description", patterns),
        first_match_index("raw_description", groups),
    )
    compiled = [re.compile(pattern, re.IGNORECASE) for pattern in patterns]
    for text, match_indices, first_group in matched_df.collect():
        expected = [
            n
            for n, p in enumerate(compiled)
            if text and text.strip() and p.search(text)
        ]
        assert (match_indices, first_group) == (
            expected,
            expected[0] // 7 if expected else None,
        ), text


def test_invalid_pattern_raises_before_any_job_starts(spark):
    with pytest.raises(re.error):
        first_match_index("raw_description", [["unclosed ("]])


def test_matching_avoids_catastrophic_backtracking(spark):
    rule_set = RuleSet.from_patterns({"DINING": ["(a*)*b"], "RENT": ["c$"]})
    assert values(
        categorize(make_descriptions_df(spark, ["a" * 70_000 + "c"]), rule_set),
        "category_code",
    ) == ["RENT"]


def test_example_rules_categorize_common_descriptions(spark):
    expected = {
        "JMP S.A. BIEDRONKA 5226 KRAKOW": "GROCERIES",
        "ŻABKA Z2613 K.1 KRAKOW": "GROCERIES",
        "ROSSMANN 11 Warszawa": "BEAUTY",
        "PL KFC KRAKOW KAZIMIERZ KRAKOW": "DINING",
        "KOLEO bilety kolejowe Warszawa": "TRANSPORT",
        "Zakup BLIK UNICARD SMART CITY": "TRANSPORT",
        "help.hbomax.com Prague": "SUBSCRIPTIONS",
        "TMOBILE POLSKA WARSZAWA": "UTILITIES",
        "Zwrot z podatku PIT za rok 2025": "INCOME",
        "rent": "RENT",
        "Deichmann-Obuwie Sp.z.o.o Krakow": "CLOTHING",
        "EURO NET SP Z O O KRAKOW": "ELECTRONICS",
        "Hotel at Booking.com": "HOTEL_TRAVEL",
        "Przelew krajowy": "TRANSFER",
        "TOTALLY UNKNOWN MERCHANT XYZ 9999 CITY": "OTHER",
        "": "OTHER",
    }
    rule_set = read_rule_set(spark, str(EXAMPLE_RULES_PATH))
    assert (
        dict(categorize(make_descriptions_df(spark, expected), rule_set).collect())
        == expected
    )
    known_codes = values(read_categories(spark), "category_code")
    assert {rule.category_code for rule in rule_set.rules} < set(known_codes)


def test_empty_rule_set_defaults_to_other(spark):
    categorized_df = categorize(make_descriptions_df(spark, ["piekarnia"]), RuleSet(()))
    assert values(categorized_df, "category_code") == ["OTHER"]


def test_explanation_lists_matched_pattern_and_evaluated_categories(spark):
    rows = [make_staged_row(1, "Przelew: CZYNSZ"), make_staged_row(2, "kiosk")]
    explained_df = explain_categories(
        make_df(spark, STAGED_TRANSACTIONS, rows), RULE_SET
    )
    assert values(explained_df, *explained_df.columns) == [
        (1, "RENT", "czynsz", ["INCOME"]),
        (
            2,
            "OTHER",
            None,
            ["INCOME", "RENT", "GROCERIES", "DINING", "TRANSFER", "OTHER"],
        ),
    ]


def test_retired_category_color_falls_back_to_other_or_null(spark):
    retired_df = spark.createDataFrame([("RETIRED",)], "category_code string")
    categories_df = read_categories(spark)
    columns = ("category_id", "category_color")
    assert values(with_category_details(retired_df, categories_df), *columns) == [
        (None, "#7F8C8D")
    ]
    without_other_df = categories_df.filter("category_code <> 'OTHER'")
    assert values(with_category_details(retired_df, without_other_df), *columns) == [
        (None, None)
    ]


def test_oversized_config_table_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 rules"):
        collect_bounded(spark.range(4), 3, "rules")
