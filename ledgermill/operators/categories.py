"""Rule-based transaction categorization, and audits of the prioritized regex rules."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    struct,
    when,
)

from ledgermill.functions.money import amount_band
from ledgermill.functions.patterns import all_match_indices, first_match_index
from ledgermill.operators.skew import SkewAwareGroups
from ledgermill.operators.staging import once_each, with_merchant_and_city
from ledgermill.runtime import broadcast_if_small, collect_bounded, materialize

OTHER = "OTHER"

# Rules are configuration and are serialized with every task, so their number is capped.
MAX_RULES = 20_000

# Sorts after every amount that the money type can hold.
_AMOUNT_UPPER_BOUND = 10**10


class CategoryRule(NamedTuple):
    """A regular expression that assigns matching descriptions to a category."""

    category_priority: int
    pattern_no: int
    rule_id: int
    category_code: str
    rule_pattern: str


@dataclass(frozen=True)
class RuleSet:
    """Category rules in evaluation order; the first match wins."""

    rules: tuple[CategoryRule, ...]

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> RuleSet:
        """Collect the rules from a table and sort them into evaluation order."""
        rows = collect_bounded(
            rules_df.select(*CategoryRule._fields), MAX_RULES, "category rules"
        )
        return cls(tuple(sorted(CategoryRule(*row) for row in rows)))

    @classmethod
    def from_patterns(cls, patterns: Mapping[str, Sequence[str]]) -> RuleSet:
        """Build rules from a mapping of category to patterns, given in priority order."""
        rule_ids = count(1)
        return cls(
            tuple(
                CategoryRule(priority, pattern_no, next(rule_ids), category, pattern)
                for priority, category in enumerate(patterns, start=1)
                for pattern_no, pattern in enumerate(patterns[category], start=1)
            )
        )

    @property
    def patterns(self) -> list[str]:
        """The rules' regular expressions, in evaluation order."""
        return [rule.rule_pattern for rule in self.rules]

    def category_of(self, text: Column | str) -> Column:
        """Return the category of the first rule that matches ``text``, or OTHER if none does."""
        pattern_groups = [
            (category, [rule.rule_pattern for rule in rules])
            for category, rules in groupby(
                self.rules, key=lambda rule: rule.category_code
            )
        ]
        match_index = first_match_index(
            text, [patterns for _, patterns in pattern_groups]
        )
        return _category_at_index(
            [category for category, _ in pattern_groups], match_index
        )

    def category_at(self, index: Column) -> Column:
        """Return the category of the rule at ``index``, or OTHER if the index is null."""
        return _category_at_index([rule.category_code for rule in self.rules], index)

    def categories_before(self, priority: float) -> list[str]:
        """Return the distinct categories evaluated before ``priority``, in order."""
        preceding_rules = (
            rule for rule in self.rules if rule.category_priority < priority
        )
        return list(dict.fromkeys(rule.category_code for rule in preceding_rules))


def categorize(
    df: DataFrame, book: RuleSet, text_col: str = "raw_description"
) -> DataFrame:
    """Set ``category_code`` from the first rule that matches ``text_col``, defaulting to OTHER."""
    return df.withColumn("category_code", book.category_of(text_col))


def with_category_id(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Look up ``category_id`` in the category dimension; unknown codes get null."""
    id_lookup = broadcast_if_small(categories).select("category_code", "category_id")
    return df.drop("category_id").join(id_lookup, "category_code", "left")


def with_category_details(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the category id, label and colour.

    Unknown codes get a null id and fall back to the label and colour of OTHER.
    """
    categories = broadcast_if_small(categories)
    display_attrs = struct("category_label", "category_color")
    lookup = categories.select(
        "category_code", "category_id", display_attrs.alias("_own")
    )
    fallback = categories.select(
        col("category_code").alias("_stand_in"), display_attrs.alias("_other")
    )
    base_df = df.drop("category_id")
    return (
        base_df.join(lookup, "category_code", "left")
        .withColumn("_stand_in", when(col("_own").isNull(), OTHER))
        .join(fallback, "_stand_in", "left")
        .withColumn("_looks", coalesce("_own", "_other"))
        .select(*base_df.columns, "category_id", "_looks.*")
    )


def explain_categories(staged: DataFrame, book: RuleSet) -> DataFrame:
    """Return each staged row's category, matched pattern and the categories checked before it."""
    match_index = col("winner")
    first_match = first_match_index(
        "raw_description", [[pattern] for pattern in book.patterns]
    )
    priorities = [rule.category_priority for rule in book.rules]
    checked_by_priority = {
        priority: book.categories_before(priority) for priority in set(priorities)
    }
    checked_by_rule = _array_literal(
        [checked_by_priority[priority] for priority in priorities],
        "array<array<string>>",
    )
    all_categories = list(dict.fromkeys([*book.categories_before(float("inf")), OTHER]))
    return once_each(staged.withColumn("winner", first_match), "winner").select(
        "raw_id",
        book.category_at(match_index).alias("category_code"),
        get(_array_literal(book.patterns, "array<string>"), match_index).alias(
            "matched_pattern"
        ),
        coalesce(get(checked_by_rule, match_index), lit(all_categories)).alias(
            "checked_categories"
        ),
    )


def get_uncategorized_rows(staged: DataFrame, book: RuleSet) -> DataFrame:
    """Return the rows categorized as OTHER, ranked per account with the largest debit first."""
    columns = ("account_id", "transaction_date", "raw_description", "amount_pln")
    uncategorized = once_each(
        categorize(staged, book).filter(col("category_code") == OTHER), *columns
    )
    uncategorized = materialize(
        with_merchant_and_city(uncategorized).select("raw_id", *columns, "merchant")
    )
    amount = coalesce("amount_pln", lit(_AMOUNT_UPPER_BOUND))
    ranked = SkewAwareGroups.measure(uncategorized, "account_id").scan(
        uncategorized,
        [amount_band(amount), amount],
        col("raw_id"),
        sum_before={"review_rank": lit(1)},
    )
    return ranked.withColumn("review_rank", col("review_rank") + 1)


def rule_coverage(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the rows each rule matches, wins (matches first) and loses to another category.

    A rule is ``unused`` if it never matches, ``shadowed`` if it matches but never wins, and
    ``active`` otherwise.
    """
    rule_set = RuleSet.from_table(rules)
    rule_index = col("place")
    winner_index = col("winner")
    row_count = col("count")
    rule_ids = _array_literal(
        [rule.rule_id for rule in rule_set.rules], "array<bigint>"
    )
    category_differs = rule_set.category_at(rule_index) != rule_set.category_at(
        winner_index
    )
    match_counts = (
        staged.withColumn(
            "places", all_match_indices("raw_description", rule_set.patterns)
        )
        .select(
            "raw_id", get("places", 0).alias("winner"), explode("places").alias("place")
        )
        .transform(once_each, "winner", "place")
        .groupBy(winner_index, rule_index)
        .count()
        .groupBy(get(rule_ids, rule_index).alias("rule_id"))
        .agg(
            F.sum(row_count).alias("rows_matched"),
            F.sum(when(rule_index == winner_index, row_count)).alias("rows_won"),
            F.sum(when(category_differs, row_count)).alias(
                "rows_lost_to_other_category"
            ),
        )
    )
    rule_state = (
        when(col("rows_matched") == 0, "unused")
        .when(col("rows_won") == 0, "shadowed")
        .otherwise("active")
    )
    return (
        rules.select("rule_id", "category_code", "rule_pattern")
        .join(match_counts, "rule_id", "left")
        .fillna(0)
        .withColumn("rule_state", rule_state)
    )


def count_categories_per_load(categorized: DataFrame) -> DataFrame:
    """Count rows per load and category, adding each load's size, date range and OTHER count."""
    load_window = Window.partitionBy("load_id")
    uncategorized_count = when(
        col("category_code") == OTHER, col("category_rows")
    ).otherwise(0)
    return (
        categorized.groupBy("load_id", "category_code")
        .agg(
            F.count("*").alias("category_rows"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        .select(
            "load_id",
            "category_code",
            "category_rows",
            F.sum("category_rows").over(load_window).alias("load_rows"),
            F.count("*").over(load_window).alias("category_count"),
            F.sum(uncategorized_count).over(load_window).alias("other_count"),
            F.min("first_date").over(load_window).alias("first_date"),
            F.max("last_date").over(load_window).alias("last_date"),
        )
    )


def _category_at_index(categories: list[str], index: Column) -> Column:
    return coalesce(get(_array_literal(categories, "array<string>"), index), lit(OTHER))


def _array_literal(values: list, array_type: str) -> Column:
    """Build an array from one JSON literal; ``F.lit`` on a list makes a JVM call per element."""
    return from_json(lit(json.dumps(values)), array_type)
