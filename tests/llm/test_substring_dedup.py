"""Test anchor-and-extend substring deduplication against brute-force hashing of every window."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgermill.llm.queries import repeated_passages
from ledgermill.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    _preaggregate_batch,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    apply_random_edits,
    generate_words,
    split_words,
)
from tests.plans import get_executed_plan


def brute_force_removed_positions(
    docs: dict[int, str], window: int
) -> dict[int, set[int]]:
    first_seen, removed = {}, {}
    for doc_id in sorted(docs):
        words, removed[doc_id] = split_words(docs[doc_id]), set()
        for pos in range(len(words) - window + 1):
            if first_seen.setdefault(tuple(words[pos : pos + window]), doc_id) < doc_id:
                removed[doc_id].update(range(pos, pos + window))
    return removed


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 11, 50])
def test_removed_words_match_brute_force(table, separate_partitions, window):
    rng = random.Random(14)
    source_words, texts = generate_words(rng, 8 * window), []
    # Passages of window - 1, window and window + 1 words, at every alignment.
    for shift in range(93):
        passage = generate_words(rng, window - 1 + shift % 3)
        for prefix_length in shift // 3, rng.randrange(40):
            texts += [
                generate_words(rng, prefix_length)
                + passage
                + generate_words(rng, rng.randrange(3))
            ]
    for _ in range(80):
        start = rng.randrange(len(source_words))
        excerpt = source_words[start : start + rng.randint(window // 2, 3 * window)]
        texts += [generate_words(rng, rng.randrange(40)) + excerpt * rng.randint(1, 2)]
        texts += [rng.choices("ab", [30, 1], k=rng.randint(0, 3 * window))]
    frequent_text = generate_words(rng, 4 * window)
    texts += [frequent_text] * 30 + [
        apply_random_edits(rng, frequent_text, 2) for _ in range(40)
    ]
    rng.shuffle(texts)
    docs = {
        doc_id: "".join(word + rng.choice(" \n\t") for word in text)
        for doc_id, text in enumerate(texts)
    }

    actual = remove_repeated_passages(
        table(docs.items(), DOCS_SCHEMA), window
    ).collect()
    expected = brute_force_removed_positions(docs, window)
    assert len(actual) == len(docs)
    for row in actual:
        words, removed = texts[row.doc_id], expected[row.doc_id]
        assert {pos for span in row.removed_spans for pos in range(*span)} == removed
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def test_handles_edge_case_documents(table):
    long_text = " ".join(f"w{i}" for i in range(300_000))
    cases = {
        1: ("a b c d e a b c d e", "a b c d e a b c d e", 10, []),
        2: (" x\n\na  b c\td e\n y ", " x\n\ny ", 7, [(1, 6)]),
        3: ("A b c d e", "A b c d e", 5, []),
        4: ("a b c d e", "", 5, [(0, 5)]),
        5: (None, None, 0, []),
        6: ("", "", 0, []),
        7: (long_text, long_text, 300_000, []),
        8: (f"new {long_text} new", "new new", 300_002, [(1, 300_001)]),
        None: ("a b c d e", "a b c d e", 5, []),
    }
    rows = [(doc_id, case[0]) for doc_id, case in cases.items()] * 2
    actual = remove_repeated_passages(table(rows, DOCS_SCHEMA), window=5).collect()
    assert len(actual) == len(rows)
    assert all(
        (row.text, row.n_words, row.removed_spans) == cases[row.doc_id][1:]
        for row in actual
    )


def test_handles_empty_input_and_null_text(table):
    assert remove_repeated_passages(table([], DOCS_SCHEMA)).collect() == []
    assert remove_repeated_passages(table([(1, None)], DOCS_SCHEMA)).collect() == [
        (1, None, 0, 0, [])
    ]


def test_preaggregation_leaves_two_unresolved_occurrences_of_hot_key():
    ids = np.arange(10_000)
    preaggregated = _preaggregate_batch(np.stack([np.zeros_like(ids), ids % 100, ids]))
    assert (
        preaggregated.num_rows == len(ids) and preaggregated["repeated"].null_count == 2
    )


def test_texts_are_shuffled_once_across_all_passes(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert (
        get_executed_plan(repeated_passages(session, sample_dir)).count(
            "DataFilters: [isnotnull"
        )
        == 1
    )


def test_duplicate_ids_resolve_to_max_text(table):
    docs_df = table([(1, "a b"), (1, "c d"), (2, "a b c d")], DOCS_SCHEMA)
    cleaned_df = remove_repeated_passages(docs_df, window=2).select("doc_id", "text")
    assert sorted(cleaned_df.collect()) == [(1, "c d"), (1, "c d"), (2, "a b ")]
