"""Test the trie-based Jaccard similarity join against brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from ledgermill.llm import jaccard_join
from ledgermill.llm.frames import per_group
from ledgermill.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from ledgermill.llm.set_trie import SetTrie
from tests.llm.corpus import (
    DOCS_SCHEMA,
    brute_force_components,
    apply_random_edits,
    generate_words,
    split_words,
)


def make_shingles(text: str | None, ngram: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + ngram])
        for i in range(max(len(words) - ngram + 1, bool(words)))
    }


def are_similar(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


@pytest.mark.parametrize("threshold", ["1/3", "4/5", "1"])
def test_trie_returns_exactly_the_similar_sets(threshold):
    rng, threshold = random.Random(10), Fraction(threshold)
    sets = [set(rng.sample(range(9), rng.randint(1, 8))) for _ in range(150)]
    sets += [set(rng.sample(range(5, 400), rng.randint(305, 395))) for _ in range(60)]
    indexed_sets, probes = sets[::2], [*sets, {1000}]
    trie = SetTrie([np.array(sorted(tokens)) for tokens in indexed_sets])
    matches = trie.matches([np.array(sorted(tokens)) for tokens in probes], threshold)
    assert sorted(matches.T.tolist()) == [
        [probe_idx, set_idx]
        for probe_idx, probe in enumerate(probes)
        for set_idx, tokens in enumerate(indexed_sets)
        if are_similar(probe, tokens, threshold)
    ]


@pytest.mark.parametrize(
    "ngram, threshold, tree_tokens", [(4, "0.85", 1 << 17), (2, "0.6", 900)]
)
def test_clusters_and_link_counts_match_brute_force(
    table, ngram, threshold, tree_tokens
):
    rng = random.Random(11)
    frequent_text, shared_prefix, chained_text = (
        generate_words(rng, count) for count in (100, 60, 120)
    )
    texts = [frequent_text] * 60 + [
        apply_random_edits(rng, frequent_text, rng.randint(1, 4)) for _ in range(120)
    ]
    texts += [
        shared_prefix + generate_words(rng, rng.randint(0, 30)) for _ in range(60)
    ]
    texts += [
        chained_text := apply_random_edits(rng, chained_text, 2) for _ in range(25)
    ]
    for _ in range(60):
        original = generate_words(rng, rng.choice([1, 3, 4, 5, 9, 12, 30, 300]))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(3)
        ]
    rng.shuffle(texts)
    docs = dict(enumerate(map(" ".join, texts)))

    docs_df = table(docs.items(), DOCS_SCHEMA)
    actual = cluster_by_jaccard(
        docs_df, ngram, float(threshold), tree_tokens=tree_tokens
    ).collect()
    shingles = {doc_id: make_shingles(text, ngram) for doc_id, text in docs.items()}
    exact_threshold = Fraction(threshold)
    expected = brute_force_components(
        shingles, lambda left, right: are_similar(left, right, exact_threshold)
    )
    assert {row.doc_id: (row.n_links, row.component_id) for row in actual} == expected
    assert all(row.n_shingles == len(shingles[row.doc_id]) for row in actual)
    without_counts_df = cluster_by_jaccard(
        docs_df, ngram, float(threshold), tree_tokens=700, count_links=False
    )
    assert sorted(without_counts_df.collect()) == sorted(row[:3] for row in actual)


def test_disabling_link_counts_limits_trie_probes_and_preserves_clusters(
    table, monkeypatch
):
    rng, input_counts = random.Random(18), []

    def spy_per_group(df, *args):
        input_counts.append(df.count())
        return per_group(df, *args)

    base_text = generate_words(rng, 150)
    texts = [apply_random_edits(rng, base_text, 1) for _ in range(900)]
    # Each of these meets the threshold with only one, or very few, of the near-duplicates.
    texts += [text + generate_words(rng, 35) for text in texts[:3]]
    texts.append(base_text + generate_words(rng, 45))
    docs = dict(enumerate(map(" ".join, reversed(texts))))

    monkeypatch.setattr(jaccard_join, "per_group", spy_per_group)
    clusters_df = cluster_by_jaccard(
        table(docs.items(), DOCS_SCHEMA), tree_tokens=3000, count_links=False
    )
    assert dict(clusters_df.select("doc_id", "component_id").collect()) == {
        doc_id: min(doc_id, 1) for doc_id in docs
    }
    assert sum(input_counts) < 4 * len(docs)


def test_handles_edge_case_documents(table):
    words = [f"w{i}" for i in range(200_000)]
    cases = {
        1: (None, 0, 1, 0),
        2: (None, 0, 2, 0),
        3: (" \t", 0, 3, 0),
        4: ("Two WORDS", 1, 4, 1),
        5: ("two\x0b\nwords ", 1, 4, 1),
        6: ("two\xa0words", 1, 6, 0),
        7: ("É", 1, 7, 0),
        8: ("é", 1, 8, 0),
        # Sharing 4 of 5 shingles is exactly at the threshold; 3 of 4 is below it.
        9: ("a b c d e f g h i", 5, 9, 1),
        10: ("a b c d e f g h", 4, 9, 1),
        11: ("a b c d e f g", 3, 11, 0),
        12: (" ".join(words), 199_996, 12, 1),
        13: (" ".join(words[9000:]), 190_996, 12, 1),
        14: (" ".join(words[:100_000]), 99_996, 14, 0),
        None: ("two words", 1, None, 0),
    }
    rows = [(doc_id, case[0]) for doc_id, case in cases.items()]
    actual = cluster_by_jaccard(table(rows + rows[3:10], DOCS_SCHEMA)).collect()
    assert len(actual) == len(cases)
    assert {row[0]: row[1:] for row in actual} == {
        doc_id: case[1:] for doc_id, case in cases.items()
    }


def test_drop_near_duplicates_keeps_one_row_per_cluster(table):
    rows = [(2, "same"), (1, "SAME"), (1, "SAME"), (3, None), (4, None), (None, "same")]
    docs_df = table(rows, DOCS_SCHEMA)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 1, 3, 4]


def test_duplicate_ids_resolve_to_max_text(table):
    docs_df = table([(1, "a"), (1, "b"), (1, None), (2, "a"), (3, "b")], DOCS_SCHEMA)
    assert sorted(cluster_by_jaccard(docs_df).collect()) == [
        (1, 1, 1, 1),
        (2, 1, 2, 0),
        (3, 1, 1, 1),
    ]
    assert sorted(row[:2] for row in drop_near_duplicates(docs_df).collect()) == [
        (1, "b"),
        (2, "a"),
    ]


def test_empty_input_returns_no_clusters(table):
    assert cluster_by_jaccard(table([], DOCS_SCHEMA)).collect() == []
