"""Test the weakly supervised quality classifier on held-out labels. Junk texts are synthetic."""

from __future__ import annotations

import math
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm.quality import classify_quality, fit_label_model, fit_quality_model
from ledgermill.llm.quality_signals import TextSignals
from ledgermill.llm.queries import quality_scores, read_table
from tests.llm.corpus import DOCS_SCHEMA, generate_sentences


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(7)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.6, 0.55])
    true_labels = rng.choice([1, -1], (40_000, 1), p=[0.7, 0.3])
    votes = np.where(rng.random((40_000, 6)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert abs(model.good_share - 0.7) < 0.02
    assert np.allclose(
        [model.accuracy_on_good, model.accuracy_on_junk], accuracies, atol=0.03
    )
    is_good = true_labels[:, 0] == 1
    majority_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert (
        np.mean((model.posterior(votes) >= 0.5) == is_good) > majority_accuracy + 0.05
    )


def test_label_model_matches_reference_em_implementation():
    rng = random.Random(1)
    rows = [
        [rng.choice([label] * 5 + [0, -label]) for _ in range(4)]
        for label in [1, 1, -1] * 60
    ]
    posteriors = [0.25 ** row.count(-1) for row in rows]

    def estimate_accuracy(labeler_idx: int, label: int) -> float:
        weighted_votes = [
            (p if label == 1 else 1 - p, row[labeler_idx])
            for p, row in zip(posteriors, rows)
        ]
        correct_weight = sum(weight for weight, vote in weighted_votes if vote == label)
        total_weight = sum(weight for weight, vote in weighted_votes if vote)
        return (correct_weight + (9.5 if label == 1 else 3)) / (total_weight + 10)

    for _ in range(200):
        prior = (sum(posteriors) + 1) / (len(rows) + 2)
        ratios = [
            {
                k: estimate_accuracy(i, k) / (1 - estimate_accuracy(i, -k))
                for k in (1, -1)
            }
            for i in range(4)
        ]
        factors = (
            [ratio.get(vote, 1) ** vote for ratio, vote in zip(ratios, row)]
            for row in rows
        )
        posteriors = [
            1 / (1 + (1 - prior) / prior / math.prod(row_factors))
            for row_factors in factors
        ]
    model = fit_label_model(*np.unique(rows, axis=0, return_counts=True))
    assert model.posterior(np.array(rows)) == pytest.approx(posteriors, abs=1e-6)


def test_score_is_sigmoid_of_mean_word_weight_plus_bias(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    model = fit_quality_model(docs_df)
    for row in classify_quality(docs_df, model).collect():
        word_features = (
            TextSignals(pa.array([row.text]), model.surprise).features().T.tolist()
        )
        mean_weight = sum(
            float(model.weights[feature]) for word in word_features for feature in word
        ) / len(word_features)
        expected = 1 / (1 + math.exp(-mean_weight - model.weights[-1]))
        assert row.quality_score == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("in_training", [0, 15])
def test_rejects_emoji_mojibake_digits_and_gibberish(
    spark, table, larger_sample_dir, in_training
):
    rng = random.Random(2)

    def generate_junk_rows(count: int) -> list[tuple]:
        texts = [
            generate_sentences(rng, 6).encode().decode("cp1252") for _ in range(count)
        ]
        for alphabet in (
            "😀🎉🔥🚀",
            string.digits,
            string.ascii_lowercase,
            "asdfghjkl",
        ) * count:
            words = (
                "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(60)
            )
            texts.append(" ".join(words))
        return list(enumerate(texts))

    docs_df = read_table(spark, larger_sample_dir, "documents").select("text")
    model = fit_quality_model(
        docs_df.union(
            table(generate_junk_rows(in_training), DOCS_SCHEMA).select("text")
        )
    )
    assert (
        classify_quality(table(generate_junk_rows(5), DOCS_SCHEMA), model)
        .filter("kept")
        .collect()
        == []
    )


def test_score_threshold_is_inclusive(table):
    untrained_model = fit_quality_model(table([], DOCS_SCHEMA))
    classified_df = classify_quality(
        table([(1, "Some words.")], DOCS_SCHEMA), untrained_model, threshold=0.5
    )
    assert classified_df.select("quality_score", "kept").collect() == [(0.5, True)]


def test_predictions_match_held_out_labels(spark, larger_sample_dir):
    docs_df, labels_df = (
        read_table(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs_df.join(labels_df, "doc_id", "anti"), max_training_docs=500
    )
    rows = (
        classify_quality(docs_df.join(labels_df, "doc_id"), model)
        .select("quality", "kept")
        .collect()
    )
    assert np.mean([kept for quality, kept in rows if quality == 1]) >= 0.98
    assert np.mean([kept for quality, kept in rows if quality == 0]) <= 0.1


def test_scores_are_independent_of_partitioning(spark, sample_dir):
    scores = {
        row.doc_id: row.quality_score
        for row in quality_scores(spark, sample_dir).collect()
    }
    repartitioned_rows = classify_quality(
        read_table(spark, sample_dir, "documents").repartition(3)
    ).collect()
    assert len(repartitioned_rows) == len(scores)
    assert all(
        abs(row.quality_score - scores[row.doc_id]) < 1e-6 for row in repartitioned_rows
    )


def test_keeps_all_documents_in_clean_corpus(table):
    rng = random.Random(8)
    docs_df = table(
        [
            (doc_id, generate_sentences(rng, rng.randint(1, 20)))
            for doc_id in range(150)
        ],
        DOCS_SCHEMA,
    )
    assert all(row.kept for row in classify_quality(docs_df).collect())


def test_handles_edge_case_rows_and_scores_full_text(table):
    rng = random.Random(9)

    def generate_junk_text(num_sentences: int) -> str:
        return generate_sentences(rng, num_sentences).replace(" ", "$$$ ")

    good_texts = [generate_sentences(rng, 8) for _ in range(80)] + [
        "Word.",
        generate_sentences(rng, 20_000),
    ]
    junk_texts = [generate_junk_text(8) for _ in range(20)] + [
        None,
        "",
        " \n",
        f"{generate_sentences(rng, 1000)} {generate_junk_text(19_000)}",
    ]
    rows = [(None, text, text in good_texts) for text in good_texts + junk_texts] * 2
    docs_df = table(rows, f"{DOCS_SCHEMA}, expected boolean")
    docs_df = docs_df.withColumns(
        {"kept": docs_df.doc_id, "quality_score": docs_df.text}
    )
    classified_df = classify_quality(docs_df)
    actual = classified_df.select("expected", "kept", "quality_score").collect()
    assert classified_df.columns == docs_df.columns and len(actual) == len(rows)
    assert all(row.kept == row.expected for row in actual)
    assert sum(row.quality_score == 0 for row in actual) == 6


def test_handles_empty_input_and_blank_texts(table):
    assert classify_quality(table([], DOCS_SCHEMA)).collect() == []
    classified_df = classify_quality(table([(1, None), (2, "")], DOCS_SCHEMA))
    assert [row.kept for row in classified_df.collect()] == [False, False]
