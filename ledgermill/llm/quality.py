"""Classify documents as prose or junk using weak supervision, without manual labels.

1. Spark counts the byte pairs in the corpus. Overlapping labeling functions, one of which uses
   those counts, then vote on every document, and Spark counts the vote patterns.
2. Expectation-maximisation estimates each labeling function's per-class accuracy from their
   agreement (Dawid and Skene, 1979), giving each pattern a posterior probability of being good.
3. The posteriors are soft labels for a logistic regression over hashed features, which also scores
   texts on which the labeling functions abstain. It is fitted per shard and the weights averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from ledgermill.llm.arrays import to_list_array, split_batches, iter_text_slices
from ledgermill.llm.frames import hash_bucket, per_group
from ledgermill.llm.quality_signals import (
    NUM_BYTE_PAIRS,
    FEATURE_BITS,
    GOOD,
    JUNK,
    LABELING_FUNCTIONS,
    TextSignals,
    count_byte_pairs,
    prior_weights,
    build_surprisal_table,
)
from ledgermill.operators.relational import top_k_per_group

_BIAS_INDEX = 1 << FEATURE_BITS
_VOTE_PATTERN_SCHEMA = "votes array<tinyint>, n long"

# Per-class accuracy prior, as pseudo-counts of correct votes out of ten. Each labeling function
# detects a single flaw, so it misses most kinds of junk.
_PRIOR_RIGHT = {GOOD: 9.5, JUNK: 3.0}
_PRIOR_VOTES = 10.0

_DOCS_PER_SHARD = 1000
_STEPS, _LEARNING_RATE, _RIDGE = 150, 0.5, 1e-6


class LabelModel(NamedTuple):
    """The fraction of good documents and the per-class accuracy of each labeling function."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        # Clip at zero so that worse-than-chance labeling functions are ignored, not inverted.
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk)).clip(
            min=0
        )
        junk_weights = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_good)).clip(
            min=0
        )
        prior_logit = math.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior_logit
            + (votes == GOOD) @ good_weights
            - (votes == JUNK) @ junk_weights
        )


class QualityModel(NamedTuple):
    """The byte pair surprisal table, the label model, and the scorer's weights and bias."""

    surprise: np.ndarray
    labels: LabelModel
    weights: np.ndarray


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Estimate labeling function accuracies from vote patterns and their document counts."""
    is_good_vote = patterns == GOOD
    is_junk_vote = patterns == JUNK

    def estimate_accuracy(class_counts: np.ndarray, label: int) -> np.ndarray:
        n_votes = class_counts @ (is_good_vote | is_junk_vote)
        return (class_counts @ (patterns == label) + _PRIOR_RIGHT[label]) / (
            n_votes + _PRIOR_VOTES
        )

    # Each kind of junk passes most labeling functions, so majority vote is a poor initialization.
    p_good = 0.25 ** is_junk_vote.sum(axis=1)
    for _ in range(500):
        model = LabelModel(
            good_share=float(counts @ p_good + 1) / float(counts.sum() + 2),
            accuracy_on_good=estimate_accuracy(counts * p_good, GOOD),
            accuracy_on_junk=estimate_accuracy(counts * (1 - p_good), JUNK),
        )
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return model


def fit_quality_model(
    docs: DataFrame,
    text_column: str = "text",
    max_training_docs: int = 16_000,
    seed: int = 0,
) -> QualityModel:
    """Fit the label model on all documents, then the scorer on a sample labeled by its posteriors.

    Texts without words are skipped. Empty input produces a model that scores every text of plain
    words at 0.5.

    Args:
        max_training_docs: the maximum number of distinct texts used to train the scorer. They are
            sampled by hash, so the model does not depend on partitioning.
    """
    texts = docs.select(_to_valid_utf8(text_column).alias("text"))
    pair_counts = (
        texts.mapInArrow(_count_byte_pairs_in_batches, "pair long, n long")
        .groupBy("pair")
        .sum("n")
    )
    pairs, counts = (column.to_numpy() for column in pair_counts.toArrow().columns)
    surprise = build_surprisal_table(np.bincount(pairs, counts, NUM_BYTE_PAIRS))

    # Safe to collect: there are at most 3 ** len(LABELING_FUNCTIONS) patterns.
    pattern_counts = texts.mapInArrow(
        partial(_count_vote_patterns, surprise=surprise), _VOTE_PATTERN_SCHEMA
    )
    pattern_counts = sorted(pattern_counts.groupBy("votes").sum("n").collect())
    patterns = np.array([votes for votes, _ in pattern_counts], np.int8).reshape(
        -1, len(LABELING_FUNCTIONS)
    )
    counts = np.array([count for _, count in pattern_counts], float)
    label_model = fit_label_model(patterns, counts)

    sample = _sample_training_shards(
        texts, max(1, int(counts.sum())), max_training_docs, seed
    )
    fit_shard = partial(_fit_scorer, surprise=surprise, labels=label_model)
    totals = (
        per_group(sample, ["shard"], fit_shard, "feature long, weight double")
        .groupBy("feature")
        .agg(F.sum("weight"), F.count("*"))
    )
    features, weight_sums, shard_counts = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    weights = np.append(prior_weights(), np.float32(0))
    # Every non-empty shard emits a bias term, so the maximum count is the number of such shards.
    weights[features] += weight_sums / shard_counts.max(initial=1)
    return QualityModel(surprise, label_model, weights)


def classify_quality(
    docs: DataFrame,
    model: QualityModel | None = None,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the ``quality_score`` (0 to 1) and ``kept`` columns.

    ``kept`` is true if the score is at least ``threshold``. Texts are scored in full, without
    truncation. Null texts and texts without words score 0. Identical texts get the same score,
    duplicate rows are preserved, and empty input produces an empty result.

    Args:
        model: the model to score with. Defaults to one fitted on ``docs``.
    """
    model = model or fit_quality_model(docs, text_column)
    score = _score_text(_to_valid_utf8(text_column), model)
    scored = docs.withColumn("quality_score", score)
    return scored.withColumn("kept", col("quality_score") >= threshold)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _to_valid_utf8(column: str) -> Column:
    return make_valid_utf8(col(column).cast("string"))


def _count_byte_pairs_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_BYTE_PAIRS, np.int64)
    for batch in split_batches(batches):
        counts += count_byte_pairs(batch["text"])
    yield pa.record_batch({"pair": np.flatnonzero(counts), "n": counts[counts > 0]})


def _count_vote_patterns(
    batches: Iterator[pa.RecordBatch], surprise: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        signals = TextSignals(batch["text"], surprise)
        votes = signals.votes()[signals.words.counts > 0]
        patterns, counts = np.unique(votes, axis=0, return_counts=True)
        pattern_lists = to_list_array(
            patterns.ravel(), [len(LABELING_FUNCTIONS)] * len(patterns)
        )
        yield pa.record_batch({"votes": pattern_lists, "n": counts})


def _sample_training_shards(
    texts: DataFrame, n_texts: int, max_docs: int, seed: int
) -> DataFrame:
    """Sample distinct texts and assign each a ``shard`` and a rank (``place``) within it."""
    n_shards = math.ceil(min(max_docs, n_texts) / _DOCS_PER_SHARD)
    uniform_hash = shiftrightunsigned(xxhash64("text", lit(seed)), 11) / float(1 << 53)
    sampled = (
        texts.withColumn("draw", uniform_hash)
        .filter(col("draw") < max_docs / n_texts)
        .distinct()
    )
    sharded = sampled.withColumn("shard", hash_bucket(n_shards, "draw"))
    return top_k_per_group(sharded, ["shard"], ["draw"], max_docs // n_shards, "place")


def _build_training_batch(
    texts: pa.Array, surprise: np.ndarray, labels: LabelModel
) -> pa.RecordBatch:
    """Return each text's soft label, distinct features and feature counts divided by word count."""
    signals = TextSignals(texts, surprise)
    word_counts = signals.words.counts
    keys = signals.words.owners << FEATURE_BITS | signals.features()
    keys, counts = np.unique(keys, return_counts=True)
    text_indices, features = np.divmod(keys, 1 << FEATURE_BITS)
    lengths = np.bincount(text_indices, minlength=len(word_counts))
    columns = {
        "label": labels.posterior(signals.votes()),
        "features": to_list_array(features.astype(np.int32), lengths),
        "values": to_list_array(
            np.float32(counts / word_counts[text_indices]), lengths
        ),
    }
    return pa.record_batch(columns).filter(word_counts > 0)


def _fit_scorer(shard: pa.Table, surprise: np.ndarray, labels: LabelModel) -> pa.Table:
    """Fit deltas to the prior weights by minimizing cross-entropy with full-batch Adam."""
    batches = split_batches(shard.sort_by("place").to_batches())
    rows = pa.Table.from_batches(
        _build_training_batch(b["text"], surprise, labels) for b in batches
    )
    if not rows.num_rows:
        return pa.table({"feature": np.empty(0, np.int64), "weight": np.empty(0)})
    targets = rows["label"].to_numpy()
    values = pc.list_flatten(rows["values"]).to_numpy()
    lengths = pc.list_value_length(rows["features"]).to_numpy()
    features, col_indices = np.unique(
        pc.list_flatten(rows["features"]), return_inverse=True
    )
    row_offsets = np.cumsum(lengths) - lengths

    weights, first_moment, second_moment = np.zeros((3, len(features) + 1))
    prior_logits = np.add.reduceat(
        prior_weights()[features[col_indices]] * values, row_offsets
    )
    for step in range(1, _STEPS + 1):
        logits = (
            np.add.reduceat(weights[col_indices] * values, row_offsets)
            + weights[-1]
            + prior_logits
        )
        errors = (_sigmoid(logits) - targets) / len(targets)
        gradients = (
            np.bincount(col_indices, np.repeat(errors, lengths) * values)
            + _RIDGE * weights[:-1]
        )
        gradients = np.append(gradients, errors.sum())
        first_moment += 0.1 * (gradients - first_moment)
        second_moment += (gradients**2 - second_moment) / min(step, 20)
        # The epsilon keeps the weights of rare words from updating as fast as common word shapes.
        weights -= _LEARNING_RATE * first_moment / (np.sqrt(second_moment) + 1e-4)
    return pa.table(
        {
            "feature": np.append(features, _BIAS_INDEX).astype(np.int64),
            "weight": weights,
        }
    )


def _score_text(text: Column, model: QualityModel) -> Column:
    surprise, _, weights = model

    def quality_score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for rows in iter_text_slices(texts):
            signals = TextSignals(texts[rows], surprise)
            word_counts = signals.words.counts
            word_logits = weights[signals.features()].sum(axis=0)
            totals = np.bincount(signals.words.owners, word_logits, len(word_counts))
            scores[rows] = (word_counts > 0) * _sigmoid(
                totals / np.maximum(word_counts, 1) + weights[_BIAS_INDEX]
            )
        return pa.array(scores)

    # Spark would inline a deterministic UDF into a downstream filter and score every text twice.
    return arrow_udf(quality_score, "double").asNondeterministic()(text)
