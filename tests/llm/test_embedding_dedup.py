"""Test embedding deduplication against exact all-pairs cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest

from ledgermill.llm.embedding_dedup import cluster_embeddings
from ledgermill.llm.rotation_codes import RotationCodec
from tests.llm.corpus import brute_force_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.mark.parametrize("block_rows", [4096, 40])
def test_clusters_match_brute_force_in_single_tile_and_across_bands(table, block_rows):
    rng = np.random.default_rng(6)
    centroids = l2_normalize(rng.normal(size=(120, 48)))
    # One large, tight cluster plus small ones with cosine similarities around the threshold.
    assignments = np.r_[np.zeros(200, int), rng.integers(1, 120, 500)]
    noise = np.r_[np.full(200, 0.1), rng.uniform(0.2, 0.35, 500)][:, None]
    vectors = l2_normalize(
        centroids[assignments] + noise * l2_normalize(rng.normal(size=(700, 48)))
    )
    vectors = rng.permutation(np.r_[vectors, vectors[190:230], vectors[190:200]])
    items = {
        vec_id: (vector, int(vec_id % 7 == 0)) for vec_id, vector in enumerate(vectors)
    }
    vectors_df = table(
        [(vec_id, vector * 3, label) for vec_id, (vector, label) in items.items()],
        VECTORS_SCHEMA,
    )

    actual = cluster_embeddings(
        vectors_df, 0.93, group_column="label", block_rows=block_rows
    ).collect()
    expected = brute_force_components(
        items, lambda a, b: a[1] == b[1] and a[0] @ b[0] >= 0.93
    )
    assert {row.vec_id: (row.n_links, row.component_id) for row in actual} == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def generate_pairs_above_threshold(threshold: float, num_pairs: int) -> list[tuple]:
    rng = np.random.default_rng(4)
    left, directions = l2_normalize(rng.normal(size=(2, num_pairs, 64)))
    directions = l2_normalize(
        directions - left * (directions * left).sum(axis=1, keepdims=True)
    )
    cosines = rng.uniform(threshold + 1e-6, threshold + 0.005, (num_pairs, 1))
    right = cosines * left + np.sqrt(1 - cosines**2) * directions
    return [(vec_id, vector, 0) for vec_id, vector in enumerate(np.r_[left, right])]


def test_large_group_meets_miss_rate_with_all_pairs_near_threshold(table):
    clusters_df = cluster_embeddings(
        table(generate_pairs_above_threshold(0.93, 8500), VECTORS_SCHEMA)
    )
    assert clusters_df.filter("NOT kept").count() >= 8500 - 3


def test_tiling_preserves_links_and_zero_miss_rate_is_exact(table):
    vectors_df = table(generate_pairs_above_threshold(0.93, 400), VECTORS_SCHEMA)

    def find_duplicates(**options) -> list:
        return sorted(
            cluster_embeddings(vectors_df, **options).filter("NOT kept").collect()
        )

    low_recall_duplicates = find_duplicates(miss_rate=0.9, band_bits=3)
    assert 100 < len(low_recall_duplicates) < 400
    assert low_recall_duplicates == find_duplicates(
        miss_rate=0.9, band_bits=3, block_rows=50
    )
    assert len(find_duplicates(miss_rate=0, block_rows=300)) == 400


def test_invalid_vectors_are_unlinked_and_threshold_is_inclusive(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 0)]
    rows += [(23, [1.0, 0.0], 1), (24, [3.0, -4.0], 0), (None, [1.0, 0.0], 0)]
    expected = {vec_id: (0, vec_id) for vec_id, _, _ in rows}
    rows += [(30, [1e-300, 0.0], 0), (31, [4.0, 3.0], 0), (31, [4.0, 3.0], 0)]
    rows += [(24, [1.0, 0.0], 0)]
    rows += [(32, [3e200, 4e200], 0), (40, [1.0] * 600, 0), (41, [1.0] * 600, 0)]
    expected |= {30: (1, 30), 31: (2, 30), 32: (1, 30), 40: (1, 40), 41: (1, 40)}

    actual = cluster_embeddings(
        table(rows, VECTORS_SCHEMA), 0.8, group_column="label"
    ).collect()
    assert len(actual) == len(expected)
    assert {row.vec_id: (row.n_links, row.component_id) for row in actual} == expected


def test_empty_input_returns_no_clusters(table):
    assert cluster_embeddings(table([], VECTORS_SCHEMA)).collect() == []


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.93])
def test_cosine_estimates_are_unbiased_and_within_error_bound(cosine):
    pair = np.zeros((2, 16))
    pair[0, 0], pair[1, :2] = 1, (cosine, np.sqrt(1 - cosine**2))
    errors, margins = [], []
    for seed in range(400):
        codec = RotationCodec(16, seed)
        codes, factors = codec.encode(pair)
        (left, left_error), (right, right_error) = (
            codec.decode(codes, factors, i) for i in (0, 1)
        )
        errors.append(left[0] @ right[1] - cosine)
        margins.append(
            codec.margin(left_error[0], right_error[1], cosine, miss_rate=0.05)
        )
    assert abs(np.mean(errors)) < 3 * np.std(errors) / np.sqrt(len(errors))
    assert np.mean(np.add(errors, margins) < 0) <= 0.05
    assert np.mean(margins) < 4 * np.std(errors)
