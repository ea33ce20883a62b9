"""Test multi-index hashing against brute-force Hamming distance search."""

from __future__ import annotations

import random

import pytest

from ledgermill.llm import hamming_search
from ledgermill.llm.hamming_search import find_nearest_codes, sign_code

CODES_SCHEMA = "vec_id long, code binary"


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    rows, queries = (
        {(vec_id, code) for vec_id, code in side if vec_id is not None and code}
        for side in (rows, queries)
    )
    neighbors = []
    for query_id, query_code in queries:
        distances = sorted(
            ((int.from_bytes(query_code) ^ int.from_bytes(code)).bit_count(), vec_id)
            for vec_id, code in rows
            if len(code) == len(query_code)
        )
        neighbors += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(distances[:k], 1)
        ]
    return sorted(neighbors)


def test_search_is_exact_for_distant_close_duplicate_and_edge_case_codes(table):
    rng = random.Random(4)
    centroid = rng.getrandbits(64)
    codes = [rng.randbytes(8) for _ in range(900)] + [centroid.to_bytes(8)] * 400
    codes += [
        (centroid ^ rng.getrandbits(6) << rng.randrange(58)).to_bytes(8)
        for _ in range(200)
    ]
    codes += [rng.randbytes(width) for width in [1] * 300 + [3] * 100 + [21] * 100]
    rng.shuffle(codes)
    edge_cases = [
        (-1, None),
        (-2, b""),
        (None, bytes(8)),
        (-3, bytes(5)),
        (-4, b"\xff" * 5),
    ]
    rows = [*enumerate(codes), *edge_cases, *edge_cases]
    queries = [*rows[::50], *edge_cases, *edge_cases, (-5, bytes(9))]
    neighbors_df = find_nearest_codes(
        table(rows, CODES_SCHEMA), table(queries, CODES_SCHEMA), 7, shard_rows=400
    )
    assert neighbors_df.columns == ["query_id", "rank", "vec_id", "distance"]
    assert sorted(map(tuple, neighbors_df.collect())) == brute_force_top_k(
        rows, queries, 7
    )


def test_empty_codes_or_queries_return_no_rows(table):
    codes_df = table([(1, b"a")], CODES_SCHEMA)
    empty_df = table([], CODES_SCHEMA)
    assert (
        find_nearest_codes(codes_df, empty_df).collect()
        == find_nearest_codes(empty_df, codes_df).collect()
        == []
    )


@pytest.fixture
def rounds(monkeypatch) -> list[tuple[range, int, int]]:
    """Record the radii, query count and total shuffled row count of each search round."""
    round_stats = []
    original_per_group = hamming_search.per_group

    def spy_per_group(df, keys, search_fn, schema):
        num_queries = df.filter("id IS NULL").select("code").distinct().count()
        round_stats.append((search_fn.keywords["radii"], num_queries, df.count()))
        return original_per_group(df, keys, search_fn, schema)

    monkeypatch.setattr(hamming_search, "per_group", spy_per_group)
    return round_stats


def test_search_stops_once_kth_distance_is_covered(table, rounds):
    rng = random.Random(5)
    codes = [rng.getrandbits(64) for _ in range(3000)]
    # With four segments, radius 0 covers a Hamming distance of 3 but not 5.
    codes += [codes[0] ^ 0x0001_0001_0001_0000, codes[1] ^ 0x0100_0300_0100_0100]
    rows = [(vec_id, code.to_bytes(8)) for vec_id, code in enumerate(codes)]
    neighbors_df = find_nearest_codes(
        table(rows, CODES_SCHEMA), table(rows[:2], CODES_SCHEMA), 2
    ).filter("rank = 2")
    assert sorted(neighbors_df.collect()) == [(0, 2, 3000, 3), (1, 2, 3001, 5)]
    assert [stats[:2] for stats in rounds] == [(range(1), 2), (range(1, 3), 1)]


def test_shuffled_rows_grow_at_most_6x_for_4x_clustered_codes(table, rounds):
    rng, shuffle_counts = random.Random(6), []
    for num_clusters in (100, 400):
        centroids = sorted([rng.getrandbits(64) for _ in range(num_clusters)] * 25)
        noisy_codes = (
            centroid ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
            for centroid in centroids
        )
        rows = [(vec_id, code.to_bytes(8)) for vec_id, code in enumerate(noisy_codes)]
        input_dfs = table(rows, CODES_SCHEMA), table(rows[::50], CODES_SCHEMA)
        neighbors_df = find_nearest_codes(*input_dfs, shard_rows=200, block_queries=20)
        assert sorted(map(tuple, neighbors_df.collect())) == brute_force_top_k(
            rows, rows[::50], 10
        )
        shuffle_counts.append(sum(stats[2] for stats in rounds) - sum(shuffle_counts))
    assert shuffle_counts[1] <= 6 * shuffle_counts[0]


def test_sign_code_packs_sign_bits_or_returns_null(table):
    cases = [
        ([1.0, -1.0, 0.0, 2.0], b"\x90"),
        ([1.0] * 9, b"\xff\x80"),
        ([-1.0], b"\x00"),
        *(
            (invalid, None)
            for invalid in (None, [], [1.0, None], [float("nan")], [float("inf")])
        ),
    ]
    vectors_df = table(cases, "vector array<float>, expected binary")
    rows = vectors_df.select(sign_code("vector"), "expected").collect()
    assert all(code == expected for code, expected in rows)
