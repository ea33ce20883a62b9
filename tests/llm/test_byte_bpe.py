"""Test chunked BPE encoding against single-pass tiktoken, and the encode/decode round trip."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import pytest
import tiktoken

from ledgermill.llm.byte_bpe import (
    ChunkEncoder,
    Vocabulary,
    split_into_chunks,
    decode_tokens,
    encode_texts,
)
from ledgermill.llm.queries import (
    load_multilingual_vocabulary,
    read_table,
    token_round_trip,
)
from tests.llm.corpus import DOCS_SCHEMA, generate_sentences

# Fragments with context-dependent token boundaries, plus a letter recently added to Unicode.
EDGE_CASE_FRAGMENTS = [
    *"  \n\t'''sltd1!é漢🙂\xa0\x1c\u088f",
    "'ll",
    "'re",
    "word",
    "2024",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_multilingual_vocabulary()


def make_reference_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    pattern = vocabulary.pattern
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def generate_edge_case_text(rng: random.Random) -> str:
    fragments = rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 120))
    return "".join(
        fragment * rng.choice([1] * 12 + [2, 3, 40]) for fragment in fragments
    )


@pytest.mark.parametrize("chunk, overlap", [(1, 1), (7, 3), (16, 8), (40, 12)])
@pytest.mark.parametrize("digits", [r"\p{N}+", r"\p{N}{1,3}"])
def test_stitched_chunks_match_single_pass_encoding(vocabulary, chunk, overlap, digits):
    vocabulary = vocabulary._replace(
        pattern=vocabulary.pattern.replace(r"\p{N}+", digits)
    )
    encoder = ChunkEncoder(vocabulary, overlap)
    reference = make_reference_encoding(vocabulary)
    rng = random.Random(12)
    for text in (generate_edge_case_text(rng) for _ in range(250)):
        chunks = split_into_chunks(text, chunk, overlap)
        encoded = (
            encoder.encode(c, i == 0, i == len(chunks) - 1)
            for i, c in enumerate(chunks)
        )
        assert encoder.stitch(encoded).tolist() == reference.encode_ordinary(text)


def test_round_trips_edge_case_rows(table, vocabulary, separate_partitions):
    rng = random.Random(13)
    reference = make_reference_encoding(vocabulary)
    rows = [(i % 25 or None, generate_edge_case_text(rng)) for i in range(60)] + [
        (1, generate_sentences(rng, 300))
    ]
    rows += [(100, None), (101, ""), (102, "\0"), *rows[-5:]]
    encoded_df = encode_texts(
        table(rows, DOCS_SCHEMA), vocabulary, chunk_chars=96, overlap_chars=24
    )
    actual = encoded_df.withColumn(
        "bytes", decode_tokens("token_ids", vocabulary)
    ).collect()
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_round_trips_pre_tokens_much_longer_than_chunk_size(table, vocabulary):
    texts = {1: " " * 1_200_000 + "end", 2: "ab" * 150_000}
    encoded_df = encode_texts(table(texts.items(), DOCS_SCHEMA), vocabulary)
    actual = encoded_df.withColumn(
        "bytes", decode_tokens("token_ids", vocabulary)
    ).collect()
    assert {row.doc_id: row.bytes.decode() for row in actual} == texts
    assert max(actual).token_ids == make_reference_encoding(vocabulary).encode_ordinary(
        texts[2]
    )


@pytest.mark.parametrize("repeats", [20_000, 60_000])
def test_recent_unicode_letters_match_reference_after_long_pre_token(
    vocabulary, repeats
):
    encoder = ChunkEncoder(vocabulary, 256)
    reference = make_reference_encoding(vocabulary)
    for filler, letter in product(["ab", " \n", "\n "], ["\u088f", "\U000323b0"]):
        text = f"x{filler * repeats}{letter}'s end{filler * repeats}"
        chunks = split_into_chunks(text, 16_384, 256)
        encoded = (
            encoder.encode(c, i == 0, i == len(chunks) - 1)
            for i, c in enumerate(chunks)
        )
        assert encoder.stitch(encoded).tolist() == reference.encode_ordinary(text)


def test_decode_returns_raw_bytes_or_null(table, vocabulary):
    partial_utf8_id = vocabulary.tokens.index(b"\xc3")
    cases = [([partial_utf8_id], b"\xc3"), ([], b""), (None, None), ([1, None], None)]
    cases += [
        ([-1], None),
        ([len(vocabulary.tokens)], None),
        ([10**6], None),
        ([0], b"!"),
    ]
    cases_df = table(cases, "ids array<int>, expected binary")
    rows = cases_df.select(decode_tokens("ids", vocabulary), "expected").collect()
    assert all(decoded == expected for decoded, expected in rows)


def test_empty_input_returns_no_rows(table, vocabulary):
    assert encode_texts(table([], DOCS_SCHEMA), vocabulary).collect() == []


def test_query_hashes_token_ids_and_decoded_bytes(spark, larger_sample_dir, vocabulary):
    reference = make_reference_encoding(vocabulary)
    expected = []
    for doc in read_table(spark, larger_sample_dir, "documents").collect():
        token_ids = reference.encode_ordinary(doc.text or "")
        texts = ",".join(map(str, token_ids)), doc.text or ""
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc.doc_id, len(token_ids), *digests))
    assert sorted(token_round_trip(spark, larger_sample_dir).collect()) == sorted(
        expected
    )
