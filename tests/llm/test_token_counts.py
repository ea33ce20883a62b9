"""Test token counts against the ``tokenizers`` library. All texts are synthetic."""

from __future__ import annotations

import json
import os
import random
import sys
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ledgermill.llm import token_counts
from ledgermill.llm.queries import MERGES_FILE, load_standard_merge_rules
from ledgermill.llm.queries import token_counts as token_counts_query
from ledgermill.llm.token_counts import (
    MergeRules,
    TokenCounter,
    count_tokens,
    read_merge_rules,
)
from tests.llm.corpus import DOCS_SCHEMA, generate_sentences
from tests.plans import assert_plan_scales, get_executed_plan

TEXT_FRAGMENTS = [
    *"'' stmdrevl\n\t\r\xa0 \x1c\x85a1½.é中😀\x00",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "'ll",
]


@pytest.fixture(scope="module")
def rules() -> MergeRules:
    return load_standard_merge_rules()


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], MERGES_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


def count_with_library(tokenizer: Tokenizer, texts: list[str | None]) -> list[int]:
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


def count_with_token_counter(rules: MergeRules, texts: list[str | None]) -> list[int]:
    return TokenCounter(rules).count(pa.array(texts, pa.string())).tolist()


@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
    )
)
@settings(max_examples=400, deadline=None, database=None)
def test_counts_match_library_for_arbitrary_batches(rules, library, texts):
    assert count_with_token_counter(rules, texts) == count_with_library(library, texts)


def test_character_classes_match_library(rules, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, sys.maxunicode + 1, 97),
    ]
    # The contraction is a separate token only after a letter, a number or whitespace.
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert count_with_token_counter(rules, texts) == count_with_library(library, texts)


def test_full_cache_does_not_change_counts(rules, library):
    texts = [generate_sentences(random.Random(seed), 20) for seed in range(5)]
    with patch.object(token_counts, "_REMEMBERED", 7):
        counter = TokenCounter(rules)
        counts = [counter.count(pa.array([text]))[0] for text in texts]
    assert counts == count_with_library(library, texts)


def test_handles_edge_case_rows(table, rules, library):
    rng = random.Random(13)
    long_texts = [
        generate_sentences(rng, 30_000),
        "a" * 100_001,
        " " * 50_000 + "x",
        rng.randbytes(30_000).hex(),
    ]
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a <|endoftext|> b",
        " a" * 4,
        " a" * 5,
        *long_texts,
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    docs_df = table(rows, DOCS_SCHEMA).withColumn("n_tokens", lit("stale"))
    counts_df = count_tokens(docs_df, rules, limit=4)
    assert counts_df.columns == [*docs_df.columns, "n_bytes", "over_limit"]
    counts = count_with_library(library, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), n, n > 4)
        for (doc_id, text), n in zip(rows, counts)
    ]
    assert (
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
        == expected
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, rules, library):
    invalid_utf8_df = spark.range(1).select(
        lit(b"ab\xff cd").cast("string").alias("text")
    )
    actual = count_tokens(invalid_utf8_df, rules).select("n_bytes", "n_tokens").first()
    assert actual == (6, *count_with_library(library, ["ab� cd"]))


def test_empty_input_returns_no_rows(table, rules):
    assert count_tokens(table([], DOCS_SCHEMA), rules).collect() == []


def test_supports_tokenizer_with_string_merges_and_no_special_tokens(
    tokenizer_file, tmp_path
):
    config = json.loads(tokenizer_file.read_bytes()) | {"added_tokens": []}
    config["model"]["merges"] = [
        " ".join(pair) for pair in config["model"]["merges"][:900]
    ]
    (path := tmp_path / "small.json").write_text(json.dumps(config))
    texts = ["the end<|endoftext|>of the story", None]
    expected = count_with_library(Tokenizer.from_file(str(path)), texts)
    assert count_with_token_counter(read_merge_rules(path), texts) == expected


def test_rejects_unsupported_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="normalizer"):
        read_merge_rules(tokenizer_file.with_name("word_bpe_49k.json"))


def test_query_counts_sample_tokens_without_shuffle(spark, larger_sample_dir, library):
    docs = pq.read_table(f"{larger_sample_dir}/documents.parquet").to_pydict()
    rows = zip(docs["doc_id"], docs["text"], count_with_library(library, docs["text"]))
    counts_df = token_counts_query(spark, larger_sample_dir)
    expected = [(doc_id, len(text.encode()), n, n > 1024) for doc_id, text, n in rows]
    assert sorted(counts_df.collect()) == sorted(expected)
    assert_plan_scales(counts_df)
    assert (
        "Exchange" not in get_executed_plan(counts_df)
        and get_executed_plan(counts_df).count("ArrowEvalPython") == 1
    )
