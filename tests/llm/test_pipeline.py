"""Test the pipeline on a synthetic corpus with injected junk, boilerplate and duplicates."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from ledgermill.llm.byte_bpe import decode_tokens
from ledgermill.llm.queries import load_multilingual_vocabulary
from ledgermill.runtime import materialize
from tests.llm.corpus import generate_sentences, split_words

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)
FOOTER = "Lu mi ra be cho el."


def test_each_stage_processes_previous_stage_output(spark, table):
    rng = random.Random(16)
    clean = {doc_id: generate_sentences(rng, 25) for doc_id in range(90)} | {
        90: generate_sentences(rng, 400),
        None: generate_sentences(rng, 9),
    }
    duplicates = {
        100: clean[1],
        101: f"{clean[2]} An el.",
        102: clean[3].upper().capitalize(),
    }
    duplicates |= dict.fromkeys(range(103, 160), clean[4])
    junk = {
        doc_id: generate_sentences(rng, 9).replace(" ", "### ")
        for doc_id in range(200, 215)
    } | {215: None, 216: ""}
    with_footers = {
        doc_id: f"{clean[doc_id]}\n{FOOTER}" for doc_id in range(30, 60)
    } | {300: FOOTER}
    texts = clean | duplicates | junk | with_footers
    source_by_id = {doc_id: ["a", "b", None][(doc_id or 0) % 3] for doc_id in texts}
    rows = [
        (doc_id, text, None, source_by_id[doc_id], len(text or ""), "own")
        for doc_id, text in texts.items()
    ]
    docs_df = table([*rows, rows[7]], DOCUMENTS_SCHEMA)

    stage_outputs, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs.append(docs_df.collect())
    filtered, stripped, deduplicated, mixed, _ = stage_outputs

    assert {row.doc_id for row in filtered} == texts.keys() - junk.keys()
    assert {row.doc_id: row.text for row in stripped} == clean | duplicates
    assert all(row.n_chars == len(row.text) and row.kept == "own" for row in stripped)
    assert Counter(row.doc_id for row in deduplicated) == Counter(clean.keys())
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in clean.items()}
    for weight, source in enumerate(["a", "b", None], 1):
        sampled_words = sum(
            word_counts[row.doc_id] for row in mixed if row.source == source
        )
        max_doc_words = max(
            count
            for doc_id, count in word_counts.items()
            if source_by_id[doc_id] == source
        )
        assert (
            abs(sampled_words - weight / 6 * sum(word_counts.values())) <= max_doc_words
        )
    decoded_df = docs_df.select(
        "doc_id", decode_tokens("token_ids", load_multilingual_vocabulary())
    )
    assert Counter(decoded_df.collect()) == Counter(
        (row.doc_id, row.text.encode()) for row in mixed
    )


def test_each_stage_handles_null_empty_and_very_long_texts(spark, table):
    rng = random.Random(17)
    long_text = generate_sentences(rng, 30_000)
    rows = [(doc_id, f"{generate_sentences(rng, 5)}\n{FOOTER}") for doc_id in range(5)]
    docs_df = table(
        [*rows, (5, f"{long_text}\n{FOOTER}"), (6, None), (7, "")], DOCUMENTS_SCHEMA
    )
    filtered, stripped, deduplicated, mixed, encoded = (
        {row.doc_id: row for row in stage(spark, docs_df, "unused").collect()}
        for _, stage in corpus_pipeline.STAGES
    )
    assert filtered.keys() == set(range(6))
    assert [stripped[doc_id].text for doc_id in (5, 6, 7)] == [long_text, None, ""]
    assert deduplicated.keys() == mixed.keys() == set(range(8))
    assert [encoded[doc_id].n_tokens > 0 for doc_id in (5, 6, 7)] == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("near_copies", [5, 100])
def test_one_near_duplicate_of_an_article_is_tokenized_intact(
    spark, table, tmp_path, near_copies
):
    rng = random.Random(18)
    article = generate_sentences(rng, 40)
    texts = [f"{article}\n{generate_sentences(rng, 1)}" for _ in range(near_copies)]
    texts += [generate_sentences(rng, 8) for _ in range(200)]
    rows = [
        (doc_id, f"{text}\n{FOOTER}", "en", "news") for doc_id, text in enumerate(texts)
    ]
    table(rows, DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_df = tokens_df.select(
        "doc_id", decode_tokens("token_ids", load_multilingual_vocabulary())
    )
    expected = [
        (doc_id, text.encode())
        for doc_id, text in enumerate(texts)
        if not 0 < doc_id < near_copies
    ]
    assert sorted(decoded_df.collect()) == expected


def test_empty_corpus_returns_no_rows(spark, table, tmp_path):
    table([], DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "token_ids", "n_tokens"],
        [],
    )
