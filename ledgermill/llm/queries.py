"""Corpus operators with their default settings, run over a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    get,
    ifnull,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from ledgermill.llm.byte_bpe import (
    Vocabulary,
    decode_tokens,
    encode_texts,
    read_vocabulary,
)
from ledgermill.llm.embedding_dedup import cluster_embeddings
from ledgermill.llm.frames import limit_arrow_batch_size
from ledgermill.llm.hamming_search import find_nearest_codes, sign_code
from ledgermill.llm.jaccard_join import cluster_by_jaccard
from ledgermill.llm.line_dedup import split_html_blocks, remove_boilerplate
from ledgermill.llm.mixing import cyclic_weights, plan_mix
from ledgermill.llm.periodic_runs import collapse_periodic_runs
from ledgermill.llm.quality import classify_quality
from ledgermill.llm.substring_dedup import remove_repeated_passages
from ledgermill.llm.token_counts import MergeRules, count_tokens, read_merge_rules
from ledgermill.llm.url_filter import ALLOW, BLOCK, apply_url_rules, url_host
from ledgermill.llm.warc import read_archives, write_archives
from ledgermill.llm.words import word_count
from ledgermill.runtime import materialize, make_scratch_path

# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

SOURCE_WEIGHTS = (1, 2, 3)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
MERGES_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the public multilingual byte-level vocabulary from ``folder`` or ``TOKENIZER_DIR``."""
    return read_vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def load_standard_merge_rules(folder: str | None = None) -> MergeRules:
    """Load the public 50k byte-level BPE merge rules from ``folder`` or ``TOKENIZER_DIR``."""
    return read_merge_rules(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], MERGES_FILE)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict (allow by default)."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and read the records back."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), make_scratch_path(spark, "warc")
    )
    records = read_archives(archives)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest sign codes by Hamming distance for each ``vec_id`` divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    code_columns = "vec_id", sign_code("embedding").alias("code")
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return find_nearest_codes(
        vectors.select(*code_columns), queries.select(*code_columns), k=10
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), 0.93, group_column="label"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and keep flag from a classifier trained on the corpus alone."""
    scored = classify_quality(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", "quality_score", "kept")


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each page's HTML into one block element per line and remove per-host boilerplate."""
    page_columns = url_host("url").alias("host"), split_html_blocks("html").alias(
        "html"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", *page_columns)
    return remove_boilerplate(pages, site="host", text_column="html")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document, using ``source`` as the site key."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, site="source").drop("source")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingle sets have a Jaccard similarity of at least 0.85."""
    limit_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents")
    return cluster_by_jaccard(docs, ngram=4, threshold=0.85, count_links=False)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    limit_arrow_batch_size(spark)
    vocabulary = load_multilingual_vocabulary()
    encoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2(decode_tokens("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return counts and a digest of the rest."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _words_sha256().alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document with source weights 1, 2, 3 and at most 3 epochs."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix_plan = plan_mix(
        doc_sizes, cyclic_weights(doc_sizes, SOURCE_WEIGHTS), "size", max_epochs=3
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 1,024-token context."""
    limit_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, load_standard_merge_rules(), limit=1024).drop("text")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Summarize each document's periodic runs of at least 24 words and three repeats.

    Returns the run count, the run with the highest exponent (length / period), and digests of all
    runs and of the collapsed text. Ties are broken by smallest start, then smallest period.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        return when(run.length * best.period > best.length * run.period, run).otherwise(
            best
        )

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", run.start, run.length, run.period), lit("\n"))

    collapsed = collapse_periodic_runs(
        docs.select("doc_id", "text"), min_length=24, min_repeats=3
    )
    return collapsed.withColumn(
        "top", aggregate("runs", get("runs", 0), max_by_exponent)
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "top.*",
        expr("1000 * top.length div top.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        _words_sha256().alias("collapsed_sha256"),
    )


def _words_sha256() -> Column:
    """Return the SHA-256 of ``text`` with whitespace trimmed and collapsed to single spaces."""
    normalized = regexp_replace(
        ifnull("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return sha2(trim(normalized), 256)
