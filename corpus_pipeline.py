"""Pipeline from raw documents to token ids: filter, clean, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output and the table directory. All but the last
preserve the input columns, regardless of their names. Every stage returns an empty DataFrame for
empty input, and texts are never truncated.

Stages that run Python code limit the session's Arrow batch size, unless it is already configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from ledgermill.llm.byte_bpe import encode_texts
from ledgermill.llm.frames import (
    limit_arrow_batch_size,
    pack_columns,
    unpack_columns,
    working_tables,
)
from ledgermill.llm.jaccard_join import drop_near_duplicates
from ledgermill.llm.line_dedup import remove_boilerplate
from ledgermill.llm.mixing import cyclic_weights, mix_sources
from ledgermill.llm.quality import classify_quality
from ledgermill.llm.queries import (
    SOURCE_WEIGHTS,
    load_multilingual_vocabulary,
    read_table,
)
from ledgermill.llm.words import WORD_PATTERN, word_count
from ledgermill.runtime import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null texts and those without words.

    Duplicate rows are either all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    return unpack_columns(
        classify_quality(pack_columns(docs, text="text")).filter("kept")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and recompute ``n_chars`` for modified documents.

    Documents containing only boilerplate are dropped. Duplicate rows and exact or near-duplicate
    documents are kept but do not count toward line frequency, so a widely copied article reaches the
    next stage intact. Null and empty texts are unchanged, and a null source forms its own group.
    """
    cleaned_df = remove_boilerplate(
        pack_columns(docs, text="text", site="source"), "site", count_copies=False
    )
    is_changed = col("n_lines_removed") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
    filtered_df = cleaned_df.filter(~is_changed | col("text").rlike(WORD_PATTERN))
    return unpack_columns(filtered_df, "text", n_chars=n_chars)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by five-word shingle Jaccard similarity >= 0.8, keeping each cluster's smallest id.

    Duplicate rows collapse to one. Documents without words or an id are not clustered and are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, ngram=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts per source follow the cyclic weights 1, 2, 3.

    The output is the same size as the input, and no row appears more than three times. A null source
    sorts last, and a null text counts as zero words.
    """
    return mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), word_count("text"), max_epochs=3
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for every row, including duplicates.

    A null text yields no tokens.
    """
    limit_arrow_batch_size(spark)
    encoded_df = encode_texts(docs, load_multilingual_vocabulary())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", keep_one_of_each),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an
    executor only recomputes part of one stage. Only the final checkpoint is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with working_tables(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
