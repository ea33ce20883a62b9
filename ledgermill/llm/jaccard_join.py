"""Exact Jaccard similarity self-join on word n-grams, using prefix filtering and tries.

1. Order all n-grams globally, rarest first, and keep one representative of identical sets.
2. Similar sets must share several prefix n-grams, so group the sets by those. Most share too few
   and are pruned. Each remaining set is assigned to one *family*, keyed by its most frequent prefix
   n-gram. This keeps near-duplicates together, however many there are.
3. Index each family in tries of bounded size. Probe them with the family's own sets, and with those
   of lower-ranked families that share enough prefix n-grams with it.

Each pair of sets is compared in at most one trie, and tasks return one row per set, never the pairs.

If only the clusters are needed, one trie of each large family is searched first. A large connected
component found this way is a *core*, whose sets need not be compared with each other again. The
clusters stay exact, and the cost of a group of near-duplicates is linear instead of quadratic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    ifnull,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from ledgermill.llm.arrays import to_list_array, split_batches
from ledgermill.llm.components import (
    LINK_SUMMARY_SCHEMA,
    LinkAggregator,
    connected_components,
    assign_duplicate_clusters,
)
from ledgermill.llm.frames import (
    Materializer,
    all_buckets,
    fetch_by_id,
    hash_bucket,
    join_group_aggregates,
    select_id_and_text,
    deduplicate_by_id,
    pack_columns,
    per_group,
    unpack_columns,
    working_tables,
)
from ledgermill.llm.set_trie import SetTrie
from ledgermill.llm.shingles import compute_frequency_classes, build_shingle_sets
from ledgermill.operators.relational import union_all
from ledgermill.runtime import materialize

# Prefixes are extended so that similar sets share 2 prefix tokens, plus 1 per 64 tokens in the set.
# This keeps unrelated texts with a phrase or two in common from becoming candidates.
_WITNESSES, _TOKENS_PER_WITNESS = 2, 64

_SETS_PER_TRIE = 256
_PROBES_PER_STORED_TOKEN = 4

# Up to this many tries, a full search of a family costs no more than finding its cores.
_FEW_TRIES_THRESHOLD = 4

_PROFILE_SCHEMA = "id long, size long, digest binary, prefix array<long>"


def cluster_by_jaccard(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    tree_tokens: int = 1 << 17,
    frequency_cells: int = 1 << 22,
    count_links: bool = True,
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's shingle set holds the distinct ``ngram``-word sequences of its full text, with A-Z
    lowercased. A shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``; the comparison is exact and inclusive. ``n_links`` counts
    directly linked documents, and ``component_id`` is the smallest id in the connected component.

    A null text, or one without words, has an empty set and no links. Rows that share an id are
    deduplicated to the one with the greatest text. Rows with a null id are not compared and produce
    one row with a null component. Other columns are ignored; an empty input gives an empty result.

    Args:
        tree_tokens: approximate number of shingles stored per trie.
        frequency_cells: size of the broadcast frequency table used to order shingles, at one byte
            per cell. Neither this nor ``tree_tokens`` affects the result.
        count_links: if False, omit ``n_links``. The result is otherwise the same, and large groups
            of near-duplicates are much cheaper to process.
    """
    if ngram < 1 or not 0 < threshold <= 1:
        raise ValueError("A shingle needs a word, and the threshold must be in (0, 1]")
    spark = docs.sparkSession
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with working_tables(spark) as hold:
        texts = deduplicate_by_id(
            select_id_and_text(docs, id_column, text_column), ["text"], hold
        )
        token_order = spark.sparkContext.broadcast(
            compute_frequency_classes(texts, ngram, frequency_cells)
        )
        joiner = _JaccardJoiner(ngram, exact_threshold, token_order)
        profiles = texts.mapInArrow(joiner.profile, _PROFILE_SCHEMA)
        is_comparable = col("id").isNotNull() & (col("size") > 0)
        profiles = hold(
            profiles.withColumn("digest", when(is_comparable, col("digest")))
        )
        members = profiles.select("id", "size", "digest").dropDuplicates(["id"])
        duplicate_groups = hold(
            members.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("id").alias("original"), count("*").alias("copies"))
        )
        representatives = duplicate_groups.select(col("original").alias("id"), "copies")
        # Drop exact duplicates after finding candidates; doing it first would shuffle all prefixes.
        candidates = hold(
            _find_candidates(profiles, exact_threshold, hold).join(
                representatives, "id"
            )
        )

        def search_tries(assignments: DataFrame) -> DataFrame:
            assignments = hold(assignments)
            with_texts = fetch_by_id(texts, assignments).join(assignments, "id")
            return hold(
                per_group(
                    with_texts,
                    ["host", "tree", "part"],
                    joiner.search,
                    LINK_SUMMARY_SCHEMA,
                )
            )

        summaries, routes = [], _build_routes(
            candidates, exact_threshold, tree_tokens, hold
        )
        large_host_routes = routes.filter(col("trees") > _FEW_TRIES_THRESHOLD)
        if not count_links and not large_host_routes.isEmpty():
            summaries.append(
                search_tries(
                    _assign_to_tries(candidates, large_host_routes, last_tree_only=True)
                )
            )
            candidates = hold(
                _split_families_by_core(candidates, summaries[0], tree_tokens, hold)
            )
            routes = _build_routes(candidates, exact_threshold, tree_tokens, hold)
        summaries.append(search_tries(_assign_to_tries(candidates, routes)))

        members = join_group_aggregates(members, duplicate_groups, ["digest"], "left")
        output_columns = (
            col("id").alias(id_column),
            col("size").alias("n_shingles"),
            "component_id",
        )
        clusters = assign_duplicate_clusters(
            members, union_all(summaries), hold
        ).select(*output_columns, "n_links")
        return materialize(clusters if count_links else clusters.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_jaccard`` cluster, with all columns.

    Rows that share an id are deduplicated to one with the greatest text, so a repeated row appears
    once. Documents without words and rows with a null id are all kept.
    """
    clusters = cluster_by_jaccard(
        docs, ngram, threshold, id_column, text_column, count_links=False
    )
    doc_id = col(id_column)
    duplicate_ids = clusters.filter(doc_id != col("component_id")).select(
        doc_id.alias("id")
    )
    packed = pack_columns(
        docs.filter(doc_id.isNotNull()), id=doc_id.cast("long"), text=text_column
    )
    deduplicated = deduplicate_by_id(packed, ["text"], materialize).join(
        duplicate_ids, "id", "anti"
    )
    return unpack_columns(deduplicated).union(docs.filter(doc_id.isNull()))


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap, and so the minimum size, of a set similar to one of ``size``."""
    return ceil(size * threshold.numerator / threshold.denominator)


def _min_prefix_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum prefix overlap of two similar sets with at least ``size`` tokens each."""
    target_overlap = _WITNESSES + floor(size / _TOKENS_PER_WITNESS)
    return least(_min_overlap(size, threshold), target_overlap)


def _find_candidates(
    profiles: DataFrame, threshold: Fraction, hold: Materializer
) -> DataFrame:
    """Return the sets that pass the prefix filter, with their ``family`` and ``shared`` prefix tokens."""
    postings = profiles.filter("id IS NOT NULL").select(
        "id", "size", explode("prefix").alias("token")
    )
    # Checkpoint the counts so that their shuffle files are freed before the postings are shuffled.
    shared_tokens = hold(postings.groupBy("token").count().filter("count > 1"))
    family = F.max(struct("count", "token")).withField("core", lit(None).cast("long"))
    return (
        join_group_aggregates(postings, shared_tokens, ["token"])
        .groupBy("id", "size")
        .agg(family.alias("family"), collect_set("token").alias("shared"))
        .filter(
            F.size("shared")
            >= _min_prefix_overlap(_min_overlap(col("size"), threshold), threshold)
        )
    )


def _find_neighbour_families(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each ``family`` with every higher-ranked family (``host``) that may contain a match.

    A very frequent token appears in few families, since each of those is keyed by a token that is
    at least as frequent.
    """
    family_tokens = (
        candidates.select("family", "size", explode("shared").alias("token"))
        .groupBy("token", "family")
        .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    )
    host_tokens = family_tokens.toDF("token", "host", "host_smallest", "host_largest")
    min_size = F.min(least("smallest", "host_smallest"))
    return (
        family_tokens.join(host_tokens, "token")
        .filter(col("family") < col("host"))
        .filter(_min_overlap(col("smallest"), threshold) <= col("host_largest"))
        .filter(_min_overlap(col("host_smallest"), threshold) <= col("largest"))
        .groupBy("family", "host")
        .agg((count("*") >= _min_prefix_overlap(min_size, threshold)).alias("suffices"))
        .filter("suffices")
        .select("family", "host")
    )


def _load(tree_tokens: int) -> tuple[Column, Column]:
    """Return aggregates for a group's trie usage and set count. Short sets get a minimum weight."""
    weight = F.sum(greatest("size", lit(tree_tokens // _SETS_PER_TRIE)))
    return weight.alias("weight"), count("*").alias("sets")


def _split_families_by_core(
    candidates: DataFrame, summaries: DataFrame, tree_tokens: int, hold: Materializer
) -> DataFrame:
    """Split the families by ``core``, a connected component that is too large for one trie."""
    components = connected_components(summaries.select("id", "root"), hold)
    with_components = candidates.join(components, "id", "left")
    with_components = with_components.withColumn(
        "component", coalesce("component", "id")
    )
    cores = (
        with_components.groupBy("component")
        .agg(*_load(tree_tokens))
        .filter((col("weight") > tree_tokens) & (col("sets") > 1))
        .select("component", col("component").alias("core"))
    )
    return (
        join_group_aggregates(with_components, cores, ["component"], "left")
        .withColumn("family", col("family").withField("core", col("core")))
        .select(candidates.columns)
    )


def _needs_comparison() -> Column:
    """Return whether a family must be compared with its host: true unless they share a core."""
    return ifnull(col("family.core") != col("host.core"), lit(True))


def _build_routes(
    candidates: DataFrame, threshold: Fraction, tree_tokens: int, hold: Materializer
) -> DataFrame:
    """Map each ``family`` to every ``host`` it is routed to, including itself.

    Each host is indexed in ``trees`` tries and its probes are split into ``parts`` partitions, both
    of bounded size.
    """
    families = candidates.groupBy("family").agg(*_load(tree_tokens))
    self_routes = families.select("family", col("family").alias("host"))
    neighbour_routes = _find_neighbour_families(candidates, threshold).filter(
        _needs_comparison()
    )
    routes = hold(
        join_group_aggregates(neighbour_routes.union(self_routes), families, ["family"])
    )
    stored_weight = F.sum(when(col("family") == col("host"), col("weight")))
    probe_weight = F.sum(when(_needs_comparison(), col("weight")))
    layouts = (
        routes.groupBy("host")
        .agg(
            ceil(stored_weight / tree_tokens).alias("trees"),
            ceil(probe_weight / (_PROBES_PER_STORED_TOKEN * tree_tokens)).alias(
                "parts"
            ),
            F.sum("sets").alias("sets"),
        )
        .filter("sets > 1 AND parts > 0")
    )
    return join_group_aggregates(routes.select("family", "host"), layouts, ["host"])


def _assign_to_tries(
    candidates: DataFrame, routes: DataFrame, last_tree_only: bool = False
) -> DataFrame:
    """Assign each set to tries (``host``, ``tree``), flagged as ``stored`` and/or ``probing``.

    Each trie is built once per probe partition, and the first partition also probes it with its own
    sets. Within a family a set otherwise probes only later tries, so every set reaches the last one.
    """
    num_tries = col("trees")
    num_parts = col("parts")
    is_own_family = col("family") == col("host")
    own_trie = hash_bucket(num_tries, "id")
    own_part = hash_bucket(num_parts, "size", "id")
    last_trie = (num_tries - 1).cast("int")
    first_trie = last_trie if last_tree_only else lit(0)

    def build_assignment(trie: Column, part: Column, is_stored: bool) -> Column:
        is_probing = _needs_comparison() & (part == 0) if is_stored else lit(True)
        flags = lit(is_stored).alias("stored"), is_probing.alias("probing")
        return struct(trie.alias("tree"), part.alias("part"), *flags)

    stored_parts = when(
        is_own_family & (own_trie >= first_trie), all_buckets(num_parts)
    )
    probed_tries = F.filter(
        sequence(first_trie, last_trie), lambda trie: ~is_own_family | (trie > own_trie)
    )
    assignments = array(
        transform(stored_parts, lambda part: build_assignment(own_trie, part, True)),
        transform(
            when(_needs_comparison(), probed_tries),
            lambda trie: build_assignment(trie, own_part, False),
        ),
    )
    routed = join_group_aggregates(candidates, routes, ["family"])
    return routed.select(
        "id", "copies", "host", inline(flatten(array_compact(assignments)))
    )


class _JaccardJoiner:
    """Executor-side join steps and their shared configuration."""

    def __init__(self, ngram: int, threshold: Fraction, order: Broadcast):
        self._ngram = ngram
        self._threshold = threshold
        self._order = order

    def profile(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the size, digest and prefix of each document's shingle set."""
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(
                batch["text"], self._ngram, self._order.value
            )
            sizes = np.array([len(tokens) for tokens in shingle_sets])
            min_overlaps = -(
                -sizes * self._threshold.numerator // self._threshold.denominator
            )
            min_prefix_overlaps = np.minimum(
                min_overlaps, _WITNESSES + sizes // _TOKENS_PER_WITNESS
            )
            prefix_lengths = sizes - min_overlaps + min_prefix_overlaps
            prefixes = np.concatenate(
                [
                    tokens[:length]
                    for tokens, length in zip(shingle_sets, prefix_lengths)
                ]
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": sizes,
                    "digest": [
                        hashlib.sha256(tokens).digest()[:16] for tokens in shingle_sets
                    ],
                    "prefix": to_list_array(prefixes.view(np.int64), prefix_lengths),
                }
            )

    def search(self, group: pa.Table) -> pa.Table:
        """Search one trie with one partition of its probes, and summarize the links found."""
        aggregator = LinkAggregator(group["id"].to_numpy(), group["copies"].to_numpy())
        is_stored = group["stored"].to_numpy()
        stored_rows = np.flatnonzero(is_stored)
        probe_rows = np.flatnonzero(group["probing"].to_numpy())
        if len(stored_rows) and len(probe_rows):
            shingle_sets = build_shingle_sets(
                group["text"], self._ngram, self._order.value
            )
            trie = SetTrie([shingle_sets[row] for row in stored_rows])
            for start in range(0, len(probe_rows), _SETS_PER_TRIE):
                probe_batch = probe_rows[start : start + _SETS_PER_TRIE]
                probe_idx, match_idx = trie.matches(
                    [shingle_sets[row] for row in probe_batch], self._threshold
                )
                left = probe_batch[probe_idx]
                right = stored_rows[match_idx]
                is_unique_pair = ~is_stored[left] | (left < right)
                aggregator.add(left[is_unique_pair], right[is_unique_pair])
        return aggregator.table()
