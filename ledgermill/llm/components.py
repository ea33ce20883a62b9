"""Cluster duplicates using exact copies, links between distinct contents and connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from ledgermill.llm.frames import Materializer, join_group_aggregates

LINK_SUMMARY_SCHEMA = "id long, root long, links long"


class LinkAggregator:
    """Aggregates the links found by one task into at most one row per distinct content.

    Each row holds the smallest id connected to the content within the task, and the number of its
    neighbours, including their exact copies. The individual pairs are never shuffled.
    """

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = ids, copies
        self._roots = np.arange(len(ids))
        self._links = np.zeros(len(ids), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between pairs of row indices. Each pair must be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        roots = self._roots
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]

    def table(self) -> pa.Table:
        """Return the rows that have links, as a table matching ``LINK_SUMMARY_SCHEMA``."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._roots, self._ids)
        rows = pa.table(
            {"id": self._ids, "root": min_ids[self._roots], "links": self._links}
        )
        return rows.filter(self._links > 0)


def assign_duplicate_clusters(
    members: DataFrame, summaries: DataFrame, materializer: Materializer
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to rows with an ``id``.

    Args:
        members: Rows in which ``original`` is the smallest id with the same content and ``copies``
            is the number of such ids. Both are null for rows excluded from comparison.
        summaries: Materialized ``LINK_SUMMARY_SCHEMA`` rows for the ``original`` ids.
    """
    components_df = connected_components(summaries.select("id", "root"), materializer)
    link_counts_df = (
        summaries.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(components_df, "id", "left")
        .withColumnRenamed("id", "original")
    )
    keyed_df = members.withColumn("original", coalesce("original", "id"))
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    return (
        join_group_aggregates(keyed_df, link_counts_df, ["original"], "left")
        .withColumns(
            {"n_links": n_links, "component_id": coalesce("component", "original")}
        )
        .drop("original", "copies", "links", "component")
    )


def connected_components(links: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each ``id`` to the smallest id in its ``component``, omitting the smallest id itself.

    ``links`` has two id columns. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star. They never increase the number of edges, and a chain of ``n``
    nodes takes about ``log n`` steps.
    """
    id_columns = links.columns
    edges = links.select(
        greatest(*id_columns).alias("high"), least(*id_columns).alias("low")
    )
    edges = materializer(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materializer(_small_star(_large_star(edges)))
    return edges.toDF("id", "component")


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = join_group_aggregates(
        edges, _find_parents(edges).toDF("low", "parent"), ["low"], "left"
    )
    return joined_df.select("high", coalesce("parent", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    joined_df = join_group_aggregates(edges, _find_parents(edges), ["high"])
    return joined_df.select(child.alias("high"), col("parent").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints_df = edges.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    is_inner = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )
