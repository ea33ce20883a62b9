"""Match URLs against allow and block rules using a sort-merge range join.

Reversing the labels of ``news.example.org`` gives the key ``org.example.news.``, so a host and all
its subdomains form one contiguous interval of sorted keys. URLs and rules are range-partitioned by
key and sorted together. A single sweep over each partition tracks the open intervals on a stack.
Neither side is broadcast, and a task holds only the rules for the current host and its parent
domains.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    ifnull,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    spark_partition_id,
    split,
    substring,
    translate,
)

from ledgermill.llm.frames import hash_bucket, pack_columns, unpack_columns
from ledgermill.runtime import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLED_KEYS_PER_RANGE = 32
_MAX_BOUND_LENGTH = 128


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return _ascii_lower(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    url_column: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns, replacing any existing ones.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule (host plus path) takes precedence, and ties go to the longer host. If the same rule
    appears with both verdicts, block takes precedence. When no rule matches, including for null,
    empty and malformed URLs, ``rule`` is null and ``verdict`` is ``default``. URLs are never
    truncated, duplicate rows are preserved, and either input may be empty.

    Args:
        rules_df: any number of rows with ``host``, ``path`` and ``verdict``. A null path matches
            every path. Rules with no host, or a verdict other than allow or block, are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}")
    urls_df = pack_columns(
        pages_df, host=url_host(url_column), path=url_path(url_column)
    )
    urls_df = urls_df.withColumn("key", _reversed_host_key("host"))
    rules_df = (
        rules_df.select("host", "path", "verdict")
        .filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .withColumns({"host": _ascii_lower("host"), "path": ifnull("path", lit(""))})
        .withColumn("key", _reversed_host_key("host"))
    )

    bounds = _sample_range_bounds(urls_df)
    first_range, last_range = _overlapping_ranges(bounds, col("key"), col("key"))
    # A skewed host is the boundary of several ranges, so salt its URLs across all of them.
    salt = hash_bucket(last_range - first_range + 1, "path", spark_partition_id())
    urls_df = urls_df.withColumn("range", first_range + salt)
    # "/" sorts right after ".", so "org/" is an upper bound for all keys prefixed with "org.".
    first_range, last_range = _overlapping_ranges(
        bounds, col("key"), regexp_replace("key", r"\.\z", "/")
    )
    rules_df = rules_df.withColumn("range", explode(sequence(first_range, last_range)))

    sorted_df = (
        urls_df.unionByName(rules_df, allowMissingColumns=True)
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("key", asc_nulls_last("verdict"))
    )
    schema = sorted_df.select(
        "row", "host", "path", col("verdict").alias("rule"), "verdict"
    ).schema
    verdicts_df = sorted_df.mapInArrow(_sweep, schema)
    return unpack_columns(
        verdicts_df, "host", "path", "rule", verdict=coalesce("verdict", lit(default))
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: str) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _sample_range_bounds(urls_df: DataFrame) -> list[str]:
    """Estimate balanced range partition boundaries by sampling a fixed number of keys per range."""
    n_ranges = get_shuffle_partitions(urls_df.sparkSession)
    fraction = min(1.0, n_ranges * _SAMPLED_KEYS_PER_RANGE / max(urls_df.count(), 1))
    sample_df = urls_df.select(substring("key", 1, _MAX_BOUND_LENGTH)).sample(
        fraction, seed=0
    )
    keys = sorted(key for (key,) in sample_df.collect())
    return [keys[len(keys) * i // n_ranges] for i in range(1, n_ranges)] if keys else []


def _overlapping_ranges(
    bounds: list[str], low: Column, high: Column
) -> tuple[Column, Column]:
    """Return the indices of the first and last ranges that overlap ``[low, high]``."""
    sorted_bounds = np.array(bounds, object)

    def find_ranges(low_keys: pa.Array, high_keys: pa.Array) -> pa.Array:
        first = sorted_bounds.searchsorted(
            low_keys.to_numpy(zero_copy_only=False), "left"
        )
        last = sorted_bounds.searchsorted(
            high_keys.to_numpy(zero_copy_only=False), "right"
        )
        return pa.StructArray.from_arrays(np.int32([first, last]), ["first", "last"])

    range_indices = arrow_udf(find_ranges, "first int, last int")(low, high)
    return range_indices["first"], range_indices["last"]


class _HostRules:
    """The path rules for one host, representing an open interval on the sweep's stack."""

    def __init__(self, key: str, host: str):
        self.key, self.host = key, host
        self._verdicts: dict[str, str] = {}
        self._lengths: set[int] = set()

    def add(self, path: str, verdict: str) -> None:
        self._verdicts[path] = verdict
        self._lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for length in self._lengths:
            if verdict := self._verdicts.get(path[:length]):
                yield self.host + path[:length], verdict


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign a rule and verdict to each URL in one range partition.

    Input must be sorted by key, and within each key: allow rules, then block rules, then URLs.
    """
    stack: list[_HostRules] = []
    for batch in batches:
        matched_rules, verdicts = [], []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key, host))
                stack[-1].add(path, verdict)
            else:
                matches = (
                    match
                    for host_rules in reversed(stack)
                    for match in host_rules.fitting(path)
                )
                rule, verdict = max(
                    matches, key=lambda match: len(match[0]), default=(None, None)
                )
                matched_rules.append(rule)
                verdicts.append(verdict)
        url_batch = batch.select(["row", "host", "path"]).filter(
            batch["verdict"].is_null()
        )
        result_batch = url_batch.append_column(
            "rule", pa.array(matched_rules, pa.string())
        )
        yield result_batch.append_column("verdict", pa.array(verdicts, pa.string()))
