"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices.

Frequency is measured per site, so a small site's footer is removed while a sentence quoted on a few
pages of a large site is kept. Only line hashes are shuffled for counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    btrim,
    call_function,
    col,
    collect_list,
    count,
    explode,
    get,
    ifnull,
    inline,
    lit,
    log2,
    octet_length,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_add,
    when,
    xxhash64,
    zip_with,
)

from ledgermill.llm.frames import (
    Materializer,
    join_group_aggregates,
    pack_columns,
    unpack_columns,
    working_tables,
)
from ledgermill.llm.words import ASCII_WHITESPACE
from ledgermill.runtime import materialize

# HTML elements that start a new line.
BLOCK_ELEMENTS = (
    "head|title|meta|link|style|script|body|header|nav|main|section|article|aside|footer|div|p|br"
    "|hr|h[1-6]|ul|ol|li|dl|dt|dd|table|tr|form|pre|blockquote"
)


def remove_boilerplate(
    pages: DataFrame,
    site: Column | str,
    text_column: str = "text",
    max_ratio: float = 0.05,
    count_copies: bool = True,
) -> DataFrame:
    """Drop boilerplate from each text, and add ``n_lines`` and ``n_lines_removed`` to every row.

    Text is split on line feeds, and lines are compared with surrounding whitespace trimmed. A line
    repeated across a site is boilerplate if the fraction of the site's pages containing it is
    strictly greater than ``max_ratio``. A line is counted once per page, but all its occurrences
    are removed. Blank lines and all other bytes are preserved.

    Every row counts as a page, including duplicates and rows with a null or empty text, which is
    returned unchanged with zero lines. Rows with a null site are treated as one site. Texts are
    never truncated, and an empty input gives an empty result. Other columns are preserved, unless
    their names collide with the two count columns.

    Args:
        site: the host of each page, such as ``url_host("url")``, or any column identifying the site.
        count_copies: if False, a page that would lose over half of its bytes is treated as a
            duplicate or near-duplicate, and a line must also exceed the ratio among the site's
            other pages. A heavily duplicated article then stays intact for deduplication, while its
            footer is still removed.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("The ratio must be above 0 and at most 1")
    packed = pack_columns(pages, site=site)
    text = col("row")[text_column]
    lines = when(octet_length(text) > 0, split(text, "\n")).otherwise(array())
    hashed_pages = packed.withColumn("lines", lines).select(
        "site",
        transform("lines", _line_hash).alias("hashes"),
        transform("lines", lambda line: octet_length(line)).alias("sizes"),
    )
    with working_tables(pages.sparkSession) as checkpoint:
        pages_to_count = (
            hashed_pages
            if count_copies
            else _find_original_pages(checkpoint(hashed_pages), max_ratio, checkpoint)
        )
        site_boilerplate = materialize(_boilerplate_by_site(pages_to_count, max_ratio))

    content_lines = F.filter(
        "lines", lambda _, index: ~_sorted_array_contains("found", get("hashes", index))
    )
    cleaned = (
        join_group_aggregates(packed, site_boilerplate, ["site"], "left")
        .withColumn("lines", lines)
        .withColumn("hashes", transform("lines", _line_hash))
        .withColumn("found", _boilerplate_on_page())
        .withColumn(
            "kept", when(F.size("found") > 0, content_lines).otherwise(col("lines"))
        )
    )
    result = unpack_columns(
        cleaned,
        **{text_column: when(text.isNotNull(), array_join("kept", "\n"))},
        n_lines=F.size("lines").cast("long"),
        n_lines_removed=(F.size("lines") - F.size("kept")).cast("long"),
    )
    # The generator blocks predicate pushdown. Without it, Spark would inline these expressions into
    # a later filter and recompute ``found`` for every line.
    return result.select(inline(array(struct("*"))))


def split_html_blocks(html: Column | str) -> Column:
    """Insert a line feed before each block element, so that minified HTML can be split into lines."""
    return regexp_replace(html, rf"(?i)<(?:{BLOCK_ELEMENTS})[\x20\x09-\x0D/>]", "\n$0")


def _find_original_pages(
    hashed_pages: DataFrame, max_ratio: float, checkpoint: Materializer
) -> DataFrame:
    """Return pages that are at most half boilerplate by bytes, with their frequent line ``hashes``."""

    def signed_size(line: Column, size: Column) -> Column:
        return when(_sorted_array_contains("found", line), -size).otherwise(size)

    net_content_bytes = aggregate(
        zip_with("hashes", "sizes", signed_size), lit(0), try_add
    )
    flagged_pages = checkpoint(
        join_group_aggregates(
            hashed_pages,
            checkpoint(_boilerplate_by_site(hashed_pages, max_ratio)),
            ["site"],
            "left",
        )
        .withColumn("found", _boilerplate_on_page())
        .select(
            "site",
            "found",
            when(F.size("found") > 0, net_content_bytes < 0).alias("is_copy"),
        )
    )
    return flagged_pages.filter("is_copy IS NOT TRUE").select(
        "site", col("found").alias("hashes")
    )


def _boilerplate_on_page() -> Column:
    return sort_array(array_intersect(ifnull("boilerplate", array()), "hashes"))


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(ASCII_WHITESPACE)))


def _sorted_array_contains(array_column: str, target: Column) -> Column:
    """Binary search version of ``array_contains``, since every line of a long page may be boilerplate."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(array_column, next_index) <= target, next_index).otherwise(
            index
        )

    bits = sequence(log2(F.size(array_column)).cast("int"), lit(0))
    return get(array_column, aggregate(bits, lit(0), advance)) == target


def _boilerplate_by_site(pages: DataFrame, max_ratio: float) -> DataFrame:
    """Collect each site's boilerplate into one array, from the line ``hashes`` of its pages.

    Regardless of the number of pages, the array length is less than the site's average lines per
    page divided by ``max_ratio``.
    """
    distinct_hashes = array_except("hashes", array(_line_hash(lit(""))))
    repeated_lines = (
        pages.select("site", explode(distinct_hashes).alias("line"))
        .groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .filter("pages > 1")
    )
    page_counts = pages.groupBy("site").agg(count("*").alias("site_pages"))
    return (
        join_group_aggregates(repeated_lines, page_counts, ["site"])
        .filter(col("pages") / col("site_pages") > max_ratio)
        .groupBy("site")
        .agg(collect_list("line").alias("boilerplate"))
    )
