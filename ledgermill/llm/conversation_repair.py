"""Repair chat logs at minimum edit cost so that user and assistant messages alternate.

Spark sorts the rows and detects their faults. Only each row's role initial and fault code are sent
to Python, where ``edit_lattice`` computes the edits. Spark then applies them to the texts.

A conversation of up to ``part_rows`` rows is a single part and needs one shuffle. A longer one is
sorted across tasks and split into parts. Each part is searched between all pairs of grammar states,
and those costs determine the states at the part boundaries. In both cases the result matches a
single search over the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    ifnull,
    lag,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from ledgermill.llm.edit_lattice import (
    BLANK,
    DUPLICATE,
    END,
    SOUND,
    START,
    TRUNCATED,
    Transition,
    find_min_cost_repair,
    select_transitions,
    crossings,
    replay_audit,
)
from ledgermill.llm.frames import join_group_aggregates, working_tables
from ledgermill.llm.words import ASCII_WHITESPACE
from ledgermill.runtime import materialize

METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Allowed pairs of consecutive role initials, and the characters that end a sentence.
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_SENTENCE_TERMINATORS = (".", "!", "?")

_MAX_LONG = 2**63 - 1
_SORT_COLUMNS = ("turn", "role", "text")

_TRANSITIONS_TYPE = pa.list_(pa.struct(dict.fromkeys(Transition._fields, pa.int32())))
_MESSAGES_TYPE = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "messages": _MESSAGES_TYPE}
)


def repair_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    part_rows: int = 512,
) -> DataFrame:
    """Return the repaired ``messages`` (role and text), one row per ``part`` of each conversation.

    Parts are numbered from 0, and ``is_whole`` marks a conversation that was not split. ``audit``
    lists the initials of the edits in order: Keep (cost 0), Rerole to user or assistant (2), Delete
    (3), Insert an empty message (2). Retaining a truncated row costs 1 more. The repair minimises
    ``cost``, with ties broken by the lexicographically smallest audit. Roles are matched by their
    initial only: s, u or a.

    Each row is counted under its first fault: ``blank`` (only whitespace) or ``duplicate`` (same
    role and text as an earlier row), which are always deleted, or ``truncated`` (not ending in one
    of ``.!?``). ``illegal`` counts rows whose role may not follow the previous one, and ``gaps``
    counts missing turn numbers, capped at the maximum long value.

    Rows are ordered by turn with nulls first, then by role and text. A null role or text is treated
    as empty, null ids form one conversation, and a repeated row counts as a duplicate. Texts and
    conversations of any length are repaired in full, and ``part_rows`` does not affect the edits.
    Other columns are ignored, and an empty input produces an empty result.
    """
    if part_rows < 1:
        raise ValueError("A part has at least one row")
    df = turns.select(
        col(id_column).alias("id"),
        col(turn_column).cast("long").alias("turn"),
        ifnull(col(role_column).cast("string"), lit("")).alias("role"),
        ifnull(col(text_column).cast("string"), lit("")).alias("text"),
    )
    with working_tables(turns.sparkSession) as materializer:
        long_ids_df = materializer(
            df.groupBy("id").count().where(col("count") > part_rows).select("id")
        )
        if long_ids_df.isEmpty():
            parts_df = _group_whole_conversations(df)
        else:
            short_df = join_group_aggregates(
                df, materialize(long_ids_df), ["id"], "left_anti"
            )
            long_df = join_group_aggregates(df, long_ids_df, ["id"], "left_semi")
            parts_df = _group_whole_conversations(short_df).unionByName(
                _split_long_conversations(
                    materializer(_add_positions(long_df)), part_rows
                )
            )
    return _repair_parts(parts_df).withColumnRenamed("id", id_column)


def summarize_repairs(parts: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Return one row per conversation with its metrics, full audit and ``repaired_sha256``.

    The digest covers the messages formatted as ``role:text`` and joined by newlines. The parts of a
    long conversation are hashed incrementally, so its full text is never in memory at once.
    """
    lines = transform(
        "messages", lambda message: concat_ws(":", message.role, message.text)
    )
    transcript = array_join(lines, "\n").cast("binary")
    summary_columns = [col(id_column).alias("id"), *METRIC_COLUMNS, "audit"]
    digest = sha2(transcript, 256).alias("repaired_sha256")
    whole_df = parts.where("is_whole").select(*summary_columns, digest)
    schema = whole_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for key, group in groupby(sorted_rows, itemgetter("id")):
            yield pa.RecordBatch.from_pylist(
                [{"id": key, **_merge_part_summaries(group)}], arrow_schema
            )

    split_df = parts.where("NOT is_whole").select(
        *summary_columns, "part", transcript.alias("transcript")
    )
    merged_df = (
        split_df.repartition("id")
        .sortWithinPartitions("id", "part")
        .mapInArrow(merge_parts, schema)
    )
    return whole_df.union(merged_df).withColumnRenamed("id", id_column)


def _group_whole_conversations(df: DataFrame) -> DataFrame:
    duplicate_window = Window.partitionBy("id", "role", "text").orderBy("turn")
    flagged_df = df.repartition("id").withColumn(
        "is_repeat", row_number().over(duplicate_window) > 1
    )
    part_columns = {
        "part": lit(0),
        "entry": lit(START),
        "exit": lit(END),
        "is_whole": lit(True),
    }
    part_columns["before"] = lit(None).cast("struct<turn: long, initial: string>")
    return (
        flagged_df.groupBy("id").agg(_collect_sorted_rows()).withColumns(part_columns)
    )


def _add_positions(df: DataFrame) -> DataFrame:
    """Add a ``position`` that increases in conversation order, and a ``content`` hash.

    Sorting by source partition as well lets identical rows spread across tasks.
    """
    sorted_df = df.withColumn("origin", spark_partition_id()).orderBy(
        "id", *_SORT_COLUMNS, "origin"
    )
    content_hash = unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    return sorted_df.withColumns(
        {"position": monotonically_increasing_id(), "content": content_hash}
    )


def _split_long_conversations(df: DataFrame, part_rows: int) -> DataFrame:
    """Split into parts, each with its preceding row (``before``) and its entry and exit states."""
    first_positions_df = df.groupBy("id", "content").agg(
        F.min("position").alias("first")
    )
    parts_df = materialize(
        join_group_aggregates(df, first_positions_df, ["id", "content"])
        .withColumn("is_repeat", col("position") > col("first"))
        .groupBy("id", expr(f"position div {part_rows}").alias("block"))
        .agg(_collect_sorted_rows())
    )
    transitions = arrow_udf(
        _compute_part_transitions, from_arrow_type(_TRANSITIONS_TYPE)
    )(*_search_input_columns())
    part_metadata = struct(
        "block",
        element_at(_turn_role_pairs(), -1).alias("last"),
        transitions.alias("ways"),
    )
    best_transitions = arrow_udf(
        _select_transitions_batch, from_arrow_type(_TRANSITIONS_TYPE)
    )("outline.ways")
    part_window = Window.partitionBy("id").orderBy("part")
    boundaries_df = materialize(
        parts_df.select("id", part_metadata.alias("outline"))
        .groupBy("id")
        .agg(sort_array(collect_list("outline")).alias("outline"))
        .withColumn("way", best_transitions)
        .select("id", posexplode(arrays_zip("outline", "way")).alias("part", "own"))
        .withColumn("before", lag("own.outline.last").over(part_window))
        .select(
            "id", "own.outline.block", "part", "own.way.entry", "own.way.exit", "before"
        )
    )
    joined_df = join_group_aggregates(parts_df, boundaries_df, ["id", "block"])
    return joined_df.withColumn("is_whole", lit(False)).drop("block")


def _collect_sorted_rows() -> Column:
    """Return an aggregate that collects a part's sorted ``rows`` with their fault codes."""
    last_char = right(rtrim("text", lit(ASCII_WHITESPACE)), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(col("is_repeat"), DUPLICATE)
        .when(~last_char.isin(*_SENTENCE_TERMINATORS), TRUNCATED)
        .otherwise(SOUND)
    )
    first_char = left("role", lit(1))
    initial = when(first_char.isin("s", "u", "a"), first_char).otherwise("?")
    row = struct(
        *_SORT_COLUMNS, "is_repeat", initial.alias("initial"), fault.alias("fault")
    )
    return sort_array(collect_list(row)).alias("rows")


def _search_input_columns() -> list[Column]:
    """Return a part's role initials and fault codes, the only row data the search needs."""
    return [array_join("rows.initial", ""), array_join("rows.fault", "")]


def _turn_role_pairs() -> Column:
    return arrays_zip(
        col("rows.turn").alias("turn"), col("rows.initial").alias("initial")
    )


def _repair_parts(parts: DataFrame) -> DataFrame:
    def build_message(edit: Column) -> Column:
        source = get("rows", edit.row)
        role = coalesce(edit.role, source.role)
        text = ifnull(source.text, lit(""))
        return struct(role.alias("role"), text.alias("text"))

    def is_illegal(previous: Column, row: Column) -> Column:
        return ~concat(previous.initial, row.initial).isin(*_VALID_ROLE_TRANSITIONS)

    def count_faults(fault: str) -> Column:
        return size(F.filter("rows.fault", lambda code: code == fault)).cast("long")

    rows_with_previous = concat(array("before"), _turn_role_pairs())
    illegal_flags = zip_with(rows_with_previous, "rows", is_illegal)
    turns = array_distinct(array_compact(rows_with_previous.turn))
    gaps = array_max(turns).cast("decimal(20,0)") - array_min(turns) + 1 - size(turns)
    repair_udf = arrow_udf(_compute_part_repairs, from_arrow_type(_REPAIR_TYPE))
    return parts.withColumn(
        "repair", repair_udf(*_search_input_columns(), "entry", "exit")
    ).select(
        "id",
        "part",
        "is_whole",
        transform("repair.messages", build_message).alias("messages"),
        least(ifnull(gaps, lit(0)), lit(_MAX_LONG)).cast("long").alias("gaps"),
        count_faults(BLANK).alias("blank"),
        count_faults(DUPLICATE).alias("duplicate"),
        count_faults(TRUNCATED).alias("truncated"),
        size(F.filter(illegal_flags, lambda flag: flag)).cast("long").alias("illegal"),
        "repair.cost",
        "repair.audit",
    )


def _compute_part_repairs(
    initials: pa.Array, faults: pa.Array, entries: pa.Array, exits: pa.Array
) -> pa.Array:
    """Repair each part, caching per batch because short conversations have few distinct inputs."""

    @cache
    def repair(initials: str, faults: str, entry: int, exit: int) -> tuple:
        cost, audit = find_min_cost_repair(initials, faults, entry, exit)
        return cost, audit, replay_audit(audit, initials, entry)

    columns = (column.to_pylist() for column in (initials, faults, entries, exits))
    return pa.array(list(map(repair, *columns)), _REPAIR_TYPE)


def _compute_part_transitions(initials: pa.Array, faults: pa.Array) -> pa.Array:
    transitions = map(cache(crossings), initials.to_pylist(), faults.to_pylist())
    return pa.array(list(transitions), _TRANSITIONS_TYPE)


def _select_transitions_batch(conversations: pa.Array) -> pa.Array:
    def select_for_conversation(parts: pa.ListScalar) -> list[Transition]:
        return select_transitions(
            [[Transition(**fields) for fields in part.as_py()] for part in parts]
        )

    return pa.array(
        list(map(select_for_conversation, conversations)), _TRANSITIONS_TYPE
    )


def _merge_part_summaries(parts: Iterator[dict]) -> dict:
    metrics = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for part in parts:
        metrics.update({name: part[name] for name in METRIC_COLUMNS})
        audits.append(part["audit"])
        if part["transcript"]:
            digest.update(separator + part["transcript"])
            separator = b"\n"
    metrics["gaps"] = min(metrics["gaps"], _MAX_LONG)
    return {**metrics, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
