"""Write pages to WARC archives, and read archives of any size in parallel.

Each record is a separate gzip member, so files are splittable without an index: a task scans its
byte range for the gzip magic bytes, validates candidates by decoding them, and reads the records
that start within the range. A file compressed as a single member is not splittable and is streamed
by the task that reads its first split. Tasks list and open files through Arrow filesystems.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import batched, chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermill.llm.arrays import iter_text_slices
from ledgermill.llm.frames import join_group_aggregates, working_tables
from ledgermill.llm.warc_records import (
    ArchiveScanner,
    WarcRecord,
    serialize_record,
    split_message,
    parse_int_header,
)
from ledgermill.operators.relational import union_all
from ledgermill.runtime import materialize, get_shuffle_partitions, utc_now
from ledgermill.sources.filesystem import HadoopFolder

RESPONSE = "response"
REVISIT = "revisit"
DAMAGED = "damaged"

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 4096

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one record per row to a new folder and return each file's ``path`` and ``length``.

    Payloads may be any length. Strings are encoded as UTF-8, binary values are written unchanged,
    and nulls become empty payloads. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the largest ID is stored as a response and the others as revisits of
    it. Duplicate rows produce duplicate records. A row with a null ID is always a response, and a
    null URL omits the URL header. Other columns are ignored, and empty input gives an empty folder.

    Files are renamed to their final path only once complete, so task retries leave no duplicates.

    Args:
        folder: the output location, which must be accessible to all executors and not yet exist.
        captured_at: the UTC timestamp written to every record. Defaults to the current time.
        level: the gzip compression level.
    """
    target = HadoopFolder(pages_df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(target.path)
    filesystem, path = _resolve_filesystem(target.path)
    filesystem.create_dir(path)

    payloads_df = pages_df.select(
        col(id_column).cast("long").alias("page_id"),
        col(url_column).cast("string").alias("url"),
        coalesce(col(payload_column).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    duplicates_df = (
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), F.min("page_id").alias("first_id"))
        .where("first_id < response_id")
        .drop("first_id")
    )
    refers_to = when(col("page_id") < col("response_id"), col("response_id"))
    date = (captured_at or utc_now()).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_fn = partial(_write_partition, folder=target.path, date=date, level=level)
    with working_tables(pages_df.sparkSession) as persist:
        records_df = join_group_aggregates(
            payloads_df, persist(duplicates_df), ["content"], "left"
        ).select("page_id", "url", "payload", refers_to.alias("refers_to"))
        return materialize(records_df.mapInArrow(write_fn, "path string, length long"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of every ``.warc.gz`` file in a folder.

    Listing runs on executors, one directory level at a time. Spark's built-in file listing would
    skip names that start with ``_`` or ``.``.
    """
    root = HadoopFolder(spark, folder)
    if not root.exists():
        raise FileNotFoundError(root.path)
    listings = []
    folders_df = spark.range(1).select(lit(root.path).alias("path"))
    with working_tables(spark) as persist:
        while n_folders := folders_df.count():
            repartitioned_df = folders_df.repartition(
                min(n_folders, get_shuffle_partitions(spark))
            )
            listings.append(
                persist(
                    repartitioned_df.mapInArrow(
                        _list_folders, "path string, length long"
                    )
                )
            )
            folders_df = listings[-1].where("length IS NULL")
        return materialize(union_all(listings).where("length IS NOT NULL"))


def read_archives(archives_df: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """Read the files given by ``path`` and ``length`` into one row per WARC record.

    The result does not depend on the split size. ``payload`` is the body for HTTP messages and the
    entire record block otherwise. ``payload_bytes`` is its size and ``payload_digest`` its
    Base32-encoded SHA-1. A revisit has a null payload and reports the size and digest of the
    original. Missing headers are null.

    A corrupt byte range produces one ``damaged`` row with its offset, and reading resumes after it.
    Empty files and rows with a null path or length are skipped. A file listed twice is read twice.
    """
    files_df = archives_df.select("path", "length").where(
        "path IS NOT NULL AND length > 0"
    )
    n_splits = files_df.agg(F.sum(ceil(col("length") / split_bytes))).first()[0] or 1
    split_offsets = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    splits_df = files_df.select("path", explode(split_offsets).alias("start"))
    n_partitions = min(n_splits, get_shuffle_partitions(archives_df.sparkSession))
    read_fn = partial(_read_splits, split_bytes=split_bytes)
    return splits_df.repartition(n_partitions).mapInArrow(
        read_fn, from_arrow_schema(_RECORD_SCHEMA)
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location, which is not URL-encoded, to an Arrow filesystem and path."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    scheme, _, rest = location.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a record ID from the page ID and payload digest, or a random one if the page ID is null.

    Deterministic IDs let a revisit reference its response without a lookup.
    """
    if page_id is None:
        return f"<{uuid.uuid4().urn}>"
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _serialize_page(page: dict[str, Any], date: str, level: int) -> bytes:
    payload = page["payload"]
    response_id = page["refers_to"]
    digest = _payload_digest(payload)
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    headers = {
        "WARC-Type": RESPONSE if response_id is None else REVISIT,
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if response_id is None:
        return serialize_record(headers, http_header + payload, level)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(response_id, digest),
        "Refers-To-Page-ID": response_id,
    }
    return serialize_record(headers | revisit_headers, http_header, level)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        b"".join(
            _serialize_page(page, date, level) for page in batch[row_slice].to_pylist()
        )
        for batch in batches
        for row_slice in iter_text_slices(batch["payload"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    filesystem, path = _resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():05d}{_SUFFIX}"
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        length = sum(file.write(chunk) for chunk in chain([first_chunk], chunks))
    filesystem.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch({"path": [f"{folder}/{file_name}"], "length": [length]})


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the archives and immediate subfolders of each folder. Subfolders have a null length."""
    for folder in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        filesystem, path = _resolve_filesystem(folder)
        matching_entries = (
            entry
            for entry in filesystem.get_file_info(fs.FileSelector(path))
            if entry.type == fs.FileType.Directory
            or entry.is_file
            and entry.path.endswith(_SUFFIX)
        )
        for entries in batched(matching_entries, _BATCH_ROWS):
            paths = [f"{folder}/{entry.base_name}" for entry in entries]
            lengths = [entry.size if entry.is_file else None for entry in entries]
            yield pa.record_batch(
                {"path": paths, "length": pa.array(lengths, pa.int64())}
            )


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, path = _resolve_filesystem(split["path"])
        with filesystem.open_input_file(path) as file:
            records = ArchiveScanner(file).records(
                split["start"], split["start"] + split_bytes
            )
            yield from _to_record_batches(
                {"path": split["path"], **_record_to_row(r)} for r in records
            )


def _record_to_row(record: WarcRecord | int) -> dict[str, Any]:
    if isinstance(record, int):
        return {"offset": record, "record_type": DAMAGED}
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_message(record.block) if is_http else ({}, record.block)
    )
    if headers["warc-type"] == REVISIT:
        payload = None
        length = parse_int_header(http_headers.get("content-length"))
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        length = len(payload)
        digest = _payload_digest(payload)
    return {
        "offset": record.offset,
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "page_id": parse_int_header(headers.get("page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "refers_to": parse_int_header(headers.get("refers-to-page-id")),
        "payload": payload,
        "payload_bytes": length,
        "payload_digest": digest,
    }


def _to_record_batches(rows: Iterable[dict[str, Any]]) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row.get("payload") or b"")
        if buffered_bytes >= _BATCH_BYTES or len(buffered_rows) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)
