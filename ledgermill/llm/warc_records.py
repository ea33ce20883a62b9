"""Serialize WARC records as gzip members, and scan an archive for records from any byte offset."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

# The two ID bytes of a gzip member, followed by its compression method (deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WINDOW_BITS = 31
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_LINE_ENDS = re.compile(rb"[\r\n]*")
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")

# Maximum size of a stored (uncompressed) deflate block, after which a new block header is required.
_MAX_STORED_BLOCK_BYTES = 65_535

_MAX_HEADER_BYTES = 1 << 24
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13


class WarcRecord(NamedTuple):
    """A valid record and the offset of its gzip member. Header names are lowercased."""

    offset: int
    headers: dict[str, str]
    block: bytes


class _GzipMember(NamedTuple):
    """The byte range of a valid gzip member, and its record if it contains exactly one."""

    offset: int
    end: int
    only_record: WarcRecord | None


class _InvalidMemberError(ValueError):
    """Raised when the bytes at an offset are not a gzip member of complete WARC records."""


def serialize_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, omitting null headers and escaping control characters."""
    lines = [
        f"{name}: {_CONTROL_CHARACTERS.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        level,
        _GZIP_WINDOW_BITS,
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_HEADER_TERMINATOR)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def parse_int_header(value: str | None) -> int | None:
    """Parse a header value as a 64-bit integer, returning None if it is missing or invalid."""
    is_integer = re.fullmatch(r"-?[0-9]{1,19}", value or "")
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


class ArchiveScanner:
    """Reads the records that start in a byte range, consistent with a sequential scan of the file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_offset = b"", 0

    def records(self, start: int, stop: int) -> Iterator[WarcRecord | int]:
        """Yield the records of all members that start in ``[start, stop)``, even if they end later.

        If the data after one of these members, or at the start of the file, is not a valid member,
        yield its offset instead and resume at the next valid member.
        """
        member = self._entry_point(start, stop)
        if start == 0 < self._size and (member is None or member.offset > 0):
            yield 0
        while member and member.offset < stop:
            next_member = self._member_at(member.end)
            if member.offset >= start:
                only_record = member.only_record
                yield from (
                    [only_record]
                    if only_record
                    else _GzipMemberReader(self._read, member.offset)
                )
                if next_member is None and member.end < self._size:
                    yield member.end
            member = next_member or self._next_member(member.end, stop)

    def _entry_point(self, start: int, stop: int) -> _GzipMember | None:
        """Find the range's first member, backtracking if it may be nested inside another record."""
        member = self._next_member(start, stop)
        lookback_bytes = 2 * _MAX_STORED_BLOCK_BYTES
        while member and start > 0 and not self._is_outermost(member):
            start = max(0, start - lookback_bytes)
            lookback_bytes = 2 * lookback_bytes
            member = self._next_member(start, stop)
        return member

    def _is_outermost(self, member: _GzipMember) -> bool:
        """Check that consecutive valid members span more than one stored block or reach EOF.

        An archive nested in a record's payload can appear verbatim in the compressed stream, but
        only for the length of one stored block.
        """
        min_end_offset = min(member.offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while member and member.end < min_end_offset:
            member = self._member_at(member.end)
        return member is not None

    def _next_member(self, offset: int, stop: int) -> _GzipMember | None:
        while offset < min(stop, self._size):
            magic_index = self._read(offset, _INFLATE_BYTES + len(GZIP_MAGIC) - 1).find(
                GZIP_MAGIC
            )
            if magic_index < 0:
                offset += _INFLATE_BYTES
            elif offset + magic_index < stop and (
                member := self._member_at(offset + magic_index)
            ):
                return member
            else:
                offset += magic_index + 1
        return None

    def _member_at(self, offset: int) -> _GzipMember | None:
        """Return the member at ``offset`` if its record lengths and checksum are valid, else None.

        A member with multiple records may be an entire archive, so its records are decompressed
        again later instead of being held in memory.
        """
        reader = _GzipMemberReader(self._read, offset)
        records = iter(reader)
        try:
            first_record = next(records, None)
            n_remaining = sum(1 for _ in records)
        except (zlib.error, _InvalidMemberError):
            return None
        return first_record and _GzipMember(
            offset, reader.end, None if n_remaining else first_record
        )

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if not 0 <= offset - self._buffer_offset <= len(self._buffer) - length:
            self._buffer, self._buffer_offset = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        buffer_pos = offset - self._buffer_offset
        return self._buffer[buffer_pos : buffer_pos + length]


class _GzipMemberReader:
    """Streams the records of one gzip member. Once exhausted, ``end`` is the member's end offset."""

    def __init__(self, read_fn: Callable[[int, int], bytes], offset: int):
        self._read = read_fn
        self._offset = offset
        self.end = offset
        self._pending = bytearray()

    def __iter__(self) -> Iterator[WarcRecord]:
        decompressor = zlib.decompressobj(_GZIP_WINDOW_BITS)
        while not decompressor.eof:
            if not (compressed := self._read(self.end, _INFLATE_BYTES)):
                raise _InvalidMemberError("The member is cut off")
            self._pending += decompressor.decompress(compressed)
            self.end += len(compressed) - len(decompressor.unused_data)
            yield from iter(self._take_record, None)
        if self._pending:
            raise _InvalidMemberError("The last record is cut off")

    def _take_record(self) -> WarcRecord | None:
        """Pop the first record from the decompressed buffer, or return None if it is incomplete."""
        buffer = self._pending
        del buffer[: _LINE_ENDS.match(buffer).end()]
        if not _VERSION_PREFIX.startswith(buffer[: len(_VERSION_PREFIX)]):
            raise _InvalidMemberError("No WARC version line")
        if (header_end := buffer.find(_HEADER_TERMINATOR)) < 0:
            if len(buffer) > _MAX_HEADER_BYTES:
                raise _InvalidMemberError("The headers do not end")
            return None
        headers, _ = split_message(bytes(buffer[:header_end]))
        start = header_end + len(_HEADER_TERMINATOR)
        length = parse_int_header(headers.get("content-length"))
        if length is None or length < 0 or "warc-type" not in headers:
            raise _InvalidMemberError("No length or type")
        if len(buffer) < start + length:
            return None
        block = bytes(buffer[start : start + length])
        del buffer[: start + length]
        return WarcRecord(self._offset, headers, block)
