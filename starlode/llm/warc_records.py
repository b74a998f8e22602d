"""Serialize and parse WARC 1.1 records, recovering valid records from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 20
MAX_MEMBER_BYTES = 1 << 30

_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(r"([!-9;-~]+):[ \t]*(.*)")
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_INFLATE_STEP = 1 << 13


class Record(NamedTuple):
    fields: dict[str, str]
    block: bytes


class ArchiveSegment(NamedTuple):
    """A byte range of an archive holding either a valid record, or corrupt data and its first validation error."""

    offset: int
    length: int
    record: Record | None
    problem: str | None


class CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def gzip_member(content: bytes, level: int) -> bytes:
    return zlib.compress(content, level, _GZIP_FORMAT)


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return BLANK_LINE.join([header.encode(), block, b""])


def _check_digest(expected_digest: str, block: bytes) -> None:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if value.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptRecordError("block digest mismatch")


def _parse_plain_record(data: bytes, offset: int) -> tuple[Record, int]:
    version = _VERSION_LINE.match(data, offset)
    if not version:
        raise CorruptRecordError("no version line")
    header_end = data.find(BLANK_LINE, offset, offset + MAX_HEADER_BYTES)
    header = re.sub(
        r"\r\n[ \t]+",
        " ",
        data[version.end() : max(header_end, 0)].decode(errors="replace"),
    )
    lines = [_FIELD.fullmatch(line) for line in header.split("\r\n")]
    fields = {line[1].lower(): line[2].rstrip(" \t") for line in lines if line}
    # A truncated header runs into the next record's header, resulting in a duplicate WARC-Type field.
    type_count = sum(line[1].lower() == "warc-type" for line in lines if line)
    if not all(lines) or not _REQUIRED_FIELDS <= fields.keys() or type_count > 1:
        raise CorruptRecordError("malformed header")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("malformed length")
    start = header_end + len(BLANK_LINE)
    end = start + int(fields["content-length"])
    if not data.startswith(BLANK_LINE, end):
        raise CorruptRecordError("block does not end at its length")
    _check_digest(fields.get("warc-block-digest", ""), data[start:end])
    return Record(fields, data[start:end]), end + len(BLANK_LINE)


def _parse_gzip_member(data: bytes, offset: int) -> tuple[list[Record], int]:
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    content = bytearray()
    while not decompressor.eof:
        if offset == len(data) or len(content) > MAX_MEMBER_BYTES:
            raise CorruptRecordError("gzip member does not end")
        chunk = data[offset : offset + _INFLATE_STEP]
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        offset += len(chunk) - len(decompressor.unused_data)
    content = bytes(content)
    records = []
    bytes_read = 0
    while bytes_read < len(content):
        record, bytes_read = _parse_plain_record(content, bytes_read)
        records.append(record)
    return records, offset


def scan_archive(data: bytes) -> Iterator[ArchiveSegment]:
    """Yield the valid and corrupt segments of an archive of plain records or gzip members, in order.

    After a validation error, scanning resumes at the next gzip member or version line that passes all checks.
    """
    offset, corrupt_start, first_error = 0, 0, None
    while offset < len(data):
        try:
            if data.startswith(_GZIP_MAGIC, offset):
                records, end = _parse_gzip_member(data, offset)
            else:
                *records, end = _parse_plain_record(data, offset)
        except CorruptRecordError as error:
            first_error = first_error or str(error)
            candidate = _RECORD_START.search(data, offset + 1)
            offset = candidate.start() if candidate else len(data)
            continue
        if first_error:
            yield ArchiveSegment(
                corrupt_start, offset - corrupt_start, None, first_error
            )
        for record in records:
            yield ArchiveSegment(offset, end - offset, record, None)
        offset = end
        corrupt_start = end
        first_error = None
    if first_error:
        yield ArchiveSegment(
            corrupt_start, len(data) - corrupt_start, None, first_error
        )
