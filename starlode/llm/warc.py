"""Write pages to WARC archives with revisit records, and read archives back while tolerating corruption."""

from __future__ import annotations

import itertools
import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlode.llm.arrays import SLICE_BYTES, text_batches
from starlode.llm.tables import nulls_last, stage
from starlode.llm.warc_records import (
    BLANK_LINE,
    ArchiveSegment,
    serialize_record,
    gzip_member,
    scan_archive,
    sha1_base32,
)
from starlode.operators.joins import lookup_join

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SEGMENT_SCHEMA = "path string, offset long, length long, problem string, fields map<string, string>, head string, body binary"


def _sanitize_url(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL is safe to use in a header line."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _record_id(capture: Mapping, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((capture['url'], capture['page_id'], digest))).urn}>"


def _build_page_record(page: Mapping, date: str) -> bytes:
    payload = page["text"]
    capture = page["capture"]
    original = page["original"] or page["capture"]
    digest = sha1_base32(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response" if capture == original else "revisit",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_url(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture["page_id"],
    }
    if capture == original:
        return serialize_record(fields, http_header.encode() + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": _sanitize_url(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return serialize_record(fields | revisit_fields, http_header.encode())


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    level: int = 3,
    records_per_file: int = 10_000,
) -> None:
    """Write one gzip member per page (``page_id``, ``url``, ``html``) to archives in the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by id (nulls last), then URL, becomes a
    response and the rest become revisits. Every row produces a record, and duplicate rows produce identical records.
    A null ``html`` becomes an empty payload, and a missing URL becomes ``about:blank``. ``date`` is the capture time and
    defaults to now. Output uses Spark's text writer, which supports any storage backend and commits each task once.
    The files therefore have a ``.txt`` extension, but their content is in ``.warc.gz`` format.
    """
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_member(page: Mapping) -> bytes:
        # The writer appends a NUL to each row, so strip the trailing one. Only huge members don't end in NUL;
        # pad those with an empty member, which always does.
        compressed = gzip_member(_build_page_record(page, timestamp), level)
        return (compressed + gzip_member(b"", level) if compressed[-1] else compressed)[
            :-1
        ]

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            yield pa.record_batch(
                {"member": pa.array(map(build_member, batch.to_pylist()), pa.binary())}
            )

    payload = F.coalesce("html", F.lit("")).cast("binary")
    capture = F.struct(nulls_last("page_id").alias("id_order"), "url", "page_id")
    df = pages.select(
        F.unhex(F.sha2(payload, 256)).alias("hash"),
        capture.alias("capture"),
        payload.alias("text"),
    )
    groups = df.where(F.length("text") >= min_revisit_bytes).groupBy("hash")
    originals = groups.agg(
        F.min("capture").alias("original"), F.count("*").alias("size")
    ).where("size > 1")
    records = lookup_join(
        df, stage(originals.drop("size"), "originals"), "hash", "left"
    ).drop("hash")
    members = records.mapInArrow(encode_partition, "member binary").select(
        F.col("member").cast("string")
    )
    members.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="none", lineSep="\0"
    )


def _segment_to_row(path: str, data: bytes, segment: ArchiveSegment) -> dict:
    row = {
        "path": path,
        "offset": segment.offset,
        "length": segment.length,
        "problem": segment.problem,
    }
    if segment.record is None:
        logging.getLogger(__name__).warning(
            "%(path)s: skipped %(length)d bytes at %(offset)d (%(problem)s)", row
        )
        return row | {"body": data[segment.offset : segment.offset + segment.length]}
    fields, block = segment.record
    if not fields.get("content-type", "").startswith("application/http"):
        return row | {"fields": fields, "body": block}
    http_header, _, body = block.partition(BLANK_LINE)
    return row | {"fields": fields, "head": http_header.decode("latin-1"), "body": body}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under ``path``, returning one row per valid record or corrupt segment.

    A record has ``fields`` keyed by lowercase name, its HTTP headers (if any) in ``head``, and its payload in ``body``.
    Corruption is logged rather than raised, with the error in ``problem`` and the skipped bytes in ``body``. All rows
    have ``path``, ``offset`` and ``length``. Tasks load whole archives into memory, so each must be well below 2 GB.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                data = content.as_py()
                for _, segments in itertools.groupby(
                    scan_archive(data), lambda segment: segment.offset // SLICE_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(
                        [
                            _segment_to_row(file_path, data, segment)
                            for segment in segments
                        ],
                        schema,
                    )

    archives = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return archives.select("path", "content").mapInArrow(
        parse_partition, _SEGMENT_SCHEMA
    )


def get_corrupt_segments(segments: DataFrame) -> DataFrame:
    """Return the corrupt segments from the output of ``read_archives``, including their raw bytes."""
    return segments.where("problem IS NOT NULL").select(
        "path", "offset", "length", "problem", "body"
    )


def get_captures(segments: DataFrame) -> DataFrame:
    """Return the response and revisit records from ``read_archives``, with the size and digest of their full payloads.

    Fields that other WARC writers do not set are null.
    """
    content_length = (
        r"try_cast(regexp_extract(head, r'(?im)^content-length: *(\d+)') AS long)"
    )
    return segments.where("fields['warc-type'] IN ('response', 'revisit')").selectExpr(
        "try_cast(fields['page-id'] AS long) AS page_id",
        f"if(fields['warc-type'] = 'response', length(body), {content_length}) AS payload_bytes",
        "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
        "fields['warc-type'] AS record_type",
        "try_cast(fields['refers-to-page-id'] AS long) AS refers_to",
        "fields['warc-target-uri'] AS url",
        "body AS payload",
    )
